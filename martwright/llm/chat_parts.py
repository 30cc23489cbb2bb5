"""Typed content parts of a chat turn, and a visitor that renders them with the chat template.

A turn is rendered as `<s>role<|says|>content</s>`, with attachments replaced by placeholders such
as `<|image_1|>`, numbered per kind. Control tokens in the text are escaped with a backslash after
their first character, so input text cannot end a turn or inject a placeholder.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Protocol

TURN_START = "<s>"
ROLE_END = "<|says|>"
TURN_END = "</s>"

# Matches the first character of a control token, which may already be escaped. In addition to
# this template's markers, the [INST] and [/INST] tags of other common templates are reserved.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*(?:/?s>|\|))|\[(?=\\*/?INST\]))"
_TO_ESCAPE = re.compile(_CONTROL_TOKEN_PATTERN)
_ESCAPED = re.compile(_CONTROL_TOKEN_PATTERN + r"\\")
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END))), re.DOTALL
)


def escape(text: str) -> str:
    """Escape all control tokens in `text`."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into (role, content) pairs, leaving placeholders in the content."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


class Text(NamedTuple):
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: float | None
    height: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_parts(records: Iterable[dict | None]) -> Iterator[Part]:
    """Parse records into parts, treating a missing type as text and an unknown type as a document.

    Adjacent text parts are merged so that a control token split across them cannot bypass escaping.
    """
    for kind, group in groupby(
        filter(None, records), lambda record: record.get("type") or "text"
    ):
        if kind == "text":
            yield Text("".join(record.get("text") or "" for record in group))
        else:
            yield from (_parse_attachment(kind, record) for record in group)


def _parse_attachment(kind: str, record: dict) -> Part:
    def get_valid_size(name: str) -> float | None:
        value = record.get(name)
        return value if value is not None and 0 < value < math.inf else None

    if kind == "image":
        return Image(
            record.get("uri"), get_valid_size("width"), get_valid_size("height")
        )
    if kind == "audio":
        return Audio(record.get("uri"), get_valid_size("seconds"))
    return Document(record.get("uri"), get_valid_size("pages"))


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Encoder settings for counting attachment tokens, with defaults for missing sizes."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    usual_pixels: int = 448
    usual_seconds: float = 30
    usual_pages: int = 1


class Attachment(NamedTuple):
    """An attachment reference with its placeholder, start offset and expanded token count."""

    kind: str
    uri: str | None
    placeholder: str
    start: int
    tokens: int


class ConversationFlattener:
    """Visitor that renders turns sequentially and tracks their attachments and loss spans."""

    def __init__(self, token_config: AttachmentTokenConfig):
        self.turns = self.length = self.fixed_tokens = 0
        self.prose: list[str] = []
        self.attachments: list[Attachment] = []
        self.loss_spans: list[tuple[int, int]] = []
        self._expansion = token_config
        self._pieces: list[str] = []
        self._numbers: Counter[str] = Counter()
        self._learning = False

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part], learnt: bool) -> None:
        """Append a turn; if `learnt` is true, record its text parts as loss spans."""
        self._write_marker(TURN_START)
        self._write_prose(role)
        self._write_marker(ROLE_END)
        self._learning = learnt
        for part in parts:
            part.accept(self)
        self._write_marker(TURN_END)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        start = self.length
        self._write_prose(part.text)
        if self._learning and part.text:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: Image) -> None:
        default_size = self._expansion.usual_pixels
        patch_size = self._expansion.patch_pixels
        patch_cols, patch_rows = (
            math.ceil((side or default_size) / patch_size)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: Audio) -> None:
        seconds = part.seconds or self._expansion.usual_seconds
        self._attach(
            "audio", part.uri, math.ceil(seconds * self._expansion.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        pages = part.pages or self._expansion.usual_pages
        self._attach(
            "document", part.uri, math.ceil(pages * self._expansion.tokens_per_page)
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._numbers[kind] += 1
        placeholder = f"<|{kind}_{self._numbers[kind]}|>"
        self.attachments.append(
            Attachment(kind, uri, placeholder, self.length, n_tokens)
        )
        self._write_marker(placeholder, n_tokens)

    def _write_marker(self, marker: str, n_tokens: int = 1) -> None:
        self.fixed_tokens += n_tokens
        self._write(marker)

    def _write_prose(self, text: str) -> None:
        self.prose.append(escape(text))
        self._write(self.prose[-1])

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self.length += len(fragment)
