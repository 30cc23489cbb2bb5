"""Batch text tokenisation using a tokenizer file from the `tokenizers` library."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.errors import MissingDataError
from martwright.llm.words import split_words, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 2**19
_TEXTS_PER_BATCH = 256
_WHITE_SPACE_PROBE = " two  words,\ta line\r\n\nand\vmore\f1 2 "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast it. Its size is independent of the corpus.

    If `path` is omitted, use the default file in the TOKENIZER_DIR directory.
    """
    file = Path(path or Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), DEFAULT_FILE))
    if not file.is_file():
        raise MissingDataError(
            f"no tokenizer at {file}: give its path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Batch encoder that matches the tokenizer's output for full texts, without special tokens.

    If the tokenizer discards whitespace, a word's token ids do not depend on its context, so each
    distinct word is encoded once. The first words seen, typically the most frequent, are cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        encoded_text, *encoded_words = self._encode_each(
            [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
        )
        self._drops_white_space = encoded_text == b"".join(encoded_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian uint32 bytes. Null texts yield no tokens."""
        if not self._drops_white_space:
            return pa.array(
                self._encode_each(texts.fill_null("").to_pylist()), pa.large_binary()
            )
        words = split_words(texts)
        data, offsets = utf8_bytes(self._encode_words(words.vocabulary).take(words.ids))
        buffers = [None, pa.py_buffer(offsets[words.offsets]), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return pc.binary_length(self.encode(texts)).to_numpy() // ID_TYPE.itemsize

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._encode_each(words[cache_misses].tolist())
        ):
            encoded[index] = ids
        free_slots = _WORD_CACHE_SIZE - len(self._known)
        self._known.update(
            (words[index], encoded[index]) for index in cache_misses[:free_slots]
        )
        return pa.array(encoded, pa.large_binary())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_BATCH], add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this worker's cached encoder, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
