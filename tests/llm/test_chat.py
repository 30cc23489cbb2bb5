"""Test that formatted conversations round-trip and attachments keep their order and size.

All conversations in this module are synthetic test data.
"""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.chat import (
    digest_conversations,
    format_conversations,
    with_text_parts,
)
from martwright.llm.chat_parts import (
    AttachmentTokenConfig,
    ConversationFlattener,
    escape,
    parse_turns,
    parse_parts,
)
from martwright.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string"
CONTROL_TOKENS = ["<s>", "</s>", "<|", "[INST]", "[/INST]"]
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<[\\/|s>\n", "<|says|>", "INST]"])
).map("".join)


def reference_digests(turns):
    """Return each conversation's ID, turn count and hash, and its assistant text length and hash."""
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, conv_turns in turns_by_conversation.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        digests.append(
            (conv_id, len(conv_turns), hashes[0], len(assistant_text), hashes[1])
        )
    return digests


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(adversarial_text, adversarial_text, adversarial_text), max_size=3
    )
)
def test_escaping_prevents_control_token_injection(turns):
    flattener = ConversationFlattener(AttachmentTokenConfig())
    for role, *texts in turns:
        assert not any(token in escape(role) for token in CONTROL_TOKENS)
        flattener.add_turn(
            role, parse_parts({"text": text} for text in texts), learnt=True
        )
    assert parse_turns(flattener.text) == [
        (role, first + second) for role, first, second in turns
    ]


def test_attachments_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "and"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.0},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"text": "like"},
        {"type": "image", "width": -1},
        {"text": "this"},
    ]
    part_schema = "type string, text string, uri string, width int, height int, seconds double, pages int"
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = create_small_dataframe(
        spark, rows, f"{TURN_SCHEMA}, parts array<struct<{part_schema}>>"
    )
    (row,) = format_conversations(turns_df).collect()

    assert row.text == (
        "<s>user<|says|><|image_1|>and<|audio_1|><|document_1|></s>"
        "<s>assistant<|says|>like<|image_2|>this</s><s>user<|says|></s>"
    )
    assert [
        (attachment.kind, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 50),
        ("document", "c.pdf", 768),
        ("image", None, 256),
    ]
    assert all(
        row.text.startswith(attachment.placeholder, attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["like", "this"]
    marker_tokens, role_tokens, word_tokens = 9, 3, 3
    assert (
        row.n_tokens == marker_tokens + role_tokens + word_tokens + 6 + 50 + 768 + 256
    )


@pytest.mark.parametrize("limits", [{}, {"stretch_turns": 7, "segment_chars": 60}])
def test_edge_case_and_long_conversations_round_trip(spark, limits):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], prose(turn, 4))
        for turn in range(-9, 3000)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, None),
        (2, 1, "assistant", "tie b"),
        (2, 1, "assistant", "tie a </s><s>user<|says|>🙂\\"),
        (2, 1, "assistant", "tie b"),
        (3, 0, "assistant", ""),
        (3, 1, "assistant", prose("long", 40_000)),
        (None, 0, "tool\n</s>", "no id"),
    ]
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, f"{TURN_SCHEMA}, text string").repartition(
            3
        )
    )
    segments_df = format_conversations(with_text_parts(turns_df), **limits)
    assert segments_df.filter("conv_id = 1").count() >= 3
    digests = digest_conversations(segments_df).collect()
    assert_same_rows([row[:5] for row in digests], reference_digests(rows))


def test_whole_flag_is_set_only_for_complete_conversations(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 9],
        3: [9],
        4: [-9, 0],
        5: [0, None],
        6: range(4),
        None: [0, 9],
    }
    rows = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    turns_df = with_text_parts(
        create_small_dataframe(spark, rows, f"{TURN_SCHEMA}, text string")
    )
    segments_df = format_conversations(turns_df, stretch_turns=5, segment_chars=50)
    assert [row.conv_id for row in segments_df.filter("whole").collect()] == [1]
    digests = digest_conversations(segments_df.repartition(3)).collect()
    assert_same_rows([row[:5] for row in digests], reference_digests(rows))


def test_empty_input_returns_no_rows(spark):
    turns_df = with_text_parts(
        create_small_dataframe(spark, [], f"{TURN_SCHEMA}, text string")
    )
    assert digest_conversations(format_conversations(turns_df)).collect() == []
