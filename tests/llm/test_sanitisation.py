"""Identifier detection matches reference regexes, and terms are sanitised by disclosure risk.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import sanitisation
from martwright.llm.identifiers import KINDS, find_identifiers
from martwright.llm.queries import personal_data
from martwright.llm.sanitisation import (
    SanitisationPolicy,
    find_sensitive_spans,
    sanitise,
)
from martwright.llm.staging import select_texts
from martwright.operators.frames import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tests.support import collect_by_key


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
    return (
        12 <= len(reversed_digits) <= 19
        and sum(reversed_digits[::2] + doubled) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (é0", "x@y.z", "1.2", "256", "4111 1111", "000000"])
    )
)
def test_identifiers_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [mention[:3] for mention in find_identifiers(text)] == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 200_000} {'0' * 5000}1.2.3.4 a@b.c"
    assert [mention.value for mention in find_identifiers(text)] == ["a@b.c", "1.2.3.4"]


@pytest.fixture(scope="module")
def village(spark):
    """Build a corpus with known term co-occurrence.

    'Quillon' always co-occurs with Ada's email address, 'lighthouse' usually does, and 'the'
    appears in nearly every document.
    """
    texts = [
        f"{prose(n, 3)} the lighthouse 🙂 QUILLON ada@mail.example" for n in range(6)
    ]
    texts += [f"copied rarity 10.0.0.1 {prose('copy', 3)}"] * 5
    texts += [
        "the old lighthouse",
        "Bo Lindqvist has gout",
        "gout troubles bo lindqvist",
    ]
    texts += [f"the {prose(seed, 10)}" for seed in range(100, 286)]
    return create_documents_df(spark, list(enumerate(texts)))


def test_disclosure_is_mutual_information_over_information_content(village):
    texts = select_texts(village)
    result = sanitisation.term_disclosure(texts, sanitisation.find_mentions(texts))

    def compute_disclosure(doc_freq):
        return math.log((6 / 200) / (6 / 200 * doc_freq / 200)) / -math.log(6 / 200)

    expected = {
        "quillon": 1,
        "lighthouse": compute_disclosure(7),
        "the": compute_disclosure(193),
        "🙂": 1,
    }
    assert dict(result.collect()) == pytest.approx(expected)


@pytest.mark.parametrize("everywhere", [False, True])
def test_redacts_or_generalises_terms_and_preserves_clean_texts(
    spark, village, everywhere
):
    taxonomy = create_small_dataframe(
        spark, [("lighthouse", "building")], "term string, broader string"
    )
    spans = find_sensitive_spans(
        village, SanitisationPolicy(["Bo Lindqvist"], everywhere=everywhere), taxonomy
    )
    before = dict(select_texts(village).collect())
    after = dict(sanitise(village, spans).collect())
    assert after[0] == f"{prose(0, 3)} the building   [EMAIL]"
    assert after[6] == before[6].replace("10.0.0.1", "[IP]")
    assert after[11] == ("the old building" if everywhere else before[11])
    assert after[12] == "[NAME] has "
    assert all(after[doc_id] == before[doc_id] for doc_id in range(14, 200))


def test_edge_case_rows_and_overlapping_spans(spark):
    rows = [(1, "é +4111111111119, 1.2.3.4@x.y!")] * 2 + make_edge_case_rows()
    docs = create_documents_df(spark, rows)
    spans = find_sensitive_spans(docs)
    actual = {
        doc_id: [span[:3] for span in row.spans]
        for doc_id, row in collect_by_key(spans, "doc_id").items()
    }
    overlapping = [("phone", 2, 16), ("card", 3, 16), ("email", 18, 29), ("ip", 18, 25)]
    assert actual == {
        **dict.fromkeys(corpus.index_texts_by_id(rows), []),
        1: overlapping,
    }
    assert dict(sanitise(docs, spans).collect()) == {
        **corpus.index_texts_by_id(rows),
        1: "é [PHONE], [EMAIL]!",
    }


def test_empty_input(spark):
    assert find_sensitive_spans(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_generated_documents(spark):
    result = collect_by_key(
        personal_data(spark, corpus.get_generated_dir("sf0.01")), "doc_id"
    )
    for doc_id, text in corpus.read_generated_rows(
        "documents", "doc_id", "text", scale="sf0.01"
    ):
        spans, row = sorted(
            reference_spans(text), key=lambda span: span[1]
        ), result.pop(doc_id)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == span_strings
    assert not result
