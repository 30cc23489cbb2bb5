"""Packing emits every token exactly once, using harmonic size classes with little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.errors import MissingDataError
from martwright.llm.packing import CAPACITY, assemble_sequences, pack_documents
from martwright.llm.queries import packed_pieces
from martwright.llm.tokenising import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, Encoder
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose


def load_tokenizer(name=DEFAULT_FILE):
    return Tokenizer.from_file(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name))


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def expected_ids(rows):
    tokenizer = load_tokenizer()
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def assemble_contiguous_sequences(pieces, capacity=CAPACITY):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("name", [DEFAULT_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = load_tokenizer(name)
    encoder = Encoder(tokenizer.to_str())
    fragments = st.sampled_from([*"aΣé1 \n\v ́\0.🙂", "'s", "<|endoftext|>"])

    @settings(deadline=None, database=None)
    @given(st.lists(st.none() | st.lists(fragments).map("".join), max_size=5))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert list(map(ids_of, encoded.to_pylist())) == expected

    assert_ids_match()


def test_edge_case_rows_round_trip(spark):
    rows = [*((i, prose(i, 9 * i)) for i in range(80)), *make_edge_case_rows()]
    pieces = pack_documents(create_documents_df(spark, rows)).collect()
    ids_by_doc = expected_ids(rows)
    assemble_contiguous_sequences(pieces)
    coverage = {
        doc_id: np.zeros(len(token_ids), int)
        for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        span = slice(piece.start, piece.start + piece.length)
        assert ids_of(piece.token_ids) == ids_by_doc[piece.doc_id][span]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        coverage[piece.doc_id][span] += 1
    for doc_id, counts in coverage.items():
        assert set(counts) == {sum(key == doc_id for key, _ in rows)}


def test_size_class_determines_pieces_per_sequence(spark):
    lengths = [60] * 3 + [40] * 4 + [26] * 6 + [33] * 3
    docs = create_documents_df(
        spark, [(doc_id, "a " * (size - 1)) for doc_id, size in enumerate(lengths)], 1
    )
    pieces = pack_documents(docs, capacity=100, slack=1)
    sequences = assemble_contiguous_sequences(pieces.collect(), 100)
    assert sorted(map(len, sequences.values())) == [1, 1, 1, 2, 2, 3, 3, 3]
    assert all(
        100 // piece.length == len(sequence)
        for sequence in sequences.values()
        for piece in sequence
    )

    for row in assemble_sequences(pieces, capacity=100, pad_id=7).collect():
        sequence = sequences[row.sequence_id]
        tokens = [token for piece in sequence for token in ids_of(piece.token_ids)]
        assert ids_of(row.token_ids) == tokens + [7] * (100 - row.n_tokens)
        assert row.doc_ids == [piece.doc_id for piece in sequence]


def test_query_has_low_padding_overhead_on_generated_documents(spark):
    ids_by_doc = expected_ids(corpus.read_generated_rows("documents", "doc_id", "text"))
    pieces = packed_pieces(spark, corpus.get_generated_dir()).collect()
    for piece in pieces:
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(assemble_contiguous_sequences(pieces)) * CAPACITY < 1.03 * total_tokens


def test_empty_input_and_missing_tokenizer(spark, tmp_path):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(MissingDataError, match="absent.json"):
        pack_documents(create_documents_df(spark, []), str(tmp_path / "absent.json"))
