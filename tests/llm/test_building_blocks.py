"""Test tokenisation, slicing, array packing and connected components against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import staging
from martwright.llm.arrays import bounded_slices
from martwright.llm.components import connected_components
from martwright.llm.parcels import pack, unpack
from martwright.llm.tasks import iter_groups
from martwright.llm.words import split_normalised_words, split_words
from martwright.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    find_connected_components,
)
from tests.support import assert_same_rows
from tests.support import settings as session_settings

hypothesis_settings = settings(deadline=None, database=None)
text_lists = st.lists(
    st.none() | st.text("aZ9é🙂 \t\n\v\f\r\0\x1c _-,", max_size=12), max_size=6
)


def decode_words(words):
    vocabulary = words.vocabulary.to_pylist()
    ids_per_text = np.split(words.ids, words.offsets[1:])[:-1]
    return [[vocabulary[word_id] for word_id in ids] for ids in ids_per_text]


@hypothesis_settings
@given(text_lists)
def test_word_splitting_matches_regex_reference(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert decode_words(split_words(sliced)) == [
        re.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert decode_words(split_normalised_words(sliced)) == [
        re.findall(word_pattern, ascii_lower(text)) for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_bounded_slices_cover_all_items_and_respect_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in bounded_slices(np.array(sizes, np.int64), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) <= limit for chunk in chunks)


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)), max_size=4)
)
def test_pack_unpack_round_trip(arrays):
    packed = pack(*(np.array(values, np.int64) for values in arrays))
    assert [values.tolist() for values in unpack(packed)] == arrays


def test_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [sum(map(len, group)) for group in iter_groups(batches, "key")] == [2, 3, 1]


def test_connected_components_handles_shuffled_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(1000, 3000))]
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:5], (7000, 7000), (None, 7001)], "a long, b long"
    )
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges_df).collect(), expected)
    assert connected_components(edges_df.limit(0)).collect() == []


def test_rejected_ids_are_broadcast_only_within_limit(spark, monkeypatch, capsys):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    rejected_df = spark.range(9000, 9003).toDF("doc_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, expect_broadcast in ((3, True), (2, False)):
            monkeypatch.setattr(staging, "MAX_BROADCAST_VALUES", limit)
            remaining_df = staging.exclude_documents(docs_df, rejected_df)
            remaining_df.explain()
            assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
            assert sorted(row.doc_id for row in remaining_df.collect()) == [
                9003,
                9004,
                9005,
                9005,
            ]


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "id * sign(id % 3) AS key"
    )
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with session_settings(spark, low_skew_threshold_conf):
        joined_df = staging.join_aggregate(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
