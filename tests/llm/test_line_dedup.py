"""Line deduplication matches a brute-force comparison of all pairs of lines."""

from itertools import combinations

from pyspark.sql.functions import lit, xxhash64

from martwright.llm import line_dedup
from martwright.llm.line_dedup import SHINGLE_CHARS, THRESHOLD, deduplicate_lines
from tests.llm.corpus import (
    index_texts_by_id,
    create_documents_df,
    replace_random_words,
    jaccard,
    make_edge_case_rows,
    prose,
    find_connected_components,
)
from tests.support import assert_same_rows


def shingles(line):
    starts = range(max(len(line) - SHINGLE_CHARS + 1, 1))
    return {line[start : start + SHINGLE_CHARS] for start in starts}


def reference_line_dedup(docs):
    """Return each document's deduplicated text and number of removed lines."""
    shingle_sets = {
        (doc_id, line_no): shingles(line.strip(" \t\r"))
        for doc_id, text in docs.items()
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(" \t\r")
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= THRESHOLD
    ]
    duplicates = {
        node
        for node, root in find_connected_components(shingle_sets, edges).items()
        if node != root
    }
    result = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        retained = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        result[doc_id] = (text and "\n".join(retained), len(lines) - len(retained))
    return result


def test_matches_brute_force_on_clusters_chains_duplicates_and_edge_cases(spark):
    notice = prose("notice", 30)
    chain = [prose("chain", 60)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step))
    rows = [
        (i, f"{prose(i, 12)}\n{replace_random_words(notice, i, i % 4)}\n\n  ok\r\nok")
        for i in range(120)
    ]
    rows += [(200 + 7 * step % 13, line) for step, line in enumerate(chain)]
    emoji_line = "".join(chr(0x1F600 + i) for i in range(79))
    rows += [
        (300, f"{emoji_line}\n\t{emoji_line[:-1]}é"),
        (301, replace_random_words(prose("long", 40_000), 0, 50)),
    ]
    rows += make_edge_case_rows()

    docs = create_documents_df(spark, rows)
    expected = reference_line_dedup(index_texts_by_id(rows))
    result = deduplicate_lines(docs)
    assert result.columns == [*docs.columns, "lines_removed"]
    assert_same_rows(
        result.select("doc_id", "text", "lines_removed", "lines").collect(),
        [
            (doc_id, *expected[doc_id], "theirs")
            for doc_id, _ in rows
            if doc_id is not None
        ],
    )


def test_finds_near_duplicates_that_do_not_match_the_bucket_leader(spark):
    leader = prose("leader", 80)
    variants = [replace_random_words(leader, seed, 9) for seed in range(40)]
    near_duplicates = [replace_random_words(variant, "twin") for variant in variants]
    rows = list(enumerate([leader] * 3 + variants + near_duplicates))
    lines = (
        line_dedup._explode_lines(create_documents_df(spark, rows))
        .select("key", "line")
        .distinct()
    )
    bucket_columns = {"bucket": lit(0), "leader": xxhash64(lit(leader))}
    single_bucket = lines.select("key").withColumns(bucket_columns)
    assert (
        line_dedup._find_components(
            single_bucket, lines, THRESHOLD, SHINGLE_CHARS
        ).count()
        == 40
    )


def test_recall_just_above_the_threshold(spark):
    pairs = [
        (line := prose(seed, 36), replace_random_words(line, seed, 2))
        for seed in range(1500)
    ]
    borderline_pairs = [
        pair for pair in pairs if THRESHOLD <= jaccard(*map(shingles, pair)) < 0.82
    ]
    docs = create_documents_df(
        spark, list(enumerate(line for pair in borderline_pairs for line in pair))
    )
    num_retained = deduplicate_lines(docs, drop_emptied=True).count()
    assert len(borderline_pairs) > 300 and len(
        borderline_pairs
    ) <= num_retained <= 1.03 * len(borderline_pairs)


def test_handles_long_documents_and_drops_emptied_documents(spark):
    rows = [
        (1, "again\n" * 100_000 + "end"),
        (2, " \nagain\r\n"),
        (3, " \n"),
        (4, None),
    ]
    result = deduplicate_lines(
        create_documents_df(spark, rows), drop_emptied=True, counter="lost"
    )
    expected = [(1, "again\nend", 99_999), (3, " \n", 0), (4, None, 0)]
    assert_same_rows(result.select("doc_id", "text", "lost").collect(), expected)


def test_empty_input(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
