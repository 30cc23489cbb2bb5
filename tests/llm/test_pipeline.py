"""Each pipeline stage removes only the test data injected for that stage."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from martwright.llm.queries import read_corpus_table
from martwright.llm.staging import stored
from martwright.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns

NOTICE = prose("notice", 20)
QUESTION = prose("question", 12)
CLEAN_DOCS = {
    doc_id: prose(doc_id, random.Random(doc_id).randint(40, 90)) for doc_id in range(60)
}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, 60).replace(" ", "$$$ ") for doc_id in range(100, 120)
}
TOXIC_DOCS = {doc_id: f"{prose(doc_id, 60)} numbskull" for doc_id in range(120, 140)}
INJECTED_DOCS = {
    200: f"{prose(200, 50)}\n{NOTICE}",
    201: f"{NOTICE}!\n{prose(201, 50)}",
    202: CLEAN_DOCS[1],
    203: CLEAN_DOCS[2].replace(" ", "\n", 25),
    204: f"{prose(204, 50)} {QUESTION}",
    205: prose(205, 20_000),
    206: None,
    207: "",
}
ALL_DOCS = CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | INJECTED_DOCS


def write_corpus(spark, folder, rows):
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in ALL_DOCS
        if doc_id % 4
    ]
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (records, schema) in tables.items():
        df = with_conflicting_columns(create_small_dataframe(spark, records, schema))
        df.coalesce(2).write.parquet(str(Path(folder, f"{name}.parquet")))
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [*ALL_DOCS.items(), (0, ALL_DOCS[0]), (None, prose("no id", 60))]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_each_stage_drops_expected_documents(outputs):
    ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in outputs]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [
        {None, *LOW_QUALITY_DOCS, *TOXIC_DOCS},
        {202},
        {203},
        {204},
        set(),
    ]


def test_preserves_schema_and_removes_only_duplicate_lines(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    for row in outputs[-2].collect():
        assert row.text == (
            prose(201, 50) if row.doc_id == 201 else ALL_DOCS[row.doc_id]
        )
        assert (row.n_chars, row.kept) == (len(row.text or ""), "theirs")


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
