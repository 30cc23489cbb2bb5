"""The ordinal model recovers known weights and grades held-out documents accurately."""

import random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import ordinal
from martwright.llm.quality import (
    grade_documents,
    grades_from_flags,
    select_by_grade,
    train_grader,
)
from martwright.llm.queries import read_corpus_table
from martwright.operators.frames import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tests.support import collect_by_key

QUALITY_KEYWORDS = ["lucid", "sourced", "thorough"]


def create_rated_corpus(spark, num_docs):
    """Return document rows whose grade is their quality keyword count, and ratings for even IDs."""
    keywords = [
        random.Random(doc_id).sample(QUALITY_KEYWORDS, doc_id // 2 % 4)
        for doc_id in range(num_docs)
    ]
    rows = [
        (doc_id, " ".join([prose(doc_id, 30), *words]))
        for doc_id, words in enumerate(keywords)
    ]
    ratings = [(doc_id, len(keywords[doc_id])) for doc_id in range(0, num_docs, 2)]
    ratings += [ratings[0], (1, None), (3, 99), (None, 1), (-5, 1)]
    return rows, create_small_dataframe(spark, ratings, "doc_id long, grade int")


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2, 0, 0.7, 0])
    thresholds = np.array([-1.5, 0, 2])
    feature_mask = rng.random((20_000, 5)) < 0.3
    grades = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features = pa.array(
        [np.flatnonzero(row) for row in feature_mask], pa.list_(pa.int32())
    )
    model = ordinal.fit(features, grades, levels=4, size=8, penalty=0.3)
    assert model.weights == pytest.approx([*weights, 0, 0, 0], abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    tail_probabilities = model.tails(features)
    assert (np.diff(tail_probabilities) < 0).all()
    assert tail_probabilities.sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


def test_grades_held_out_and_edge_case_rows_and_selects_by_grade(spark):
    rows, ratings = create_rated_corpus(spark, 600)
    docs = create_documents_df(spark, [*rows, *make_edge_case_rows()])
    model = train_grader(docs, ratings, grades=4)
    graded = grade_documents(docs, model, min_grade=2).collect()
    assert len(graded) == len(rows) + len(make_edge_case_rows())
    assert all(0 <= row.tail_probability <= 1 for row in graded)
    predicted = {row.doc_id: row.expected_grade for row in graded}
    assert all(
        round(predicted[doc_id]) == doc_id // 2 % 4 for doc_id in range(1, 600, 2)
    )
    assert predicted[9000] == predicted[9001]

    selected = select_by_grade(docs, model)
    assert selected.columns == docs.columns
    assert set(collect_by_key(selected, "doc_id")) == {
        doc_id for doc_id in range(600) if doc_id // 2 % 4 == 3
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows, ratings = create_rated_corpus(spark, 200)
    base_model, repartitioned_model, larger_sample_model = (
        train_grader(
            create_documents_df(spark, rows, partitions), ratings, 4, max_rows, bits=16
        )
        for partitions, max_rows in ((1, 40), (5, 40), (1, 80))
    )
    assert np.array_equal(base_model.weights, repartitioned_model.weights)
    assert not np.array_equal(base_model.weights, larger_sample_model.weights)


def test_grade_probabilities_are_uniform_without_training_data(spark):
    rows, ratings = create_rated_corpus(spark, 4)
    docs = create_documents_df(spark, rows)
    model = train_grader(docs.limit(0), ratings, bits=8)
    assert grade_documents(docs, model).first()[1:3] == pytest.approx((1, 1 / 3))
    assert grade_documents(docs.limit(0), model).collect() == []


def test_held_out_accuracy_on_generated_documents(spark):
    data_dir = corpus.get_generated_dir("sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = grades_from_flags(read_corpus_table(spark, data_dir, "labels"))
    model = train_grader(docs, ratings.filter("doc_id % 5 > 0"))
    graded = grade_documents(docs.filter("doc_id % 5 = 0"), model)
    held_out = graded.join(ratings, "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.grade == 2]) > 0.98
    assert np.mean([row.kept for row in held_out if row.grade < 2]) < 0.08
