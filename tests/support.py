"""Helpers for comparing Spark results with DuckDB and plain Python references."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pytest

from martwright.sources.schemas import EXPORTS

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def _duckdb_relation(data_dir, sql):
    with duckdb.connect() as connection:
        for name in EXPORTS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection.sql(sql)


def fetch_sql_rows(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dicts."""
    with _duckdb_relation(data_dir, sql) as relation:
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    with _duckdb_relation(data_dir, sql) as relation:
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_same_rows(df.collect(), relation.fetchall())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections contain the same rows in any order, within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(_is_close(left, right, tolerance) for left, right in pairs), (
            actual_row,
            expected_row,
        )


def _sort_key(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def collect_by_key(df, key):
    """Collect a DataFrame into a dict indexed by the `key` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def pairwise_auc(labelled_scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    pairs = list(labelled_scores)
    positives, negatives = (
        [score for label, score in pairs if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / (len(positives) * len(negatives))


def get_file_stats(folder):
    """Return the size and modification time of every file under `folder`, recursively."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_after(owner, name, calls=1):
    """Simulate a process crash by raising SystemExit after `calls` calls to the patched function.

    The test fails unless the block exits with SystemExit.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_maybe_exit(*args):
        original(*args)
        if next(call_counter) == calls:
            raise SystemExit

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(owner, name, call_then_maybe_exit)
        yield
