"""Tests that column expressions match NumPy, pandas and Python on edge cases."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.functions import dates, labels, numeric
from martwright.operators.frames import create_small_dataframe


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("digits", [1, 2])
def test_rounding_matches_numpy(spark, digits):
    values = np.arange(-3000, 3001) / 1000
    rows = [(value,) for value in values.tolist()]
    rounded = evaluate(spark, numeric.round_scaled("x", digits), rows, "x double")
    assert rounded == np.round(values, digits).tolist()


def test_round_significant_removes_floating_point_noise(spark):
    rows = [(0.1 + 0.2,), (0.3,), (123456789012.0,), (0.0,), (None,)]
    rounded = evaluate(spark, numeric.round_significant("x", 9), rows, "x double")
    assert rounded == [0.3, 0.3, 123456789000.0, 0.0, None]


def test_round_significant_matches_python_across_magnitudes(spark):
    rng = np.random.default_rng(0)
    values = (rng.normal(size=2000) * 10.0 ** rng.integers(-9, 18, size=2000)).tolist()
    rounded = evaluate(
        spark, numeric.round_significant("x", 9), zip(values), "x double"
    )
    assert rounded == [float(f"{value:.8e}") for value in values]


def test_division_by_zero_is_null(spark):
    rows = [(1, 0), (0, 0), (1, None), (3, 2)]
    assert evaluate(spark, numeric.growth("a", "b"), rows, "a int, b int") == [
        None
    ] * 3 + [50.0]


def test_first_non_null_is_independent_of_row_order(spark):
    df = create_small_dataframe(
        spark, [("c", 3), (None, 1), ("b", 2)], "name string, place int"
    )
    assert (
        df.repartition(3).agg(numeric.first_non_null("name", "place")).first()[0] == "b"
    )


def test_elapsed_days_floor_like_timedelta(spark):
    start = datetime(2017, 10, 15, 0, 30)
    microsecond = timedelta(microseconds=1)
    deltas = [
        timedelta(days=days) + offset * microsecond
        for days in (-2, 0, 1, 180)
        for offset in (-1, 0, 1)
    ]
    rows = [(start, start + delta) for delta in deltas] + [(start, None)]
    days = evaluate(
        spark, dates.elapsed_days("a", "b"), rows, "a timestamp_ntz, b timestamp_ntz"
    )
    assert days == [delta.days for delta in deltas] + [None]


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            labels.money_label,
            {1234.5: "R$1,234", -1235.5: "R$-1,236", -0.4: "R$0", None: None},
        ),
        (labels.count_label, {1234567.0: "1,234,567", 2.5000000001: "2"}),
        (
            labels.millions_label,
            {
                1234_450_000.0: "R$1234.4M",
                1_250_000.01: "R$1.3M",
                -40_000.0: "R$0.0M",
                None: None,
            },
        ),
        (
            labels.percent_label,
            {84.5: "84%", -1234.6: "-1235%", -0.5: "0%", None: None},
        ),
        (
            lambda value: labels.percent_label(value, 1),
            {2.35: "2.4%", 2.45: "2.4%", 7.0: "7.0%"},
        ),
    ],
)
def test_labels(spark, label, cases):
    rows = [(value,) for value in cases]
    assert evaluate(spark, label(col("x")), rows, "x double") == list(cases.values())


def test_month_label(spark):
    assert evaluate(
        spark, labels.month_label("x"), [(date(2018, 9, 1),)], "x date"
    ) == ["Sep 2018"]
