"""Test the dates and magnitudes of detected changepoints, and that steady series have none."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from martwright.operators.forecasting import changepoint
from martwright.operators.forecasting.series import build_partner_series
from martwright.queries import forecasts, forecasts_sql
from martwright.queries.inputs import table
from tests.series import load_series
from tests.test_changepoint_forecast import (
    PIECEWISE_SERIES,
    MONTHS,
    SEASONALITY,
    LINEAR_SERIES,
    T,
    create_series_df,
)

ROW_INDICES = np.arange(42)
MONTH_NUMBERS = 2015 * 12 + 2 + ROW_INDICES
PEAKED = 0.975 + 0.5 * (MONTH_NUMBERS % 12 == 10) - 0.2 * (MONTH_NUMBERS % 12 == 1)
with_and_without_season = pytest.mark.parametrize(
    "season", [1, PEAKED], ids=["flat", "seasonal"]
)


def make_series_with_changepoints(slope_changes, seasonality, noise_scale, seed):
    ramps = [
        delta * np.maximum(ROW_INDICES - index, 0)
        for index, delta in slope_changes.items()
    ]
    trend = 1000 + 20 * ROW_INDICES + sum(ramps)
    return (
        trend
        * seasonality
        * (1 + noise_scale * np.random.default_rng(seed).normal(size=len(ROW_INDICES)))
    )


def assert_recovered(detected, expected):
    assert [change.month - MONTH_NUMBERS[0] for change in detected] == pytest.approx(
        list(expected), abs=1
    )
    deltas = [change.growth_after - change.growth_before for change in detected]
    assert deltas == pytest.approx(list(expected.values()), rel=0.15)


def test_reports_changepoints_or_status_for_every_series(spark):
    noise = 1 + np.random.default_rng(2).normal(size=len(T)) / 200
    outlier_series = (
        LINEAR_SERIES
        * (1 + np.random.default_rng(3).normal(size=len(T)) / 50)
        * (1 + 3 * (T == 40))
    )
    series = {
        "bent": PIECEWISE_SERIES * noise,
        "steady": LINEAR_SERIES * noise,
        "zero": 0 * T,
        "young": LINEAR_SERIES[:4],
    }
    changes_df = changepoint.detect_trend_changes(
        create_series_df(spark, freak=outlier_series, **series), ["key"]
    )
    *unchanged, faster, slower = changes_df.orderBy("ds", "key").collect()
    assert [(row.key, row.direction, row.months) for row in unchanged] == [
        ("freak", "steady", 48),
        ("steady", "steady", 48),
        ("young", "too_short", 4),
        ("zero", "steady", 48),
    ]
    assert (faster.key, faster.ds, faster.direction) == ("bent", MONTHS[14], "faster")
    assert (slower.key, slower.ds, slower.direction) == ("bent", MONTHS[30], "slower")
    expected_deltas = np.array([90, -140]) * SEASONALITY.mean()
    assert (faster.growth_change, slower.growth_change) == pytest.approx(
        expected_deltas, rel=0.03
    )
    assert faster.growth_after == slower.growth_before


def test_trend_changes_cover_all_states(spark, data_dir):
    series = load_series(data_dir, forecasts_sql.STATE_SERIES)
    rows = forecasts.forecast_trend_changes(spark, data_dir).collect()
    assert {row.customer_state for row in rows} == set(series)
    for row in filter(lambda row: row.ds, rows):
        assert row.ds in series[row.customer_state][0][2:-2]
        assert row.z_score * row.growth_change > 0


def test_partner_series_deduplicates_reports(spark, shop_dir):
    rows = (
        build_partner_series(table(spark, shop_dir, "partner_sales"))
        .orderBy("ds")
        .collect()
    )
    assert rows == [("KV-1", date(2018, 1, 1), 7.5), ("KV-1", date(2018, 3, 1), 0)]


def test_partner_changepoint_rate_and_magnitudes_are_in_expected_range(
    spark, market_dir
):
    pcts_by_state = defaultdict(list)
    for row in (
        forecasts.partner_trend_changes(spark, market_dir)
        .filter("months > 36")
        .collect()
    ):
        pcts_by_state[row.customer_state] += [abs(row.change_pct)] if row.ds else []
    assert 0.5 < np.mean([bool(pcts) for pcts in pcts_by_state.values()]) < 0.85
    assert (
        np.mean([4 < pct < 16 for pcts in pcts_by_state.values() for pct in pcts]) > 0.9
    )
