"""Tests for the changepoint model on synthetic series with known patterns and marketplace series."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from martwright.operators.forecasting import changepoint, linear
from martwright.operators.forecasting.selection import build_forecast_table
from martwright.operators.frames import create_small_dataframe, union_all
from martwright.queries import forecasts, forecasts_sql
from tests.series import add_months, fit_least_squares, load_series, mape
from tests.support import assert_same_rows, collect_by_key

MONTHS = [add_months(date(2015, 1, 1), step) for step in range(48)]
T = np.arange(len(MONTHS))
SEASONALITY = 1 + 0.5 * (T % 12 == 10) - 0.2 * (T % 12 == 1)
LINEAR_SERIES = (1000 + 40 * T) * SEASONALITY
PIECEWISE_SERIES = (
    1000 + 20 * T + 90 * np.maximum(T - 14, 0) - 140 * np.maximum(T - 30, 0)
) * SEASONALITY


def create_series_df(spark, **series):
    rows = [
        (key, month, float(value))
        for key, values in series.items()
        for month, value in zip(MONTHS, values)
    ]
    return create_small_dataframe(spark, rows, "key string, ds date, actual double")


def linear_fit_sse(months, values):
    month_indices = [month.year * 12 + month.month for month in months]
    return (
        (values - np.polyval(np.polyfit(month_indices, values, 1), month_indices)) ** 2
    ).sum()


def check_forecast_rows(rows, months, values):
    """Validate one series' forecast rows and return the training sum of squared errors."""
    train_months = months[:-3]
    actuals = dict(zip(months, values))
    rows = sorted(rows, key=lambda row: row.ds)
    assert [row.ds for row in rows] == train_months + [
        add_months(train_months[-1], n) for n in range(1, 7)
    ]
    for row in rows:
        assert np.isfinite([row.yhat_lower, row.yhat_upper]).all()
        assert row.yhat_lower <= row.yhat <= row.yhat_upper
        assert (row.actual, row.is_forecast) == (
            actuals.get(row.ds),
            row.ds > months[-1],
        )
    holdout_pairs = [
        (row.actual, row.yhat) for row in rows[-6:] if row.actual is not None
    ]
    expected_mape = (
        pytest.approx(mape(*zip(*holdout_pairs)), abs=0.00501, rel=1e-9)
        if holdout_pairs
        else None
    )
    assert all(row.mape == expected_mape for row in rows)
    return sum((row.actual - row.yhat) ** 2 for row in rows[:-6])


def test_recovers_piecewise_trend_and_seasonality(spark):
    series_df = create_series_df(spark, bent=PIECEWISE_SERIES)
    assert changepoint.backtest(series_df, ["key"]).first().mape < 1
    assert changepoint.forecast(series_df, ["key"]).first().mape < 1


def test_learns_moving_holiday_effect(spark):
    holiday_indices = [3, 16, 29, 38, 46]
    series_df = create_series_df(
        spark,
        only=LINEAR_SERIES
        / SEASONALITY
        * (SEASONALITY + 0.2 * np.isin(T, holiday_indices)),
    )
    holiday_rows = [(MONTHS[index], "Fair") for index in holiday_indices] + [
        (date(2018, 12, 2), "Mid-month")
    ]
    holidays_df = create_small_dataframe(
        spark, holiday_rows, "holiday_date date, holiday_name string"
    )
    assert changepoint.backtest(series_df, ["key"], holidays_df).first().mape < 0.05

    # Without the holiday calendar, one of three holdout months has a relative error of 0.2 / 1.7.
    mape_without_holidays = changepoint.backtest(series_df, ["key"]).first().mape
    assert mape_without_holidays == pytest.approx(0.2 / 1.7 / 3 * 100, rel=0.1)


def test_zero_holdout_puts_full_horizon_in_future(spark):
    rows = changepoint.forecast(
        create_series_df(spark, only=LINEAR_SERIES), ["key"], holdout=0
    ).collect()
    assert (len(rows), sum(row.is_forecast for row in rows)) == (len(MONTHS) + 6, 6)
    assert {row.mape for row in rows} == {None}


def test_prediction_interval_coverage_is_near_80_percent(spark):
    noise = (
        np.random.default_rng(1).normal(size=(200, len(T))) * np.sqrt(LINEAR_SERIES) * 3
    )
    series_df = create_series_df(
        spark, **{f"s{index}": LINEAR_SERIES + row for index, row in enumerate(noise)}
    )
    rows = changepoint.forecast(series_df, ["key"]).collect()
    holdout_rows = [row for row in rows if row.ds in MONTHS[-3:]]
    within_interval = [
        row.yhat_lower <= row.actual <= row.yhat_upper for row in holdout_rows
    ]
    assert 0.72 <= np.mean(within_interval) <= 0.9


def test_edge_case_series_stay_finite_and_do_not_affect_others(spark):
    edge_cases = {
        "zero": np.zeros(30),
        "refunds": -LINEAR_SERIES[:5],
        "spike": 1e12 * (T == 7),
        "too_short": LINEAR_SERIES[:4],
    }
    rows_by_key = defaultdict(list)
    for row in changepoint.forecast(
        create_series_df(spark, bent=PIECEWISE_SERIES, **edge_cases), ["key"]
    ).collect():
        rows_by_key[row.key].append(row)
    assert "too_short" not in rows_by_key
    for key in ("zero", "refunds", "spike"):
        check_forecast_rows(
            rows_by_key[key], MONTHS[: len(edge_cases[key])], edge_cases[key].tolist()
        )
    single_series_df = changepoint.forecast(
        create_series_df(spark, bent=PIECEWISE_SERIES), ["key"]
    )
    assert_same_rows(rows_by_key["bent"], single_series_df.collect())


def test_mape_is_stable_at_two_year_history_boundary(spark):
    series_df = create_series_df(
        spark, **{f"s{months}": LINEAR_SERIES[: months + 3] for months in (23, 24)}
    )
    shorter_mape, longer_mape = (
        row.mape for row in changepoint.backtest(series_df, ["key"]).collect()
    )
    assert shorter_mape == pytest.approx(longer_mape, rel=0.1)


def test_total_forecast_fits_better_than_linear_trend(spark, market_dir):
    months, values = load_series(market_dir, forecasts_sql.TOTAL_SERIES)["total"]
    rows = forecasts.forecast_changepoint(spark, market_dir).collect()
    assert {row.model for row in rows} == {"ChangepointTrend"}
    seasonal_sse = (
        (values[:-3] - sum(fit_least_squares(months[:-3], values[:-3]))) ** 2
    ).sum()
    sse_threshold = (linear_fit_sse(months[:-3], values[:-3]) + seasonal_sse) / 2
    assert check_forecast_rows(rows, months, values) <= sse_threshold


def test_seller_forecasts_fit_at_least_as_well_as_linear_trend(spark, data_dir):
    rows_by_seller = defaultdict(list)
    for row in forecasts.forecast_changepoint_by_seller(spark, data_dir).collect():
        rows_by_seller[row.seller_id].append(row)
    series = load_series(data_dir, forecasts_sql.SELLER_SERIES)
    assert set(rows_by_seller) == {
        key for key, (months, _) in series.items() if len(months) >= 5
    }
    for key, rows in rows_by_seller.items():
        months, values = series[key]
        train_sse = check_forecast_rows(rows, months, values)
        assert len(months) < 15 or train_sse <= 1.05 * linear_fit_sse(
            months[:-3], values[:-3]
        )


def test_model_selection(spark, data_dir):
    selections = collect_by_key(
        forecasts.forecast_model_selection(spark, data_dir), "customer_state"
    )
    series = load_series(data_dir, forecasts_sql.STATE_SERIES)
    assert set(selections) == {
        key for key, (months, _) in series.items() if len(months) >= 5
    }
    for key, row in selections.items():
        months, values = series[key]
        expected_mape = mape(
            values[-3:], sum(fit_least_squares(months, values[:-3]))[-3:]
        )
        assert row.train_months == len(months) - 3
        assert row.linear_mape == pytest.approx(round(expected_mape, 2))
        assert (row.best_model == "ChangepointTrend") == (
            row.changepoint_mape < row.linear_mape
        )


def test_forecasts_each_series_with_best_model(spark):
    additive = 1000 + 40 * T + 500 * (T % 12 == 10)
    series_df = create_series_df(
        spark, bent=PIECEWISE_SERIES, additive=additive, young=LINEAR_SERIES[:4]
    )
    best_df = build_forecast_table(series_df, "best", ["key"])
    expected_dfs = [
        build_forecast_table(
            series_df.filter("key = 'bent'"), "changepoint", ["key"], holdout=0
        ),
        build_forecast_table(series_df.filter("key != 'bent'"), "linear", ["key"]),
    ]
    assert_same_rows(
        best_df.drop("mape").collect(), union_all(expected_dfs).drop("mape").collect()
    )
    mape_by_key = dict(best_df.select("key", "mape").collect())
    assert (mape_by_key["additive"], mape_by_key["young"]) == (0, None) and mape_by_key[
        "bent"
    ] < 1


def test_forecasts_six_months_per_state_with_selected_model(spark, data_dir):
    selections = collect_by_key(
        forecasts.forecast_model_selection(spark, data_dir), "customer_state"
    )
    expected = [
        (
            state,
            add_months(months[-1], step),
            selections[state][-1] if state in selections else linear.NAME,
        )
        for state, (months, _) in load_series(
            data_dir, forecasts_sql.STATE_SERIES
        ).items()
        for step in range(1, 7)
    ]
    future_df = forecasts.forecast_best_by_state(spark, data_dir).filter(
        "is_forecast = 1"
    )
    assert_same_rows(
        future_df.select("customer_state", "ds", "model").collect(), expected
    )


def test_unknown_model_raises_value_error(spark):
    with pytest.raises(ValueError, match="crystal ball"):
        build_forecast_table(
            create_series_df(spark, only=LINEAR_SERIES), "crystal ball"
        )
