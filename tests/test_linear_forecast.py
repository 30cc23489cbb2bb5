"""Test the window-based linear forecast against a general least-squares solver."""

from collections import defaultdict

import numpy as np
import pytest

from martwright.operators.forecasting import linear
from martwright.operators.frames import create_small_dataframe
from martwright.queries import forecasts, forecasts_sql
from tests.series import add_months, fit_least_squares, load_series, mape
from tests.support import assert_same_rows

TOLERANCE = 1e-7


def expected_forecast(months, values, horizon=6):
    all_months = months + [add_months(months[-1], step + 1) for step in range(horizon)]
    predictions = sum(fit_least_squares(all_months, values)).tolist()
    actuals = values + [None] * horizon
    return [
        (month, yhat, yhat * 0.85, yhat * 1.15, actual, int(actual is None))
        for month, yhat, actual in zip(all_months, predictions, actuals)
    ]


def expected_total_forecast(data_dir):
    series = load_series(data_dir, forecasts_sql.TOTAL_SERIES)
    return expected_forecast(*series["total"]) if series else []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (forecasts.forecast_by_state, forecasts_sql.STATE_SERIES),
        (forecasts.forecast_by_seller, forecasts_sql.SELLER_SERIES),
        (forecasts.forecast_by_category, forecasts_sql.CATEGORY_SERIES),
    ],
    ids=["state", "seller", "category"],
)
def test_per_series_forecast_matches_least_squares(spark, data_dir, query, sql):
    expected = [
        (key, *row)
        for key, series in load_series(data_dir, sql).items()
        for row in expected_forecast(*series)
    ]
    assert_same_rows(query(spark, data_dir).collect(), expected, TOLERANCE)


def test_stored_total_forecast_matches_least_squares(spark, data_dir):
    expected = [
        (*row[:-1], "LinearTrend", None, row[-1])
        for row in expected_total_forecast(data_dir)
    ]
    assert_same_rows(
        forecasts.revenue_forecast_job(spark, data_dir).collect(), expected, TOLERANCE
    )


def test_forecast_summary_and_detail(spark, data_dir):
    rows = expected_total_forecast(data_dir)
    past, future = rows[:-6], rows[-6:]
    latest = past[-1][4] if past else 0.0
    forecast_sum = sum((row[1] for row in future), 0.0)
    summary = forecasts.forecast_summary(spark, data_dir).collect()
    assert_same_rows(
        summary, [(latest, forecast_sum, len(future), None, "LinearTrend")], TOLERANCE
    )

    expected_detail = [
        (
            row[0],
            f"{row[0]:%b %Y}",
            *[f"R${round(round(amount, 6)):,}" for amount in row[1:4]],
        )
        for row in future
    ]
    assert forecasts.forecast_detail(spark, data_dir).collect() == expected_detail


def test_seasonal_decomposition(spark, data_dir):
    expected = []
    for key, (months, values) in load_series(
        data_dir, forecasts_sql.CATEGORY_SERIES
    ).items():
        trend, seasonal = fit_least_squares(months, values)
        component_rows = zip(months, values, trend, seasonal, values - trend - seasonal)
        expected += [(key, *row) for row in component_rows]
    decomposed_df = forecasts.seasonal_decomposition(spark, data_dir)
    assert_same_rows(decomposed_df.collect(), expected, TOLERANCE)


def test_holdout_backtest(spark, data_dir):
    expected = []
    for key, (months, values) in load_series(
        data_dir, forecasts_sql.SELLER_SERIES
    ).items():
        if len(months) > 3:
            predicted = sum(fit_least_squares(months, values[:-3]))[-3:]
            holdout_mape = round(mape(values[-3:], predicted), 2)
            totals = sum(values[-3:]), predicted.sum()
            expected.append((key, len(months) - 3, months[-3], *totals, holdout_mape))
    backtest_df = forecasts.forecast_backtest_by_seller(spark, data_dir)
    assert_same_rows(backtest_df.collect(), expected, TOLERANCE)


def test_rolling_backtest_matches_monthly_refit(spark, data_dir):
    outcomes = defaultdict(list)
    for key, (months, values) in load_series(
        data_dir, forecasts_sql.STATE_SERIES
    ).items():
        for train_size in range(12, len(months)):
            predicted = sum(fit_least_squares(months, values[:train_size]))
            for index in range(train_size, min(train_size + 6, len(months))):
                outcomes[key, index - train_size + 1].append(
                    (values[index], predicted[index])
                )

    expected = []
    for key, pairs in outcomes.items():
        actual, yhat = np.array(pairs).T
        errors = (
            np.abs(actual - yhat).mean(),
            (yhat - actual).mean(),
            mape(actual, yhat),
        )
        in_band_count = ((actual >= 0.85 * yhat) & (actual <= 1.15 * yhat)).sum()
        expected.append((*key, len(pairs), *errors, int(in_band_count)))
    backtest_df = forecasts.forecast_rolling_backtest(spark, data_dir)
    assert_same_rows(backtest_df.collect(), expected, TOLERANCE)


@pytest.mark.parametrize("horizon", [0, 14])
def test_forecast_with_custom_horizon(spark, shop_dir, horizon):
    months, values = load_series(shop_dir, forecasts_sql.TOTAL_SERIES)["total"]
    series_df = create_small_dataframe(
        spark, zip(months, values), "ds date, actual double"
    )
    expected = expected_forecast(months, values, horizon)
    assert_same_rows(
        linear.forecast(series_df, horizon=horizon).collect(), expected, TOLERANCE
    )
