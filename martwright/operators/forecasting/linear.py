"""A linear trend with calendar-month fixed effects, fitted by least squares.

Each calendar month has a line through its mean point, and all lines share one slope:

    slope = sum((t - month_t) * (y - month_y)) / sum((t - month_t) ** 2)
    yhat  = month_y + slope * (t - month_t)

The trend is the mean of those lines and is the fallback for months not seen in training. If no
month repeats, the slope is underdetermined; the minimum-norm solution then has the slope of a
ridge regression on t with penalty 1. The fit uses only window functions within one partitioning
by series, so millions of series need one shuffle and no Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    lit,
    month,
    posexplode,
    var_pop,
    when,
    zeroifnull,
)

from martwright.functions.numeric import ratio, round_scaled
from martwright.operators.forecasting.series import (
    HOLDOUT,
    HORIZON,
    absolute_percentage_error,
    snap_to_zero,
    with_future_months,
    with_time_index,
)

NAME = "LinearTrend"
# Lower and upper bounds of the forecast band, as multiples of the prediction.
BAND_LOWER, BAND_UPPER = 0.85, 1.15


def forecast(
    series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Return each series' fitted values and predictions for the next `horizon` months.

    The bounds are a fixed +/-15%, not a confidence interval. Values are not clipped at zero.
    """
    yhat = col("yhat")
    return _fit(
        with_future_months(series, keys, horizon), keys, col("is_forecast") == 0
    ).select(
        *keys,
        "ds",
        yhat,
        (yhat * BAND_LOWER).alias("yhat_lower"),
        (yhat * BAND_UPPER).alias("yhat_upper"),
        "actual",
        "is_forecast",
    )


def decompose(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose each series into trend, seasonal and residual components."""
    components = {
        "trend": col("trend"),
        "seasonal": col("seasonal"),
        "residual": col("actual") - col("yhat"),
    }
    return _fit(with_time_index(series, keys), keys, lit(True)).select(
        *keys,
        "ds",
        "actual",
        *[
            snap_to_zero(component).alias(name)
            for name, component in components.items()
        ],
    )


def backtest(
    series: DataFrame, keys: Sequence[str] = (), holdout: int = HOLDOUT
) -> DataFrame:
    """Compute out-of-sample error on each series' last `holdout` rows.

    Series with no rows left for training are dropped.
    """
    is_training = col("t") < col("length") - holdout
    eligible_series = with_time_index(series, keys).filter(col("length") > holdout)
    return (
        _fit(eligible_series, keys, is_training)
        .filter(~is_training)
        .groupBy(*keys, (col("length") - holdout).alias("train_months"))
        .agg(
            F.min("ds").alias("test_start"),
            F.sum("actual").alias("actual_total"),
            F.sum("yhat").alias("predicted_total"),
            round_scaled(avg(absolute_percentage_error()), 2).alias("mape"),
        )
    )


def rolling_backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON,
    min_train: int = 12,
) -> DataFrame:
    """Compute error and band coverage by horizon using a rolling-origin backtest.

    No refitting is needed: running sums give the model coefficients as of each row, and each row
    is predicted from the lagged coefficients of earlier rows.
    """
    series_window = Window.partitionBy(*keys).orderBy("t")
    month_window = Window.partitionBy(*keys, month("ds")).orderBy("t")

    def predict(steps_ahead: int) -> Column:
        train_window = month_window.rangeBetween(
            Window.unboundedPreceding, -steps_ahead
        )
        slope, trend_t, trend_y = (
            lag(name, steps_ahead).over(series_window)
            for name in ("slope", "trend_t", "trend_y")
        )
        anchor_t = coalesce(avg("t").over(train_window), trend_t)
        anchor_y = coalesce(avg("actual").over(train_window), trend_y)
        return _trend_line(slope, anchor_t, anchor_y)

    predictions = array(
        *[predict(steps_ahead) for steps_ahead in range(1, horizon + 1)]
    )
    forecasts = (
        _with_expanding_fit(with_time_index(series, keys), series_window, month_window)
        .withColumn("predictions", predictions)
        .select(
            *keys, "t", "actual", posexplode("predictions").alias("skipped", "yhat")
        )
        .filter(col("t") - col("skipped") >= min_train)
        .withColumn("yhat", snap_to_zero(col("yhat")))
    )
    yhat, actual = col("yhat"), col("actual")
    return forecasts.groupBy(
        *keys, (col("skipped") + 1).cast("long").alias("horizon")
    ).agg(
        count("*").alias("forecasts"),
        avg(F.abs(actual - yhat)).alias("mae"),
        avg(yhat - actual).alias("bias"),
        avg(absolute_percentage_error()).alias("mape"),
        count_if(actual.between(yhat * BAND_LOWER, yhat * BAND_UPPER)).alias("in_band"),
    )


def _fit(series: DataFrame, keys: Sequence[str], is_training: Column) -> DataFrame:
    """Fit each series on its training rows and add `trend`, `seasonal` and `yhat` to all rows."""
    t = when(is_training, col("t"))
    y = when(is_training, col("actual"))
    month_window = Window.partitionBy(*keys, month("ds"))
    series_window = Window.partitionBy(*keys)
    with_month_means = series.withColumns(
        {
            "month_t": avg(t).over(month_window),
            "month_y": avg(y).over(month_window),
            "opens_month": t == F.min(t).over(month_window),
        }
    )

    month_t, month_y, is_first_occurrence = map(
        col, ("month_t", "month_y", "opens_month")
    )
    fitted = with_month_means.withColumns(
        {
            "slope": _slope(
                (t - month_t) * (y - month_y), (t - month_t) ** 2, t, y, series_window
            ),
            "trend_t": avg(when(is_first_occurrence, month_t)).over(series_window),
            "trend_y": avg(when(is_first_occurrence, month_y)).over(series_window),
        }
    )

    slope, trend_t, trend_y = map(col, ("slope", "trend_t", "trend_y"))
    trend = _trend_line(slope, trend_t, trend_y)
    return fitted.withColumns(
        {
            "trend": trend,
            "seasonal": (month_y - trend_y) - slope * (month_t - trend_t),
            "yhat": snap_to_zero(coalesce(_trend_line(slope, month_t, month_y), trend)),
        }
    )


def _with_expanding_fit(
    series: DataFrame, series_window: WindowSpec, month_window: WindowSpec
) -> DataFrame:
    """Add `slope`, `trend_t` and `trend_y`, fitted on an expanding window ending at each row.

    The sums are accumulated with Welford's algorithm for numerical stability.
    """
    t, y = col("t"), col("actual")
    preceding_window = month_window.rangeBetween(Window.unboundedPreceding, -1)
    prev_mean_t = avg(t).over(preceding_window)
    prev_mean_y = avg(y).over(preceding_window)
    mean_t = avg(t).over(month_window)
    mean_y = avg(y).over(month_window)
    increments = series.withColumns(
        {
            "covariation": (t - prev_mean_t) * (y - mean_y),
            "variation": (t - prev_mean_t) * (t - mean_t),
            "t_shift": mean_t - zeroifnull(prev_mean_t),
            "y_shift": mean_y - zeroifnull(prev_mean_y),
            "opens_month": prev_mean_t.isNull(),
        }
    )
    months_seen = count_if("opens_month").over(series_window)
    return increments.withColumns(
        {
            "slope": _slope(col("covariation"), col("variation"), t, y, series_window),
            "trend_t": F.sum("t_shift").over(series_window) / months_seen,
            "trend_y": F.sum("y_shift").over(series_window) / months_seen,
        }
    )


def _slope(
    covariation: Column, variation: Column, t: Column, y: Column, window: WindowSpec
) -> Column:
    row_count = count(t).over(window)
    within_month_slope = ratio(
        F.sum(covariation).over(window), F.sum(variation).over(window)
    )
    ridge_slope = (
        row_count
        * covar_pop(t, y).over(window)
        / (1 + row_count * var_pop(t).over(window))
    )
    return coalesce(within_month_slope, ridge_slope)


def _trend_line(slope: Column, anchor_t: Column, anchor_y: Column) -> Column:
    return anchor_y + slope * (col("t") - anchor_t)
