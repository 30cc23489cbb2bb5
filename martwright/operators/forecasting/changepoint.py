"""Forecasts with a piecewise linear trend, multiplicative yearly seasonality and holidays.

Spark aggregates orders into series, collects each series into one row and distributes the rows
across the cluster. Tasks fit them in Arrow batches using the routines in `piecewise` and `bends`.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline_outer,
    lit,
    make_date,
    pandas_udf,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from martwright.errors import MartwrightError
from martwright.functions.numeric import flag, percent, round_scaled
from martwright.operators.forecasting import bends, piecewise
from martwright.operators.forecasting.series import (
    HOLDOUT,
    HORIZON,
    absolute_percentage_error,
    snap_to_zero,
)
from martwright.session import SHUFFLE_PARTITIONS_KEY

MODEL_NAME = "ChangepointTrend"
MIN_TRAINING_MONTHS = 2
MAX_HOLIDAY_DATES = 10_000

# Pickle by value so that executors need NumPy and pandas, but not this library.
cloudpickle.register_pickle_by_value(piecewise)
cloudpickle.register_pickle_by_value(bends)


def forecast(
    series: DataFrame,
    keys: Sequence[str] = (),
    holidays: DataFrame | None = None,
    horizon: int = HORIZON,
    holdout: int = HOLDOUT,
    changepoint_scale: float = piecewise.CHANGEPOINT_SCALE,
) -> DataFrame:
    """Predict each series' training months and the next `horizon` months, with an 80% interval.

    The last `holdout` rows are excluded from training, and `mape` is computed on those within the
    horizon. With no holdout, all rows are used for training and the whole horizon is in the
    future. Series with fewer than two training months are dropped.
    """
    last_train_month = element_at("points", -holdout - 1)["ds"]
    steps = F.slice(sequence(lit(0), lit(horizon)), 2, horizon)
    forecast_months = transform(steps, lambda step: add_months(last_train_month, step))
    predictions = _predict(
        series, keys, holidays, holdout, forecast_months, changepoint_scale
    )

    holdout_error = when(~col("trained"), absolute_percentage_error())
    return predictions.select(
        *keys,
        "ds",
        "yhat",
        (col("yhat") - col("half_width")).alias("yhat_lower"),
        (col("yhat") + col("half_width")).alias("yhat_upper"),
        "actual",
        round_scaled(avg(holdout_error).over(Window.partitionBy(*keys)), 2).alias(
            "mape"
        ),
        flag(col("ds") > col("last_month")).alias("is_forecast"),
    )


def backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    holidays: DataFrame | None = None,
    holdout: int = HOLDOUT,
    changepoint_scale: float = piecewise.CHANGEPOINT_SCALE,
) -> DataFrame:
    """Compute out-of-sample MAPE on each series' last `holdout` rows, with no horizon limit."""
    holdout_months = F.slice("points.ds", -holdout, holdout)
    return (
        _predict(series, keys, holidays, holdout, holdout_months, changepoint_scale)
        .where(~col("trained"))
        .groupBy(*keys, col("train_months").cast("long").alias("train_months"))
        .agg(round_scaled(avg(absolute_percentage_error()), 2).alias("mape"))
    )


def detect_trend_changes(
    series: DataFrame,
    keys: Sequence[str] = (),
    holidays: DataFrame | None = None,
    penalty: float = bends.PENALTY,
) -> DataFrame:
    """Detect trend changepoints in each series, controlling for seasonality and holidays.

    `ds` is the changepoint month and `trend` is the trend level in that month. `growth_before` and
    `growth_after` are the monthly slopes on either side. `growth_change` is their difference, and
    `change_pct` is that difference as a percentage of the level. `z_score` measures the change
    relative to the series' noise. A higher `penalty` requires stronger evidence; the default
    gives a false positive in about 1% of steady series.

    Every series has at least one row. If no changepoint is found, `ds` is null and `direction` is
    'steady', or 'too_short' if there are too few `months` for two on each side of a changepoint.
    """
    holiday_months = _collect_holiday_months(holidays)
    fields = "month int, trend double, growth_before double, growth_after double, z_score double"

    @pandas_udf(f"array<struct<{fields}>>")
    def find_changepoints(months: pd.Series, values: pd.Series) -> pd.Series:
        results = bends.find_each(
            months.tolist(), values.tolist(), holiday_months, penalty
        )
        return pd.Series(
            [[changepoint._asdict() for changepoint in result] for result in results]
        )

    changepoints = find_changepoints(
        transform("points.ds", _month_index), "points.actual"
    )
    month = col("month")
    growth_change = col("growth_after") - col("growth_before")
    direction = (
        when(growth_change > 0, "faster")
        .when(growth_change <= 0, "slower")
        .when(col("months") > 2 * bends.FLANK, "steady")
        .otherwise("too_short")
    )
    return (
        _group_series_points(series, keys, min_months=1)
        # Series are small but expensive to fit, so AQE would otherwise coalesce them into one task.
        .repartition(int(series.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)))
        .select(
            *keys,
            array_size("points").cast("long").alias("months"),
            inline_outer(changepoints),
        )
        .select(
            *keys,
            make_date((month / 12).cast("int"), month % 12 + 1, lit(1)).alias("ds"),
            "trend",
            "growth_before",
            "growth_after",
            growth_change.alias("growth_change"),
            percent(growth_change, F.abs("trend")).alias("change_pct"),
            direction.alias("direction"),
            "z_score",
            "months",
        )
    )


def _predict(
    series: DataFrame,
    keys: Sequence[str],
    holidays: DataFrame | None,
    holdout: int,
    forecast_months: Column,
    changepoint_scale: float,
) -> DataFrame:
    """Predict each training month and each of `forecast_months`, an expression over `points`."""
    holiday_months = _collect_holiday_months(holidays)

    @pandas_udf("yhat array<double>, half_width array<double>")
    def predict(months: pd.Series, values: pd.Series) -> pd.DataFrame:
        predictions = piecewise.predict_batch(
            months.tolist(), values.tolist(), holiday_months, changepoint_scale
        )
        return pd.DataFrame(predictions, columns=["yhat", "half_width"])

    train_months = array_size("points") - holdout
    train_points = F.slice("points", 1, train_months)
    fitted = (
        _group_series_points(series, keys, holdout + MIN_TRAINING_MONTHS)
        .withColumn("months", concat(train_points["ds"], forecast_months))
        .withColumn(
            "fit", predict(transform("months", _month_index), train_points["actual"])
        )
    )
    row_index = col("row")
    return fitted.select("*", posexplode("months").alias("row", "ds")).select(
        *keys,
        "ds",
        snap_to_zero(col("fit.yhat")[row_index]).alias("yhat"),
        col("fit.half_width")[row_index].alias("half_width"),
        get("points.actual", array_position("points.ds", col("ds")) - 1).alias(
            "actual"
        ),
        train_months.alias("train_months"),
        (row_index < train_months).alias("trained"),
        array_max("points.ds").alias("last_month"),
    )


def _group_series_points(
    series: DataFrame, keys: Sequence[str], min_months: int
) -> DataFrame:
    """Collect each series of at least `min_months` rows into a `points` array sorted by month."""
    points = sort_array(collect_list(struct("ds", "actual"))).alias("points")
    return series.groupBy(*keys).agg(points).where(array_size("points") >= min_months)


def _month_index(day: Column) -> Column:
    return year(day) * 12 + F.month(day) - 1


def _collect_holiday_months(holidays: DataFrame | None) -> list[list[int]]:
    """Collect, for each holiday, the indexes of the months in which it falls on the first day.

    The result is copied to every task.
    """
    if holidays is None:
        return []
    holiday_date = col("holiday_date")
    month_start_holidays = holidays.where(F.day(holiday_date) == 1).select(
        "holiday_name", _month_index(holiday_date)
    )
    holiday_rows = month_start_holidays.take(MAX_HOLIDAY_DATES + 1)
    if len(holiday_rows) > MAX_HOLIDAY_DATES:
        raise MartwrightError(
            f"over {MAX_HOLIDAY_DATES} holidays fall on the first of a month"
        )
    months_by_holiday: dict[str, list[int]] = {}
    for name, month in sorted(holiday_rows):
        months_by_holiday.setdefault(name, []).append(month)
    return list(months_by_holiday.values())
