"""Public holiday regressors for monthly forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, col, collect_set

from martwright.functions.dates import month_start
from martwright.functions.numeric import flag
from martwright.operators.forecasting.series import HORIZON, with_future_months


def build_holiday_regressors(
    series: DataFrame, holidays: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Build a regressor per holiday for every historical and future month of a single series.

    `on_ds` flags holidays on the first day of the month, the only ones that affect a model
    indexed by month start. `days_in_month` counts all of the holiday's dates in the month. The
    cross join is bounded by the number of months and holidays, regardless of order volume.
    """
    dates_by_holiday = holidays.groupBy("holiday_name").agg(
        collect_set("holiday_date").alias("dates")
    )
    dates_in_month = F.filter("dates", lambda day: month_start(day) == col("ds"))
    return (
        with_future_months(series, (), horizon)
        .crossJoin(dates_by_holiday)
        .select(
            "ds",
            "holiday_name",
            flag(array_contains("dates", col("ds"))).alias("on_ds"),
            array_size(dates_in_month).cast("long").alias("days_in_month"),
            "is_forecast",
        )
    )
