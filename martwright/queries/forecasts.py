"""Revenue forecasting and backtesting queries."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import kpis
from martwright.operators.categories import CATEGORY
from martwright.operators.forecasting import changepoint, holidays, linear
from martwright.operators.forecasting.selection import (
    build_forecast_table,
    select_model,
)
from martwright.operators.forecasting.series import (
    build_category_series,
    build_gmv_series,
    build_partner_series,
)
from martwright.operators.revenue import build_monthly_revenue
from martwright.plans.forecast import write_forecast
from martwright.queries.inputs import (
    create_result_folder,
    create_warehouse,
    load_order_fact,
    table,
)
from martwright.sources.warehouse import MONTHLY_REVENUE_TABLE, Warehouse

_STATE = ["customer_state"]
_SELLER = ["seller_id"]
_CATEGORY = [CATEGORY]


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a six-month linear forecast of total GMV from the monthly revenue mart."""
    return write_forecast(
        _create_revenue_warehouse(spark, data_dir), create_result_folder(spark)
    )


def forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month linear GMV forecast for each customer state."""
    return linear.forecast(_load_gmv_series(spark, data_dir, _STATE), _STATE)


def forecast_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month linear GMV forecast for each seller."""
    return linear.forecast(_load_gmv_series(spark, data_dir, _SELLER), _SELLER)


def forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month linear forecast of delivered item revenue for each category."""
    return linear.forecast(_load_category_series(spark, data_dir), _CATEGORY)


def forecast_backtest_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each seller's linear forecast, holding out the last three months."""
    return linear.backtest(_load_gmv_series(spark, data_dir, _SELLER), _SELLER)


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling-origin linear forecast error and interval coverage by state and horizon."""
    return linear.rolling_backtest(_load_gmv_series(spark, data_dir, _STATE), _STATE)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue into trend, seasonal and residual components."""
    return linear.decompose(_load_category_series(spark, data_dir), _CATEGORY)


def holiday_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holiday regressors for each historical and future month of the revenue forecast."""
    return holidays.build_holiday_regressors(
        _load_gmv_series(spark, data_dir, []), _load_holidays(spark, data_dir)
    )


def forecast_changepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a changepoint forecast of total GMV with seasonality, holidays and forecast error."""
    warehouse = _create_revenue_warehouse(spark, data_dir)
    holiday_calendar = _load_holidays(spark, data_dir)
    return write_forecast(
        warehouse,
        create_result_folder(spark),
        model="changepoint",
        holidays=holiday_calendar,
    )


def forecast_changepoint_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's changepoint forecast, prediction interval and forecast error."""
    return changepoint.forecast(
        _load_gmv_series(spark, data_dir, _SELLER),
        _SELLER,
        _load_holidays(spark, data_dir),
    )


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecast model with the lower error on each state's last three months."""
    return select_model(
        _load_gmv_series(spark, data_dir, _STATE),
        _STATE,
        _load_holidays(spark, data_dir),
    )


def forecast_best_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month forecast per state using the best model on its three-month holdout."""
    series = _load_gmv_series(spark, data_dir, _STATE)
    return build_forecast_table(series, "best", _STATE, _load_holidays(spark, data_dir))


def forecast_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and magnitude of each GMV trend changepoint by state."""
    series = _load_gmv_series(spark, data_dir, _STATE)
    return changepoint.detect_trend_changes(
        series, _STATE, _load_holidays(spark, data_dir)
    )


def partner_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changepoints in monthly partner sales by state, a high-cardinality key here."""
    series = build_partner_series(table(spark, data_dir, "partner_sales"))
    return changepoint.detect_trend_changes(
        series, _STATE, _load_holidays(spark, data_dir)
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual GMV and the six-month linear forecast total."""
    return kpis.summarise_forecast(
        build_forecast_table(_load_gmv_series(spark, data_dir, []))
    )


def forecast_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-month linear forecast with formatted amounts."""
    return kpis.build_forecast_detail(
        build_forecast_table(_load_gmv_series(spark, data_dir, []))
    )


def _load_gmv_series(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    return build_gmv_series(load_order_fact(spark, data_dir), keys)


def _load_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    items = table(spark, data_dir, "order_items")
    products = table(spark, data_dir, "products")
    return build_category_series(load_order_fact(spark, data_dir), items, products)


def _load_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "holidays")


def _create_revenue_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    warehouse.write(
        MONTHLY_REVENUE_TABLE, build_monthly_revenue(load_order_fact(spark, data_dir))
    )
    return warehouse
