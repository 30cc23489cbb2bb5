"""Forecast GMV from the warehouse: in total, or for each state or seller."""

from pyspark.sql import DataFrame

from martwright.operators.forecasting.selection import build_forecast_table
from martwright.operators.forecasting.series import (
    HOLDOUT,
    HORIZON,
    build_gmv_series,
    build_gmv_series_from_mart,
)
from martwright.operators.kpis import summarise_forecast
from martwright.plans.reporting import log_summary, log
from martwright.sources.folders import ResultFolder
from martwright.sources.warehouse import FACT_TABLE, MONTHLY_REVENUE_TABLE, Warehouse

FORECAST = "forecast"


def write_forecast(
    warehouse: Warehouse,
    results: ResultFolder,
    horizon: int = HORIZON,
    model: str = "linear",
    holidays: DataFrame | None = None,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Overwrite the forecast file, log its total and holdout error, and return the stored forecast.

    `model` is 'linear', 'changepoint' or 'best'; 'linear' ignores `holidays` and `holdout`.
    """
    _warn_if_holidays_missing(model, holidays)
    series = build_gmv_series_from_mart(warehouse.read(MONTHLY_REVENUE_TABLE))
    forecast = build_forecast_table(
        series, model, holidays=holidays, horizon=horizon, holdout=holdout
    )
    stored_forecast = results.store(FORECAST, forecast.orderBy("ds"))
    log_summary("forecast", summarise_forecast(stored_forecast))
    return stored_forecast


def write_forecast_by(
    warehouse: Warehouse,
    results: ResultFolder,
    group_key: str,
    horizon: int = HORIZON,
    model: str = "linear",
    holidays: DataFrame | None = None,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Overwrite `forecast_by_<group_key>` with one series per value of that fact table column."""
    _warn_if_holidays_missing(model, holidays)
    series = build_gmv_series(warehouse.read(FACT_TABLE), [group_key])
    forecast = build_forecast_table(
        series, model, [group_key], holidays, horizon, holdout
    )
    return results.store(f"{FORECAST}_by_{group_key}", forecast)


def _warn_if_holidays_missing(model: str, holidays: DataFrame | None) -> None:
    if model != "linear" and (holidays is None or holidays.isEmpty()):
        log.warning(
            "there is no holiday calendar, so the forecast has no holiday effects"
        )
