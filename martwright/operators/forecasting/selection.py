"""Forecast model selection, either by name or per series by holdout error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from martwright.operators.forecasting import changepoint, linear
from martwright.operators.forecasting.series import HOLDOUT, HORIZON
from martwright.sources.schemas import RESULT_FILES
from martwright.sources.scratch import materialise

MODELS = ("linear", "changepoint", "best")


def build_forecast_table(
    series: DataFrame,
    model: str = "linear",
    keys: Sequence[str] = (),
    holidays: DataFrame | None = None,
    horizon: int = HORIZON,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Forecast with one of `MODELS` and return the result in a common schema.

    'linear' trains on all rows and has a null `mape`. 'changepoint' computes `mape` on `holdout`
    rows excluded from training. 'best' uses those rows to select a model per series, then refits
    it on all rows.
    """
    if model == "linear":
        forecasts = linear.forecast(series, keys, horizon).withColumns(
            {"model": lit(linear.NAME), "mape": lit(None).cast("double")}
        )
    elif model == "changepoint":
        forecasts = changepoint.forecast(series, keys, holidays, horizon, holdout)
        forecasts = forecasts.withColumn("model", lit(changepoint.MODEL_NAME))
    elif model == "best":
        forecasts = _forecast_with_best_model(
            materialise(series), keys, holidays, horizon, holdout
        )
    else:
        raise ValueError(
            f"unknown forecast model {model!r}; choose from {', '.join(MODELS)}"
        )
    return forecasts.select(*keys, *RESULT_FILES["forecast"])


def select_model(
    series: DataFrame, keys: Sequence[str] = (), holidays: DataFrame | None = None
) -> DataFrame:
    """Return both models' holdout MAPE and the best model per series, preferring linear on ties."""
    return _compare_models(materialise(series), keys, holidays, HOLDOUT)


def _compare_models(
    series: DataFrame, keys: Sequence[str], holidays: DataFrame | None, holdout: int
) -> DataFrame:
    if holdout < 1:
        raise ValueError(
            f"comparing models takes at least one held-out month, not {holdout}"
        )
    linear_errors = linear.backtest(series, keys, holdout).select(
        *keys, "train_months", col("mape").alias("linear_mape")
    )
    changepoint_errors = changepoint.backtest(series, keys, holidays, holdout)
    comparison = linear_errors.join(
        changepoint_errors.withColumnRenamed("mape", "changepoint_mape"),
        [*keys, "train_months"],
    )
    is_changepoint_better = col("changepoint_mape") < col("linear_mape")
    return comparison.withColumn(
        "best_model",
        when(is_changepoint_better, changepoint.MODEL_NAME).otherwise(linear.NAME),
    )


def _forecast_with_best_model(
    series: DataFrame,
    keys: Sequence[str],
    holidays: DataFrame | None,
    horizon: int,
    holdout: int,
) -> DataFrame:
    """Forecast each series with the model that has the lowest holdout error.

    Series too short for the comparison fall back to the linear model with a null `mape`.
    """
    # Add a constant join key so that the joins also work for a single series with no keys.
    series = series.withColumn("_all", lit(True))
    keys = [*keys, "_all"]
    best_mape = least("linear_mape", "changepoint_mape").alias("mape")
    comparison = _compare_models(series, keys, holidays, holdout)
    best_models = materialise(comparison.select(*keys, "best_model", best_mape))
    changepoint_keys = best_models.filter(col("best_model") == changepoint.MODEL_NAME)

    linear_forecasts = linear.forecast(
        series.join(changepoint_keys, keys, "left_anti"), keys, horizon
    )
    changepoint_forecasts = changepoint.forecast(
        series.join(changepoint_keys, keys, "left_semi"), keys, holidays, horizon, 0
    )
    forecasts = linear_forecasts.unionByName(changepoint_forecasts.drop("mape")).join(
        best_models, keys, "left"
    )
    return forecasts.withColumn("model", coalesce("best_model", lit(linear.NAME)))
