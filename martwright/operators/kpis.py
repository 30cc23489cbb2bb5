"""KPIs and display tables computed from the marts and model outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from martwright.errors import require_columns
from martwright.functions.labels import money_label, month_label, percent_label
from martwright.functions.numeric import (
    exact_mean,
    first_non_null,
    percent,
    round_scaled,
    total,
)
from martwright.operators.categories import CATEGORY
from martwright.operators.churn.features import LABEL
from martwright.operators.churn.model import (
    HIGH_RISK_ABOVE,
    PROBABILITY_COLUMN,
    RISK_COLUMN,
    RISK_BANDS,
)
from martwright.operators.forecasting import linear
from martwright.operators.frames import cross_join_all


def compute_overview_kpis(buyers: DataFrame) -> DataFrame:
    """Compute total GMV, orders, buyers and repeat rate from per-buyer frequency and spend."""
    return buyers.agg(
        total("monetary").alias("total_gmv"),
        total("frequency").alias("total_orders"),
        count("*").alias("total_customers"),
        percent(count_if(col("frequency") > 1), count("*")).alias("repeat_rate"),
    )


def summarise_forecast(forecast: DataFrame) -> DataFrame:
    """Return the latest actual, the forecast total and horizon, and the model with its MAPE."""
    is_forecast = col("is_forecast") == 1
    observed_at = when(~is_forecast & col("actual").isNotNull(), col("ds"))
    return forecast.agg(
        coalesce(max_by("actual", observed_at), lit(0.0)).alias("latest_actual"),
        total(when(is_forecast, col("yhat"))).alias("forecast_total"),
        count_if(is_forecast).alias("forecast_months"),
        first_non_null("mape", "ds").alias("mape"),
        coalesce(min_by("model", "ds"), lit(linear.NAME)).alias("model"),
    )


def build_forecast_detail(forecast: DataFrame) -> DataFrame:
    """Format the forecast months as a display table."""
    future_months = forecast.filter(col("is_forecast") == 1)
    return future_months.select(
        "ds",
        month_label("ds").alias("month_label"),
        money_label("yhat").alias("forecast_gmv"),
        money_label("yhat_lower").alias("lower_bound"),
        money_label("yhat_upper").alias("upper_bound"),
    ).orderBy("ds")


def summarise_margins(categories: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return the best, unweighted mean and worst category margin and the high-tier seller count."""
    margin = col("margin_pct")
    sort_key = when(margin.isNotNull(), struct(-margin, CATEGORY))
    margin_stats = categories.agg(
        F.max(margin).alias("best_margin"),
        min_by(CATEGORY, sort_key).alias("best_category"),
        avg(margin).alias("avg_margin"),
        F.min(margin).alias("worst_margin"),
    )
    high_tier = scorecard.agg(
        count_if(col("tier") == "High").alias("high_tier_sellers")
    )
    return cross_join_all(margin_stats, high_tier)


def churn_summary(scored: DataFrame) -> DataFrame:
    """Compute the churn rate and count champions, repeat buyers and high-risk buyers.

    Raises an error if a required column is missing.
    """
    require_columns(
        scored.columns,
        (LABEL, "segment", "frequency", PROBABILITY_COLUMN),
        "scored buyers",
    )
    churned_count = count_if(col(LABEL) == 1)
    return scored.agg(
        count("*").alias("customers"),
        churned_count.alias("churned_customers"),
        percent(churned_count, count("*")).alias("churn_rate"),
        count_if(col("segment") == "Champions").alias("champions"),
        count_if(col("frequency") > 1).alias("repeat_buyers"),
        count_if(col(PROBABILITY_COLUMN) > HIGH_RISK_ABOVE).alias("high_risk"),
    )


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Compute buyer count, churn count and probability range for each risk band, even if empty."""

    def aggregate_band(band: str):
        in_band = col(RISK_COLUMN) == band
        probability = when(in_band, col(PROBABILITY_COLUMN))
        return struct(
            lit(band).alias(RISK_COLUMN),
            count_if(in_band).alias("customers"),
            count_if(in_band & (col(LABEL) == 1)).alias("churned_customers"),
            F.min(probability).alias("min_probability"),
            F.max(probability).alias("max_probability"),
        )

    return scored.agg(array(*map(aggregate_band, RISK_BANDS)).alias("bands")).select(
        inline("bands")
    )


def build_segment_profile(scored: DataFrame) -> DataFrame:
    """Compute each segment's size and mean spend, frequency and churn probability, with labels."""
    segment_stats = scored.groupBy("segment").agg(
        count("*").alias("customers"),
        round_scaled(exact_mean("monetary"), 2).alias("avg_monetary"),
        round_scaled(avg("frequency"), 2).alias("avg_frequency"),
        round_scaled(avg(PROBABILITY_COLUMN), 2).alias("avg_churn_prob"),
    )
    return segment_stats.withColumns(
        {
            "monetary_label": money_label("avg_monetary"),
            "churn_label": percent_label(col("avg_churn_prob") * 100),
        }
    )
