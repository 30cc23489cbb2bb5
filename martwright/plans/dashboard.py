"""Publish the data for a five-page dashboard as small CSV files that any front end can render."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct, when

from martwright.functions.labels import (
    count_label,
    millions_label,
    money_label,
    percent_label,
)
from martwright.operators import cohorts, kpis
from martwright.operators.categories import CATEGORY
from martwright.operators.frames import union_all
from martwright.operators.freight import get_top_freight_states
from martwright.operators.revenue import (
    compute_annual_growth,
    classify_growth_direction,
)
from martwright.operators.rfm import compute_segment_distribution
from martwright.operators.sellers import build_seller_leaderboard
from martwright.plans.churn import IMPORTANCES, PREDICTIONS
from martwright.plans.forecast import FORECAST
from martwright.plans.profitability import (
    CATEGORY_REPORT,
    COHORT_REPORT,
    SELLER_REPORT,
    STATE_REPORT,
)
from martwright.sources.folders import ResultFolder
from martwright.sources.warehouse import MONTHLY_REVENUE_TABLE, RFM_TABLE, Warehouse

CARDS = "cards"
FORECAST_CHART = "forecast_chart"

_CARD_COLUMNS = {
    "page": "string",
    "metric": "string",
    "value": "double",
    "label": "string",
}

_one_decimal_percent_label = partial(percent_label, digits=1)


def _error_label(error: str) -> Column:
    """Format the error as a percentage. Exactly 0 is uninformative, so it is treated as null."""
    return when(col(error) != 0, _one_decimal_percent_label(error))


# Label formatter for each card, by page and metric; None if the metric is already a string.
_CARD_LABELS: dict[str, dict[str, Callable[[str], Column] | None]] = {
    "overview": {
        "total_gmv": millions_label,
        "total_orders": count_label,
        "total_customers": count_label,
        "repeat_rate": _one_decimal_percent_label,
    },
    "forecast": {
        "latest_actual": money_label,
        "forecast_total": money_label,
        "mape": _error_label,
        "model": None,
    },
    "churn": {
        "churn_rate": _one_decimal_percent_label,
        "high_risk": count_label,
        "champions": count_label,
        "repeat_buyers": count_label,
    },
    "profitability": {
        "best_margin": percent_label,
        "best_category": None,
        "avg_margin": percent_label,
        "worst_margin": percent_label,
        "high_tier_sellers": count_label,
    },
    "cohort": {
        "avg_m0": percent_label,
        "avg_m1": _one_decimal_percent_label,
        "avg_m3": _one_decimal_percent_label,
    },
}
# Cards that show a name or describe a fitted model rather than a business KPI.
_SUPPORTING_CARDS = ("mape", "model", "high_risk", "best_category")


def publish_dashboard(
    warehouse: Warehouse, results: ResultFolder, dashboard_folder: ResultFolder
) -> DataFrame:
    """Overwrite the cards, charts and tables for all pages and return the business KPI cards.

    All inputs and their columns are validated before writing. If one is missing, the error names
    it and the previously published dashboard is left unchanged.
    """
    inputs = warehouse.read_all([MONTHLY_REVENUE_TABLE, RFM_TABLE]) | results.read_all()
    period_cols = [f"m{period}" for period in range(cohorts.MATRIX_LAST_PERIOD + 1)]
    cohort_matrix = inputs[COHORT_REPORT].toDF("cohort", *period_cols)

    cards = _build_cards(inputs, cohort_matrix)
    dashboard_folder.write_all(
        {CARDS: cards, **_build_charts_and_tables(inputs, cohort_matrix)}
    )
    published_cards = dashboard_folder.read(CARDS, _CARD_COLUMNS)
    return published_cards.filter(~col("metric").isin(*_SUPPORTING_CARDS))


def read_forecast_page(dashboard_folder: ResultFolder) -> DataFrame:
    """Read the published forecast chart and add the page's four cards as constant columns."""
    forecast_cards = dashboard_folder.read(CARDS, _CARD_COLUMNS).filter(
        col("page") == "forecast"
    )
    cards_by_metric = {card["metric"]: card for card in forecast_cards.collect()}
    values = {
        metric: lit(cards_by_metric[metric]["value"]).cast("double")
        for metric in ("latest_actual", "forecast_total")
    }
    labels = {
        f"{metric}_label": lit(cards_by_metric[metric]["label"]).cast("string")
        for metric in ("mape", "model")
    }
    chart = dashboard_folder.read(FORECAST_CHART, dashboard_folder.declared[FORECAST])
    return chart.withColumns(values | labels)


def _build_cards(
    inputs: Mapping[str, DataFrame], cohort_matrix: DataFrame
) -> DataFrame:
    kpis_by_page = {
        "overview": kpis.compute_overview_kpis(inputs[RFM_TABLE]),
        "forecast": kpis.summarise_forecast(inputs[FORECAST]),
        "churn": kpis.churn_summary(inputs[PREDICTIONS]),
        "profitability": kpis.summarise_margins(
            inputs[CATEGORY_REPORT], inputs[SELLER_REPORT]
        ),
        "cohort": cohorts.summarise_retention(cohort_matrix),
    }

    def build_card(page: str, metric: str) -> Column:
        formatter = _CARD_LABELS[page][metric]
        return struct(
            lit(page).alias("page"),
            lit(metric).alias("metric"),
            (col(metric) if formatter else lit(None)).cast("double").alias("value"),
            (formatter(metric) if formatter else col(metric)).alias("label"),
        )

    return union_all(
        kpis_by_page[page].select(
            inline(array(*[build_card(page, metric) for metric in metrics]))
        )
        for page, metrics in _CARD_LABELS.items()
    ).repartition(1)


def _build_charts_and_tables(
    inputs: Mapping[str, DataFrame], cohort_matrix: DataFrame
) -> dict[str, DataFrame]:
    monthly_revenue = inputs[MONTHLY_REVENUE_TABLE]
    predictions = inputs[PREDICTIONS]
    volumes = monthly_revenue.select(
        "order_month", "gmv", "order_count", "avg_order_value"
    )
    margins = inputs[CATEGORY_REPORT].select(
        CATEGORY, "margin_pct", "total_revenue", "order_count"
    )
    return {
        "overview_monthly": volumes.orderBy("order_month"),
        "overview_annual_growth": compute_annual_growth(monthly_revenue),
        "overview_segments": compute_segment_distribution(inputs[RFM_TABLE]),
        FORECAST_CHART: inputs[FORECAST].orderBy("ds"),
        "forecast_detail": kpis.build_forecast_detail(inputs[FORECAST]),
        "forecast_growth": classify_growth_direction(monthly_revenue).orderBy(
            "order_month"
        ),
        "churn_segments": compute_segment_distribution(predictions),
        "churn_risk_bands": kpis.risk_distribution(predictions),
        "churn_importance": inputs[IMPORTANCES].orderBy("importance", "feature"),
        "churn_segment_profile": kpis.build_segment_profile(predictions).orderBy(
            "segment"
        ),
        "profitability_margins": margins.orderBy(
            asc_nulls_last("margin_pct"), CATEGORY
        ),
        "profitability_costliest_states": get_top_freight_states(inputs[STATE_REPORT]),
        "profitability_leaderboard": build_seller_leaderboard(inputs[SELLER_REPORT]),
        "cohort_heat_map": cohorts.build_retention_heatmap(cohort_matrix).orderBy(
            "cohort", "period"
        ),
        "cohort_table": inputs[COHORT_REPORT].orderBy("Cohort"),
    }
