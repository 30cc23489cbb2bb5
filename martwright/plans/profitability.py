"""Write the category, seller, state and cohort reports from the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from martwright.functions.numeric import total
from martwright.operators.categories import (
    CATEGORY,
    category_ranking,
    top_margin_categories,
)
from martwright.operators.cohorts import build_cohort_matrix, cohort_retention
from martwright.operators.frames import union_all
from martwright.operators.freight import STATE_COLUMN, compute_state_freight
from martwright.operators.sellers import (
    filter_top_seller_orders,
    build_seller_scorecard,
)
from martwright.plans.reporting import log_summary
from martwright.sources.folders import ResultFolder
from martwright.sources.schemas import RESULT_FILES
from martwright.sources.warehouse import (
    CATEGORY_PROFITABILITY_TABLE,
    FACT_TABLE,
    Warehouse,
)

CATEGORY_REPORT = "profitability_category"
SELLER_REPORT = "profitability_sellers"
STATE_REPORT = "profitability_states"
COHORT_REPORT = "cohort_retention"
REPORTS = (CATEGORY_REPORT, SELLER_REPORT, STATE_REPORT, COHORT_REPORT)
CONTROL_COLUMNS = {
    CATEGORY_REPORT: "total_revenue",
    SELLER_REPORT: "gmv",
    STATE_REPORT: "total_orders",
    COHORT_REPORT: "M+1",
}


def write_profitability_reports(
    warehouse: Warehouse, results: ResultFolder
) -> DataFrame:
    """Overwrite the four reports; return each one's stored row count, first key and control total."""
    fact, categories, sellers = warehouse.read_all(
        [FACT_TABLE, CATEGORY_PROFITABILITY_TABLE, "dim_sellers"]
    ).values()
    results.write_all(
        {
            CATEGORY_REPORT: category_ranking(categories),
            SELLER_REPORT: build_seller_scorecard(
                filter_top_seller_orders(fact), sellers
            ),
            STATE_REPORT: compute_state_freight(fact),
            COHORT_REPORT: build_cohort_matrix(cohort_retention(fact)).toDF(
                *RESULT_FILES[COHORT_REPORT]
            ),
        }
    )
    log_summary("best margin", top_margin_categories(categories))
    return log_summary("stored report", _summarise_reports(results))


def _summarise_reports(results: ResultFolder) -> DataFrame:
    reports = results.read_all(REPORTS)

    def summarise_report(report_name: str, first_key: Column) -> DataFrame:
        return reports[report_name].agg(
            lit(report_name).alias("report"),
            count("*").alias("row_count"),
            first_key.alias("first_key"),
            total(CONTROL_COLUMNS[report_name]).cast("double").alias("control_total"),
        )

    def argmax(key_col: str, value_col: str) -> Column:
        return min_by(
            key_col, struct(col(value_col).isNull(), -col(value_col), key_col)
        )

    return union_all(
        [
            summarise_report(CATEGORY_REPORT, argmax(CATEGORY, "margin_pct")),
            summarise_report(SELLER_REPORT, argmax("seller_id", "gmv")),
            summarise_report(STATE_REPORT, argmax(STATE_COLUMN, "freight_pct")),
            summarise_report(COHORT_REPORT, F.min("Cohort")),
        ]
    )
