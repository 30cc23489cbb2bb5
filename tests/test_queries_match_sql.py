"""Compare each query that has a SQL equivalent with DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.queries import (
    churn,
    churn_sql,
    customers,
    customers_sql,
    forecasts,
    forecasts_sql,
    profitability,
    profitability_sql,
    revenue,
    revenue_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (revenue.fact_orders, revenue_sql.FACT_ORDERS),
    (revenue.monthly_revenue, revenue_sql.MONTHLY_REVENUE),
    (revenue.growth_direction, revenue_sql.GROWTH_DIRECTION),
    (revenue.annual_growth, revenue_sql.ANNUAL_GROWTH),
    (revenue.overview_kpis, revenue_sql.OVERVIEW_KPIS),
    (revenue.revenue_reconciliation, revenue_sql.REVENUE_RECONCILIATION),
    (revenue.payment_mismatches, revenue_sql.PAYMENT_MISMATCHES),
    (profitability.category_profitability, profitability_sql.CATEGORY_PROFITABILITY),
    (profitability.category_ranking, profitability_sql.CATEGORY_RANKING),
    (profitability.top_margin_categories, profitability_sql.TOP_MARGIN_CATEGORIES),
    (profitability.margin_summary, profitability_sql.MARGIN_SUMMARY),
    (profitability.seller_scorecard, profitability_sql.SELLER_SCORECARD),
    (profitability.seller_leaderboard, profitability_sql.SELLER_LEADERBOARD),
    (profitability.seller_tiers_by_state, profitability_sql.SELLER_TIERS_BY_STATE),
    (profitability.seller_monthly_trend, profitability_sql.SELLER_MONTHLY_TREND),
    (profitability.seller_gmv_allocation, profitability_sql.SELLER_GMV_ALLOCATION),
    (profitability.state_freight, profitability_sql.STATE_FREIGHT),
    (profitability.costliest_states, profitability_sql.COSTLIEST_STATES),
    (profitability.freight_lanes, profitability_sql.FREIGHT_LANES),
    (profitability.profitability_job, profitability_sql.PROFITABILITY_REPORT_SUMMARY),
    (customers.rfm_segments, customers_sql.RFM_SEGMENTS),
    (customers.segment_distribution, customers_sql.SEGMENT_DISTRIBUTION),
    (customers.segment_migration, customers_sql.SEGMENT_MIGRATION),
    (customers.segment_category_margin, customers_sql.SEGMENT_CATEGORY_MARGIN),
    (customers.cohort_retention, customers_sql.COHORT_RETENTION),
    (customers.cohort_matrix, customers_sql.COHORT_MATRIX),
    (customers.retention_summary, customers_sql.RETENTION_SUMMARY),
    (customers.cohort_lifetime_value, customers_sql.COHORT_LIFETIME_VALUE),
    (forecasts.holiday_regressors, forecasts_sql.HOLIDAY_REGRESSORS),
    (churn.churn_features, churn_sql.CHURN_FEATURES),
    (churn.churn_rate_history, churn_sql.CHURN_RATE_HISTORY),
    (churn.gmv_by_buyer_standing, churn_sql.GMV_BY_BUYER_STANDING),
    (churn.churn_forward_features, churn_sql.CHURN_FORWARD_FEATURES),
    (churn.churn_feature_auc, churn_sql.CHURN_FEATURE_AUC),
    (churn.churn_rule_report, churn_sql.CHURN_RULE_REPORT),
    (churn.churn_feature_drift, churn_sql.CHURN_FEATURE_DRIFT),
    (churn.repurchase_survival, churn_sql.REPURCHASE_SURVIVAL),
    (churn.late_delivery_outcomes, churn_sql.LATE_DELIVERY_OUTCOMES),
    (warehouse.warehouse_build, warehouse_sql.WAREHOUSE_SUMMARY),
    (warehouse.full_refresh, warehouse_sql.REFRESH_INVENTORY),
    (warehouse.warehouse_sql_quarterly, warehouse_sql.QUARTERLY_GMV),
    (warehouse.fact_orders_upsert, warehouse_sql.UPDATED_FACT_ORDERS),
    (warehouse.monthly_revenue_restatement, warehouse_sql.MONTHLY_RESTATEMENT),
    (warehouse.review_csv_roundtrip, warehouse_sql.REVIEWS_AS_LOADED),
    (warehouse.input_validation, warehouse_sql.VALIDATION_REPORT),
    (streams.stream_fact_orders, revenue_sql.FACT_ORDERS),
    (streams.stream_order_status, streams_sql.ORDER_STATUS),
    (streams.stream_monthly_gmv, streams_sql.MONTHLY_GMV),
    (streams.stream_category_margin, profitability_sql.CATEGORY_PROFITABILITY),
    (streams.stream_customer_value, streams_sql.CUSTOMER_VALUE),
    (streams.stream_cohort_retention, customers_sql.COHORT_RETENTION),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected cases concurrently, since each mostly waits on small Spark jobs."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected = {item.callspec.params["query"] for item in tests}

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare, query, sql)
            for query, sql in CASES
            if query in selected
        }


@pytest.mark.parametrize("query", [query for query, _ in CASES])
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
