"""Test reports against hand-calculated shop dataset values and check approximation error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from martwright.operators import categories, sellers
from martwright.operators.churn.history import compute_churn_rate_history
from martwright.operators.frames import create_small_dataframe
from martwright.queries import customers, profitability, revenue
from martwright.queries.churn_sql import CHURN_RATE_HISTORY
from martwright.queries.customers_sql import EXACT_CUSTOMER_REACH, RFM_SEGMENTS
from martwright.queries.inputs import load_order_fact
from martwright.queries.revenue_sql import DELIVERED_ORDERS
from tests.support import assert_matches_sql, collect_by_key, fetch_sql_rows


def test_order_fact_edge_cases(spark, shop_dir):
    fact = collect_by_key(revenue.fact_orders(spark, shop_dir), "order_id")
    assert not {"o8", "o9", "o10"} & set(fact)
    order = fact["o1"]
    assert (order.item_count, order.total_price, order.seller_id) == (2, 150, "s1")
    assert (order.payment_value, order.payment_type, order.installments) == (
        165,
        "voucher",
        3,
    )
    assert (order.avg_review_score, order.delivery_days) == (4.5, 0)
    assert (fact["o6"].item_count, fact["o6"].delivery_days) == (2, -1)
    assert (fact["o11"].seller_id, fact["o11"].payment_type) == ("s4", "wallet")
    assert (fact["o5"].payment_value, fact["o14"].payment_value) == (None, 0)
    assert (fact["o7"].freight_ratio, fact["o7"].is_delivered) == (None, 0)


def test_tier_upper_bounds_are_inclusive(spark, shop_dir):
    scorecard = collect_by_key(
        profitability.seller_scorecard(spark, shop_dir), "seller_id"
    )
    assert list(scorecard)[:3] == ["s1", "s3", "s2"]
    assert (scorecard["s3"].margin_pct_est, scorecard["s3"].tier) == (20, "Low")
    assert (scorecard["s2"].margin_pct_est, scorecard["s2"].tier) == (45, "Medium")
    assert (scorecard["s9"].seller_state, scorecard["s9"].tier) == (None, "High")


def test_clv_proxy_is_null_for_order_later_on_snapshot_day(spark, shop_dir):
    buyer = collect_by_key(
        customers.rfm_segments(spark, shop_dir), "customer_unique_id"
    )["u5"]
    assert (buyer.recency_days, buyer.clv_proxy, buyer.r_score) == (-1, None, 5)


def test_tied_revenues_get_average_rank(spark):
    rows = [
        (f"c{index}", amount, 1.0) for index, amount in enumerate([9, 9, 9, 5, 5, 1])
    ]
    schema = "product_category_name string, total_revenue bigint, margin_pct double"
    ranking_df = categories.category_ranking(
        create_small_dataframe(spark, rows, schema)
    )
    assert [row["rank"] for row in ranking_df.collect()] == [2, 2, 2, 4, 4, 6]


def test_reconciliation_steps_sum_to_gmv(spark, market_dir):
    reconciliation_df = revenue.revenue_reconciliation(spark, market_dir)
    *steps, gmv = [row.amount for row in reconciliation_df.collect()]
    assert sum(steps) == pytest.approx(gmv, abs=0.001)


def test_large_order_gmv_is_allocated_across_all_salts(spark):
    items_df = spark.range(70_000).selectExpr(
        "'huge' AS order_id",
        "id + 1 AS order_item_id",
        "string(id) AS seller_id",
        "1.0 AS price",
        "id % 2 * 2.0 AS freight_value",
    )
    schema = "order_id string, order_status string, payment_value double"
    fact_df = create_small_dataframe(spark, [("huge", "delivered", 140_000.0)], schema)
    allocations = collect_by_key(sellers.allocate_gmv(fact_df, items_df), "seller_id")
    assert len(allocations) == 70_000
    assert {round(row.allocated_gmv, 9) for row in allocations.values()} == {1, 3}
    assert [key for key, row in allocations.items() if row.first_seller_gmv] == ["0"]


@pytest.mark.parametrize("idle_days", [0, 10, 45])
def test_churn_history_with_short_inactivity_thresholds(spark, market_dir, idle_days):
    history_df = compute_churn_rate_history(
        load_order_fact(spark, market_dir), idle_days
    )
    assert_matches_sql(
        history_df, market_dir, CHURN_RATE_HISTORY.replace("> 180", f"> {idle_days}")
    )


def test_approximate_reach_is_close_to_exact_count(spark, data_dir):
    estimates = {
        row[:3]: row
        for row in customers.approx_customer_reach(spark, data_dir).collect()
    }
    exact = fetch_sql_rows(data_dir, EXACT_CUSTOMER_REACH)
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["customer_state"], row["grain"], row["period"]]
        assert estimate.order_count == row["order_count"]
        assert estimate.approx_customers == pytest.approx(row["customers"], rel=0.02)


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    values = defaultdict(list)
    for order in fetch_sql_rows(data_dir, DELIVERED_ORDERS):
        for measure in ("delivery_days", "freight_ratio", "payment_value"):
            if order["customer_state"] is not None and order[measure] is not None:
                values[order["customer_state"], measure].append(float(order[measure]))

    estimates = profitability.approx_state_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(values)
    for row in estimates:
        ordered = sorted(values[row[:2]])
        assert row.value_count == len(ordered)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(ordered, estimate) + 1
            max_rank = bisect_right(ordered, estimate)
            max_error = 0.001 * len(ordered) + 1
            assert (
                min_rank <= max_rank
                and min_rank - max_error
                <= quantile * len(ordered)
                <= max_rank + max_error
            )


def test_approximate_rfm_score_mismatches_are_within_tolerance(spark, data_dir):
    approximate = collect_by_key(
        customers.approx_rfm_scores(spark, data_dir), "customer_unique_id"
    )
    exact = fetch_sql_rows(data_dir, RFM_SEGMENTS)
    assert len(approximate) == len(exact)

    def count_mismatches(col):
        return sum(
            approximate[row["customer_unique_id"]][col] != row[col] for row in exact
        )

    assert [
        count_mismatches(col) for col in ("recency_days", "frequency", "monetary")
    ] == [0, 0, 0]
    limit = 4 * customers.APPROXIMATE_TOLERANCE * len(exact)
    assert count_mismatches("f_score") <= limit and count_mismatches("m_score") <= limit
