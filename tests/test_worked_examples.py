"""Test query results against hand-calculated values for the small shop dataset.

Monthly GMV for its ten delivered orders is -12.5 in 2015-01, 0 in 2017-01, 60 in 2017-10,
320 in 2018-01, 220.01 in 2018-02, 180 in 2018-03, 0 in 2018-05 and 44 in 2018-08.
"""

import math
from datetime import date

from martwright.operators.churn.drift import feature_drift
from martwright.operators.frames import create_small_dataframe
from martwright.operators.revenue import compute_annual_growth
from martwright.queries import (
    churn,
    customers,
    forecasts,
    profitability,
    revenue,
    warehouse,
)
from tests import shop
from tests.support import assert_same_rows

POTENTIAL_LOYALISTS = "Potential Loyalists"


def assert_rows(actual_df, *expected_rows):
    """Assert that a DataFrame has the expected rows, accepting integers for double columns."""
    converters = [
        float if dtype == "double" else lambda value: value
        for _, dtype in actual_df.dtypes
    ]
    typed_rows = [
        [
            None if value is None else convert(value)
            for convert, value in zip(converters, row, strict=True)
        ]
        for row in expected_rows
    ]
    assert_same_rows(actual_df.collect(), typed_rows)


def test_annual_growth_skips_missing_years_and_zero_baselines(spark, shop_dir):
    assert_rows(
        revenue.annual_growth(spark, shop_dir),
        (2015, 1, 1, -12.5, None, None, None, None),
        (2017, 2, 2, 60, None, None, None, None),
        (2018, 5, 7, 764.01, 250, 1173.35, None, None),
    )


def test_annual_growth_computes_like_for_like_and_compound_rates(spark):
    rows = [
        ("2016-12", 1, 100),
        ("2017-01", 1, 50),
        ("2017-12", 3, 150),
        ("2018-01", 2, 400),
    ]
    monthly_df = create_small_dataframe(
        spark, rows, "order_month string, order_count bigint, gmv double"
    )
    assert_rows(
        compute_annual_growth(monthly_df).filter("order_year > 2016"),
        (2017, 2, 4, 200, 300, 100, 50, 100),
        (2018, 1, 2, 400, -50, 100, 700, 100),
    )


def test_growth_direction(spark, shop_dir):
    assert_rows(
        revenue.growth_direction(spark, shop_dir),
        ("2017-01", -100, "negative"),
        ("2018-01", 26000 / 60, "positive"),
        ("2018-02", -9999 / 320, "negative"),
        ("2018-03", -4001 / 220.01, "negative"),
        ("2018-05", -100, "negative"),
    )


def test_payment_mismatches(spark, shop_dir):
    assert_rows(
        revenue.payment_mismatches(spark, shop_dir),
        ("o6", "delivered", 88, 44, -44, "underpaid", True),
        ("o9", "delivered", 7.25, 0, -7.25, "no_payments", False),
        ("o11", "delivered", 0, 60, 60, "overpaid", False),
        ("o13", "delivered", 208, -12.5, -220.5, "underpaid", False),
        ("unknown", None, 1.51, 0, -1.51, "no_payments", False),
        ("late", None, 0, 19.99, 19.99, "no_items", False),
    )


def test_freight_lanes(spark, shop_dir):
    assert_rows(
        profitability.freight_lanes(spark, shop_dir),
        ("AA", "AA", 1, 1, 100, 10, 10, 0),
        ("BB", "AA", 1, 1, 50, 5, 10, 0),
        ("AA", "BB", 1, 1, 200, 20, 10, 5),
        ("BB", "BB", 1, 1, 100, 55, 55, 10),
        ("CC", "CC", 1, 1, 100, 80, 80, 20),
    )


def test_top_freight_states(spark, shop_dir):
    expected = (
        (1, "BB", 101.5, 4),
        (2, "CC", 44.4, 3),
        (3, "bb", 18.2, 2),
        (4, "AA", 9.1, 1),
    )
    assert_rows(profitability.costliest_states(spark, shop_dir), *expected)


def test_seller_tiers_by_state(spark, shop_dir):
    assert_rows(
        profitability.seller_tiers_by_state(spark, shop_dir),
        ("AA", 1, 1, 0, 0, 0, 385.01, 346.509, "s1"),
        ("BB", 1, 0, 1, 0, 0, 155, 69.75, "s2"),
        ("CC", 1, 0, 0, 1, 0, 180, 36, "s3"),
        ("unknown", 3, 2, 0, 1, 0, 91.5, 39.6 + 52.8 + 12.5 * 194 / 7, "s4"),
    )


def test_seller_monthly_trend(spark, shop_dir):
    assert_rows(
        profitability.seller_monthly_trend(spark, shop_dir).filter("seller_id <= 's3'"),
        ("s1", "2018-01", 1, 1, 165, None, None, None, 1),
        ("s1", "2018-02", 1, 1, 220.01, 165, 5501 / 165, None, 1),
        ("s2", "2018-01", 1, 1, 155, None, None, None, 2),
        ("s3", "2018-03", 1, 1, 180, None, None, None, 1),
    )


def test_segment_migration(spark, shop_dir):
    assert_rows(
        customers.segment_migration(spark, shop_dir),
        ("Champions", "At-Risk", 1, 100, 0),
        ("At-Risk", "At-Risk", 1, 100, 0),
        (POTENTIAL_LOYALISTS, POTENTIAL_LOYALISTS, 1, 100, 0),
        ("Others", "Champions", 1, 100, 0),
        ("New", POTENTIAL_LOYALISTS, 2, 100, 44),
    )


def test_segment_category_margin(spark, shop_dir):
    assert_rows(
        customers.segment_category_margin(spark, shop_dir),
        ("At-Risk", "toys", 1, 2, 300, 30, 90, 30000 / 457),
        ("At-Risk", "auto", 2, 2, 150, 60, 60, 15000 / 457),
        ("At-Risk", " Toys", 1, 1, 7, 201, -19400 / 7, 700 / 457),
        ("Champions", "giveaways", 1, 1, 0, 0, None, None),
    )


def test_cohort_lifetime_value(spark, shop_dir):
    ltv_df = customers.cohort_lifetime_value(spark, shop_dir)
    assert ltv_df.count() == 44 + 11 + 8 + 6 + 4 + 1
    assert_rows(
        ltv_df.filter(
            "period IN (35, 36) OR cohort_month = '2018-01-01' AND period IN (1, 7)"
        ),
        (date(2015, 1, 1), 35, 1, 0, 0, -12.5, -12.5),
        (date(2015, 1, 1), 36, 1, 1, 155, 142.5, 142.5),
        (date(2018, 1, 1), 1, 1, 1, 220.01, 385.01, 385.01),
        (date(2018, 1, 1), 7, 1, 0, 0, 385.01, 385.01),
    )


def test_gmv_by_buyer_status(spark, shop_dir):
    assert_rows(
        churn.gmv_by_buyer_standing(spark, shop_dir).filter("order_month > '2018'"),
        ("2018-01", "new", 1, 1, 165, 51.5625),
        ("2018-01", "won_back", 1, 1, 155, 48.4375),
        ("2018-02", "retained", 1, 1, 220.01, 100),
        ("2018-03", "new", 1, 1, 180, 100),
        ("2018-05", "new", 1, 1, 0, None),
        ("2018-08", "new", 1, 1, 44, 100),
        ("2018-08", "won_back", 1, 1, 0, 0),
    )


def test_holiday_regressors(spark, shop_dir):
    regressors_df = forecasts.holiday_regressors(spark, shop_dir)
    assert regressors_df.count() == (8 + 6) * 3
    assert_rows(
        regressors_df.filter("on_ds + days_in_month > 0"),
        (date(2018, 1, 1), "New Year", 1, 1, 0),
        (date(2018, 1, 1), "Fair", 1, 2, 0),
        (date(2019, 1, 1), "New Year", 1, 1, 1),
    )


def test_churn_forward_features(spark, shop_dir):
    assert_rows(
        churn.churn_forward_features(spark, shop_dir),
        ("u1", 22, 2, 385.01, 192.505, 0.1, 770.02 / 23, 1),
        ("u2", 48, 3, 142.5, 47.5, (0.55 + 201 / 7) / 2, 427.5 / 49, 1),
        ("u3", 0, 1, 180, 180, 0.8, 180, 1),
        ("u6", 139, 1, 60, 60, 0.1, 60 / 140, 0),
    )


def test_quarterly_gmv(spark, shop_dir):
    assert_rows(
        warehouse.warehouse_sql_quarterly(spark, shop_dir).filter("order_year = 2018"),
        (2018, 1, "voucher", 1, 165, 3, 16500 / 720.01),
        (2018, 1, "bank_slip", 1, 220.01, 1, 22001 / 720.01),
        (2018, 1, "credit_card", 1, 155, 2, 15500 / 720.01),
        (2018, 1, "unknown", 1, 180, None, 18000 / 720.01),
        (2018, 2, "unknown", 1, 0, None, None),
        (2018, 3, "debit_card", 1, 44, 1, 100),
        (2018, 3, "unknown", 1, 0, None, 0),
    )


def test_repurchase_survival_of_first_time_buyers(spark, shop_dir):
    assert_rows(
        churn.repurchase_survival(spark, shop_dir).filter("buyer_type = 'first'"),
        ("first", 0, 6, 0, 1, 1),
        ("first", 40, 5, 1, 0, 0.8),
        ("first", 103, 4, 0, 1, 0.8),
        ("first", 180, 3, 0, 1, 0.8),
        ("first", 320, 2, 1, 0, 0.4),
        ("first", 701, 1, 1, 0, 0),
    )


def test_late_delivery_outcomes_boundary_cases(spark, tmp_path):
    estimated_delivery = {"order_estimated_delivery_date": "2017-01-10"}
    orders = [
        shop.order("o1", "c1", "delivered", "2017-01-01 08:00", "2017-01-10 23:59")
        | estimated_delivery,
        shop.order("o2", "c1", "delivered", "2017-01-01 09:00", "2017-01-11")
        | estimated_delivery,
        shop.order("next", "c2", "delivered", "2017-07-01 08:59"),
        shop.order("twin", "c2", "delivered", "2017-07-01 08:59"),
        shop.order("too late", "c2", "delivered", "2017-12-29 08:59"),
        shop.order("recent", "c4", "delivered", "2018-03-04 00:01"),
    ]
    input_dir = shop.write(tmp_path, shop.TABLES | {"market_orders": orders})
    assert_rows(
        churn.late_delivery_outcomes(spark, input_dir),
        ("AA", "on_time", 1, 165, 4.5, 1, 1, 100),
        ("AA", "late", 1, 220.01, 3, 1, 1, 100),
        ("BB", "unknown", 3, 0, None, 3, 0, 0),
        ("CC", "unknown", 1, 0, None, 0, 0, None),
    )


def test_feature_drift_counts_duplicate_bin_edges_and_ignores_float_error(spark):
    def create_buyers_df(values):
        return create_small_dataframe(
            spark, enumerate(values), "customer_unique_id int, spend double"
        )

    baseline_df = create_buyers_df([0.3] * 7 + [0.1 + 0.2, 5.0, 9.0])
    current_df = create_buyers_df([None, 0.3, 4.0, 5.0])
    psi_terms = [
        -0.3 * math.log(0.5 / 0.8),
        0.4 * math.log(5),
        -0.0999 * math.log(0.001),
    ]
    assert_rows(
        feature_drift(baseline_df, current_df, ["spend"]),
        ("spend", 1, 8, 2, psi_terms[0], sum(psi_terms)),
        ("spend", 9, 1, 2, psi_terms[1], sum(psi_terms)),
        ("spend", 10, 1, 0, psi_terms[2], sum(psi_terms)),
    )
