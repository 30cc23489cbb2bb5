"""Test that the seller report can restrict buyer counting to the top sellers' orders."""

from martwright.operators.sellers import get_top_sellers, filter_top_seller_orders
from martwright.queries.inputs import load_order_fact
from martwright.sources.scratch import materialise
from tests.support import assert_same_rows


def test_filtering_to_top_seller_orders_preserves_metrics(spark, data_dir):
    fact_df = materialise(load_order_fact(spark, data_dir))
    filtered_df = filter_top_seller_orders(fact_df, 2)
    expected = get_top_sellers(fact_df, 2).collect()
    assert {row.seller_id for row in filtered_df.collect()} == {
        row.seller_id for row in expected
    }
    assert_same_rows(get_top_sellers(filtered_df, 2).collect(), expected)
