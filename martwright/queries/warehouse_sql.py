"""Expected warehouse job results, in DuckDB SQL over views named after the raw tables."""

from martwright.queries.customers_sql import RFM_SEGMENTS
from martwright.queries.profitability_sql import (
    CATEGORY_PROFITABILITY,
    PROFITABILITY_REPORT_SUMMARY,
)
from martwright.queries.revenue_sql import (
    DELIVERED_ORDERS,
    FACT_ORDERS,
    MONTHLY_REVENUE,
)

WAREHOUSE_SUMMARY = f"""
    SELECT 'fact_orders' AS table_name, count(*) AS row_count,
           coalesce(sum(payment_value), 0) AS control_total
    FROM ({FACT_ORDERS})
    UNION ALL SELECT 'rfm_segments', count(*), coalesce(sum(monetary), 0) FROM ({RFM_SEGMENTS})
    UNION ALL SELECT 'fct_monthly_revenue', count(*), coalesce(sum(gmv), 0) FROM ({MONTHLY_REVENUE})
    UNION ALL SELECT 'fct_category_profitability', count(*), coalesce(sum(total_revenue), 0)
              FROM ({CATEGORY_PROFITABILITY})
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM customers
    UNION ALL SELECT 'dim_sellers', count(*), NULL FROM sellers
    UNION ALL SELECT 'dim_products', count(*), NULL FROM products
"""

REFRESH_INVENTORY = f"""
    WITH stored AS ({WAREHOUSE_SUMMARY})
    SELECT 1::BIGINT AS stage_no, 'warehouse_build' AS stage, table_name AS dataset, row_count
    FROM stored
    UNION ALL SELECT 2, 'revenue_forecast_job', 'forecast', if(row_count > 0, row_count + 6, 0)
              FROM stored WHERE table_name = 'fct_monthly_revenue'
    UNION ALL SELECT 3, 'churn_scoring_job', 'churn_predictions', row_count
              FROM stored WHERE table_name = 'rfm_segments'
    UNION ALL SELECT 3, 'churn_scoring_job', 'feature_importance', 6
    UNION ALL SELECT 4, 'profitability_job', report, row_count FROM ({PROFITABILITY_REPORT_SUMMARY})
"""

QUARTERLY_GMV = f"""
    SELECT *,
           gmv / nullif(round(sum(gmv) OVER (PARTITION BY order_year, order_quarter), 2), 0) * 100
                  AS gmv_share
    FROM (
        SELECT order_year, order_quarter, coalesce(payment_type, 'unknown') AS payment_type,
               count(*) AS order_count, coalesce(sum(payment_value), 0)::DOUBLE AS gmv,
               avg(installments) AS avg_installments
        FROM ({DELIVERED_ORDERS}) GROUP BY ALL
    )
"""

CURRENT_ORDERS = """
    SELECT * FROM market_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
    UNION ALL
    SELECT * EXCLUDE (update_id, updated_at, received_at) FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

UPDATED_FACT_ORDERS = FACT_ORDERS.replace("market_orders", f"({CURRENT_ORDERS})")
UPDATED_MONTHLY_REVENUE = MONTHLY_REVENUE.replace(
    "market_orders", f"({CURRENT_ORDERS})"
)

MONTHLY_RESTATEMENT = f"""
    SELECT order_month,
           coalesce(was.order_count, 0) AS orders_before,
           coalesce(now.order_count, 0) AS orders_after,
           coalesce(was.unique_customers, 0) AS customers_before,
           coalesce(now.unique_customers, 0) AS customers_after,
           coalesce(was.gmv, 0) AS gmv_before, coalesce(now.gmv, 0) AS gmv_after,
           round(gmv_after - gmv_before, 2) AS gmv_change, now.mom_growth, now.gmv_3m_avg
    FROM ({MONTHLY_REVENUE}) was FULL JOIN ({UPDATED_MONTHLY_REVENUE}) now USING (order_month)
"""

VALIDATION_REPORT = """
    WITH counts(table_name, rows_checked, failures) AS (
        SELECT 'market_orders', count(*), MAP {
            'unknown_customer':
                count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)),
            'no_items': count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_items)),
            'no_payments': count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_payments)),
            'delivered_before_purchase':
                count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp),
            'delivered_without_date':
                count(*) FILTER (order_status = 'delivered'
                                 AND order_delivered_customer_date ISNULL)
        } FROM market_orders
        UNION ALL SELECT 'order_items', count(*), MAP {
            'unknown_order': count(*) FILTER (order_id NOT IN (SELECT order_id FROM market_orders)),
            'unknown_product':
                count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM products)),
            'unknown_seller':
                count(*) - count(*) FILTER (seller_id IN (SELECT seller_id FROM sellers)),
            'bad_amount': count(*) - count(*) FILTER (price >= 0 AND freight_value >= 0),
            'repeated': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
        } FROM order_items
        UNION ALL SELECT 'order_payments', count(*), MAP {
            'unknown_order': count(*) FILTER (order_id NOT IN (SELECT order_id FROM market_orders)),
            'bad_amount': count(*) - count(*) FILTER (payment_value >= 0),
            'repeated': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
        } FROM order_payments
        UNION ALL SELECT 'order_reviews', count(*), MAP {
            'unknown_order': count(*) FILTER (order_id NOT IN (SELECT order_id FROM market_orders)),
            'bad_score': count(*) - count(*) FILTER (review_score BETWEEN 1 AND 5),
            'repeated': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
        } FROM order_reviews
        UNION ALL SELECT 'products', count(*),
                         MAP {'no_category': count(*) - count(product_category_name)} FROM products
        UNION ALL SELECT 'customers', count(*),
                         MAP {'no_state': count(*) - count(customer_state)} FROM customers
    )
    SELECT table_name, unnest(map_keys(failures)) AS rule, rows_checked,
           unnest(map_values(failures)) AS rows_failed
    FROM counts
"""

REVIEWS_AS_LOADED = """
    SELECT * REPLACE (nullif(review_comment_title, '') AS review_comment_title,
                      nullif(review_comment_message, '') AS review_comment_message)
    FROM order_reviews
"""
