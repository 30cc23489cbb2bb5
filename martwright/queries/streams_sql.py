"""Expected streaming results after all input is processed, in DuckDB SQL over the raw tables.

The fact, category and cohort streams must match their batch queries, so they reuse the batch SQL.
"""

from martwright.queries.churn_sql import CHURN_FEATURES
from martwright.queries.revenue_sql import DELIVERED_ORDERS

ORDER_STATUS = """
    SELECT * EXCLUDE (update_id, updated_at, received_at), update_id, updated_at,
           count(DISTINCT update_id) OVER (PARTITION BY order_id) AS versions,
           bool_or(order_status = 'delivered') OVER (PARTITION BY order_id) AS ever_delivered
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

MONTHLY_GMV = f"""
    SELECT order_month, sum(copies)::BIGINT AS payment_rows, sum(amount * copies)::DOUBLE AS gmv,
           count(*) AS distinct_payments, sum(amount)::DOUBLE AS distinct_gmv
    FROM (
        SELECT order_id, payment_sequential, coalesce(payment_value, 0) AS amount,
               count(*) AS copies
        FROM order_payments GROUP BY ALL
    ) JOIN ({DELIVERED_ORDERS}) USING (order_id) GROUP BY order_month
"""

CUSTOMER_VALUE = f"""
    SELECT customer_unique_id, last_order, frequency, monetary, recency_days, clv_proxy, churned
    FROM ({CHURN_FEATURES})
"""
