"""The order and revenue queries in DuckDB SQL, over views named after the raw tables."""

EXACT_ORDER_FACT = """
    SELECT o.*, c.customer_unique_id, c.customer_state, c.customer_city,
           i.item_count, i.total_price, i.total_freight, i.seller_id,
           p.payment_value, p.payment_type, p.installments, r.avg_review_score,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
           year(order_purchase_timestamp) AS order_year,
           quarter(order_purchase_timestamp) AS order_quarter,
           floor(
               (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
               / 86400e6
           )::BIGINT AS delivery_days,
           i.total_freight::DOUBLE / nullif(i.total_price::DOUBLE, 0) AS freight_ratio,
           (order_status = 'delivered')::BIGINT AS is_delivered
    FROM market_orders o
    JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN (
        SELECT order_id, count(*) AS item_count,
               coalesce(sum(price), 0) AS total_price,
               coalesce(sum(freight_value), 0) AS total_freight,
               arg_min(seller_id, order_item_id) FILTER (seller_id IS NOT NULL) AS seller_id
        FROM order_items GROUP BY order_id
    ) i ON i.order_id = o.order_id
    LEFT JOIN (
        SELECT order_id, coalesce(sum(payment_value), 0) AS payment_value,
               arg_min(payment_type, payment_sequential)
                   FILTER (payment_type IS NOT NULL) AS payment_type,
               max(payment_installments) AS installments
        FROM order_payments GROUP BY order_id
    ) p ON p.order_id = o.order_id
    LEFT JOIN (
        SELECT order_id, avg(review_score) AS avg_review_score FROM order_reviews GROUP BY order_id
    ) r ON r.order_id = o.order_id
    WHERE order_status IN ('delivered', 'shipped')
"""

DELIVERED_ORDERS = f"SELECT * FROM ({EXACT_ORDER_FACT}) WHERE is_delivered = 1"

FACT_ORDERS = f"""
    SELECT * REPLACE (total_price::DOUBLE AS total_price, total_freight::DOUBLE AS total_freight,
                      payment_value::DOUBLE AS payment_value)
    FROM ({EXACT_ORDER_FACT})
"""

MONTHLY_REVENUE = f"""
    SELECT *, lag(gmv) OVER months AS gmv_lag1,
           (gmv - lag(gmv) OVER months) / nullif(lag(gmv) OVER months, 0) * 100 AS mom_growth,
           (gmv + lag(gmv) OVER months + lag(gmv, 2) OVER months) / 3 AS gmv_3m_avg
    FROM (
        SELECT order_month, count(*) AS order_count,
               count(DISTINCT customer_unique_id) AS unique_customers,
               coalesce(sum(payment_value), 0)::DOUBLE AS gmv,
               avg(payment_value)::DOUBLE AS avg_order_value,
               avg(avg_review_score) AS avg_review, avg(total_freight)::DOUBLE AS avg_freight
        FROM ({DELIVERED_ORDERS}) GROUP BY order_month
    )
    WINDOW months AS (ORDER BY order_month)
"""

GROWTH_DIRECTION = f"""
    SELECT order_month, mom_growth, if(mom_growth >= 0, 'positive', 'negative') AS direction
    FROM ({MONTHLY_REVENUE}) WHERE mom_growth IS NOT NULL
"""

ANNUAL_GROWTH = f"""
    WITH monthly AS (
        SELECT order_month[1:4]::BIGINT AS order_year, order_month[6:7] AS month, order_count, gmv
        FROM ({MONTHLY_REVENUE})
    ), years AS (
        SELECT order_year, count(*) AS months, sum(order_count)::BIGINT AS order_count,
               round(sum(gmv), 2) AS gmv
        FROM monthly GROUP BY order_year
    ), matched AS (
        SELECT now.order_year, round(sum(now.gmv), 2) AS gmv, round(sum(past.gmv), 2) AS past_gmv
        FROM monthly now
        JOIN monthly past ON past.order_year = now.order_year - 1 AND past.month = now.month
        GROUP BY now.order_year
    )
    SELECT y.*,
           (y.order_count - past.order_count) / past.order_count * 100 AS order_yoy,
           (y.gmv - past.gmv) / nullif(past.gmv, 0) * 100 AS gmv_yoy,
           (m.gmv - m.past_gmv) / nullif(m.past_gmv, 0) * 100 AS like_for_like_yoy,
           CASE WHEN y.order_year > base.order_year AND y.gmv > 0 AND base.gmv > 0
                THEN (pow(y.gmv / base.gmv, 1 / (y.order_year - base.order_year)) - 1) * 100
           END AS gmv_cagr
    FROM years y
    LEFT JOIN years past ON past.order_year = y.order_year - 1
    LEFT JOIN matched m ON m.order_year = y.order_year
    JOIN years base ON base.order_year = (SELECT min(order_year) FROM years)
"""

OVERVIEW_KPIS = f"""
    SELECT coalesce(sum(spend), 0)::DOUBLE AS total_gmv,
           coalesce(sum(placed), 0)::BIGINT AS total_orders, count(*) AS total_customers,
           avg((placed > 1)::INT) * 100 AS repeat_rate
    FROM (
        SELECT sum(payment_value) AS spend, count(*) AS placed
        FROM ({DELIVERED_ORDERS}) GROUP BY customer_unique_id
    )
"""

REVENUE_RECONCILIATION = f"""
    WITH sold AS (
        SELECT price, product_category_name AS category, order_status, c.customer_id
        FROM order_items i
        LEFT JOIN products p ON p.product_id = i.product_id
        LEFT JOIN market_orders o ON o.order_id = i.order_id
        LEFT JOIN customers c ON c.customer_id = o.customer_id
    ), counted AS (
        SELECT total_freight, payment_value,
               coalesce(payment_value, 0) - coalesce(total_price + total_freight, 0) AS gap
        FROM ({DELIVERED_ORDERS})
    ), steps(step_no, step, amount) AS (
        SELECT 1, 'category_revenue', sum(price) FROM sold WHERE category IS NOT NULL
        UNION ALL SELECT 2, 'uncategorised', sum(price) FROM sold WHERE category IS NULL
        UNION ALL SELECT 3, 'unknown_order', -sum(price) FROM sold WHERE order_status IS NULL
        UNION ALL SELECT 4, 'not_delivered', -sum(price) FROM sold WHERE order_status <> 'delivered'
        UNION ALL SELECT 5, 'unknown_customer', -sum(price) FROM sold
                  WHERE order_status = 'delivered' AND customer_id IS NULL
        UNION ALL SELECT 6, 'freight', sum(total_freight) FROM counted
        UNION ALL SELECT 7, 'overpaid', sum(gap) FROM counted WHERE gap > 0
        UNION ALL SELECT 8, 'underpaid', sum(gap) FROM counted WHERE gap < 0
        UNION ALL SELECT 9, 'delivered_gmv', sum(payment_value) FROM counted
    )
    SELECT step_no::BIGINT AS step_no, step, coalesce(amount, 0)::DOUBLE AS amount FROM steps
"""

PAYMENT_MISMATCHES = """
    WITH due AS (
        SELECT order_id, sum(amount * copies) AS amount, sum(amount) AS once
        FROM (
            SELECT order_id, order_item_id, count(*) AS copies,
                   coalesce(price, 0)::DECIMAL(20, 2) + coalesce(freight_value, 0) AS amount
            FROM order_items GROUP BY ALL
        ) GROUP BY order_id
    ), paid AS (
        SELECT order_id, sum(amount * copies) AS amount, sum(amount) AS once
        FROM (
            SELECT order_id, payment_sequential, count(*) AS copies,
                   coalesce(payment_value, 0) AS amount
            FROM order_payments GROUP BY ALL
        ) GROUP BY order_id
    )
    SELECT order_id, order_status,
           coalesce(due.amount, 0)::DOUBLE AS amount_due,
           coalesce(paid.amount, 0)::DOUBLE AS amount_paid,
           (coalesce(paid.amount, 0) - coalesce(due.amount, 0))::DOUBLE AS difference,
           CASE WHEN due.amount IS NULL THEN 'no_items'
                WHEN paid.amount IS NULL THEN 'no_payments'
                WHEN paid.amount > due.amount THEN 'overpaid' ELSE 'underpaid' END AS kind,
           abs(coalesce(paid.once, 0) - coalesce(due.once, 0)) <= 0.01 AS explained_by_repeats
    FROM due FULL JOIN paid USING (order_id) LEFT JOIN market_orders USING (order_id)
    WHERE abs(coalesce(paid.amount, 0) - coalesce(due.amount, 0)) > 0.01
"""
