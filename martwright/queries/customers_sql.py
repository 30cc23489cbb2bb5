"""DuckDB reference SQL for the segment and cohort queries.

Expects views named after the raw tables.
"""

from martwright.queries.revenue_sql import DELIVERED_ORDERS

RFM_AT_SNAPSHOT = """
    WITH buyers AS (
        SELECT customer_unique_id, max(order_purchase_timestamp) AS last_order,
               count(*) AS frequency, coalesce(sum(payment_value), 0)::DOUBLE AS monetary,
               floor((epoch_us(TIMESTAMP '{snapshot}') - epoch_us(last_order)) / 86400e6)::BIGINT
                   AS recency_days,
               monetary * frequency / nullif(recency_days + 1, 0) AS clv_proxy
        FROM ({orders}) GROUP BY customer_unique_id
    ), placed AS (
        SELECT *, greatest(count(*) OVER () - 1, 1) AS gaps,
               rank() OVER (ORDER BY recency_days) AS r,
               row_number() OVER (ORDER BY frequency, customer_unique_id) AS f,
               row_number() OVER (ORDER BY monetary, customer_unique_id) AS m
        FROM buyers
    )
    SELECT * EXCLUDE (gaps, r, f, m),
           6 - greatest(1, ceil(5 * (r - 1) / gaps))::BIGINT AS r_score,
           greatest(1, ceil(5 * (f - 1) / gaps))::BIGINT AS f_score,
           greatest(1, ceil(5 * (m - 1) / gaps))::BIGINT AS m_score,
           r_score + f_score + m_score AS rfm_score,
           CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
                WHEN r_score >= 3 THEN 'Potential Loyalists'
                WHEN f_score >= 3 THEN 'At-Risk'
                WHEN r_score = 1 AND f_score = 1 THEN 'Lost' ELSE 'Others' END AS segment
    FROM placed
"""

ORDERS_BY_CUTOFF = (
    f"{DELIVERED_ORDERS} AND order_purchase_timestamp <= TIMESTAMP '2018-03-04'"
)
ORDERS_AFTER_CUTOFF = (
    f"{DELIVERED_ORDERS} AND order_purchase_timestamp > TIMESTAMP '2018-03-04'"
)

RFM_SEGMENTS = RFM_AT_SNAPSHOT.format(snapshot="2018-08-31", orders=DELIVERED_ORDERS)
RFM_AT_CUTOFF = RFM_AT_SNAPSHOT.format(snapshot="2018-03-04", orders=ORDERS_BY_CUTOFF)

SEGMENT_DISTRIBUTION = f"""
    SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () * 100 AS share_pct,
           row_number() OVER (ORDER BY count(*) DESC, segment) AS place
    FROM ({RFM_SEGMENTS}) GROUP BY segment
"""

SEGMENT_MIGRATION = f"""
    SELECT from_segment, to_segment, count(*) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY from_segment) * 100 AS share_pct,
           coalesce(sum(spend), 0)::DOUBLE AS spend_since
    FROM (
        SELECT coalesce(past.segment, 'New') AS from_segment, now.segment AS to_segment, spend
        FROM ({RFM_SEGMENTS}) now
        LEFT JOIN ({RFM_AT_CUTOFF}) past USING (customer_unique_id)
        LEFT JOIN (
            SELECT customer_unique_id, sum(payment_value) AS spend
            FROM ({ORDERS_AFTER_CUTOFF}) GROUP BY ALL
        ) USING (customer_unique_id)
    ) GROUP BY from_segment, to_segment
"""

SEGMENT_CATEGORY_MARGIN = f"""
    SELECT *, (total_revenue - total_freight) / nullif(total_revenue, 0) * 100 AS margin_pct,
           total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY segment), 0) * 100
               AS revenue_share
    FROM (
        SELECT segment, product_category_name, count(DISTINCT customer_unique_id) AS customers,
               count(DISTINCT order_id) AS order_count,
               coalesce(sum(price), 0)::DOUBLE AS total_revenue,
               coalesce(sum(freight_value), 0)::DOUBLE AS total_freight
        FROM order_items
        JOIN products USING (product_id)
        JOIN ({DELIVERED_ORDERS}) USING (order_id)
        JOIN ({RFM_SEGMENTS}) USING (customer_unique_id)
        WHERE product_category_name IS NOT NULL GROUP BY ALL
    )
"""

COHORT_ORDERS = f"""
    SELECT *, date_diff('month', cohort_month, month) AS period
    FROM (
        SELECT customer_unique_id, payment_value, (order_month || '-01')::DATE AS month,
               (min(order_month) OVER (PARTITION BY customer_unique_id) || '-01')::DATE
                   AS cohort_month
        FROM ({DELIVERED_ORDERS})
    )
"""

COHORT_RETENTION = f"""
    WITH placed AS ({COHORT_ORDERS})
    SELECT *, round_even(cells.customers / cohort_size * 100 * 10, 0) / 10 AS retention_rate
    FROM (
        SELECT cohort_month, period, count(DISTINCT customer_unique_id) AS customers
        FROM placed GROUP BY ALL
    ) cells JOIN (
        SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
        FROM placed GROUP BY ALL
    ) USING (cohort_month)
"""

COHORT_MATRIX = f"""
    SELECT cohort_month::VARCHAR AS cohort,
           max(retention_rate) FILTER (period = 0) AS m0,
           max(retention_rate) FILTER (period = 1) AS m1,
           max(retention_rate) FILTER (period = 2) AS m2,
           max(retention_rate) FILTER (period = 3) AS m3,
           max(retention_rate) FILTER (period = 4) AS m4,
           max(retention_rate) FILTER (period = 5) AS m5,
           max(retention_rate) FILTER (period = 6) AS m6
    FROM ({COHORT_RETENTION}) GROUP BY cohort_month ORDER BY cohort_month DESC LIMIT 12
"""

RETENTION_SUMMARY = f"""
    SELECT count(*) AS cohorts, avg(m0) AS avg_m0, avg(m1) AS avg_m1, avg(m3) AS avg_m3
    FROM ({COHORT_MATRIX})
"""

COHORT_LIFETIME_VALUE = f"""
    WITH placed AS ({COHORT_ORDERS}), grid AS (
        SELECT cohort_month, cohort_size,
               unnest(generate_series(
                   0, date_diff('month', cohort_month, (SELECT max(month) FROM placed))
               )) AS period
        FROM (
            SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
            FROM placed GROUP BY ALL
        )
    ), cells AS (
        SELECT cohort_month, period, cohort_size, count(customer_unique_id) AS order_count,
               coalesce(sum(payment_value), 0) AS amount
        FROM grid LEFT JOIN placed USING (cohort_month, period) GROUP BY ALL
    )
    SELECT * EXCLUDE (amount), amount::DOUBLE AS gmv,
           (sum(amount) OVER ageing)::DOUBLE AS cumulative_gmv,
           (sum(amount) OVER ageing)::DOUBLE / cohort_size AS value_per_customer
    FROM cells WINDOW ageing AS (PARTITION BY cohort_month ORDER BY period)
"""

EXACT_CUSTOMER_REACH = f"""
    SELECT customer_state, grain, period, count(*) AS order_count,
           count(DISTINCT customer_unique_id) AS customers
    FROM (
        SELECT customer_state, customer_unique_id,
               unnest(['month', 'quarter', 'year', 'all']) AS grain,
               unnest([order_month, order_year || '-Q' || order_quarter,
                       order_year::VARCHAR, 'all'])
                   AS period
        FROM ({DELIVERED_ORDERS}) WHERE customer_state IS NOT NULL
    ) GROUP BY ALL
"""
