"""The category, seller and freight queries in DuckDB SQL, over views named after the raw tables."""

from martwright.queries.customers_sql import COHORT_MATRIX
from martwright.queries.revenue_sql import DELIVERED_ORDERS

CATEGORY_PROFITABILITY = """
    SELECT *, round_even(net_revenue / nullif(total_revenue, 0) * 100 * 10, 0) / 10 AS margin_pct
    FROM (
        SELECT product_category_name,
               coalesce(sum(price), 0)::DOUBLE AS total_revenue,
               coalesce(sum(freight_value), 0)::DOUBLE AS total_freight,
               count(DISTINCT order_id) AS order_count,
               (coalesce(sum(price), 0) - coalesce(sum(freight_value), 0))::DOUBLE AS net_revenue
        FROM order_items JOIN products USING (product_id)
        WHERE product_category_name IS NOT NULL GROUP BY product_category_name
    )
"""

CATEGORY_RANKING = f"""
    SELECT * EXCLUDE (place), floor(avg(place) OVER (PARTITION BY total_revenue))::BIGINT AS rank,
           round_even(total_revenue / nullif(sum(total_revenue) OVER (), 0) * 100 * 10, 0) / 10
               AS revenue_share
    FROM (
        SELECT *, row_number() OVER (ORDER BY total_revenue DESC) AS place
        FROM ({CATEGORY_PROFITABILITY})
    )
"""

TOP_MARGIN_CATEGORIES = f"""
    SELECT row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, product_category_name) AS place,
           product_category_name, total_revenue, margin_pct
    FROM ({CATEGORY_PROFITABILITY}) QUALIFY place <= 5
"""

SELLER_METRICS = f"""
    SELECT t.*, seller_state, gmv / t.orders AS avg_order_value,
           gmv * coalesce(avg_freight_ratio, 0.12) AS freight_cost_est,
           gmv - freight_cost_est AS net_revenue_est,
           round_even(net_revenue_est / nullif(gmv, 0) * 100 * 10, 0) / 10 AS margin_pct_est,
           CASE WHEN margin_pct_est <= 20 THEN 'Low' WHEN margin_pct_est <= 45 THEN 'Medium'
                WHEN margin_pct_est > 45 THEN 'High' END AS tier
    FROM (
        SELECT seller_id, coalesce(sum(payment_value), 0)::DOUBLE AS gmv, count(*) AS orders,
               avg(avg_review_score) AS avg_review, avg(freight_ratio) AS avg_freight_ratio,
               count(DISTINCT customer_unique_id) AS customers
        FROM ({DELIVERED_ORDERS}) WHERE seller_id IS NOT NULL GROUP BY seller_id
    ) t LEFT JOIN sellers s ON s.seller_id = t.seller_id
"""

SELLER_SCORECARD = (
    f"SELECT * FROM ({SELLER_METRICS}) ORDER BY gmv DESC, seller_id LIMIT 50"
)

MARGIN_SUMMARY = f"""
    SELECT max(margin_pct) AS best_margin,
           first(product_category_name ORDER BY margin_pct DESC, product_category_name)
               AS best_category,
           avg(margin_pct) AS avg_margin, min(margin_pct) AS worst_margin,
           (SELECT count(*) FROM ({SELLER_SCORECARD}) WHERE tier = 'High') AS high_tier_sellers
    FROM ({CATEGORY_PROFITABILITY}) WHERE margin_pct IS NOT NULL
"""

SELLER_LEADERBOARD = f"""
    SELECT row_number() OVER (ORDER BY gmv DESC, seller_id) AS place, seller_id,
           seller_id[1:8] || '...' AS seller_label, seller_state,
           'R$' || format('{{:,}}', round_even(gmv, 0)::BIGINT) AS gmv_label, s.orders,
           round_even(margin_pct_est, 0)::BIGINT || '%' AS margin_label, tier
    FROM ({SELLER_SCORECARD}) s QUALIFY place <= 20
"""

SELLER_TIERS_BY_STATE = f"""
    SELECT coalesce(seller_state, 'unknown') AS seller_state, count(*) AS seller_count,
           count(*) FILTER (tier = 'High') AS high_tier,
           count(*) FILTER (tier = 'Medium') AS medium_tier,
           count(*) FILTER (tier = 'Low') AS low_tier, count(*) FILTER (tier IS NULL) AS no_tier,
           sum(s.gmv) AS gmv, sum(s.net_revenue_est) AS net_revenue_est,
           first(seller_id ORDER BY s.gmv DESC, seller_id) AS top_seller_id
    FROM ({SELLER_METRICS}) s GROUP BY 1
"""

SELLER_MONTHLY_TREND = f"""
    SELECT *, lag(gmv) OVER months AS gmv_lag1,
           (gmv - lag(gmv) OVER months) / nullif(lag(gmv) OVER months, 0) * 100 AS mom_growth,
           (gmv + lag(gmv) OVER months + lag(gmv, 2) OVER months) / 3 AS gmv_3m_avg,
           rank() OVER (PARTITION BY order_month ORDER BY gmv DESC) AS month_rank
    FROM (
        SELECT seller_id, order_month, count(*) AS order_count,
               count(DISTINCT customer_unique_id) AS unique_customers,
               coalesce(sum(payment_value), 0)::DOUBLE AS gmv
        FROM ({DELIVERED_ORDERS}) WHERE seller_id IS NOT NULL GROUP BY ALL
    )
    WINDOW months AS (PARTITION BY seller_id ORDER BY order_month)
"""

SELLER_GMV_ALLOCATION = f"""
    WITH weights AS (
        SELECT order_id, seller_id,
               greatest(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0), 0) AS weight
        FROM order_items WHERE seller_id IS NOT NULL GROUP BY ALL
    ), shares AS (
        SELECT *, count(*) OVER whole AS sharing, sum(weight) OVER whole AS order_weight
        FROM weights WINDOW whole AS (PARTITION BY order_id)
    )
    SELECT s.seller_id, count(*) AS order_count, count(*) FILTER (sharing > 1) AS shared_orders,
           sum(coalesce(payment_value, 0)::DOUBLE
               * if(order_weight = 0, 1 / sharing, weight::DOUBLE / order_weight::DOUBLE))
               AS allocated_gmv,
           coalesce(sum(payment_value) FILTER (f.seller_id = s.seller_id), 0)::DOUBLE
               AS first_seller_gmv
    FROM shares s JOIN ({DELIVERED_ORDERS}) f ON f.order_id = s.order_id GROUP BY s.seller_id
"""

STATE_FREIGHT = f"""
    SELECT *, round_even(avg_freight / nullif(avg_order_value, 0) * 100 * 10, 0) / 10 AS freight_pct
    FROM (
        SELECT customer_state, count(*) AS total_orders,
               sum(total_freight)::DOUBLE / count(total_freight) AS avg_freight,
               sum(payment_value)::DOUBLE / count(payment_value) AS avg_order_value,
               avg(delivery_days) AS avg_delivery_days
        FROM ({DELIVERED_ORDERS}) WHERE customer_state IS NOT NULL GROUP BY customer_state
    )
"""

COSTLIEST_STATES = f"""
    SELECT *, row_number() OVER (ORDER BY freight_pct NULLS LAST, customer_state) AS chart_place
    FROM (
        SELECT row_number() OVER (ORDER BY freight_pct DESC NULLS LAST, customer_state) AS place,
               customer_state, freight_pct
        FROM ({STATE_FREIGHT}) QUALIFY place <= 15
    )
"""

FREIGHT_LANES = f"""
    WITH routed AS (
        SELECT seller_state, customer_state, i.order_id, price, freight_value, delivery_days,
               row_number() OVER (PARTITION BY i.order_id, seller_state) AS nth
        FROM order_items i
        JOIN sellers s ON s.seller_id = i.seller_id
        JOIN ({DELIVERED_ORDERS}) f ON f.order_id = i.order_id
        WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
    )
    SELECT seller_state, customer_state, count(*) AS item_count,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(price), 0)::DOUBLE AS total_price,
           coalesce(sum(freight_value), 0)::DOUBLE AS total_freight,
           total_freight / nullif(total_price, 0) * 100 AS freight_pct,
           avg(delivery_days) FILTER (nth = 1) AS avg_delivery_days
    FROM routed GROUP BY seller_state, customer_state
"""

PROFITABILITY_REPORT_SUMMARY = f"""
    SELECT 'profitability_category' AS report, count(*) AS row_count,
           first(product_category_name ORDER BY margin_pct DESC NULLS LAST, product_category_name)
               AS first_key,
           coalesce(sum(total_revenue), 0) AS control_total
    FROM ({CATEGORY_PROFITABILITY})
    UNION ALL
    SELECT 'profitability_sellers', count(*), first(seller_id ORDER BY gmv DESC, seller_id),
           coalesce(sum(gmv), 0)
    FROM ({SELLER_SCORECARD})
    UNION ALL
    SELECT 'profitability_states', count(*),
           first(customer_state ORDER BY freight_pct DESC NULLS LAST, customer_state),
           coalesce(sum(total_orders), 0)::DOUBLE
    FROM ({STATE_FREIGHT})
    UNION ALL
    SELECT 'cohort_retention', count(*), min(cohort), coalesce(sum(m1), 0) FROM ({COHORT_MATRIX})
"""
