"""DuckDB reference SQL for the churn queries that do not require a model.

Expects views named after the raw tables.
"""

from martwright.queries.customers_sql import (
    ORDERS_AFTER_CUTOFF,
    ORDERS_BY_CUTOFF,
    RFM_AT_CUTOFF,
    RFM_SEGMENTS,
)
from martwright.queries.revenue_sql import DELIVERED_ORDERS

CHURN_FEATURES = f"""
    SELECT rfm.*, coalesce(mean_payment, monetary) AS avg_order_value,
           coalesce(mean_ratio, 0.1) AS freight_ratio, avg_review, n_orders,
           (recency_days > 180)::BIGINT AS churned
    FROM ({RFM_SEGMENTS}) rfm JOIN (
        SELECT customer_unique_id, avg(payment_value)::DOUBLE AS mean_payment,
               avg(freight_ratio) AS mean_ratio, avg(avg_review_score) AS avg_review,
               count(*) AS n_orders
        FROM ({DELIVERED_ORDERS}) GROUP BY ALL
    ) USING (customer_unique_id)
"""

GMV_BY_BUYER_STANDING = f"""
    WITH gaps AS (
        SELECT *,
               order_purchase_timestamp - lag(order_purchase_timestamp) OVER by_time AS gap,
               row_number() OVER by_time AS nth
        FROM ({DELIVERED_ORDERS})
        WINDOW by_time AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp)
    ),
    placed AS (
        SELECT *,
               first(gap) OVER (PARTITION BY customer_unique_id, order_month ORDER BY nth) AS idle
        FROM gaps
    )
    SELECT order_month,
           CASE WHEN idle IS NULL THEN 'new'
                WHEN idle >= INTERVAL 181 DAYS THEN 'won_back'
                ELSE 'retained' END AS standing,
           count(DISTINCT customer_unique_id) AS customers,
           count(*) AS order_count,
           coalesce(sum(payment_value), 0)::DOUBLE AS gmv,
           gmv / nullif(sum(sum(payment_value)) OVER (PARTITION BY order_month), 0) * 100
               AS gmv_share
    FROM placed
    GROUP BY order_month, standing
"""

CHURN_FORWARD_FEATURES = f"""
    SELECT customer_unique_id, recency_days, frequency, monetary, avg_order_value,
           coalesce(mean_ratio, 0.1) AS freight_ratio, clv_proxy,
           (customer_unique_id NOT IN (
               SELECT customer_unique_id FROM ({ORDERS_AFTER_CUTOFF})
               WHERE order_purchase_timestamp <= TIMESTAMP '2018-08-31'
           ))::BIGINT AS churned
    FROM ({RFM_AT_CUTOFF}) JOIN (
        SELECT customer_unique_id, avg(freight_ratio) AS mean_ratio,
               coalesce(sum(payment_value)::DOUBLE / count(payment_value), 0) AS avg_order_value
        FROM ({ORDERS_BY_CUTOFF}) GROUP BY ALL
    ) USING (customer_unique_id)
"""

CHURN_FEATURE_AUC = f"""
    WITH names(feature) AS (
        VALUES ('recency_days'), ('frequency'), ('monetary'), ('avg_order_value'),
               ('freight_ratio'), ('clv_proxy')
    ), stacked AS (
        SELECT churned, feature, printf('%.8e', value::DOUBLE)::DOUBLE AS value
        FROM (
            UNPIVOT ({CHURN_FORWARD_FEATURES}) ON COLUMNS(* EXCLUDE (customer_unique_id, churned))
            INTO NAME feature VALUE value
        )
    ), ranked AS (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM stacked WINDOW ascending AS (PARTITION BY feature ORDER BY value)
    )
    SELECT feature, count(*) FILTER (churned = 1) AS churned_customers,
           count(*) FILTER (churned = 0) AS retained_customers,
           (sum(mid_rank * churned) - churned_customers * (churned_customers + 1) / 2)
               / nullif(churned_customers * retained_customers, 0) AS roc_auc
    FROM names LEFT JOIN ranked USING (feature) GROUP BY feature
"""

CHURN_RULE_REPORT = f"""
    WITH buyers AS (
        SELECT churned, (recency_days > 180)::INT AS guess FROM ({CHURN_FORWARD_FEATURES})
    ), counts AS (
        SELECT class_name,
               (SELECT count(*) FROM buyers WHERE churned = class) AS support,
               (SELECT count(*) FROM buyers WHERE guess = class) AS predicted,
               (SELECT count(*) FROM buyers WHERE churned = class AND guess = class) AS correct
        FROM (VALUES ('Retained', 0), ('Churned', 1)) t(class_name, class)
    ), classes AS (
        SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p,
               coalesce(correct / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM counts
    ), weighted AS (
        SELECT *, 1 AS weight FROM classes
        UNION ALL SELECT * REPLACE ('macro avg' AS class_name), 1 FROM classes
        UNION ALL SELECT * REPLACE ('weighted avg' AS class_name), support FROM classes
    )
    SELECT class_name, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted,
           sum(correct)::BIGINT AS correct,
           sum(p * weight) / greatest(sum(weight), 1) AS "precision",
           sum(r * weight) / greatest(sum(weight), 1) AS recall,
           sum(f * weight) / greatest(sum(weight), 1) AS f1,
           (SELECT coalesce(avg((churned = guess)::INT), 0) FROM buyers) AS accuracy
    FROM weighted GROUP BY class_name
"""

CHURN_RATE_HISTORY = f"""
    WITH purchases AS (
        SELECT customer_unique_id, order_purchase_timestamp AS bought FROM ({DELIVERED_ORDERS})
    ), snapshots AS (
        SELECT unnest(generate_series(
                   date_trunc('month', min(bought)) + INTERVAL 1 MONTH,
                   date_trunc('month', max(bought)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH
               )) AS taken
        FROM purchases
    ), standing AS (
        SELECT taken, customer_unique_id,
               floor((epoch_us(taken) - epoch_us(max(bought))) / 86400e6) > 180 AS churned
        FROM snapshots JOIN purchases ON bought < taken GROUP BY taken, customer_unique_id
    ), compared AS (
        SELECT *, lag(churned) OVER (PARTITION BY customer_unique_id ORDER BY taken) AS was_churned
        FROM standing
    )
    SELECT taken::DATE AS snapshot, count(*) AS customers,
           count(*) FILTER (churned) AS churned_customers,
           count(*) FILTER (churned) / count(*) * 100 AS churn_rate,
           count(*) FILTER (was_churned IS NULL) AS new_customers,
           count(*) FILTER (was_churned AND NOT churned) AS won_back
    FROM compared GROUP BY taken
"""

REPURCHASE_SURVIVAL = f"""
    WITH days AS (
        SELECT DISTINCT customer_unique_id, order_purchase_timestamp::DATE AS bought
        FROM ({DELIVERED_ORDERS}) WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01'
    ),
    waits AS (
        SELECT if(row_number() OVER by_day = 1, 'first', 'repeat') AS buyer_type,
               lead(bought) OVER by_day AS back,
               coalesce(back, DATE '2018-08-31') - bought AS idle_days
        FROM days WINDOW by_day AS (PARTITION BY customer_unique_id ORDER BY bought)
    ),
    lengths AS (
        SELECT buyer_type, idle_days,
               (SELECT count(*) FROM waits longer
                WHERE longer.buyer_type = own.buyer_type AND longer.idle_days >= own.idle_days)
                   AS at_risk,
               count(back) AS returned, count(*) - count(back) AS still_open
        FROM waits own GROUP BY buyer_type, idle_days
    )
    SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY buyer_type ORDER BY idle_days)
                  AS survival
    FROM lengths
"""

LATE_DELIVERY_OUTCOMES = f"""
    WITH delivered AS ({DELIVERED_ORDERS}),
    judged AS (
        SELECT *,
               CASE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
                    WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown'
               END AS punctuality,
               order_purchase_timestamp <= TIMESTAMP '2018-03-04' AS observed,
               EXISTS (
                   FROM delivered later
                   WHERE later.customer_unique_id = own.customer_unique_id
                     AND later.order_purchase_timestamp > own.order_purchase_timestamp
                     AND later.order_purchase_timestamp
                         < own.order_purchase_timestamp + INTERVAL 181 DAYS
               ) AS followed
        FROM delivered own WHERE customer_state NOTNULL
    )
    SELECT customer_state, punctuality, count(*) AS order_count,
           coalesce(sum(payment_value), 0)::DOUBLE AS gmv, avg(avg_review_score) AS avg_review,
           count(*) FILTER (observed) AS observed_orders,
           count(*) FILTER (observed AND followed) AS followed_orders,
           followed_orders / nullif(observed_orders, 0) * 100 AS repurchase_rate
    FROM judged GROUP BY customer_state, punctuality
"""

_FEATURE_COLUMNS = (
    "recency_days, frequency, monetary, avg_order_value, freight_ratio, clv_proxy"
)

CHURN_FEATURE_DRIFT = f"""
    WITH sides AS (
        SELECT true AS is_baseline, {_FEATURE_COLUMNS} FROM ({CHURN_FORWARD_FEATURES})
        UNION ALL SELECT false, {_FEATURE_COLUMNS} FROM ({CHURN_FEATURES})
    ),
    amounts AS (
        SELECT is_baseline, feature, printf('%.8e', amount)::DOUBLE AS amount
        FROM (SELECT is_baseline, coalesce(COLUMNS(* EXCLUDE is_baseline), 0)::DOUBLE FROM sides)
        UNPIVOT (amount FOR feature IN ({_FEATURE_COLUMNS}))
    ),
    deciles AS (
        SELECT feature, list(amount ORDER BY amount) AS ranked FROM amounts
        WHERE is_baseline GROUP BY feature
    ),
    cuts AS (
        SELECT feature, [ranked[(k * len(ranked) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM deciles
    ),
    counts AS (
        SELECT feature, 1 + len([edge FOR edge IN edges IF edge < amount]) AS bin,
               count(*) FILTER (is_baseline) AS baseline_customers,
               count(*) FILTER (NOT is_baseline) AS current_customers
        FROM amounts JOIN cuts USING (feature) GROUP BY 1, 2
    ),
    shares AS (
        SELECT *, greatest(baseline_customers / sum(baseline_customers) OVER own, 0.0001) AS b,
               greatest(current_customers / sum(current_customers) OVER own, 0.0001) AS c,
               (c - b) * ln(c / b) AS bin_psi
        FROM counts WINDOW own AS (PARTITION BY feature)
    )
    SELECT * EXCLUDE (b, c), sum(bin_psi) OVER (PARTITION BY feature) AS feature_psi FROM shares
"""
