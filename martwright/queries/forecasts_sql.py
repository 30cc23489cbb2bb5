"""DuckDB reference SQL for the forecast inputs.

Expects views named after the raw tables. The model fits are validated against a general
least-squares solver applied to these series.
"""

from martwright.queries.revenue_sql import DELIVERED_ORDERS

GMV_SERIES = f"""
    SELECT {{key}} AS series, (order_month || '-01')::DATE AS ds,
           coalesce(sum(payment_value), 0)::DOUBLE AS actual
    FROM ({DELIVERED_ORDERS}) WHERE series IS NOT NULL GROUP BY ALL
"""

TOTAL_SERIES = GMV_SERIES.format(key="'total'")
STATE_SERIES = GMV_SERIES.format(key="customer_state")
SELLER_SERIES = GMV_SERIES.format(key="seller_id")

CATEGORY_SERIES = f"""
    SELECT product_category_name AS series, (order_month || '-01')::DATE AS ds,
           coalesce(sum(price), 0)::DOUBLE AS actual
    FROM order_items JOIN products USING (product_id) JOIN ({DELIVERED_ORDERS}) USING (order_id)
    WHERE series IS NOT NULL GROUP BY ALL
"""

HOLIDAY_REGRESSORS = f"""
    WITH past AS (SELECT ds FROM ({TOTAL_SERIES})), calendar AS (
        SELECT ds, 0::BIGINT AS is_forecast FROM past
        UNION ALL
        SELECT ((SELECT max(ds) FROM past) + to_months(step::INT))::DATE, 1 FROM range(1, 7) t(step)
    )
    SELECT ds, holiday_name, count(*) FILTER (holiday_date = ds) AS on_ds,
           count(*) FILTER (date_trunc('month', holiday_date) = ds) AS days_in_month, is_forecast
    FROM calendar, holidays WHERE ds IS NOT NULL GROUP BY ds, holiday_name, is_forecast
"""
