"""Schemas for the raw exports, warehouse tables and result files."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
TIME = "timestamp_ntz"

ORDERS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": TIME,
    "order_approved_at": TIME,
    "order_delivered_carrier_date": TIME,
    "order_delivered_customer_date": TIME,
    "order_estimated_delivery_date": TIME,
}
ITEMS = {
    "order_id": "string",
    "order_item_id": "bigint",
    "product_id": "string",
    "seller_id": "string",
    "shipping_limit_date": TIME,
    "price": MONEY,
    "freight_value": MONEY,
}
PAYMENTS = {
    "order_id": "string",
    "payment_sequential": "bigint",
    "payment_type": "string",
    "payment_installments": "bigint",
    "payment_value": MONEY,
}
REVIEWS = {
    "review_id": "string",
    "order_id": "string",
    "review_score": "bigint",
    "review_comment_title": "string",
    "review_comment_message": "string",
    "review_creation_date": TIME,
    "review_answer_timestamp": TIME,
}
CUSTOMERS = {
    "customer_id": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "string",
    "customer_city": "string",
    "customer_state": "string",
}
SELLERS = {
    "seller_id": "string",
    "seller_zip_code_prefix": "string",
    "seller_city": "string",
    "seller_state": "string",
}
PRODUCTS = {
    "product_id": "string",
    "product_category_name": "string",
    "product_weight_g": "bigint",
    "product_length_cm": "bigint",
    "product_height_cm": "bigint",
    "product_width_cm": "bigint",
}
ORDER_UPDATES = {
    "update_id": "bigint",
    **ORDERS,
    "updated_at": TIME,
    "received_at": TIME,
}
ORDER_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
HOLIDAYS = {"holiday_date": "date", "holiday_name": "string"}
PARTNER_SALES = {
    "report_id": "bigint",
    "customer_state": "string",
    "sales_date": "date",
    "gmv": MONEY,
}

WAREHOUSE_INPUTS = {
    "market_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
}
EXPORTS = {
    **WAREHOUSE_INPUTS,
    "order_updates": ORDER_UPDATES,
    "order_csv_lines": ORDER_LINES,
    "holidays": HOLIDAYS,
    "partner_sales": PARTNER_SALES,
}

ORDER_FACT = {
    **ORDERS,
    "customer_unique_id": "string",
    "customer_state": "string",
    "customer_city": "string",
    "item_count": "bigint",
    "total_price": MONEY_TOTAL,
    "total_freight": MONEY_TOTAL,
    "seller_id": "string",
    "payment_value": MONEY_TOTAL,
    "payment_type": "string",
    "installments": "bigint",
    "avg_review_score": "double",
    "order_month": "string",
    "order_year": "bigint",
    "order_quarter": "bigint",
    "delivery_days": "bigint",
    "freight_ratio": "double",
    "is_delivered": "bigint",
}
RFM_SEGMENTS = {
    "customer_unique_id": "string",
    "last_order": TIME,
    "frequency": "bigint",
    "monetary": MONEY_TOTAL,
    "recency_days": "bigint",
    "clv_proxy": "double",
    "r_score": "bigint",
    "f_score": "bigint",
    "m_score": "bigint",
    "rfm_score": "bigint",
    "segment": "string",
}
MONTHLY_REVENUE = {
    "order_month": "string",
    "order_count": "bigint",
    "unique_customers": "bigint",
    "gmv": MONEY_TOTAL,
    "avg_order_value": "double",
    "avg_review": "double",
    "avg_freight": "double",
    "gmv_lag1": MONEY_TOTAL,
    "mom_growth": "double",
    "gmv_3m_avg": "double",
}
CATEGORY_PROFITABILITY = {
    "product_category_name": "string",
    "total_revenue": MONEY_TOTAL,
    "total_freight": MONEY_TOTAL,
    "order_count": "bigint",
    "net_revenue": MONEY_TOTAL,
    "margin_pct": "double",
}

WAREHOUSE_TABLES = {
    "fact_orders": ORDER_FACT,
    "rfm_segments": RFM_SEGMENTS,
    "fct_monthly_revenue": MONTHLY_REVENUE,
    "fct_category_profitability": CATEGORY_PROFITABILITY,
    "dim_customers": CUSTOMERS,
    "dim_sellers": SELLERS,
    "dim_products": PRODUCTS,
}

RESULT_FILES = {
    "forecast": {
        "ds": "date",
        "yhat": "double",
        "yhat_lower": "double",
        "yhat_upper": "double",
        "actual": "double",
        "model": "string",
        "mape": "double",
        "is_forecast": "bigint",
    },
    "churn_predictions": {
        **RFM_SEGMENTS,
        "avg_order_value": "double",
        "freight_ratio": "double",
        "avg_review": "double",
        "n_orders": "bigint",
        "churned": "bigint",
        "churn_probability": "double",
        "churn_risk": "string",
    },
    "feature_importance": {"feature": "string", "importance": "double"},
    "profitability_category": {
        **CATEGORY_PROFITABILITY,
        "rank": "bigint",
        "revenue_share": "double",
    },
    "profitability_sellers": {
        "seller_id": "string",
        "gmv": MONEY_TOTAL,
        "orders": "bigint",
        "avg_review": "double",
        "avg_freight_ratio": "double",
        "customers": "bigint",
        "seller_state": "string",
        "avg_order_value": "double",
        "freight_cost_est": "double",
        "net_revenue_est": "double",
        "margin_pct_est": "double",
        "tier": "string",
    },
    "profitability_states": {
        "customer_state": "string",
        "total_orders": "bigint",
        "avg_freight": "double",
        "avg_order_value": "double",
        "avg_delivery_days": "double",
        "freight_pct": "double",
    },
    "cohort_retention": {
        "Cohort": "string",
        **{f"M+{period}": "double" for period in range(7)},
    },
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )
