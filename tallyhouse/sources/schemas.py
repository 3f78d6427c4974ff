"""Schema definitions for the input tables."""

from collections.abc import Mapping

# Credit application features, in the order they appear on the application form.
CREDIT_FEATURES = (
    "external_risk_estimate",
    "m_since_oldest_trade_open",
    "m_since_most_recent_trade_open",
    "average_m_in_file",
    "num_satisfactory_trades",
    "num_trades_60_ever_2_derog_pub_rec",
    "num_trades_90_ever_2_derog_pub_rec",
    "percent_trades_never_delq",
    "m_since_most_recent_delq",
    "max_delq_2_public_rec_last_12m",
    "max_delq_ever",
    "num_total_trades",
    "num_trades_open_in_last_12m",
    "percent_install_trades",
    "num_revolving_trades_w_balance",
    "num_install_trades_w_balance",
    "m_since_most_recent_inq_excl_7days",
    "num_inq_last_6m",
    "num_inq_last_6m_excl_7days",
    "net_fraction_revolving_burden",
    "net_fraction_install_burden",
    "num_bank_2_natl_trades_w_high_utilization",
    "percent_trades_w_balance",
)

# Use decimals for monetary values so that sums do not depend on task completion order.
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_ORDER = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_delivered_customer_date": "timestamp_ntz",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "shop_orders": _ORDER,
    "shop_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "price": MONEY,
        "freight_value": MONEY,
    },
    "shop_products": {"product_id": "string", "product_category_name": "string"},
    "shop_sellers": {
        "seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "shop_customers": {"customer_id": "string", "customer_unique_id": "string"},
    "shop_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_value": "string",
    },
    "shop_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "shop_order_updates": {
        "update_id": "bigint",
        **_ORDER,
        "exported_at": "timestamp_ntz",
    },
    "passengers": {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sibsp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
    "credit_applications": {
        "application_id": "bigint",
        "risk_performance": "string",
        **dict.fromkeys(CREDIT_FEATURES, "double"),
    },
    "credit_uploads": {
        "upload_id": "bigint",
        "uploaded_at": "timestamp_ntz",
        "file_name": "string",
        "csv_text": "string",
    },
    "credit_form_fields": {
        "feature": "string",
        "feature_no": "int",
        "min_value": "double",
        "max_value": "double",
        "default_value": "double",
    },
}


def schema_to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
