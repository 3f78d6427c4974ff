"""Reports on customer accounts and on unique customers, who may have several accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, months_between

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.numbers import percent
from tallyhouse.marketplace.tables import (
    Marketplace,
    money_sum,
    money_sum_or_zero,
    sum_payments_by_order,
    purchase_month,
)

PERSON_KEY = "customer_unique_id"
# The order count and total spend a customer must exceed to be loyal and high-value, respectively.
LOYAL_ORDER_THRESHOLD = 2
HIGH_VALUE_THRESHOLD = 5000


def repeat_customers(
    shop: Marketplace, more_than: int = LOYAL_ORDER_THRESHOLD
) -> DataFrame:
    """Return accounts with more than `more_than` orders, sorted by order count descending."""
    loyal_df = _count_orders_per_account(shop).filter(col("n_orders") > more_than)
    return loyal_df.orderBy(desc("n_orders"), "customer_id")


def find_repeat_customers(
    shop: Marketplace, more_than: int = LOYAL_ORDER_THRESHOLD
) -> DataFrame:
    """Return unique customers with more than `more_than` orders across all their accounts."""
    return (
        _count_orders_per_account(shop)
        .join(get_identified_accounts(shop), "customer_id")
        .groupBy(PERSON_KEY)
        .agg(F.sum("n_orders").alias("n_orders"), count("*").alias("n_accounts"))
        .filter(col("n_orders") > more_than)
    )


def high_value_customers(
    shop: Marketplace, more_than: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return unique customers whose total spend exceeds `more_than`, highest first."""
    return (
        shop.orders_with(sum_payments_by_order(shop))
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("amount"))
        .join(shop.accounts, "customer_id")
        .groupBy(PERSON_KEY)
        .agg(money_sum("amount").alias("total_spent"))
        .filter(col("total_spent") > more_than)
        .orderBy(desc("total_spent"), PERSON_KEY)
    )


def customer_rfm(shop: Marketplace) -> DataFrame:
    """Compute each customer's recency, frequency and spend as of the dataset's latest purchase."""
    last_purchase = F.max("order_purchase_timestamp")
    as_of = shop.orders.agg(last_purchase).scalar()
    return (
        shop.orders_with(sum_payments_by_order(shop), how="left")
        .groupBy("customer_id")
        .agg(
            last_purchase.alias("last_purchase"),
            count("*").alias("n_orders"),
            money_sum("amount").alias("amount"),
        )
        .join(get_identified_accounts(shop), "customer_id")
        .groupBy(PERSON_KEY)
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("n_orders").alias("n_orders"),
            money_sum_or_zero("amount").alias("total_spent"),
        )
        .select(
            PERSON_KEY,
            days_between("last_purchase", as_of).alias("recency_days"),
            "n_orders",
            "total_spent",
            (col("n_orders") > LOYAL_ORDER_THRESHOLD).alias("is_loyal"),
            (col("total_spent") > HIGH_VALUE_THRESHOLD).alias("is_high_value"),
        )
    )


def compute_cohort_retention(shop: Marketplace) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    customer_window = Window.partitionBy(PERSON_KEY)
    cohort_window = Window.partitionBy("cohort")
    # Both windows run over partitions already reduced to one row per month.
    return (
        shop.orders.select("customer_id", purchase_month())
        .dropna()
        .distinct()
        .join(get_identified_accounts(shop), "customer_id")
        .select(PERSON_KEY, "month_start")
        .distinct()
        .withColumn("cohort", F.min("month_start").over(customer_window))
        .withColumn("months_later", months_between("month_start", "cohort").cast("int"))
        .groupBy("cohort", "months_later")
        .agg(count("*").alias("n_buyers"))
        .withColumn(
            "retained_pct",
            percent(col("n_buyers"), F.max("n_buyers").over(cohort_window)),
        )
    )


def get_identified_accounts(shop: Marketplace) -> DataFrame:
    """Return accounts with a non-null `customer_unique_id`."""
    return shop.accounts.filter(col(PERSON_KEY).isNotNull())


def _count_orders_per_account(shop: Marketplace) -> DataFrame:
    return (
        shop.clustered("shop_orders", "customer_id")
        .per_key(count("*").alias("n_orders"))
        .rows
    )
