"""Counts, sums, means and quantiles per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    weekday,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import percent, truncated_mean
from tallyhouse.marketplace.sql import AMOUNT, MONTH, WHOLE_DAYS
from tallyhouse.marketplace.tables import (
    Marketplace,
    delay_days,
    money_sum,
    purchase_month,
)
from tallyhouse.operators.columns import cast_columns
from tallyhouse.operators.quantiles import QUARTILES, grouped_quantiles
from tallyhouse.sources.tables import read_table


def sellers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers per state."""
    sellers = read_table(spark, data_dir, "shop_sellers")
    return sellers.groupBy("seller_state").agg(count("*").alias("n_sellers"))


SELLERS_PER_STATE = (
    "SELECT seller_state, count(*) AS n_sellers FROM shop_sellers GROUP BY ALL"
)


def comments_per_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and non-null comments per review score."""
    by_score = read_table(spark, data_dir, "shop_reviews").groupBy("review_score")
    return by_score.agg(
        count("*").alias("n_reviews"),
        count("review_comment_message").alias("n_comments"),
    )


COMMENTS_PER_SCORE = """
    SELECT review_score, count(*) AS n_reviews, count(review_comment_message) AS n_comments
    FROM shop_reviews GROUP BY ALL
"""


def seller_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of distinct products sold and total revenue per seller."""
    by_seller = read_table(spark, data_dir, "shop_order_items").groupBy("seller_id")
    return by_seller.agg(
        count_distinct("product_id").alias("n_products"),
        money_sum("price").alias("revenue"),
    )


SELLER_PRODUCT_COUNTS = """
    SELECT seller_id, count(DISTINCT product_id) AS n_products, sum(price)::DECIMAL(28,2) AS revenue
    FROM shop_order_items GROUP BY ALL
"""


def revenue_per_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts per payment type."""
    payments = Marketplace.from_folder(spark, data_dir).payments
    return payments.groupBy("payment_type").agg(money_sum("amount").alias("takings"))


REVENUE_PER_PAYMENT_TYPE = f"""
    SELECT payment_type, sum({AMOUNT})::DECIMAL(28,2) AS takings FROM shop_payments GROUP BY ALL
"""


def mean_freight_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean freight value per seller."""
    by_seller = read_table(spark, data_dir, "shop_order_items").groupBy("seller_id")
    return by_seller.agg(avg(col("freight_value").cast("double")).alias("avg_freight"))


MEAN_FREIGHT_PER_SELLER = """
    SELECT seller_id, avg(freight_value) AS avg_freight FROM shop_order_items GROUP BY ALL
"""


def delivery_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delivery time per purchase month, truncated to whole days."""
    avg_days = truncated_mean(F.sum(delay_days()), count(delay_days()))
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.groupBy(purchase_month()).agg(avg_days.alias("avg_days"))


DELIVERY_DAYS_BY_MONTH = f"""
    SELECT {MONTH} AS month_start, {WHOLE_DAYS} AS avg_days FROM shop_orders GROUP BY ALL
"""


def orders_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by purchase weekday (Monday = 0) and hour."""
    purchased_at = col("order_purchase_timestamp")
    return (
        read_table(spark, data_dir, "shop_orders")
        .groupBy(
            weekday(purchased_at).alias("weekday"), hour(purchased_at).alias("hour")
        )
        .agg(count("*").alias("n_orders"))
    )


ORDERS_BY_WEEKDAY_AND_HOUR = """
    SELECT (isodow(order_purchase_timestamp) - 1)::INT AS weekday,
           hour(order_purchase_timestamp)::INT AS hour, count(*) AS n_orders
    FROM shop_orders GROUP BY ALL
"""


def persons_with_several_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one account."""
    by_customer = read_table(spark, data_dir, "shop_customers").groupBy(
        "customer_unique_id"
    )
    counts = by_customer.agg(count("customer_unique_id").alias("n_accounts"))
    return counts.filter(col("n_accounts") > 1)


PERSONS_WITH_SEVERAL_ACCOUNTS = """
    SELECT customer_unique_id, count(*) AS n_accounts FROM shop_customers
    WHERE customer_unique_id IS NOT NULL GROUP BY ALL HAVING n_accounts > 1
"""


def payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the payment amount per payment type."""
    payments = Marketplace.from_folder(spark, data_dir).payments
    quartiles = grouped_quantiles(payments, "amount", ["payment_type"], QUARTILES)
    return cast_columns(quartiles, dict.fromkeys(QUARTILES, "double"))


PAYMENT_QUARTILES = f"""
    SELECT payment_type, count(*) AS n, quantile_cont(amount, 0.25) AS q1, median(amount) AS median,
           quantile_cont(amount, 0.75) AS q3
    FROM (SELECT payment_type, {AMOUNT}::DOUBLE AS amount FROM shop_payments)
    WHERE amount IS NOT NULL GROUP BY ALL
"""


def monthly_share_of_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly percentage of reviews with a score of 2 or less."""
    is_low_score = col("review_score") <= 2
    return (
        read_table(spark, data_dir, "shop_reviews")
        .groupBy(month_start("review_answer_timestamp").alias("month_start"))
        .agg(percent(count_if(is_low_score), count("*")).alias("bad_pct"))
    )


MONTHLY_SHARE_OF_BAD_REVIEWS = """
    SELECT date_trunc('month', review_answer_timestamp)::DATE AS month_start,
           100 * avg(if(review_score <= 2, 1, 0)) AS bad_pct
    FROM shop_reviews GROUP BY ALL
"""
