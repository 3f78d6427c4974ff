"""Date, arithmetic, rounding and string expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, year

from tallyhouse.credit.sql import CLEANED_APPLICATIONS, build_feature_select_list
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import percent, rounded_percent
from tallyhouse.functions.text import first_character, percent_label
from tallyhouse.marketplace.sql import DELAY, MONTH
from tallyhouse.marketplace.tables import delay_days
from tallyhouse.operators import sql
from tallyhouse.operators.crosstabs import target_rate
from tallyhouse.operators.encoding import log1p_columns
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tallyhouse.sources.tables import read_table


def order_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar days from purchase to delivery for each order."""
    return read_table(spark, data_dir, "shop_orders").select("order_id", delay_days())


ORDER_DELAYS = f"SELECT order_id, {DELAY} AS delay_days FROM shop_orders"


def reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by the year and month they were answered."""
    answered_at = col("review_answer_timestamp")
    return (
        read_table(spark, data_dir, "shop_reviews")
        .groupBy(year(answered_at).alias("year"), month(answered_at).alias("month"))
        .agg(count("*").alias("n_reviews"))
    )


REVIEWS_PER_MONTH = """
    SELECT year(review_answer_timestamp)::INT AS year, month(review_answer_timestamp)::INT AS month,
           count(*) AS n_reviews
    FROM shop_reviews GROUP BY ALL
"""


def account_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cohort by its first purchase month."""
    by_account = read_table(spark, data_dir, "shop_orders").groupBy("customer_id")
    return by_account.agg(
        month_start(F.min("order_purchase_timestamp")).alias("cohort")
    )


ACCOUNT_COHORTS = (
    f"SELECT customer_id, min({MONTH}) AS cohort FROM shop_orders GROUP BY ALL"
)


def line_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's total charge, and freight as a percentage of that total."""
    freight = col("freight_value")
    charge = col("price") + freight
    return read_table(spark, data_dir, "shop_order_items").select(
        "order_id",
        "order_item_id",
        charge.alias("charge"),
        percent(freight, charge).alias("freight_pct"),
    )


LINE_CHARGES = """
    SELECT order_id, order_item_id, (price + freight_value)::DECIMAL(19,2) AS charge,
           100 * freight_value::DOUBLE / nullif(charge, 0) AS freight_pct
    FROM shop_order_items
"""


def log_transformed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log1p to the credit features without imputing missing values."""
    applications = read_table(spark, data_dir, "credit_applications").drop(
        "risk_performance"
    )
    return log1p_columns(applications, CREDIT_FEATURES)


LOG_TRANSFORMED_FEATURES = f"SELECT application_id, {build_feature_select_list('ln(1 + $)')} FROM {CLEANED_APPLICATIONS}"


def free_freight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's percentage of order lines with free shipping, to one decimal place."""
    free_pct = rounded_percent(count_if(col("freight_value") == 0), count("*"))
    lines = read_table(spark, data_dir, "shop_order_items")
    return lines.groupBy("seller_id").agg(free_pct.alias("free_pct"))


FREE_FREIGHT_SHARE = f"""
    SELECT seller_id,
           {sql.rounded_percent("count(*) FILTER (freight_value = 0)", "count(*)")} AS free_pct
    FROM shop_order_items GROUP BY ALL
"""


def passenger_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passenger's deck from the first character of the cabin."""
    deck = first_character(col("cabin")).alias("deck")
    return read_table(spark, data_dir, "passengers").select("passenger_id", deck)


PASSENGER_DECKS = "SELECT passenger_id, nullif(cabin[1], '') AS deck FROM passengers"


def survival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticket class's survival rate as a chart label."""
    rates = target_rate(
        read_table(spark, data_dir, "passengers"), ["pclass"], "survived"
    )
    return rates.select("pclass", percent_label(col("rate_pct")).alias("label"))


SURVIVAL_LABELS = f"""
    SELECT pclass, printf('%.1f%%', {sql.rounded_percent("sum(survived)", "count(*)")}) AS label
    FROM passengers WHERE pclass IS NOT NULL AND survived IN (0, 1) GROUP BY pclass
"""
