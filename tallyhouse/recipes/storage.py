"""Recipes for named tables, CSV exports and bucketed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tallyhouse.marketplace.sql import AMOUNT
from tallyhouse.marketplace.tables import Marketplace, money_sum
from tallyhouse.plans.marketplace_load import DATABASE
from tallyhouse.sources.catalog import create_database
from tallyhouse.sources.clustered import (
    Clustered,
    Layout,
    compute_bucket_count,
    write_clustered,
)
from tallyhouse.sources.csv_files import read_csv_with_schema, write_csv
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import new_unique_path


def seller_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's location from a temp view that can also be queried with SQL."""
    read_table(spark, data_dir, "shop_sellers").createOrReplaceTempView("shop_sellers")
    sellers = spark.table("shop_sellers").alias("s")
    return sellers.select("s.seller_state", "s.seller_city", "s.seller_id")


SELLER_DIRECTORY = (
    "SELECT s.seller_state, s.seller_city, s.seller_id FROM shop_sellers AS s"
)


def exported_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews with a non-empty comment to CSV and read the export back."""
    reviews = read_table(spark, data_dir, "shop_reviews")
    path = new_unique_path(spark, "comments")
    write_csv(reviews.filter(col("review_comment_message") != ""), path)
    return read_csv_with_schema(spark, path, SCHEMAS["shop_reviews"])


EXPORTED_COMMENTS = "SELECT * FROM shop_reviews WHERE review_comment_message <> ''"


def unbalanced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments differ from their charges, using two tables bucketed by order.

    A missing price, freight or payment is treated as zero, so unpaid orders and payments without
    order lines are included. Both tables are pre-aggregated to one row per order, so large orders
    cannot skew the buckets, and the join needs no shuffle.
    """
    shop = Marketplace.from_folder(spark, data_dir)
    base_dir = new_unique_path(spark, "ledgers")
    num_buckets = compute_bucket_count(shop.orders.count())
    create_database(spark, DATABASE, base_dir)

    def write_order_totals(df: DataFrame, name: str) -> Clustered:
        totals = df.groupBy("order_id").agg(money_sum("amount").alias(name))
        table = f"{DATABASE}.{name}_by_order_id"
        return write_clustered(
            totals, table, f"{base_dir}/{name}", Layout("order_id", num_buckets)
        )

    charge = (zeroifnull("price") + zeroifnull("freight_value")).alias("amount")
    charges = write_order_totals(shop.lines.select("order_id", charge), "charged")
    payments = write_order_totals(shop.payments.select("order_id", "amount"), "paid")
    balances = charges.join(payments, "full").rows.fillna(0, ["charged", "paid"])
    return balances.filter(col("charged") != col("paid"))


UNBALANCED_ORDERS = f"""
    SELECT order_id, coalesce(sum(charge), 0)::DECIMAL(28,2) AS charged,
           coalesce(sum(payment), 0)::DECIMAL(28,2) AS paid
    FROM (
        SELECT order_id, price AS charge, NULL AS payment FROM shop_order_items
        UNION ALL SELECT order_id, freight_value, NULL FROM shop_order_items
        UNION ALL SELECT order_id, NULL, {AMOUNT} FROM shop_payments
    )
    GROUP BY order_id HAVING charged <> paid
"""
