"""Joins and subqueries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marketplace.sql import AMOUNT, CATEGORISED_LINES, DELAY
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.operators.joins import (
    filter_above_group_mean,
    filter_groups_above_mean_total,
    fanout_join,
)
from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.tables import read_table


def lines_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to products to add the product category."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return marketplace.lines.join(marketplace.products, "product_id")


LINES_WITH_CATEGORY = (
    f"SELECT product_id, * EXCLUDE (product_id) FROM {CATEGORISED_LINES}"
)


def payments_with_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to orders and accounts to add the payer's `customer_unique_id`."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    orders = marketplace.orders.select("order_id", "customer_id")
    payments = marketplace.payments.select("order_id", "payment_sequential", "amount")
    customer_orders = join_lookups(orders, {"customer_id": marketplace.accounts})
    customer_payments = join_lookups(payments, {"order_id": customer_orders})
    return customer_payments.select("customer_unique_id", *payments.columns)


PAYMENTS_WITH_PERSON = f"""
    SELECT customer_unique_id, order_id, payment_sequential, {AMOUNT} AS amount
    FROM shop_payments JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
"""


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its order's distinct review scores, with a review count per score."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    lines = marketplace.lines.select("order_id", "order_item_id", "product_id")
    return fanout_join(
        lines, marketplace.reviews.select("order_id", "review_score"), "order_id"
    )


LINE_SCORES = """
    SELECT order_id, order_item_id, product_id, review_score, count(*) AS n_pairs
    FROM (SELECT *, row_number() OVER () AS line_no FROM shop_order_items)
    JOIN shop_reviews USING (order_id)
    GROUP BY line_no, order_id, order_item_id, product_id, review_score
"""


def above_average_freight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose freight exceeds the seller's mean freight."""
    lines = read_table(spark, data_dir, "shop_order_items")
    return filter_above_group_mean(lines, "freight_value", by=["seller_id"])


ABOVE_AVERAGE_FREIGHT_LINES = """
    SELECT * FROM shop_order_items AS line
    WHERE 0 < (SELECT sum(line.freight_value - other.freight_value)
               FROM shop_order_items AS other WHERE other.seller_id = line.seller_id)
"""


def above_average_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose revenue exceeds the mean across all products sold."""
    lines = read_table(spark, data_dir, "shop_order_items")
    return filter_groups_above_mean_total(lines, "price", ["product_id"], "revenue")


ABOVE_AVERAGE_PRODUCTS = """
    SELECT product_id, total::DECIMAL(28,2) AS revenue
    FROM (SELECT product_id, sum(price) AS total FROM shop_order_items GROUP BY ALL)
    QUALIFY total * count(total) OVER () > sum(total) OVER ()
"""


def slow_deliveries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order lines that took over 30 days to deliver by seller state, using a SQL CTE."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return spark.sql(
        """
        WITH delays AS (
            SELECT order_id,
                   datediff(order_delivered_customer_date, order_purchase_timestamp) AS days
            FROM {orders}
        )
        SELECT seller_state, count(*) AS n_lines, max(days) AS longest_days
        FROM {lines} JOIN delays USING (order_id) JOIN {sellers} USING (seller_id)
        WHERE days > 30
        GROUP BY seller_state
        """,
        orders=marketplace.orders,
        lines=marketplace.lines,
        sellers=marketplace.sellers,
    )


SLOW_DELIVERIES_BY_STATE = f"""
    SELECT seller_state, count(*) AS n_lines, max({DELAY}) AS longest_days
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_sellers USING (seller_id)
    WHERE {DELAY} > 30 GROUP BY ALL
"""
