"""Window function recipes: ranks, lag differences and percentages within a group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.marketplace.sql import AMOUNT, MONTH
from tallyhouse.marketplace.tables import (
    Marketplace,
    money_sum,
    sum_payments_by_order,
    purchase_month,
)
from tallyhouse.operators.crosstabs import share_within_group
from tallyhouse.operators.ranking import rank_global, rank_within
from tallyhouse.operators.sequences import lag_difference
from tallyhouse.operators.sql import rounded_percent
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import stage


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue."""
    items_by_product = read_table(spark, data_dir, "shop_order_items").groupBy(
        "product_id"
    )
    revenues = items_by_product.agg(money_sum("price").alias("revenue"))
    return rank_global(revenues, "revenue", "revenue_rank")


PRODUCT_REVENUE_RANK = """
    SELECT product_id, sum(price)::DECIMAL(28,2) AS revenue,
           rank() OVER (ORDER BY sum(price) DESC NULLS LAST) AS revenue_rank
    FROM shop_order_items GROUP BY product_id
"""


def seller_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers within each state by the number of order lines sold."""
    shop = Marketplace.from_folder(spark, data_dir)
    sales = shop.lines.groupBy("seller_id").agg(count("*").alias("n_sales"))
    sales_with_state = sales.join(
        shop.sellers.select("seller_id", "seller_state"), "seller_id"
    )
    return rank_within(sales_with_state, ["seller_state"], "n_sales", "state_rank")


SELLER_RANK_IN_STATE = """
    SELECT seller_id, count(*) AS n_sales, seller_state,
           rank() OVER (PARTITION BY seller_state ORDER BY count(*) DESC) AS state_rank
    FROM shop_order_items JOIN shop_sellers USING (seller_id) GROUP BY seller_id, seller_state
"""


def order_spending_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in amount paid between each customer's consecutive orders."""
    shop = Marketplace.from_folder(spark, data_dir)
    sort_columns = ["order_purchase_timestamp", "order_id"]
    valid_orders = shop.orders.select("customer_id", *sort_columns).dropna()
    paid_orders = stage(valid_orders.join(sum_payments_by_order(shop).rows, "order_id"))
    return lag_difference(paid_orders, "amount", by=["customer_id"], order=sort_columns)


ORDER_SPENDING_DELTAS = f"""
    SELECT *, lag(amount) OVER history AS previous_amount, amount - previous_amount AS gap
    FROM (
        SELECT order_id, customer_id, order_purchase_timestamp,
               sum({AMOUNT})::DECIMAL(28,2) AS amount
        FROM shop_orders JOIN shop_payments USING (order_id)
        WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL
    )
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id)
"""


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders in each status per purchase month."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        purchase_month(), "order_status"
    )
    return share_within_group(orders, ["month_start"], "order_status")


MONTHLY_STATUS_MIX = f"""
    SELECT {MONTH} AS month_start, order_status, count(*) AS n,
           {rounded_percent("count(*)", "sum(count(*)) OVER (PARTITION BY month_start)")} AS pct
    FROM shop_orders WHERE month_start IS NOT NULL
    GROUP BY month_start, order_status QUALIFY order_status IS NOT NULL
"""
