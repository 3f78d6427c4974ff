"""Reports on products and their categories.

Order lines are pre-aggregated by product before joining the products table, so best-selling
products do not cause join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, count, desc, lag, when

from tallyhouse.functions.numbers import exceeds_mean, percent
from tallyhouse.marketplace.tables import (
    CATEGORY,
    Marketplace,
    money_sum,
    money_sum_or_zero,
    purchase_month,
)
from tallyhouse.operators.outliers import count_outliers_by_group
from tallyhouse.operators.ranking import rank_within, top_k_per_group
from tallyhouse.sources.clustered import Clustered
from tallyhouse.sources.workspace import stage


def category_sales_rank(shop: Marketplace) -> DataFrame:
    """Rank categories by lines sold. The unpartitioned window has only one row per category."""
    sales = (
        _count_product_sales(shop)
        .groupBy(CATEGORY)
        .agg(F.sum("n_sales").alias("n_sales"))
    )
    rank = F.rank().over(Window.orderBy(desc("n_sales")))
    return sales.withColumn("sales_rank", rank.cast("bigint"))


def top_products(shop: Marketplace, k: int = 5) -> DataFrame:
    """Return the top `k` products by line count, breaking ties by smallest ID."""
    top_k = _count_product_sales(shop).orderBy(desc("n_sales"), "product_id").limit(k)
    return top_k.select("product_id", CATEGORY, "n_sales")


def get_top_products_per_category(shop: Marketplace, k: int = 5) -> DataFrame:
    """Return the top `k` products per category by line count, breaking ties by smallest ID."""
    top_k = top_k_per_group(
        _count_product_sales(shop), [CATEGORY], [desc("n_sales"), "product_id"], k
    )
    return top_k.select(CATEGORY, "place", "product_id", "n_sales")


def premium_items(shop: Marketplace) -> DataFrame:
    """Return order lines priced above the mean line price of their category.

    Category totals are joined to products first, so the order lines need only one join.
    """
    totals = (
        _aggregate_by_product(
            shop, money_sum("price").alias("total"), count("price").alias("n_prices")
        )
        .groupBy(CATEGORY)
        .agg(money_sum("total").alias("total"), F.sum("n_prices").alias("n_prices"))
    )
    products = shop.products.join(stage(totals), CATEGORY)
    enriched = shop.lines_by("product_id", "price").join_lookup(
        Clustered("product_id", products)
    )
    is_premium = exceeds_mean(col("price"), col("total"), col("n_prices"))
    return enriched.rows.filter(is_premium).select(CATEGORY, "price")


def category_price_outliers(shop: Marketplace) -> DataFrame:
    """Compute exact price quartiles per category and count lines outside the IQR fences."""
    counts = shop.lines_by("product_id", "price").map(
        lambda lines: lines.groupBy("product_id", "price")
        .count()
        .join(shop.products, "product_id")
    )
    prices = (
        counts.rows.filter(col("price").isNotNull())
        .groupBy(CATEGORY, "price")
        .agg(F.sum("count").alias("n_lines"))
    )
    return count_outliers_by_group(stage(prices), "price", [CATEGORY], weight="n_lines")


def category_monthly_trend(shop: Marketplace) -> DataFrame:
    """Compute monthly revenue per category, with its share, rank and month-over-month change."""
    sales = stage(_aggregate_monthly_category_sales(shop))
    monthly_totals = sales.groupBy("month_start").agg(
        F.sum("revenue").alias("month_revenue")
    )
    window = Window.partitionBy(CATEGORY).orderBy("month_start")
    sold_last_month = lag("month_start").over(window) == add_months("month_start", -1)
    change = when(sold_last_month, col("revenue") - lag("revenue").over(window))
    return (
        rank_within(sales, ["month_start"], "revenue", "month_rank")
        .join(broadcast(monthly_totals), "month_start")
        .select(
            *sales.columns,
            percent(col("revenue"), col("month_revenue")).alias("share_pct"),
            "month_rank",
            change.alias("revenue_change"),
        )
    )


def _count_product_sales(shop: Marketplace) -> DataFrame:
    return _aggregate_by_product(shop, count("*").alias("n_sales"))


def _aggregate_by_product(shop: Marketplace, *measures: Column) -> DataFrame:
    totals = shop.lines_by("product_id", "price").per_key(*measures)
    return totals.join(Clustered("product_id", shop.products)).rows


def _aggregate_monthly_category_sales(shop: Marketplace) -> DataFrame:
    dated_orders = shop.orders.filter(col("order_purchase_timestamp").isNotNull())
    order_months = Clustered(
        "order_id", dated_orders.select("order_id", purchase_month())
    )
    lines = shop.lines_by("order_id", "product_id", "price").join_lookup(order_months)
    return (
        lines.rows.groupBy("month_start", "product_id")
        .agg(count("*").alias("n_sales"), money_sum("price").alias("revenue"))
        .join(shop.products, "product_id")
        .groupBy("month_start", CATEGORY)
        .agg(
            F.sum("n_sales").alias("n_sales"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
