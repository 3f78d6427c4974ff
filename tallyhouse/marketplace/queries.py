"""Entry points for marketplace reports and jobs. Each reads its input tables from `data_dir`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.marketplace import (
    audit,
    baskets,
    customers,
    delivery,
    estimates,
    orders,
    products,
    reviews,
    search,
    sellers,
    updates,
)
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.plans.marketplace_load import (
    convert_payments,
    get_overflow_keys,
    write_bucketed_tables,
    write_marketplace,
    update_stored_orders,
)
from tallyhouse.plans.marketplace_quarantine import quarantine
from tallyhouse.plans.marketplace_reports import ReportParams, run_reports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import publish
from tallyhouse.sources.workspace import new_unique_path

ORDER_LINE_VIEW = "order_line_view"


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status for the operations dashboard."""
    return orders.orders_by_status(Marketplace.from_folder(spark, data_dir))


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one order's lines with category, price, freight and seller city for a support case."""
    return orders.order_detail(Marketplace.from_folder(spark, data_dir))


def order_line_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of enriched order lines for SQL queries in this session."""
    lines = orders.order_lines(Marketplace.from_folder(spark, data_dir))
    lines.createOrReplaceTempView(ORDER_LINE_VIEW)
    return spark.table(ORDER_LINE_VIEW)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid order count and revenue per month to track sales trends."""
    return orders.monthly_sales(Marketplace.from_folder(spark, data_dir))


def monthly_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paid orders within each month to identify high-value orders."""
    return orders.monthly_order_rank(Marketplace.from_folder(spark, data_dir))


def item_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price differences between consecutive lines of each order, by ascending price."""
    return orders.item_price_gaps(Marketplace.from_folder(spark, data_dir))


def item_price_gaps_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price differences between consecutive lines of each order, by line number."""
    return orders.item_price_gaps_by_line(Marketplace.from_folder(spark, data_dir))


def order_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of six order measures, such as delay and review score."""
    return orders.order_measure_correlations(Marketplace.from_folder(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer accounts with more than two orders, for loyalty campaigns."""
    return customers.repeat_customers(Marketplace.from_folder(spark, data_dir))


def repeat_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique customers with more than two orders across all their accounts."""
    return customers.find_repeat_customers(Marketplace.from_folder(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique customers who paid more than 5,000, for targeted campaigns."""
    return customers.high_value_customers(Marketplace.from_folder(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per unique customer for segmentation."""
    return customers.customer_rfm(Marketplace.from_folder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by monthly acquisition cohort to track customer loyalty."""
    return customers.compute_cohort_retention(Marketplace.from_folder(spark, data_dir))


def premium_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced above their category's mean."""
    return products.premium_items(Marketplace.from_folder(spark, data_dir))


def category_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by sales volume."""
    return products.category_sales_rank(Marketplace.from_folder(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products."""
    return products.top_products(Marketplace.from_folder(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return products.get_top_products_per_category(
        Marketplace.from_folder(spark, data_dir)
    )


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles and outlier counts per category to detect listing errors."""
    return products.category_price_outliers(Marketplace.from_folder(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category to identify growing and declining categories."""
    return products.category_monthly_trend(Marketplace.from_folder(spark, data_dir))


def above_average_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with above-average revenue as candidates for partnerships."""
    return sellers.above_average_sellers(Marketplace.from_folder(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and service quality metrics for each seller."""
    return sellers.seller_scorecard(Marketplace.from_folder(spark, data_dir))


def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delivery days per seller state to compare regional logistics."""
    return delivery.delivery_days_by_state(Marketplace.from_folder(spark, data_dir))


def delivery_days_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delivery days per category to identify categories with slow delivery."""
    return delivery.delivery_days_by_category(Marketplace.from_folder(spark, data_dir))


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per category to measure customer satisfaction."""
    return reviews.category_review_scores(Marketplace.from_folder(spark, data_dir))


def review_score_by_delivery_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per delay band to show the impact of slow delivery."""
    return reviews.review_score_by_delivery_band(
        Marketplace.from_folder(spark, data_dir)
    )


def review_score_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests of review score against category and seller state."""
    return reviews.review_score_chi_square(Marketplace.from_folder(spark, data_dir))


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category."""
    return estimates.estimate_category_price_quartiles(
        Marketplace.from_folder(spark, data_dir)
    )


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts."""
    return estimates.estimate_monthly_buyers(Marketplace.from_folder(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products and sellers account for at least 1% of all order lines."""
    return estimates.estimate_best_sellers(Marketplace.from_folder(spark, data_dir))


def marketplace_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, orphans and duplicates per foreign key to assess their impact on reports."""
    return audit.audit_foreign_keys(Marketplace.from_folder(spark, data_dir))


def marketplace_join_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables bucketed by their join keys and return a summary of the output."""
    shop = Marketplace.from_folder(spark, data_dir)
    return write_bucketed_tables(shop, new_unique_path(spark, "layouts"))


def marketplace_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bucketed tables with a low skew threshold and return the hot keys that overflow.

    A key goes to overflow storage if its row count exceeds about 0.2% of the order line count.
    """
    shop = Marketplace.from_folder(spark, data_dir)
    layout_dir = new_unique_path(spark, "layouts")
    write_bucketed_tables(shop, layout_dir, max_key_rows=shop.lines.count() // 500 + 1)
    return get_overflow_keys(Marketplace.from_folder(spark, data_dir, layout_dir))


def marketplace_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered tables, then search by the default order, top customer and top product."""
    layout_dir = new_unique_path(spark, "layouts")
    write_bucketed_tables(Marketplace.from_folder(spark, data_dir), layout_dir)
    shop = Marketplace.from_folder(spark, data_dir, layout_dir)

    def search_by(key: str) -> DataFrame:
        value = (
            orders.DEFAULT_ORDER_ID
            if key == "order_id"
            else search.find_most_frequent_key(shop, key)
        )
        return search.search_orders(shop, key, value)

    return reduce(
        DataFrame.union, run_concurrently(spark, search_by, search.SEARCH_KEYS)
    )


def marketplace_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 14 standard reports and return the row count and total for each."""
    shop = Marketplace.from_folder(spark, data_dir)
    return run_reports(spark, shop, new_unique_path(spark, "reports"))


def payment_amount_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments with numeric amounts and return each row's conversion outcome."""
    payments = read_table(spark, data_dir, "shop_payments")
    converted = convert_payments(payments, new_unique_path(spark, "payments"))
    return converted.select(
        "order_id", "payment_sequential", "payment_value", "amount", "outcome"
    )


def order_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental updates into the orders snapshot, write it and return the current rows."""
    snapshot = read_table(spark, data_dir, "shop_orders")
    order_updates = read_table(spark, data_dir, "shop_order_updates")
    merged = updates.update_order_store(
        snapshot, order_updates, new_unique_path(spark, "orders")
    )
    return merged.select(*snapshot.columns, col("update_id").alias("last_update_id"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history with validity periods for delivery tracking."""
    snapshot = read_table(spark, data_dir, "shop_orders")
    history = updates.status_history(
        snapshot, read_table(spark, data_dir, "shop_order_updates")
    )
    return publish(history, new_unique_path(spark, "status-history"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least two orders, for cross-selling campaigns."""
    return baskets.find_co_purchased_pairs(Marketplace.from_folder(spark, data_dir))


def marketplace_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a consistent copy of the tables, quarantine invalid rows and return counts of both."""
    return quarantine(
        Marketplace.from_folder(spark, data_dir), new_unique_path(spark, "quarantine")
    )


def marketplace_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 reports on bucketed tables before and after merging the order updates.

    The second run uses the largest order for the detail report, and customer thresholds of more
    than 3 orders and more than 2,000 spent.
    """
    store_dir = new_unique_path(spark, "store")
    output_dir = new_unique_path(spark, "reports")
    shop = write_marketplace(Marketplace.from_folder(spark, data_dir), store_dir)
    before = run_reports(spark, shop, output_dir)

    shop = update_stored_orders(
        read_table(spark, data_dir, "shop_order_updates"), store_dir
    )
    params = ReportParams(
        orders.find_largest_order_id(shop) or orders.DEFAULT_ORDER_ID, 3, 2000
    )
    after = run_reports(spark, shop, output_dir, choices=params)
    return before.select(lit(1).alias("run_no"), "*").union(after.select(lit(2), "*"))
