"""Data profiling and outlier detection on the marketplace and credit tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.credit.applications import nullify_invalid_values
from tallyhouse.credit.sql import CLEANED_APPLICATIONS
from tallyhouse.operators import outliers, profiling, sql
from tallyhouse.sources.schemas import CREDIT_FEATURES, SCHEMAS
from tallyhouse.sources.tables import read_table

_AMOUNT_COLUMNS = ["price", "freight_value"]
_LOCATION_COLUMNS = ["seller_city", "seller_state"]
_BURDEN_COLUMNS = ["net_fraction_revolving_burden", "net_fraction_install_burden"]


def application_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-null count of each application column."""
    return profiling.schema_profile(read_table(spark, data_dir, "credit_applications"))


APPLICATION_COLUMNS = sql.non_null_counts_sql(
    "credit_applications", SCHEMAS["credit_applications"]
)


def line_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for price and freight."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "shop_order_items"), _AMOUNT_COLUMNS
    )


LINE_AMOUNT_SUMMARY = sql.numeric_summary("shop_order_items", _AMOUNT_COLUMNS)


def line_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and mode of the order, product and seller IDs in order lines."""
    return profiling.describe_categorical(
        read_table(spark, data_dir, "shop_order_items")
    )


LINE_KEY_SUMMARY = sql.text_summary(
    "shop_order_items", ["order_id", "product_id", "seller_id"]
)


def seller_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for seller city and state, without normalising spelling."""
    return profiling.value_counts(
        read_table(spark, data_dir, "shop_sellers"), _LOCATION_COLUMNS
    )


SELLER_LOCATION_COUNTS = f"""
    SELECT column_name, level AS value, n, pct FROM ({sql.level_counts_sql("shop_sellers", _LOCATION_COLUMNS)})
"""


def rare_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses that occur in under 0.5% of orders to help detect misspellings."""
    orders = read_table(spark, data_dir, "shop_orders")
    return profiling.find_rare_categories(orders, ["order_status"], below_pct=0.5)


RARE_STATUSES = f"""
    SELECT * FROM ({sql.level_counts_sql("shop_orders", ["order_status"])}) WHERE pct < 0.5
"""


def order_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the orders table."""
    return profiling.missing_counts(read_table(spark, data_dir, "shop_orders"))


ORDER_MISSING_COUNTS = sql.missing_counts("shop_orders", SCHEMAS["shop_orders"])


def review_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of non-missing values in each column of the reviews table."""
    counts = profiling.missing_counts(read_table(spark, data_dir, "shop_reviews"))
    return counts.select("column_name", "n_present", "present_fraction")


REVIEW_COMPLETENESS = f"""
    SELECT column_name, n_present, present_fraction
    FROM ({sql.missing_counts("shop_reviews", SCHEMAS["shop_reviews"])})
"""


def feature_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing-value patterns across credit features, treating invalid values as missing."""
    applications = nullify_invalid_values(
        read_table(spark, data_dir, "credit_applications")
    )
    return profiling.missing_patterns(applications, CREDIT_FEATURES)


FEATURE_MISSING_PATTERNS = sql.missing_patterns(
    CLEANED_APPLICATIONS, dict.fromkeys(CREDIT_FEATURES, "double")
)


def line_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price and freight."""
    return outliers.box_stats(
        read_table(spark, data_dir, "shop_order_items"), _AMOUNT_COLUMNS
    )


LINE_AMOUNT_BOX_STATS = sql.box_stats("shop_order_items", _AMOUNT_COLUMNS)


def freight_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose freight is an outlier by the IQR rule."""
    return outliers.find_iqr_outliers(
        read_table(spark, data_dir, "shop_order_items"), ["freight_value"]
    )


FREIGHT_OUTLIER_LINES = sql.outlier_rows_sql("shop_order_items", ["freight_value"])


def burden_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the applications' revolving and instalment burden columns."""
    applications = nullify_invalid_values(
        read_table(spark, data_dir, "credit_applications")
    )
    return outliers.outlier_summary(applications, _BURDEN_COLUMNS)


BURDEN_OUTLIER_SUMMARY = sql.outlier_summary(CLEANED_APPLICATIONS, _BURDEN_COLUMNS)
