"""Selecting columns, filtering rows and sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last
from pyspark.sql.types import NumericType

from tallyhouse.marketplace.sql import AMOUNT
from tallyhouse.marketplace.tables import Marketplace, sum_payments_by_order
from tallyhouse.operators.columns import cast_columns, conform_columns, select_by_type
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tallyhouse.sources.tables import read_table


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's purchase and delivery timestamps with shorter aliases."""
    return read_table(spark, data_dir, "shop_orders").select(
        "order_id",
        col("order_purchase_timestamp").alias("purchased_at"),
        col("order_delivered_customer_date").alias("delivered_at"),
    )


ORDER_TIMELINE = """
    SELECT order_id, order_purchase_timestamp AS purchased_at,
           order_delivered_customer_date AS delivered_at
    FROM shop_orders
"""


def passengers_with_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each passenger's family size (`party_size`) and an `is_alone` flag."""
    party_size = col("sibsp").cast("bigint") + col("parch") + 1
    return read_table(spark, data_dir, "passengers").withColumns(
        {"party_size": party_size, "is_alone": party_size == 1}
    )


PASSENGERS_WITH_PARTY = """
    SELECT *, sibsp::BIGINT + parch + 1 AS party_size, party_size = 1 AS is_alone FROM passengers
"""


def deidentified_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the name, ticket and cabin columns so the passenger data can be shared."""
    return read_table(spark, data_dir, "passengers").drop(
        "full_name", "ticket", "cabin"
    )


DEIDENTIFIED_PASSENGERS = "SELECT * EXCLUDE (full_name, ticket, cabin) FROM passengers"


def passenger_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the passenger columns with a numeric data type."""
    return select_by_type(read_table(spark, data_dir, "passengers"), NumericType)


PASSENGER_NUMERIC_COLUMNS = (
    "SELECT passenger_id, survived, pclass, age, sibsp, parch, fare FROM passengers"
)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the application ID and model features, raising if a feature column is missing."""
    applications = read_table(spark, data_dir, "credit_applications")
    return conform_columns(applications, CREDIT_FEATURES, keep=["application_id"])


MODEL_INPUTS = "SELECT * EXCLUDE (risk_performance) FROM credit_applications"


def ticket_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each passenger's ticket to bigint; tickets with a text prefix become null."""
    tickets = read_table(spark, data_dir, "passengers").select("passenger_id", "ticket")
    return cast_columns(tickets, {"ticket": "bigint"}, strict=False)


TICKET_NUMBERS = r"""
    SELECT passenger_id,
           try_cast(regexp_extract(ticket, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS ticket
    FROM passengers
"""


def canceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is exactly `canceled`."""
    return read_table(spark, data_dir, "shop_orders").filter(
        col("order_status") == "canceled"
    )


CANCELED_ORDERS = "SELECT * FROM shop_orders WHERE order_status = 'canceled'"


def arrived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null delivery date, regardless of status."""
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.filter(col("order_delivered_customer_date").isNotNull())


ARRIVED_ORDERS = (
    "SELECT * FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL"
)


def out_of_range_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a score outside the range 1 to 5."""
    return read_table(spark, data_dir, "shop_reviews").filter(
        ~col("review_score").between(1, 5)
    )


OUT_OF_RANGE_REVIEWS = (
    "SELECT * FROM shop_reviews WHERE review_score < 1 OR review_score > 5"
)


def order_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by status, then by purchase timestamp descending."""
    return read_table(spark, data_dir, "shop_orders").orderBy(
        asc_nulls_last("order_status"),
        desc_nulls_last("order_purchase_timestamp"),
        "order_id",
    )


ORDER_WORK_LIST = """
    SELECT * FROM shop_orders ORDER BY order_status, order_purchase_timestamp DESC, order_id
"""


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five orders by total payment amount."""
    order_totals = sum_payments_by_order(Marketplace.from_folder(spark, data_dir)).rows
    return order_totals.orderBy(desc("amount"), "order_id").limit(5)


LARGEST_ORDERS = f"""
    SELECT order_id, sum({AMOUNT})::DECIMAL(28,2) AS amount FROM shop_payments
    GROUP BY ALL ORDER BY amount DESC, order_id LIMIT 5
"""


def first_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten applications, ordered by ID."""
    return (
        read_table(spark, data_dir, "credit_applications")
        .orderBy("application_id")
        .limit(10)
    )


FIRST_APPLICATIONS = (
    "SELECT * FROM credit_applications ORDER BY application_id LIMIT 10"
)
