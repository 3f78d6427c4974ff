"""Access to the seven marketplace tables, and per-order aggregates shared by the reports."""

from collections.abc import Callable
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.functions.dates import days_between, month_start
from tallyhouse.marketplace.payments import with_amount
from tallyhouse.sources import filesystem
from tallyhouse.sources.catalog import table_path
from tallyhouse.sources.clustered import Clustered, read_clustered
from tallyhouse.sources.schemas import MONEY_TOTAL
from tallyhouse.sources.tables import read_table, table_location
from tallyhouse.sources.versions import find_latest_version

TABLE_NAMES = (
    "shop_orders",
    "shop_order_items",
    "shop_products",
    "shop_sellers",
    "shop_customers",
    "shop_payments",
    "shop_reviews",
)
CATEGORY = "product_category_name"
# Maximum IDs to inline in a filter, which prunes buckets and row groups. Larger sets use a join.
MAX_FILTER_IDS = 1000


class Marketplace:
    """The tables of one marketplace, loaded lazily on first access.

    `load` reads a table by name. `fingerprint` identifies its stored version, and `clustered`
    reads an up-to-date copy clustered by a given key. Both return None if unavailable.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        fingerprint: Callable[[str], str | None] = lambda name: None,
        clustered: Callable[[str, str], Clustered | None] = lambda name, key: None,
    ):
        self.table = cache(load)
        self.fingerprint = cache(fingerprint)
        self._clustered = cache(clustered)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, layout_dir: str | None = None
    ) -> Self:
        """Load Parquet tables from `data_dir`, using bucketed copies there or in `layout_dir`."""
        return cls._stored(
            spark,
            partial(read_table, spark, data_dir),
            partial(table_location, spark, data_dir),
            lambda name: find_latest_version(spark, f"{layout_dir or data_dir}/{name}"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Load tables and their bucketed copies from a catalog database."""

        def locate(name: str) -> str | None:
            return table_path(spark, f"{database}.{name}")

        return cls._stored(
            spark, lambda name: spark.table(f"{database}.{name}"), locate, locate
        )

    @classmethod
    def _stored(
        cls,
        spark: SparkSession,
        load: Callable,
        locate: Callable,
        locate_bucketed: Callable,
    ) -> Self:
        @cache
        def fingerprint(name: str) -> str | None:
            location = locate(name)
            return location and filesystem.fingerprint(spark, location)

        def load_clustered(name: str, key: str) -> Clustered | None:
            path = locate_bucketed(bucketed_table_name(name, key))
            return (
                read_clustered(spark, path, fingerprint(name))
                if path and fingerprint(name)
                else None
            )

        return cls(load, fingerprint, load_clustered)

    def noting_fingerprints(self, fingerprints: dict[str, str | None]) -> Self:
        """Return a wrapper that records each loaded table's fingerprint in `fingerprints`."""

        def track_load(
            loader: Callable, name: str, *key: str
        ) -> DataFrame | Clustered | None:
            fingerprints[name] = self.fingerprint(name)
            return loader(name, *key)

        load = partial(track_load, self.table)
        load_clustered = partial(track_load, self._clustered)
        return type(self)(load, self.fingerprint, load_clustered)

    def clustered(self, name: str, key: str) -> Clustered:
        """Return the table's copy clustered by `key`, falling back to the source table."""
        return self._clustered(name, key) or Clustered(key, self.table(name))

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.clustered("shop_orders", "customer_id").rows

    @property
    def orders_by_id(self) -> Clustered:
        """`orders` for joins on `order_id`, using a copy clustered by that key if available."""
        return self._clustered("shop_orders", "order_id") or Clustered(
            "order_id", self.orders
        )

    def orders_with(self, *tables: Clustered, how: str = "inner") -> DataFrame:
        """Join `orders` to tables clustered by `order_id` without shuffling their buckets."""
        joined = self.orders_by_id
        for table in tables:
            joined = joined.join(table, how)
        return joined.rows

    @property
    def lines(self) -> DataFrame:
        """One row per unit sold."""
        return self.clustered("shop_order_items", "order_id").rows

    def lines_by(self, key: str, *columns: str) -> Clustered:
        """Select `key` and `columns` from `lines` for grouping or joining by order or product."""
        return self.clustered("shop_order_items", key).map(
            lambda df: df.select(key, *columns)
        )

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("shop_products")

    @property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self.table("shop_sellers")

    @property
    def accounts(self) -> DataFrame:
        """One row per customer account; `customer_unique_id` identifies the account holder."""
        return self.table("shop_customers")

    @property
    def payments(self) -> DataFrame:
        """One row per payment, with its numeric `amount`."""
        return with_amount(self.clustered("shop_payments", "order_id").rows)

    @property
    def reviews(self) -> DataFrame:
        """One row per review and order."""
        return self.clustered("shop_reviews", "order_id").rows


def bucketed_table_name(table: str, key: str) -> str:
    """Return the name of the copy of `table` bucketed by `key`."""
    return f"{table}_by_{key}"


def delay_days() -> Column:
    """Return the calendar days from purchase to delivery, or null if either date is null."""
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    return days.alias("delay_days")


def purchase_month() -> Column:
    """Return the first day of an order's purchase month."""
    return month_start("order_purchase_timestamp").alias("month_start")


def money_sum(column: str) -> Column:
    """Return the exact sum of a monetary column, or null if it has no values."""
    return F.sum(column).cast(MONEY_TOTAL)


def money_sum_or_zero(column: str) -> Column:
    """Return the exact sum of a monetary column, or zero if it has no values."""
    return coalesce(money_sum(column), lit(0))


def sum_payments_by_order(marketplace: Marketplace) -> Clustered:
    """Return the total `amount` for each order that has a payment."""
    payments = marketplace.clustered("shop_payments", "order_id").map(with_amount)
    return payments.per_key(money_sum("amount").alias("amount"))


def aggregate_scores_by_order(marketplace: Marketplace) -> Clustered:
    """Return `score_total` and `n_scores` for each order that has a review.

    Joining these aggregates to order lines weights scores the same as joining the raw reviews.
    """
    return marketplace.clustered("shop_reviews", "order_id").per_key(
        F.sum("review_score").alias("score_total"),
        count("review_score").alias("n_scores"),
    )
