"""Run the standard marketplace reports as one restartable job."""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.marketplace import (
    customers,
    delivery,
    orders,
    products,
    reviews,
    sellers,
)
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.session import get_parquet_codec, run_concurrently
from tallyhouse.sources.filesystem import exists, read_text, write_text
from tallyhouse.sources.versions import find_latest_version, new_version

_ORIGIN = "_ORIGIN.json"


class ReportParams(NamedTuple):
    """The order ID to look up, and the order count and spend thresholds a customer must exceed."""

    order_id: str = orders.DEFAULT_ORDER_ID
    loyal_orders: int = customers.LOYAL_ORDER_THRESHOLD
    high_value: int = customers.HIGH_VALUE_THRESHOLD


class Report(NamedTuple):
    """A report's build function and the column summed as a control total for comparing runs.

    `takes` lists the `ReportParams` fields passed to `build` after the marketplace tables.
    """

    build: Callable[..., DataFrame]
    measure: str
    takes: tuple[str, ...] = ()


REPORTS = {
    "orders_by_status": Report(orders.orders_by_status, "n_orders"),
    "repeat_customers": Report(
        customers.repeat_customers, "n_orders", ("loyal_orders",)
    ),
    "order_detail": Report(orders.order_detail, "price", ("order_id",)),
    "high_value_customers": Report(
        customers.high_value_customers, "total_spent", ("high_value",)
    ),
    "premium_items": Report(products.premium_items, "price"),
    "above_average_sellers": Report(sellers.above_average_sellers, "revenue"),
    "category_sales_rank": Report(products.category_sales_rank, "n_sales"),
    "delivery_days_by_state": Report(delivery.delivery_days_by_state, "avg_days"),
    "monthly_order_rank": Report(orders.monthly_order_rank, "month_rank"),
    "item_price_gaps": Report(orders.item_price_gaps, "gap"),
    "monthly_sales": Report(orders.monthly_sales, "revenue"),
    "category_review_scores": Report(reviews.category_review_scores, "avg_score"),
    "top_products": Report(products.top_products, "n_sales"),
    "delivery_days_by_category": Report(delivery.delivery_days_by_category, "avg_days"),
}


def run_reports(
    spark: SparkSession,
    marketplace: Marketplace,
    output_dir: str,
    report_names: Sequence[str] = tuple(REPORTS),
    refresh: bool = False,
    choices: ReportParams = ReportParams(),
) -> DataFrame:
    """Publish each named report under `<output_dir>/<name>`; return row counts and control totals.

    Each report is stored with its parameters and the fingerprints of its input tables. It is
    reused if these are unchanged, unless `refresh` is set. An interrupted run therefore
    resumes where it left off, and a change rebuilds only the affected reports.
    """
    unknown_names = [name for name in report_names if name not in REPORTS]
    if unknown_names or not report_names:
        raise ValueError(
            f"Choose reports from {', '.join(REPORTS)}; got {list(report_names)}"
        )

    def run_report(name: str) -> DataFrame:
        report = REPORTS[name]
        report_dir = f"{output_dir}/{name}"
        params = {param: getattr(choices, param) for param in report.takes}
        path = None if refresh else find_latest_version(spark, report_dir)
        if path is None or not _is_current(spark, path, marketplace, params):
            path = _refresh_report(report, marketplace, params, report_dir)
        return spark.read.parquet(path).agg(
            lit(name).alias("report"),
            count("*").alias("n_rows"),
            F.sum(report.measure).cast("double").alias("measure_total"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, run_report, dict.fromkeys(report_names)),
    )


def _is_current(
    spark: SparkSession, path: str, marketplace: Marketplace, params: dict
) -> bool:
    if not exists(spark, f"{path}/{_ORIGIN}"):
        return False
    lineage = json.loads(read_text(spark, f"{path}/{_ORIGIN}"))
    return lineage["choices"] == params and all(
        saved_fingerprint is not None
        and saved_fingerprint == marketplace.fingerprint(table)
        for table, saved_fingerprint in lineage["tables"].items()
    )


def _refresh_report(
    report: Report, marketplace: Marketplace, params: dict, report_dir: str
) -> str:
    fingerprints = {}
    report_df = report.build(
        marketplace.noting_fingerprints(fingerprints), *params.values()
    )
    with new_version(report_df.sparkSession, report_dir) as path:
        report_df.write.parquet(
            path, compression=get_parquet_codec(report_df.sparkSession)
        )
        lineage_json = json.dumps({"choices": params, "tables": fingerprints}, indent=2)
        write_text(report_df.sparkSession, f"{path}/{_ORIGIN}", lineage_json)
    return path
