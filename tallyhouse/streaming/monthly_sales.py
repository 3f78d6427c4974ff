"""Monthly paid orders and revenue from a payment stream with at-least-once delivery."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.marketplace.payments import with_amount
from tallyhouse.marketplace.tables import money_sum, purchase_month
from tallyhouse.sources.schemas import MONEY_TOTAL
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import publish
from tallyhouse.streaming.at_rest import ROWS_PER_PARTITION, PartitionedStaticTable
from tallyhouse.streaming.totals import (
    RunningTotalsSpec,
    batch_folder,
    start_running_totals,
)

_SCHEMA = f"month_start date, n_payments bigint, n_orders bigint, revenue {MONEY_TOTAL}"


def start_monthly_sales(
    payments: DataFrame,
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    rows_per_part: int = ROWS_PER_PARTITION,
) -> StreamingQuery:
    """Start a query that aggregates sales by purchase month. Read the results with `read_totals`.

    The state keeps an entry for every payment and order because duplicates can arrive at any time.
    """
    months = PartitionedStaticTable.of(
        orders.select("order_id", purchase_month()), rows_per_part
    )
    totals = RunningTotalsSpec(
        keys=["month_start"],
        opening=create_literal_table(orders.sparkSession, [], _SCHEMA),
        deltas=partial(_compute_batch_sales, months, folder),
    )
    return start_running_totals(
        _deduplicate_payments_and_orders(with_amount(payments)),
        totals,
        folder,
        interval,
    )


def _deduplicate_payments_and_orders(payments: DataFrame) -> DataFrame:
    """Emit one row for the first occurrence of each payment and each order, without a watermark.

    Tasks deduplicate locally before the shuffle so that heavily duplicated keys do not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    payment_columns = {
        name: when(col("is_payment"), col(name)) for name in ("number", "amount")
    }
    events = payments.select(
        "order_id",
        explode(lit([True, False])).alias("is_payment"),
        col("payment_sequential").alias("number"),
        "amount",
    ).withColumns(payment_columns)
    locally_deduplicated = events.mapInArrow(
        deduplicate_batches, events.schema.toNullable()
    )
    return locally_deduplicated.dropDuplicates(["order_id", "is_payment", "number"])


def _compute_batch_sales(
    months: PartitionedStaticTable, folder: str, sightings: DataFrame, batch_id: int
) -> DataFrame:
    order_totals = sightings.groupBy("order_id").agg(
        count_if("is_payment").alias("n_payments"),
        count_if(~col("is_payment")).alias("n_orders"),
        money_sum("amount").alias("revenue"),
    )
    # Materialize the batch so it updates the state exactly once and has a known size. A small
    # batch is then broadcast, and the matching order partitions are scanned without a shuffle.
    materialized_df = publish(order_totals, batch_folder(folder, "changes", batch_id))
    return (
        months.parts_for(materialized_df)
        .join(materialized_df, "order_id")
        .drop("order_id")
    )
