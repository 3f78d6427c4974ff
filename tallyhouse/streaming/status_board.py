"""Order counts by current status from a stream of updates that may arrive out of order.

Each micro-batch looks up the current status of only the orders it contains, logs any changes,
and adjusts the counts of the old and new statuses. The lookup reads the matching partitions of a
full status snapshot plus the changelog since then. Periodic snapshots keep that changelog short.
"""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.marketplace.updates import (
    VERSION_COLUMNS,
    mark_as_baseline,
    get_latest_per_order,
)
from tallyhouse.sources.versions import publish, read_published
from tallyhouse.streaming.at_rest import ROWS_PER_PARTITION, PartitionedStaticTable
from tallyhouse.streaming.totals import (
    RunningTotalsSpec,
    batch_folder,
    start_running_totals,
    read_totals,
)

_STATUS_COLUMNS = ("order_id", *VERSION_COLUMNS, "order_status")


def start_status_board(
    updates: DataFrame,
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    snapshot_every: int = 50,
    rows_per_part: int = ROWS_PER_PARTITION,
) -> StreamingQuery:
    """Start the status count query. Restarts must use the same `orders` and `snapshot_every`."""
    status_log = _StatusLog(
        mark_as_baseline(orders).select(*_STATUS_COLUMNS),
        folder,
        snapshot_every,
        rows_per_part,
    )
    totals = RunningTotalsSpec(
        keys=["order_status"],
        opening=orders.groupBy("order_status").agg(count("*").alias("n_orders")),
        deltas=lambda batch_df, batch_id: _compute_status_deltas(
            status_log.record(batch_df, batch_id)
        ),
    )
    return start_running_totals(
        updates.select(*_STATUS_COLUMNS), totals, folder, interval
    )


def read_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return `n_orders` for each status that currently has at least one order."""
    return read_totals(spark, folder).filter(col("n_orders") > 0)


@dataclass(frozen=True)
class _StatusLog:
    initial: DataFrame
    folder: str
    snapshot_every: int
    rows_per_part: int
    _lookups: dict[int, PartitionedStaticTable] = field(default_factory=dict)

    def record(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Log and return each changed order's latest update, with its prior row in `replaced`."""
        order_ids = updates.select("order_id").distinct()
        existing = self._known_before(batch_id, order_ids).join(
            order_ids, "order_id", "left_semi"
        )
        versioned_status = struct(*VERSION_COLUMNS, "order_status")
        existing_status = when(col("is_known"), versioned_status)
        changes = (
            existing.withColumn("is_known", lit(True))
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max(versioned_status).alias("newest"),
                F.max(existing_status).alias("replaced"),
            )
            .filter(~col("newest").eqNullSafe(col("replaced")))
            .select("order_id", "newest.*", "replaced")
        )
        return publish(changes, batch_folder(self.folder, "changes", batch_id))

    def _known_before(self, batch_id: int, order_ids: DataFrame) -> DataFrame:
        """Return the status rows for `order_ids` before `batch_id`. May include other orders."""
        snapshot_id = batch_id - batch_id % self.snapshot_every
        if 0 < snapshot_id == batch_id:
            previous_id = snapshot_id - self.snapshot_every
            history = self._with_changes(
                self._snapshot(previous_id), previous_id, batch_id
            )
            publish(
                get_latest_per_order(history),
                batch_folder(self.folder, "snapshots", snapshot_id),
            )
        if snapshot_id not in self._lookups:
            snapshot = self._snapshot(snapshot_id)
            self._lookups.clear()
            self._lookups[snapshot_id] = PartitionedStaticTable.of(
                snapshot, self.rows_per_part
            )
        pruned_snapshot = self._lookups[snapshot_id].parts_for(order_ids)
        return self._with_changes(pruned_snapshot, snapshot_id, batch_id)

    def _snapshot(self, snapshot_id: int) -> DataFrame:
        return self._read("snapshots", snapshot_id) if snapshot_id else self.initial

    def _with_changes(
        self, statuses: DataFrame, start_batch: int, end_batch: int
    ) -> DataFrame:
        changes = [
            self._read("changes", batch_id)
            for batch_id in range(start_batch, end_batch)
        ]
        return reduce(DataFrame.unionByName, changes, statuses)

    def _read(self, table: str, batch_id: int) -> DataFrame:
        spark = self.initial.sparkSession
        return read_published(
            spark, batch_folder(self.folder, table, batch_id), self.initial.schema
        )


def _compute_status_deltas(changes: DataFrame) -> DataFrame:
    increments = changes.select("order_status", lit(1).alias("n_orders"))
    decrements = changes.filter(col("replaced").isNotNull())
    return increments.union(decrements.select("replaced.order_status", lit(-1)))
