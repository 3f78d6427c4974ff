"""Tests that streaming results are independent of arrival order, batching and restarts."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.credit.scoring import score_uploads
from tallyhouse.learning.estimators import random_forest
from tallyhouse.marketplace.sql import ORDER_UPDATES_MERGE
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.plans.credit_training import fit_credit_model
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tallyhouse.sources.tables import read_parquet_stream, read_table
from tallyhouse.streaming import totals
from tallyhouse.streaming.at_rest import PartitionedStaticTable
from tallyhouse.streaming.monthly_sales import start_monthly_sales
from tallyhouse.streaming.review_scores import read_review_scores, start_review_scores
from tallyhouse.streaming.running import await_all
from tallyhouse.streaming.status_board import read_status_board, start_status_board
from tallyhouse.streaming.upload_scoring import read_predictions, start_upload_scoring
from tests.credit.samples import make_upload_record
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    rows,
    make_input_df,
    write_table,
    write_tables,
)

MAY = datetime(2022, 5, 9)


class Inbox:
    """A file stream source where each `deliver` call produces one micro-batch."""

    def __init__(self, spark, folder, table):
        self.folder = folder / "inbox"
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, *records):
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        staging_path = self.folder / ".draft"
        write_table(staging_path, self.table, records)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def crash_once(monkeypatch):
    """Return a runner that fails a query after it publishes totals, before the batch commits."""
    original_publish = totals.publish

    def publish_then_fail(df, folder):
        original_publish(df, folder)
        raise ConnectionError("lost after writing")

    def run_with_failure(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(totals, "publish", publish_then_fail)
            start_query().awaitTermination()

    return run_with_failure


def test_status_board_matches_merged_order_counts(spark, tmp_path, crash_once):
    tables = generate_edge_case_tables(seed=5)
    input_dir = write_tables(tmp_path, tables)
    output_dir = f"{tmp_path}/board"
    updates = tables["shop_order_updates"]
    Random(0).shuffle(updates)
    inbox = Inbox(spark, tmp_path, "shop_order_updates")
    orders_df = read_table(spark, input_dir, "shop_orders")

    def start_query():
        return start_status_board(
            inbox.stream, orders_df, output_dir, snapshot_every=2, rows_per_part=20
        )

    start_query().awaitTermination()
    assert_rows_equal(
        read_status_board(spark, output_dir),
        rows(orders_df.groupBy("order_status").count()),
    )
    for batch_index in range(2):
        inbox.deliver(*updates[batch_index::6])
    start_query().awaitTermination()
    for batch_index in range(2, 6):
        inbox.deliver(*updates[batch_index::6])
    crash_once(start_query)
    start_query().awaitTermination()
    counts_sql = f"SELECT order_status, count(*) AS n_orders FROM ({ORDER_UPDATES_MERGE}) GROUP BY ALL"
    assert_matches_sql(read_status_board(spark, output_dir), counts_sql, input_dir)


def test_monthly_sales_deduplicates_payments_and_counts_distinct_orders(
    spark, tmp_path, crash_once
):
    def make_payment(order_id, sequence_number, value):
        return {
            "order_id": order_id,
            "payment_sequential": sequence_number,
            "payment_value": value,
        }

    dated_orders = [
        {"order_id": order_id, "order_purchase_timestamp": MAY} for order_id in "ab"
    ]
    orders_df = make_input_df(
        spark, "shop_orders", [*dated_orders, {"order_id": "undated"}]
    )
    inbox = Inbox(spark, tmp_path, "shop_payments")
    output_dir = f"{tmp_path}/sales"

    def start_query():
        return start_monthly_sales(inbox.stream, orders_df, output_dir, rows_per_part=1)

    inbox.deliver(
        make_payment("a", 2, "20"),
        make_payment("a", 2, "20"),
        make_payment("unlisted", 1, "999"),
    )
    start_query().awaitTermination()
    assert_rows_equal(
        totals.read_totals(spark, output_dir),
        [(date(2022, 5, 1), 1, 1, Decimal("20.00"))],
    )

    inbox.deliver(
        make_payment("a", 1, "10"),
        make_payment("a", 2, "20"),
        make_payment("undated", 1, "n/a"),
    )
    inbox.deliver(make_payment("a", 3, "0.5"), make_payment("b", 1, "-1"))
    inbox.deliver(make_payment("a", 1, "10"), make_payment("b", 1, "-1"))
    crash_once(start_query)
    start_query().awaitTermination()
    expected = [(date(2022, 5, 1), 4, 2, Decimal("29.50")), (None, 1, 1, None)]
    assert_rows_equal(totals.read_totals(spark, output_dir), expected)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_small_batch_prunes_static_table_partitions(spark):
    orders_df = spark.range(1000).selectExpr("string(id) AS order_id")
    pruned_df = PartitionedStaticTable.of(orders_df, rows_per_part=100).parts_for(
        orders_df.filter("order_id = '7'")
    )
    assert pruned_df.filter("order_id = '7'").count() == 1 and pruned_df.count() < 200
    assert re.search(r"PartitionFilters: \[.*part", get_executed_plan(pruned_df))


def test_review_scores_include_late_and_duplicate_reviews(spark, tmp_path, crash_once):
    def make_review(order_id, score, answered_at=MAY):
        return {
            "order_id": order_id,
            "review_score": score,
            "review_answer_timestamp": answered_at,
        }

    order_items = [{"order_id": order_id, "product_id": "p"} for order_id in "aab"] + [
        {"order_id": "a"}
    ]
    tables = {"shop_order_items": order_items, "shop_products": [{"product_id": "p"}]}
    marketplace = Marketplace.from_folder(spark, write_tables(tmp_path, tables))
    inbox = Inbox(spark, tmp_path, "shop_reviews")
    output_dir = f"{tmp_path}/scores"

    def start_query():
        return start_review_scores(
            inbox.stream, marketplace, output_dir, rows_per_part=1
        )

    inbox.deliver(
        make_review("a", 5),
        make_review("a", None),
        make_review("a", 1, None),
        make_review("unlisted", 1),
    )
    start_query().awaitTermination()
    inbox.deliver(
        make_review("b", 2),
        make_review("b", 2),
        make_review("b", 3, datetime(2001, 1, 1)),
    )
    crash_once(start_query)
    start_query().awaitTermination()
    expected = [(date(2022, 5, 1), None, 4, 3.5), (date(2001, 1, 1), None, 1, 3.0)]
    assert_rows_equal(read_review_scores(spark, output_dir), expected)


def test_uploads_are_scored_once_with_original_model_across_restarts(
    spark, tmp_path, applications, small_model
):
    records = [
        make_upload_record(1, 95, 40),
        make_upload_record(2, 50, header=CREDIT_FEATURES[1:]),
        make_upload_record(3, 95, "NA"),
    ]
    inbox = Inbox(spark, tmp_path, "credit_uploads")
    output_dir = f"{tmp_path}/scoring"
    inbox.deliver(records[0])
    inbox.deliver(records[1])
    await_all(start_upload_scoring(inbox.stream, small_model, output_dir))
    inbox.deliver(records[2])
    newer_model = fit_credit_model(applications, random_forest(n_trees=2))
    await_all(start_upload_scoring(inbox.stream, newer_model, output_dir))

    actual_df = read_predictions(spark, output_dir)
    uploads_df = make_input_df(spark, "credit_uploads", records)
    expected_df = score_uploads(uploads_df, small_model, keep=["uploaded_at"])
    assert_rows_equal(actual_df, rows(expected_df.select(*actual_df.columns)))
    rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
        "upload_id", "missing_columns"
    )
    assert_rows_equal(rejected_df, [(2, "external_risk_estimate")])


def test_running_stream_updates_output_after_each_micro_batch(spark, tmp_path):
    orders_df = make_input_df(
        spark, "shop_orders", [{"order_id": "a", "order_status": "created"}]
    )
    inbox = Inbox(spark, tmp_path, "shop_order_updates")
    output_dir = f"{tmp_path}/board"
    query = start_status_board(
        inbox.stream, orders_df, output_dir, interval="200 milliseconds"
    )
    try:
        for update_id, status, expected_status in [
            (2, "shipped", "shipped"),
            (1, "paid", "shipped"),
        ]:
            update_metadata = {"update_id": update_id, "exported_at": MAY}
            inbox.deliver(update_metadata | {"order_id": "a", "order_status": status})
            query.processAllAvailable()
            assert rows(read_status_board(spark, output_dir)) == [(expected_status, 1)]
    finally:
        query.stop()


def test_await_all_stops_remaining_queries_on_failure(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "shop_products")
    inbox.deliver({"product_id": "p"})
    failing_stream = inbox.stream.selectExpr("raise_error('bad')")
    queries = [
        stream.writeStream.format("noop").start(
            checkpointLocation=f"{tmp_path}/{index}"
        )
        for index, stream in enumerate([inbox.stream, failing_stream])
    ]
    with pytest.raises(StreamingQueryException, match="bad"):
        await_all(queries)
    assert not spark.streams.active
