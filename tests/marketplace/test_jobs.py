"""Tests for marketplace jobs that persist their results: reruns, restarts and upserts."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.marketplace import orders, sql
from tallyhouse.marketplace.tables import TABLE_NAMES, Marketplace
from tallyhouse.marketplace.updates import status_history, update_order_store
from tallyhouse.plans import marketplace_load
from tallyhouse.plans.marketplace_quarantine import quarantine
from tallyhouse.plans.marketplace_reports import ReportParams, run_reports
from tallyhouse.sources import catalog
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.versions import find_latest_version, publish, read_published
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    rows,
    session_settings,
    make_input_df,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=3)
    )


@pytest.fixture(scope="module")
def shop(spark, folder):
    return Marketplace.from_folder(spark, folder)


def test_import_is_idempotent_and_readable_by_reports(spark, shop, folder, tmp_path):
    for name in TABLE_NAMES:
        table = shop.table(name)
        write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/csv/{name}.csv")
    for _ in range(2):
        report = marketplace_load.import_marketplace(
            spark, f"{tmp_path}/csv", f"{tmp_path}/tables", database="imported"
        )
    row_counts = [(name, shop.table(name).count()) for name in TABLE_NAMES]
    assert_rows_equal(report.select("table_name", "n_rows").distinct(), row_counts)
    assert_rows_equal(
        spark.table("imported.shop_reviews"), rows(shop.reviews.replace("", None))
    )
    for imported in (
        Marketplace.from_catalog(spark, "imported"),
        Marketplace.from_folder(spark, f"{tmp_path}/tables"),
    ):
        assert_matches_sql(orders.monthly_sales(imported), sql.MONTHLY_SALES, folder)


def test_bucketed_tables_match_source_after_rerun(spark, shop, tmp_path):
    for _ in range(2):
        marketplace_load.write_bucketed_tables(
            shop, str(tmp_path), database="laid_out", buckets=4
        )
    for table, key in marketplace_load.JOIN_KEYS:
        assert_rows_equal(
            spark.table(f"laid_out.{table}_by_{key}"), rows(shop.table(table))
        )


def test_invalid_payments_are_quarantined_with_raw_values(spark, tmp_path):
    raw_values = [" 12.5 ", "  ", None, "12,50", "1.234"]
    payments_df = make_input_df(
        spark, "shop_payments", [{"payment_value": raw} for raw in raw_values]
    )
    stored_df = marketplace_load.convert_payments(payments_df, str(tmp_path))
    expected = [(Decimal("12.50"), "ok"), *[(None, "missing"), (None, "invalid")] * 2]
    assert_rows_equal(stored_df.select("amount", "outcome"), expected)
    invalid_df = read_published(spark, f"{tmp_path}/invalid_payments")
    assert_rows_equal(invalid_df.select("payment_value"), [("12,50",), ("1.234",)])


def test_failed_run_resumes_without_recomputing_completed_reports(
    spark, shop, tmp_path
):
    def load_failing_on_payments(name):
        if name == "shop_payments":
            raise ConnectionError("the payments are out of reach")
        return shop.table(name)

    names = ["orders_by_status", "monthly_sales"]
    output = f"{tmp_path}/stopped"
    with pytest.raises(ConnectionError):
        run_reports(
            spark,
            Marketplace(load_failing_on_payments, shop.fingerprint),
            output,
            names,
        )
    first_version = find_latest_version(spark, f"{output}/orders_by_status")
    assert (
        first_version and find_latest_version(spark, f"{output}/monthly_sales") is None
    )

    baseline_df = run_reports(spark, shop, f"{tmp_path}/whole", names)
    assert_rows_equal(run_reports(spark, shop, output, names), rows(baseline_df))
    assert find_latest_version(spark, f"{output}/orders_by_status") == first_version
    assert_rows_equal(
        run_reports(spark, shop, output, names, refresh=True), rows(baseline_df)
    )
    assert find_latest_version(spark, f"{output}/orders_by_status") != first_version


def test_recomputes_only_reports_with_changed_inputs_or_params(spark, tmp_path):
    order_rows = [
        {"order_id": f"o{n}", "customer_id": "c", "order_status": "new"}
        for n in range(4)
    ]
    item_rows = [{"seller_id": "s", "price": Decimal(1)}]
    write_tables(
        tmp_path, {"shop_orders": order_rows[:3], "shop_order_items": item_rows}
    )
    names = ["orders_by_status", "repeat_customers", "above_average_sellers"]

    def run(**params) -> tuple[list, list]:
        shop = Marketplace.from_folder(spark, str(tmp_path))
        output = tmp_path / "out"
        summary = run_reports(
            spark, shop, str(output), names, choices=ReportParams(**params)
        )
        totals = {row.report: row.measure_total for row in summary.collect()}
        return [totals[name] for name in names], [
            len([*(output / x).iterdir()]) for x in names
        ]

    assert run() == run() == ([3, 3, None], [1, 1, 1])
    assert run(loyal_orders=3) == ([3, None, None], [1, 2, 1])
    write_tables(tmp_path, {"shop_orders": order_rows})
    assert run(loyal_orders=3) == ([4, 4, None], [2, 3, 1])


def test_reports_read_bucketed_tables_unless_stale(spark, shop, tmp_path):
    stored = marketplace_load.write_marketplace(shop, str(tmp_path), "stored")
    with session_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "SelectedBucketsCount: 1 out of 16" in get_executed_plan(
            orders.order_detail(stored)
        )
    assert_rows_equal(orders.order_detail(stored), rows(orders.order_detail(shop)))
    sales_df = stored.lines_by("product_id").rows.groupBy("product_id").count()
    assert "Exchange" not in get_executed_plan(sales_df)

    update = {"update_id": 1, "order_id": "new", "exported_at": datetime(2023, 1, 1)}
    updates_df = make_input_df(spark, "shop_order_updates", [update])
    merged_df = marketplace_load.update_stored_orders(
        updates_df, str(tmp_path), "stored"
    ).orders
    assert (
        merged_df.count() == shop.orders.count() + 1
        and "by_customer_id" in merged_df.inputFiles()[0]
    )

    publish(stored.reviews.limit(1), f"{tmp_path}/shop_reviews")
    assert Marketplace.from_folder(spark, str(tmp_path)).reviews.count() == 1


def test_from_catalog_uses_bucketed_tables(spark, shop, tmp_path):
    catalog.save_tables(spark, {"shop_order_items": shop.lines}, "named", str(tmp_path))
    unbucketed = Marketplace.from_catalog(spark, "named")
    marketplace_load.write_bucketed_tables(
        unbucketed, str(tmp_path), "named", tables=["shop_order_items"]
    )
    assert (
        "by_order_id" in Marketplace.from_catalog(spark, "named").lines.inputFiles()[0]
    )


def test_quarantine_is_lossless_and_idempotent(spark, shop, tmp_path):
    quarantine(shop, str(tmp_path))
    valid_shop = Marketplace.from_folder(spark, f"{tmp_path}/kept")
    for name in TABLE_NAMES:
        quarantined_df = read_published(spark, f"{tmp_path}/set_aside/{name}").drop(
            "outcome"
        )
        assert_rows_equal(
            valid_shop.table(name).unionByName(quarantined_df), rows(shop.table(name))
        )
    assert_rows_equal(
        quarantine(valid_shop, str(tmp_path)).select("outcome").distinct(), [("kept",)]
    )


def test_status_history_matches_worked_example(spark):
    def make_ts(day: int) -> datetime:
        return datetime(2023, 1, day, 23 - day)

    exports = [
        (1, 2, "new"),
        (2, 3, "lost"),
        *[(3, 3, None)] * 2,
        (4, 4, None),
        (0, 7, "new"),
    ]
    updates = [
        {
            "order_id": "a",
            "update_id": update_id,
            "exported_at": make_ts(day),
            "order_status": status,
        }
        for update_id, day, status in exports
    ]
    order_rows = [{"order_id": "a", "order_status": "new"}, {"order_id": "b"}]
    history_df = status_history(
        make_input_df(spark, "shop_orders", order_rows),
        make_input_df(spark, "shop_order_updates", updates),
    )
    expected = [
        ("a", 1, "new", None, make_ts(3), None, False),
        ("a", 2, None, make_ts(3), make_ts(7), 4, False),
        ("a", 3, "new", make_ts(7), None, None, True),
        ("b", 1, None, None, None, None, True),
    ]
    assert_rows_equal(history_df, expected)


def test_rejects_unknown_report(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="montly_sales"):
        run_reports(spark, shop, str(tmp_path), ["montly_sales"])


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, tmp_path):
    def make_update(update_id, order_id, day, status):
        metadata = {"update_id": update_id, "exported_at": datetime(2023, 1, day)}
        return metadata | {"order_id": order_id, "order_status": status}

    snapshot = [
        {"order_id": order_id, "order_status": "created"}
        for order_id in ("kept", "changed")
    ]
    latest = make_update(2, "changed", day=5, status=None)
    older = [
        make_update(9, "changed", day=4, status="late"),
        make_update(1, "changed", day=5, status="tied"),
        make_update(3, "new", day=1, status="x"),
    ]
    expected = [("kept", "created", None), ("changed", None, 2), ("new", "x", 3)]
    for run, batches in enumerate(
        [(older, [latest]), ([latest, latest], older, older)]
    ):
        for batch in batches:
            stored_df = update_order_store(
                make_input_df(spark, "shop_orders", snapshot),
                make_input_df(spark, "shop_order_updates", batch),
                f"{tmp_path}/{run}",
            )
        assert_rows_equal(
            stored_df.select("order_id", "order_status", "update_id"), expected
        )
