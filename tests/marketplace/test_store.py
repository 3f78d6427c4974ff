"""Tests for report shuffles and Parquet compression on a stored marketplace."""

import pytest

from tallyhouse.marketplace import customers, delivery, orders, sql
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.plans.marketplace_load import write_marketplace
from tallyhouse.sources.versions import publish
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    session_settings,
    find_shuffled_folders,
    write_tables,
)

REPORTS = [
    customers.high_value_customers,
    delivery.delivery_days_by_state,
    orders.monthly_sales,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=3)
    )


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    return write_marketplace(
        Marketplace.from_folder(spark, folder), store_dir, "organised"
    )


@pytest.mark.parametrize("report", REPORTS)
def test_stored_orders_are_joined_without_shuffle(stored, folder, as_if_large, report):
    assert not find_shuffled_folders(report(stored), "order_id")
    assert_matches_sql(report(stored), getattr(sql, report.__name__.upper()), folder)


def test_compression_defaults_to_zstd_unless_session_overrides(spark, stored, tmp_path):
    files = [*stored.products.inputFiles(), *stored.lines.inputFiles()]
    assert all(file.endswith(".zstd.parquet") for file in files)
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert (
            publish(stored.products, str(tmp_path))
            .inputFiles()[0]
            .endswith(".snappy.parquet")
        )
