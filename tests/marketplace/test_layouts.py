"""Tests for searches and reports on bucketed tables that all have hot keys in an overflow area."""

import re
from collections import Counter

import pytest

from tallyhouse.marketplace import (
    baskets,
    customers,
    delivery,
    orders,
    products,
    reviews,
    search,
    sellers,
    sql,
)
from tallyhouse.marketplace.orders import DEFAULT_ORDER_ID
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.plans.marketplace_load import JOIN_KEYS, write_bucketed_tables
from tallyhouse.sources.workspace import stage
from tests.support import (
    assert_matches_sql,
    data_dir,
    count_scanned_rows,
    find_shuffled_folders,
)

REPORTS = [
    customers.repeat_customers,
    delivery.delivery_days_by_state,
    orders.item_price_gaps_by_line,
    orders.order_detail,
    orders.monthly_sales,
    products.premium_items,
    products.top_products,
    products.category_price_outliers,
    reviews.category_review_scores,
]
REPORTS_BY_ORDER = {
    customers.customer_rfm: sql.CUSTOMER_RFM,
    customers.high_value_customers: sql.HIGH_VALUE_CUSTOMERS,
    orders.monthly_order_rank: sql.MONTHLY_ORDER_RANK,
    orders.monthly_sales: sql.MONTHLY_SALES,
    orders.order_lines: sql.ORDER_LINE_VIEW,
    orders.order_measure_correlations: sql.ORDER_MEASURE_CORRELATIONS,
    reviews.review_score_by_delivery_band: sql.REVIEW_SCORE_BY_DELIVERY_BAND,
    reviews.review_score_chi_square: sql.REVIEW_SCORE_CHI_SQUARE,
    sellers.seller_scorecard: sql.SELLER_SCORECARD,
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def shop(spark, folder, tmp_path_factory):
    unbucketed = Marketplace.from_folder(spark, folder)
    layout_dir = str(tmp_path_factory.mktemp("layouts"))
    tables_by_limit = {
        10: ["shop_orders", "shop_order_items"],
        1: ["shop_payments", "shop_reviews"],
    }
    for limit, tables in tables_by_limit.items():
        write_bucketed_tables(
            unbucketed, layout_dir, "hot", 8, tables, max_key_rows=limit, group_rows=100
        )
    return Marketplace.from_folder(spark, folder, layout_dir)


def test_all_bucketed_tables_are_used_despite_hot_keys(shop):
    assert all(shop.clustered(table, key).hot_keys for table, key in JOIN_KEYS)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(shop, folder, report):
    assert_matches_sql(report(shop), getattr(sql, report.__name__.upper()), folder)


def test_product_pairs_are_counted_across_buckets_and_overflow(shop, folder):
    assert_matches_sql(
        baskets.find_co_purchased_pairs(shop), sql.PRODUCTS_BOUGHT_TOGETHER, folder
    )


@pytest.mark.parametrize("report", REPORTS_BY_ORDER)
def test_tables_bucketed_by_order_id_are_not_shuffled(
    shop, folder, as_if_large, monkeypatch, report
):
    df_class, written_dfs = type(shop.orders), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    actual_df = report(shop)
    shuffled = {
        path
        for df in (*written_dfs, actual_df)
        for path in find_shuffled_folders(df, "order_id")
    }
    assert not [
        path for path in shuffled if re.search("_by_order_id/.*/area=buckets", path)
    ]
    assert_matches_sql(actual_df, REPORTS_BY_ORDER[report], folder)


@pytest.mark.parametrize(("key", "max_ids"), [*zip(search.SEARCH_KEYS, [9, 999, 9])])
def test_search_by_filter_or_join_matches_reference_sql(
    shop, folder, monkeypatch, key, max_ids
):
    monkeypatch.setattr(search, "MAX_FILTER_IDS", max_ids)
    value = (
        orders.find_largest_order_id(shop)
        if key == "order_id"
        else search.find_most_frequent_key(shop, key)
    )
    actual_df = search.search_orders(shop, key, value)
    assert_matches_sql(actual_df, sql.order_search_sql(key, f"'{value}'"), folder)


def test_search_allows_empty_result_but_rejects_unsupported_key(shop):
    assert search.search_orders(shop, "product_id", "no such product").count() == 0
    with pytest.raises(ValueError, match="not by seller_id"):
        search.search_orders(shop, "seller_id", "s")


def test_order_lookup_scans_small_fraction_of_each_table(shop, monkeypatch):
    def compute_scan_fractions(scanned_rows: dict[str, int]) -> dict[str, float]:
        fractions = Counter()
        for path, n_rows in scanned_rows.items():
            for name in re.findall(r"/(shop_\w+)_by_", path):
                fractions[name] += n_rows / shop.table(name).count()
        return fractions

    detail_fractions = compute_scan_fractions(
        count_scanned_rows(orders.order_detail(shop))
    )
    assert detail_fractions.keys() == {"shop_orders", "shop_order_items"}
    assert 0 < min(detail_fractions.values()) <= max(detail_fractions.values()) < 0.1

    staged_scans = []
    monkeypatch.setattr(
        search,
        "stage",
        lambda df: staged_scans.append(count_scanned_rows(df)) or stage(df),
    )
    final_scan = count_scanned_rows(
        search.search_orders(shop, "order_id", DEFAULT_ORDER_ID)
    )
    search_fractions = compute_scan_fractions(staged_scans[0] + final_scan)
    assert len(search_fractions) == 4 and max(search_fractions.values()) < 0.1
