"""Tests for reports under skew: one order, product and seller each have a third of the lines."""

import pytest

from tallyhouse.marketplace import queries, sql
from tallyhouse.marketplace.orders import DEFAULT_ORDER_ID, order_lines
from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = generate_edge_case_tables(seed=8)
    template_rows = tables["shop_order_items"]
    hot_keys = [
        {"order_id": DEFAULT_ORDER_ID},
        {"product_id": "p1"},
        {"seller_id": "s1"},
    ]
    tables["shop_order_items"] = [
        template_rows[i // 3 % len(template_rows)]
        | {"order_item_id": i}
        | hot_keys[i % 3]
        for i in range(3 * HOT_KEY_MIN_ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "item_price_gaps",
        "item_price_gaps_by_line",
        "order_detail",
        "premium_items",
        "category_monthly_trend",
        "category_review_scores",
        "review_score_chi_square",
        "delivery_days_by_state",
        "seller_scorecard",
    ],
)
def test_report_matches_reference_sql(spark, folder, as_if_large, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder), getattr(sql, name.upper()), folder
    )


def test_order_lines_joins_allow_aqe_skew_splitting(spark, folder, as_if_large):
    shop = Marketplace.from_folder(spark, folder)
    repartitioned = {"shop_order_items": shop.lines.repartition(8)}
    lines_df = order_lines(
        Marketplace(lambda name: repartitioned.get(name, shop.table(name)))
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, low_threshold_conf):
        assert get_executed_plan(lines_df).count("skew=true") == 3
