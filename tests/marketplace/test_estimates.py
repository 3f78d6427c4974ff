"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.marketplace import queries
from tallyhouse.marketplace.sql import CATEGORISED_LINES, MONTH
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_close_in_rank, data_dir, rows, run_sql, write_tables


@pytest.fixture(scope="module", params=["shared", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "shared":
        return data_dir("sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=2)
    )


def test_price_quartiles(spark, folder):
    sql = f"""
        SELECT product_category_name, list(price::DOUBLE) FROM {CATEGORISED_LINES}
        WHERE price IS NOT NULL GROUP BY ALL
    """
    prices = dict(run_sql(sql, folder).fetchall())
    actual = rows(queries.approx_category_price_quartiles(spark, folder))
    assert len(actual) == len(prices)
    for category, n, *quartiles in actual:
        assert n == len(prices[category])
        assert_close_in_rank(list(map(float, quartiles)), np.array(prices[category]))


def test_quartiles_stay_in_range_when_price_exceeds_double_precision(spark, tmp_path):
    price = Decimal("1234567890123456.78")
    tables = {
        "shop_order_items": [{"product_id": "p", "price": price}],
        "shop_products": [{"product_id": "p"}],
    }
    actual_df = queries.approx_category_price_quartiles(
        spark, write_tables(tmp_path, tables)
    )
    assert rows(actual_df) == [(None, 1, price, price, price)]


def test_monthly_buyers(spark, folder):
    sql = f"""
        SELECT {MONTH} AS month_start, list(customer_unique_id)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE month_start IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY ALL ORDER BY 1
    """
    actual = sorted(rows(queries.approx_monthly_buyers(spark, folder)))
    cumulative_buyers = set()
    for row, (month, buyers) in zip(
        actual, run_sql(sql, folder).fetchall(), strict=True
    ):
        cumulative_buyers.update(buyers)
        assert row[:2] == (month, len(buyers))
        assert row[2:] == pytest.approx(
            (len(set(buyers)), len(cumulative_buyers)), rel=0.05
        )


def test_best_sellers(spark, folder):
    actual = rows(queries.approx_best_sellers(spark, folder))
    for key in ("product_id", "seller_id"):
        sql = f"SELECT {key}, count(*) FROM shop_order_items WHERE {key} IS NOT NULL GROUP BY ALL"
        exact = dict(run_sql(sql, folder).fetchall())
        total = sum(exact.values())
        estimates = {value: n for column, value, n in actual if column == key}
        assert {
            value for value, n in exact.items() if n >= 0.01 * total
        } <= estimates.keys()
        for value, n in estimates.items():
            assert (
                exact[value] >= 0.005 * total and abs(n - exact[value]) <= 0.005 * total
            )
