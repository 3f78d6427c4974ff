"""Tests that compare recipe output with hand-computed results."""

from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.recipes import associations, cleaning, storage
from tests.support import assert_rows_equal, data_dir, write_tables


def line(order_id: str, price: str | None, freight: str | None) -> dict:
    amounts = {
        "price": price and Decimal(price),
        "freight_value": freight and Decimal(freight),
    }
    return {"order_id": order_id, "seller_id": "s"} | amounts


def test_unbalanced_orders_includes_unpaid_and_treats_null_freight_as_zero(
    spark, tmp_path
):
    order_items = [
        line("even", "10", None),
        line("even", "5", "1"),
        line("unpaid", None, "2"),
    ]
    payments = {"even": "16", "no lines": "3", "unreadable": "n/a"}
    tables = {
        "shop_orders": [],
        "shop_order_items": [*order_items, line("unreadable", "4", "0")],
        "shop_payments": [
            {"order_id": order_id, "payment_value": amount}
            for order_id, amount in payments.items()
        ],
    }
    actual_df = storage.unbalanced_orders(spark, write_tables(tmp_path, tables))
    expected = [("unpaid", 2, 0), ("no lines", 0, 3), ("unreadable", 4, 0)]
    assert_rows_equal(actual_df, expected)


def test_imputed_prices_preserve_decimal_precision(spark, tmp_path):
    prices = ["1234567890123456.01", "1234567890123456.02", None]
    input_dir = write_tables(
        tmp_path, {"shop_order_items": [line("a", price, "1") for price in prices]}
    )
    imputed_df = cleaning.lines_for_accounting(spark, input_dir).select("price")
    assert imputed_df.dtypes == [("price", "decimal(19,3)")]
    assert_rows_equal(
        imputed_df,
        [(Decimal(f"1234567890123456.0{suffix}"),) for suffix in (10, 15, 20)],
    )


def test_new_category_gets_its_own_column_or_bins(spark, tmp_path):
    tables = {
        "shop_payments": [
            {"payment_type": x, "payment_value": "5"} for x in ("card", "gold")
        ],
        "passengers": [{"embarked": "S", "pclass": pclass} for pclass in (1, 4, 4)],
    }
    input_dir = write_tables(tmp_path, tables)
    indicators_df = cleaning.payment_type_indicators(spark, input_dir).select(
        "payment_type", "by_gold"
    )
    assert_rows_equal(indicators_df, [("card", 0), ("gold", 1)])
    bins_df = (
        associations.amounts_by_payment_type(spark, input_dir)
        .groupBy("payment_type")
        .sum("n")
    )
    assert_rows_equal(bins_df, [("card", 1), ("gold", 1)])
    assert_rows_equal(
        associations.classes_per_port(spark, input_dir).select("1", "4"), [(1, 2)]
    )


def test_density_curves_use_original_feature_scale(spark):
    curves_pdf = associations.risk_estimate_densities(
        spark, data_dir("sf0.1")
    ).toPandas()
    assert set(curves_pdf.label) == {0, 1} and curves_pdf.n_invalid.min() > 0
    for _, curve in curves_pdf.sort_values("point_no").groupby("label"):
        area = np.trapezoid(curve.density, curve.external_risk_estimate)
        assert area == pytest.approx(1, abs=0.01)
        assert curve.external_risk_estimate.between(0, 100).mean() > 0.9
