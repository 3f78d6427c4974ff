"""Example-based tests for the reports' business rules, sort orders and query plans."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.marketplace import (
    baskets,
    customers,
    delivery,
    orders,
    products,
    queries,
    reviews,
)
from tallyhouse.marketplace.tables import Marketplace
from tests.support import (
    assert_rows_equal,
    data_dir,
    get_executed_plan,
    rows,
    session_settings,
    make_input_df,
)


def make_marketplace(spark, **tables):
    return Marketplace(
        lambda name: make_input_df(spark, name, tables[name.removeprefix("shop_")])
    )


def line(order_id, product_id, price=None):
    return {"order_id": order_id, "product_id": product_id, "price": price}


PRODUCTS = [
    {"product_id": "p", "product_category_name": "toys"},
    {"product_id": "uncategorised"},
]


def test_order_with_multiple_payments_counts_once(spark):
    shop = make_marketplace(
        spark,
        orders=[
            {"order_id": "o", "order_purchase_timestamp": datetime(2022, 5, 31, 23, 59)}
        ],
        payments=[
            {"order_id": "o", "payment_value": raw} for raw in ("10", " 20.0 ", "3,5")
        ],
    )
    assert rows(orders.monthly_sales(shop)) == [(2022, 5, 1, Decimal(30))]


def test_customer_thresholds_are_exclusive(spark):
    shop = make_marketplace(
        spark,
        customers=[{"customer_id": "c", "customer_unique_id": "person"}],
        orders=[{"order_id": order_id, "customer_id": "c"} for order_id in "ab"],
        payments=[
            {"order_id": order_id, "payment_value": "2500.00"} for order_id in "ab"
        ],
    )
    assert rows(customers.repeat_customers(shop)) == []
    assert rows(customers.high_value_customers(shop)) == []
    assert rows(customers.repeat_customers(shop, more_than=1)) == [("c", 2)]
    assert rows(customers.high_value_customers(shop, more_than=4999)) == [
        ("person", 5000)
    ]


def test_null_category_is_ranked_but_has_no_premium_items(spark):
    lines = [
        line("o", product, price)
        for product in ("p", "uncategorised")
        for price in (10, 30)
    ]
    shop = make_marketplace(spark, products=PRODUCTS, order_items=lines)
    assert rows(products.premium_items(shop)) == [("toys", 30)]
    assert_rows_equal(
        products.category_sales_rank(shop), [("toys", 2, 1), (None, 2, 1)]
    )


def test_review_counts_once_per_order_line(spark):
    shop = make_marketplace(
        spark,
        products=PRODUCTS,
        order_items=[line("a", "p"), line("a", "p"), line("a", "p"), line("b", "p")],
        reviews=[
            {"order_id": "a", "review_score": 5},
            {"order_id": "b", "review_score": 4},
        ],
    )
    assert rows(reviews.category_review_scores(shop)) == [("toys", 4.75)]
    assert rows(reviews.category_review_scores(shop, truncate=True)) == [("toys", 4)]


def test_delivery_days_use_delivery_date_and_ignore_status(spark):
    base_order = {
        "order_purchase_timestamp": datetime(2022, 1, 1, 23),
        "order_status": "canceled",
    }
    deliveries = {"a": datetime(2022, 1, 2, 1), "b": datetime(2022, 1, 3), "c": None}
    shop = make_marketplace(
        spark,
        products=PRODUCTS,
        order_items=[line(order_id, "p") for order_id in deliveries],
        orders=[
            base_order
            | {"order_id": order_id, "order_delivered_customer_date": delivered_at}
            for order_id, delivered_at in deliveries.items()
        ],
    )
    assert rows(delivery.delivery_days_by_category(shop)) == [("toys", 1)]
    assert rows(delivery.delivery_days_by_category(shop, truncate=False)) == [
        ("toys", 1.5)
    ]


def test_revenue_change_is_null_after_month_without_sales(spark):
    shop = make_marketplace(
        spark,
        products=PRODUCTS,
        order_items=[line(str(month), "p", month) for month in (1, 2, 4)],
        orders=[
            {
                "order_id": str(month),
                "order_purchase_timestamp": datetime(2022, month, 9),
            }
            for month in (1, 2, 4)
        ],
    )
    changes_df = products.category_monthly_trend(shop).select(
        "month_start", "revenue_change"
    )
    expected = [
        (date(2022, 1, 1), None),
        (date(2022, 2, 1), 1),
        (date(2022, 4, 1), None),
    ]
    assert_rows_equal(changes_df, expected)


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (queries.orders_by_status, ["n_orders"], True),
        (queries.repeat_customers, ["n_orders"], True),
        (queries.high_value_customers, ["total_spent"], True),
        (queries.category_review_scores, ["avg_score"], True),
        (queries.top_products, ["n_sales"], True),
        (queries.delivery_days_by_state, ["avg_days"], False),
        (queries.delivery_days_by_category, ["avg_days"], False),
        (queries.monthly_sales, ["year", "month"], False),
    ],
)
def test_reports_are_sorted_with_nulls_lowest(spark, query, columns, descending):
    actual = query(spark, data_dir("sf0.01")).collect()
    keys = [
        [(row[name] is not None, row[name] or 0) for name in columns] for row in actual
    ]
    assert len(keys) > 1 and keys == sorted(keys, reverse=descending)


def test_order_line_view_pushes_filter_down_to_both_scans(spark):
    queries.order_line_view(spark, data_dir("sf0.001"))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        prices_df = spark.table(queries.ORDER_LINE_VIEW).select("order_id", "price")
        plan = get_executed_plan(
            prices_df.filter(prices_df.order_id == orders.DEFAULT_ORDER_ID)
        )
    assert plan.count(f"EqualTo(order_id,{orders.DEFAULT_ORDER_ID})") == 2
    assert "freight_value" not in plan and "seller_city" not in plan


def test_top_products_avoids_global_sort(spark):
    plan = get_executed_plan(queries.top_products(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_large_order_counts_toward_pairs_without_pair_explosion(spark):
    products_by_order = {
        "huge": [f"p{n}" for n in range(100_000)],
        "x": ["p1", "p2", "p2", "q"],
        "y": ["p1"],
    }
    lines = [
        line(order_id, product)
        for order_id, basket in products_by_order.items()
        for product in basket
    ]
    actual_df = baskets.find_co_purchased_pairs(
        make_marketplace(spark, order_items=[*lines, line("z", None)])
    )
    assert_rows_equal(actual_df, [("p1", "p2", 2, 3, 2, 1.0)])


def test_order_detail_returns_all_lines_of_large_order(spark):
    product_ids = [f"p{n}" for n in range(1500)]
    shop = make_marketplace(
        spark,
        orders=[{"order_id": "a"}],
        order_items=[
            line(order, product) | {"seller_id": "s"}
            for product in product_ids
            for order in "ab"
        ],
        products=[{"product_id": product} for product in product_ids],
        sellers=[{"seller_id": "s"}],
    )
    assert [orders.order_detail(shop, order).count() for order in "abc"] == [1500, 0, 0]


def test_cohorts_track_unique_customers_across_accounts(spark):
    unique_ids = {"a1": "ann", "a2": "ann", "b": "bo", "c": "cy", "nobody": None}
    purchases = [("a1", 1), ("a1", 1), ("a2", 3), ("b", 1), ("c", 3), ("nobody", 1)]
    shop = make_marketplace(
        spark,
        customers=[
            {"customer_id": key, "customer_unique_id": uid}
            for key, uid in unique_ids.items()
        ],
        orders=[
            {"customer_id": key, "order_purchase_timestamp": datetime(2022, month, 28)}
            for key, month in purchases
        ],
    )
    january = date(2022, 1, 1)
    march = date(2022, 3, 1)
    expected = [(january, 0, 2, 100.0), (january, 2, 1, 50.0), (march, 0, 1, 100.0)]
    assert_rows_equal(customers.compute_cohort_retention(shop), expected)
