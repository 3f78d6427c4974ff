"""Reference DuckDB SQL for the marketplace queries, used to compute expected test results."""

from tallyhouse.operators.sql import chi_square_sql, correlations_sql, union_all

AMOUNT = """
    CASE WHEN regexp_full_match(trim(payment_value, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
         THEN trim(payment_value, ' ')::DECIMAL(18,2) END
"""
DELAY = "(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT"
MONTH = "date_trunc('month', order_purchase_timestamp)::DATE"
WHOLE_DAYS = f"(sum({DELAY}) // nullif(count({DELAY}), 0))::BIGINT"
CATEGORISED_LINES = "shop_order_items JOIN shop_products USING (product_id)"

ORDERS_BY_STATUS = (
    "SELECT order_status, count(*) AS n_orders FROM shop_orders GROUP BY ALL"
)

ORDER_LINE_VIEW = f"""
    SELECT order_id, order_item_id, order_status, product_category_name, price, freight_value,
           seller_city, seller_state, {MONTH} AS month_start, {DELAY} AS delay_days
    FROM {CATEGORISED_LINES} JOIN shop_orders USING (order_id) JOIN shop_sellers USING (seller_id)
"""

_DETAIL_OF = f"""
    SELECT order_id, product_category_name, price, freight_value, seller_city
    FROM ({ORDER_LINE_VIEW}) WHERE order_id =
"""
_DEFAULT_ORDER = "'5f0c2a9e7b3d4186a1c4e8d2b6f09a37'"
ORDER_DETAIL = f"{_DETAIL_OF} {_DEFAULT_ORDER}"

MONTHLY_SALES = f"""
    SELECT year(order_purchase_timestamp)::INT AS year,
           month(order_purchase_timestamp)::INT AS month,
           count(DISTINCT order_id) AS n_orders, sum({AMOUNT})::DECIMAL(28,2) AS revenue
    FROM shop_orders JOIN shop_payments USING (order_id) GROUP BY ALL
"""

MONTHLY_ORDER_RANK = f"""
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY amount DESC NULLS LAST) AS month_rank
    FROM (
        SELECT {MONTH} AS month_start, order_id, sum({AMOUNT})::DECIMAL(28,2) AS amount
        FROM shop_orders JOIN shop_payments USING (order_id) GROUP BY ALL
    )
"""

ITEM_PRICE_GAPS = """
    SELECT order_id, product_id, price, lag(price) OVER cheapest_first AS previous_price,
           (price - previous_price)::DECIMAL(19,2) AS gap
    FROM shop_order_items
    WINDOW cheapest_first AS (
        PARTITION BY order_id ORDER BY price NULLS FIRST, product_id NULLS FIRST)
"""

ITEM_PRICE_GAPS_BY_LINE = """
    SELECT order_id, order_item_id, product_id, price,
           lag(price) OVER (PARTITION BY order_id ORDER BY order_item_id) AS previous_price,
           (price - previous_price)::DECIMAL(19,2) AS gap
    FROM shop_order_items
"""

_ORDER_MEASURES = f"""(
    SELECT coalesce(n, 0) AS lines, goods, freight, paid, score, {DELAY} AS delay
    FROM shop_orders
    LEFT JOIN (
        SELECT order_id, count(*) AS n, sum(price) AS goods, sum(freight_value) AS freight
        FROM shop_order_items GROUP BY ALL) USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum({AMOUNT}) AS paid FROM shop_payments GROUP BY ALL) USING (order_id)
    LEFT JOIN (
        SELECT order_id, avg(review_score) AS score FROM shop_reviews GROUP BY ALL) USING (order_id)
)"""
ORDER_MEASURE_CORRELATIONS = f"""
    SELECT column_a AS measure_a, column_b AS measure_b, n, r
    FROM ({correlations_sql(_ORDER_MEASURES, ["lines", "goods", "freight", "paid", "score", "delay"])})
    WHERE column_a < column_b
"""

_ORDER_COUNTS = "SELECT customer_id, count(*) AS n_orders FROM shop_orders GROUP BY ALL"
REPEAT_CUSTOMERS = f"{_ORDER_COUNTS} HAVING n_orders > 2"

REPEAT_PERSONS = """
    SELECT customer_unique_id, count(*) AS n_orders, count(DISTINCT customer_id) AS n_accounts
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY ALL HAVING n_orders > 2
"""

_SPENDING = f"""
    SELECT customer_unique_id, sum({AMOUNT})::DECIMAL(28,2) AS total_spent
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_payments USING (order_id)
    GROUP BY ALL
"""
HIGH_VALUE_CUSTOMERS = f"{_SPENDING} HAVING total_spent > 5000"

CUSTOMER_RFM = f"""
    SELECT customer_unique_id,
           ((SELECT max(order_purchase_timestamp)::DATE FROM shop_orders)
            - max(order_purchase_timestamp)::DATE)::INT AS recency_days,
           count(DISTINCT order_id) AS n_orders,
           coalesce(sum({AMOUNT}), 0)::DECIMAL(28,2) AS total_spent,
           n_orders > 2 AS is_loyal, total_spent > 5000 AS is_high_value
    FROM shop_customers JOIN shop_orders USING (customer_id)
    LEFT JOIN shop_payments USING (order_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""

CUSTOMER_COHORT_RETENTION = f"""
    SELECT cohort, date_diff('month', cohort, month_start)::INT AS months_later,
           count(DISTINCT customer_unique_id) AS n_buyers,
           100::DOUBLE * n_buyers
               / first(n_buyers) OVER (PARTITION BY cohort ORDER BY months_later) AS retained_pct
    FROM (
        SELECT customer_unique_id, {MONTH} AS month_start,
               min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    )
    GROUP BY cohort, months_later
"""

PREMIUM_ITEMS = f"""
    SELECT product_category_name, price FROM {CATEGORISED_LINES}
    WHERE product_category_name IS NOT NULL
    WINDOW category AS (PARTITION BY product_category_name)
    QUALIFY price::DECIMAL(38,2) * count(price) OVER category > sum(price) OVER category
"""

CATEGORY_SALES_RANK = f"""
    SELECT product_category_name, count(*) AS n_sales,
           rank() OVER (ORDER BY count(*) DESC) AS sales_rank
    FROM {CATEGORISED_LINES} GROUP BY product_category_name
"""

TOP_PRODUCTS = f"""
    SELECT product_id, product_category_name, count(*) AS n_sales
    FROM {CATEGORISED_LINES} GROUP BY ALL ORDER BY n_sales DESC, product_id LIMIT 5
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT product_category_name,
           row_number() OVER (
               PARTITION BY product_category_name ORDER BY count(*) DESC, product_id)::INT AS place,
           product_id, count(*) AS n_sales
    FROM {CATEGORISED_LINES} GROUP BY product_category_name, product_id QUALIFY place <= 5
"""

CATEGORY_PRICE_OUTLIERS = f"""
    SELECT product_category_name, count(*) AS n, max(low) / 100 AS q1,
           median(cents) / 100 AS median, max(high) / 100 AS q3,
           count(*) FILTER (cents < low - 1.5 * (high - low)) AS n_low,
           count(*) FILTER (cents > high + 1.5 * (high - low)) AS n_high
    FROM (
        SELECT product_category_name, (price * 100)::BIGINT::DOUBLE AS cents,
               quantile_cont(cents, 0.25) OVER category AS low,
               quantile_cont(cents, 0.75) OVER category AS high
        FROM {CATEGORISED_LINES} WHERE price IS NOT NULL
        WINDOW category AS (PARTITION BY product_category_name)
    )
    GROUP BY product_category_name
"""

CATEGORY_MONTHLY_TREND = f"""
    WITH cells AS (
        SELECT {MONTH} AS month_start, product_category_name, count(*) AS n_sales,
               coalesce(sum(price), 0)::DECIMAL(28,2) AS revenue
        FROM {CATEGORISED_LINES} JOIN shop_orders USING (order_id)
        WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
    )
    SELECT now.*,
           100 * now.revenue::DOUBLE
               / nullif(sum(now.revenue) OVER (PARTITION BY now.month_start), 0) AS share_pct,
           rank() OVER (PARTITION BY now.month_start ORDER BY now.revenue DESC) AS month_rank,
           now.revenue - earlier.revenue AS revenue_change
    FROM cells AS now LEFT JOIN cells AS earlier
      ON earlier.month_start = now.month_start - INTERVAL 1 MONTH
     AND earlier.product_category_name IS NOT DISTINCT FROM now.product_category_name
"""

ABOVE_AVERAGE_SELLERS = """
    SELECT seller_id, total::DECIMAL(28,2) AS revenue
    FROM (SELECT seller_id, sum(price) AS total FROM shop_order_items GROUP BY ALL)
    QUALIFY total * count(total) OVER () > sum(total) OVER ()
"""

SELLER_SCORECARD = f"""
    SELECT seller_id, n_sales, n_orders, revenue,
           rank() OVER (ORDER BY revenue DESC) AS revenue_rank, avg_days, avg_score
    FROM (
        SELECT seller_id, count(*) AS n_sales, count(DISTINCT order_id) AS n_orders,
               coalesce(sum(price), 0)::DECIMAL(28,2) AS revenue, {WHOLE_DAYS} AS avg_days
        FROM shop_order_items JOIN shop_sellers USING (seller_id)
        LEFT JOIN shop_orders USING (order_id) GROUP BY ALL
    )
    LEFT JOIN (
        SELECT seller_id, avg(review_score) AS avg_score
        FROM shop_order_items JOIN shop_reviews USING (order_id) GROUP BY ALL
    ) USING (seller_id)
"""

DELIVERY_DAYS_BY_STATE = f"""
    SELECT seller_state, {WHOLE_DAYS} AS avg_days
    FROM shop_order_items JOIN shop_sellers USING (seller_id) JOIN shop_orders USING (order_id)
    WHERE order_delivered_customer_date IS NOT NULL GROUP BY ALL
"""

DELIVERY_DAYS_BY_CATEGORY = f"""
    SELECT product_category_name, {WHOLE_DAYS} AS avg_days
    FROM {CATEGORISED_LINES} JOIN shop_orders USING (order_id)
    WHERE order_delivered_customer_date IS NOT NULL GROUP BY ALL
"""

CATEGORY_REVIEW_SCORES = f"""
    SELECT product_category_name, avg(review_score) AS avg_score
    FROM {CATEGORISED_LINES} JOIN shop_reviews USING (order_id) GROUP BY ALL
"""

REVIEW_SCORE_BY_DELIVERY_BAND = f"""
    SELECT CASE WHEN {DELAY} > 30 THEN '31+' WHEN {DELAY} > 14 THEN '15-30'
                WHEN {DELAY} > 7 THEN '8-14' WHEN {DELAY} >= 0 THEN '0-7'
                ELSE 'unknown' END AS band,
           count(*) AS n_reviews, count(DISTINCT order_id) AS n_orders,
           avg(review_score) AS avg_score
    FROM shop_reviews JOIN shop_orders USING (order_id)
    WHERE review_score IS NOT NULL GROUP BY ALL
"""

_REVIEWED_LINES = """(
    SELECT * FROM shop_order_items JOIN shop_reviews USING (order_id)
    LEFT JOIN shop_products USING (product_id) LEFT JOIN shop_sellers USING (seller_id)
)"""
REVIEW_SCORE_CHI_SQUARE = union_all(
    chi_square_sql(_REVIEWED_LINES, factor, "review_score")
    for factor in ("product_category_name", "seller_state")
)

MARKETPLACE_KEY_AUDIT = union_all(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent}' AS parent_table,
           count(*) AS n_rows, count(*) - count({key}) AS n_null_keys,
           (SELECT count({key}) FROM {child} ANTI JOIN {parent} USING ({key})) AS n_orphans,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {child})) AS n_repeated,
           (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({key})) AS n_childless
    FROM {child}
    """
    for child, key, parent in (
        ("shop_orders", "customer_id", "shop_customers"),
        ("shop_order_items", "order_id", "shop_orders"),
        ("shop_order_items", "product_id", "shop_products"),
        ("shop_order_items", "seller_id", "shop_sellers"),
        ("shop_payments", "order_id", "shop_orders"),
        ("shop_reviews", "order_id", "shop_orders"),
    )
)

_JOIN_KEYS = (
    ("shop_orders", "customer_id"),
    ("shop_order_items", "order_id"),
    ("shop_order_items", "product_id"),
    ("shop_payments", "order_id"),
    ("shop_reviews", "order_id"),
)
MARKETPLACE_JOIN_LAYOUT = union_all(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS n_rows,
           count(*) - count({key}) AS n_null_keys, count(DISTINCT {key}) AS n_keys,
           coalesce(max(size), 0) AS max_key_rows
    FROM (SELECT {key}, count({key}) OVER (PARTITION BY {key}) AS size FROM {table})
    """ for table, key in _JOIN_KEYS)

MARKETPLACE_HOT_KEYS = union_all(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, {key} AS key_value, count(*) AS n_rows
    FROM {table} GROUP BY ALL HAVING n_rows > (SELECT count(*) // 500 + 1 FROM shop_order_items)
    """ for table, key in _JOIN_KEYS)


def _report_totals_sql(order_id: str, loyal_orders: int, high_value: int) -> str:
    """Build SQL for the row count and measure total of each standard report."""
    repeat_customers_sql = f"{_ORDER_COUNTS} HAVING n_orders > {loyal_orders}"
    high_value_customers_sql = f"{_SPENDING} HAVING total_spent > {high_value}"
    return union_all(
        f"""
        SELECT '{name}' AS report, count(*) AS n_rows, sum({measure})::DOUBLE AS measure_total
        FROM ({query})
        """
        for name, query, measure in (
            ("orders_by_status", ORDERS_BY_STATUS, "n_orders"),
            ("repeat_customers", repeat_customers_sql, "n_orders"),
            ("order_detail", f"{_DETAIL_OF} {order_id}", "price"),
            ("high_value_customers", high_value_customers_sql, "total_spent"),
            ("premium_items", PREMIUM_ITEMS, "price"),
            ("above_average_sellers", ABOVE_AVERAGE_SELLERS, "revenue"),
            ("category_sales_rank", CATEGORY_SALES_RANK, "n_sales"),
            ("delivery_days_by_state", DELIVERY_DAYS_BY_STATE, "avg_days"),
            ("monthly_order_rank", MONTHLY_ORDER_RANK, "month_rank"),
            ("item_price_gaps", ITEM_PRICE_GAPS, "gap"),
            ("monthly_sales", MONTHLY_SALES, "revenue"),
            ("category_review_scores", CATEGORY_REVIEW_SCORES, "avg_score"),
            ("top_products", TOP_PRODUCTS, "n_sales"),
            ("delivery_days_by_category", DELIVERY_DAYS_BY_CATEGORY, "avg_days"),
        )
    )


MARKETPLACE_REPORT_RUN = _report_totals_sql(_DEFAULT_ORDER, 2, 5000)

PAYMENT_AMOUNT_CONVERSION = f"""
    SELECT order_id, payment_sequential, payment_value, {AMOUNT} AS amount,
           CASE WHEN amount IS NOT NULL THEN 'ok'
                WHEN coalesce(trim(payment_value, ' '), '') = '' THEN 'missing'
                ELSE 'invalid' END AS outcome
    FROM shop_payments
"""

ORDER_UPDATES_MERGE = """
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           order_delivered_customer_date, update_id AS last_update_id
    FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM shop_order_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
"""

_LARGEST_ORDER = """(
    SELECT order_id FROM shop_order_items SEMI JOIN shop_orders USING (order_id)
    GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1
)"""
MARKETPLACE_REPORT_REFRESH = f"""
    SELECT 1 AS run_no, * FROM ({MARKETPLACE_REPORT_RUN})
    UNION ALL SELECT 2, * FROM (
        WITH merged AS ({ORDER_UPDATES_MERGE})
        FROM (WITH shop_orders AS (FROM merged) {_report_totals_sql(_LARGEST_ORDER, 3, 2000)})
    )
"""

ORDER_STATUS_HISTORY = """
    WITH states AS (
        SELECT order_id, order_status, exported_at AS valid_from
        FROM (FROM shop_orders UNION ALL BY NAME FROM shop_order_updates)
        QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY update_id DESC) = 1
    ), changes AS (
        FROM states WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
        QUALIFY row_number() OVER w = 1 OR lag(order_status) OVER w IS DISTINCT FROM order_status
    )
    SELECT order_id, (row_number() OVER w)::INT AS period_no, order_status, valid_from,
           lead(valid_from) OVER w AS valid_to,
           (valid_to::DATE - valid_from::DATE)::INT AS days_in_status,
           valid_to IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
"""

PRODUCTS_BOUGHT_TOGETHER = """
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS n
        FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
        WHERE product_id IS NOT NULL
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b, a.n, b.n HAVING count(*) >= 2
"""

_HAS_CUSTOMER = "customer_id IN (SELECT customer_id FROM shop_customers)"
_REFERENCES = {
    "no_customer": _HAS_CUSTOMER,
    "no_order": f"order_id IN (SELECT order_id FROM shop_orders WHERE {_HAS_CUSTOMER})",
    "no_product": "product_id IN (SELECT product_id FROM shop_products)",
    "no_seller": "seller_id IN (SELECT seller_id FROM shop_sellers)",
}
MARKETPLACE_QUARANTINE = union_all(
    f"""
    SELECT '{table}' AS table_name, outcome, count(*) AS n_rows
    FROM (
        SELECT CASE WHEN row_number() OVER (PARTITION BY t) > 1 THEN 'repeated'
               {" ".join(f"WHEN ({_REFERENCES[x]}) IS NOT TRUE THEN '{x}'" for x in reject_reasons)}
               ELSE 'kept' END AS outcome
        FROM {table} t
    )
    GROUP BY outcome
    """
    for table, *reject_reasons in (
        ("shop_customers",),
        ("shop_products",),
        ("shop_sellers",),
        ("shop_orders", "no_customer"),
        ("shop_order_items", "no_order", "no_product", "no_seller"),
        ("shop_payments", "no_order"),
        ("shop_reviews", "no_order"),
    )
)


def order_search_sql(key_column: str, value: str) -> str:
    """Build SQL to find orders whose order- or line-level `key_column` equals the SQL `value`."""
    order_filter = "WHERE order_id = o.order_id"
    return f"""
        SELECT '{key_column}' AS key_column, {value} AS key_value, order_id, order_status,
               (SELECT count(*) FROM shop_order_items {order_filter}) AS n_lines,
               coalesce((SELECT sum(coalesce(price, 0) + coalesce(freight_value, 0)::DECIMAL(28,2))
                         FROM shop_order_items {order_filter}), 0)::DECIMAL(28,2) AS charged,
               coalesce((SELECT sum({AMOUNT}) FROM shop_payments {order_filter}), 0)::DECIMAL(28,2)
                   AS paid,
               (SELECT avg(review_score) FROM shop_reviews {order_filter}) AS avg_score
        FROM shop_orders o
        WHERE order_id IN (
            SELECT order_id FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
            WHERE {key_column} = {value})
    """


def _most_frequent_sql(column: str, table: str) -> str:
    return f"""(
        SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )"""


MARKETPLACE_ORDER_SEARCH = union_all(
    [
        order_search_sql("order_id", "'5f0c2a9e7b3d4186a1c4e8d2b6f09a37'"),
        order_search_sql(
            "customer_id", _most_frequent_sql("customer_id", "shop_orders")
        ),
        order_search_sql(
            "product_id", _most_frequent_sql("product_id", "shop_order_items")
        ),
    ]
)
