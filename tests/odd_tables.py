"""Small versions of all input tables, randomly sampled from pools of edge-case values.

All values are synthetic test data. The tables satisfy only the invariants that the library
relies on: keys are non-null and unique, and rows that share a record ID are exact duplicates.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from random import Random

from tallyhouse.marketplace.orders import DEFAULT_ORDER_ID
from tallyhouse.sources.schemas import CREDIT_FEATURES

type Records = list[dict]

_LABELS = [
    None,
    "",
    " ",
    "toys",
    "toys",
    "Toys",
    "toys ",
    "\xe9",
    "e\u0301",
    "\uff21",
    "\N{SHIP}",
]
_TIMESTAMPS = [
    None,
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2022, 1, 8, 12),
    datetime(2022, 1, 15),
    datetime(2022, 3, 13, 2, 30),
]
_MONEY = [
    None,
    *map(Decimal, ("0.00", "-5.00", "10.00", "10.00", "10.01", "25.50", "99999.99")),
]
_AMOUNTS = [
    None,
    "",
    "  ",
    "5000",
    "2500.00",
    " 12.5 ",
    "-3",
    "0",
    "12,50",
    "1.234",
    "1e3",
    "7\n",
]
_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_CSV_FIELDS = [
    "1",
    "55.5",
    " 80 ",
    "-7",
    "9999",
    '"4"',
    '" 5 "',
    "",
    "NA",
    "1e3",
    "+1",
    '"1,5"',
    "2.",
]


def generate_edge_case_tables(seed: int) -> dict[str, Records]:
    """Generate records for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        **_generate_marketplace_tables(rng),
        "passengers": _generate_passengers(rng),
        **_generate_credit_tables(rng),
    }


def _generate_marketplace_tables(rng: Random) -> dict[str, Records]:
    order_ids = [DEFAULT_ORDER_ID, *(f"o{i}" for i in range(24))]
    product_ids, seller_ids, customer_ids = (
        [f"{prefix}{i}" for i in range(9)] for prefix in "psc"
    )
    order_id_pool = [*order_ids, *[DEFAULT_ORDER_ID] * 5, "unlisted"]
    order_pools = {
        "customer_id": _foreign_key_values(customer_ids),
        "order_status": _LABELS,
        "order_purchase_timestamp": _TIMESTAMPS,
        "order_delivered_customer_date": _TIMESTAMPS,
    }
    order_items = _draw(
        rng,
        "order_item_id",
        range(90),
        order_id=order_id_pool,
        product_id=_foreign_key_values(product_ids),
        seller_id=_foreign_key_values(seller_ids),
        price=_MONEY,
        freight_value=_MONEY,
    )
    payments = _draw(
        rng,
        "payment_sequential",
        range(45),
        order_id=order_id_pool,
        payment_type=[None, "card", "voucher", "cash"],
        payment_value=_AMOUNTS,
    )
    reviews = _draw(
        rng,
        "review_id",
        "abcde" * 8,
        order_id=order_id_pool,
        review_score=[None, -1, 0, 1, 5, 5, 70],
        review_comment_message=[None, "", 'a,"b"\r\n\\'],
        review_answer_timestamp=_TIMESTAMPS,
    )
    updates = _draw(
        rng,
        "update_id",
        range(25),
        order_id=order_id_pool,
        exported_at=_TIMESTAMPS[1:3],
        **order_pools,
    )
    return {
        "shop_orders": _draw(rng, "order_id", order_ids, **order_pools),
        "shop_order_items": order_items + order_items[:9],
        "shop_products": _draw(
            rng, "product_id", product_ids, product_category_name=_LABELS
        ),
        "shop_sellers": _draw(
            rng, "seller_id", seller_ids, seller_city=_LABELS, seller_state=_LABELS
        ),
        "shop_customers": _draw(
            rng, "customer_id", customer_ids, customer_unique_id=_LABELS[:5]
        ),
        "shop_payments": payments + payments[:9],
        "shop_reviews": reviews + reviews[:9],
        "shop_order_updates": updates + updates[:9],
    }


def _generate_passengers(rng: Random) -> Records:
    return _draw(
        rng,
        "passenger_id",
        range(-5, 145),
        survived=[None, 0, 0, 0, 1, 1, 2],
        pclass=[None, -1, 1, 2, 3, 3],
        full_name=_LABELS,
        sex=[None, "male", "male", "female", "female", "Male", "all"],
        age=[*_NULL_AND_NON_FINITE, -1.0, 0.5, 10.0, 10.5, 30.0, 30.25, 60.0, 900.0],
        sibsp=[None, -1, 0, 0, 1, 2, 2**31 - 1],
        parch=[None, 0, 0, 1, 3],
        ticket=[None, "007", " 12 ", "A/5", "1.5", "NA"],
        fare=[*_NULL_AND_NON_FINITE, -2.0, 0.0, 0.125, 7.25, 7.25, 8.5, 513.0],
        cabin=[*_LABELS, "Unknown"],
        embarked=[None, "", "C", "Q", "S", "S", "s"],
    )


def _generate_credit_tables(rng: Random) -> dict[str, Records]:
    values = [
        *_NULL_AND_NON_FINITE,
        -9.0,
        -8.0,
        -7.0,
        -3.0,
        -1.0,
        -0.5,
        0.0,
        1.0,
        8.0,
        60.0,
        60.5,
        80.0,
        9999.0,
    ]
    feature_pools = dict.fromkeys(CREDIT_FEATURES, values)
    feature_pools |= {"max_delq_ever": [0.1, -9.0], "num_total_trades": [None, -7.0]}
    outcomes = [None, "Good", "Good", "Bad", "Bad", "good", "Pending"]
    uploads = _draw(
        rng, "upload_id", range(40), uploaded_at=_TIMESTAMPS[1:], file_name=["a.csv"]
    )
    csv_texts = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        *(_generate_csv_text(rng) for _ in uploads[4:]),
    ]
    form_pools = {
        "feature_no": [1],
        "min_value": [0.0],
        "max_value": [60.0],
        "default_value": [2.0, 3.0],
    }
    return {
        "credit_applications": _draw(
            rng,
            "application_id",
            range(-9, 90),
            risk_performance=outcomes,
            **feature_pools,
        ),
        "credit_uploads": [
            upload | {"csv_text": text} for upload, text in zip(uploads, csv_texts)
        ],
        "credit_form_fields": _draw(
            rng, "feature", [*CREDIT_FEATURES[1:], "note"], **form_pools
        ),
    }


def _generate_csv_text(rng: Random) -> str:
    header = rng.sample(CREDIT_FEATURES, rng.choice([0, 1, 22, 23, 23, 23]))
    header += rng.sample(["note", '"a,b"', "MAX_DELQ_EVER", '"max_delq_ever"', ""], 2)
    rng.shuffle(header)
    field_counts = rng.choices([0, 1, len(header), len(header), 30], k=rng.randrange(5))
    lines = [
        ",".join(header),
        *(",".join(rng.choices(_CSV_FIELDS, k=n)) for n in field_counts),
    ]
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", newline])
        + newline.join(lines)
        + rng.choice(["", newline])
    )


def _draw(rng: Random, key: str, keys: Sequence, **pools: Sequence) -> Records:
    return [
        {key: value} | {column: rng.choice(pool) for column, pool in pools.items()}
        for value in keys
    ]


def _foreign_key_values(keys: Sequence[str]) -> list[str | None]:
    """Return foreign key values: all but the first of `keys`, plus a null and an orphan key."""
    return [*keys[1:], None, "unlisted"]
