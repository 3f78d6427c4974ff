"""Market basket analysis: products that are purchased together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.workspace import stage

_PRODUCTS_PER_BLOCK = 500


def find_co_purchased_pairs(shop: Marketplace, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with counts and lift.

    A lift above 1 means the pair co-occurs more often than expected by chance.

    Enumerating all pairs is infeasible for a very large order. However, a pair that shares two
    orders must share one that is not the largest order of either product. Each product is therefore
    excluded from its largest order, which drops the largest order overall, and the one order a
    pair's count may be missing is looked up afterwards. Counts are exact for any order size.
    """
    if min_orders < 2:
        raise ValueError("A pair must share at least two orders")
    items = (
        shop.lines_by("order_id", "product_id")
        .map(lambda df: df.dropna().distinct())
        .staged()
    )
    basket_sizes = items.per_key(count("*").alias("size")).staged()
    sized_items_df = items.join_lookup(basket_sizes).rows
    products_df = stage(
        sized_items_df.groupBy("product_id").agg(
            count("*").alias("n"), F.max(struct("size", "order_id")).alias("largest")
        )
    )
    pruned_df = join_lookups(
        sized_items_df.filter(col("size") > 1), {"product_id": products_df}
    ).filter(col("order_id") != col("largest.order_id"))
    pairs_df = stage(
        _count_product_pairs(pruned_df).filter(col("n_both") >= min_orders - 1)
    )
    lookups = {
        f"product_{x}": products_df.toDF(f"product_{x}", f"n_{x}", f"largest_{x}")
        for x in "ab"
    }

    # Only the smaller of the two largest orders can contain both, so check it for the other product.
    other_product = when(col("largest_a") < col("largest_b"), col("product_b"))
    join_keys = {
        "order_id": least("largest_a", "largest_b")["order_id"],
        "product_id": other_product.otherwise(col("product_a")),
    }
    n_both = col("n_both")
    n_orders = basket_sizes.rows.agg(count("*")).scalar()
    lift = n_both / col("n_a") * n_orders / col("n_b")
    return (
        join_lookups(pairs_df, lookups)
        .withColumns(join_keys)
        .join(items.rows.withColumn("n_unseen", lit(1)), list(join_keys), "left")
        .withColumn("n_both", n_both + zeroifnull("n_unseen"))
        .filter(n_both >= min_orders)
        .select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def _count_product_pairs(items_df: DataFrame) -> DataFrame:
    """Count orders per product pair, using a block self-join to split large orders across tasks."""
    n_blocks = ceil(col("size") / _PRODUCTS_PER_BLOCK)
    block_id = pmod(xxhash64("product_id"), n_blocks)
    all_blocks = explode(sequence(lit(0), n_blocks - 1))
    join_keys = ["order_id", "block_a", "block_b"]
    left_df = items_df.select("order_id", block_id, all_blocks, "product_id").toDF(
        *join_keys, "product_a"
    )
    right_df = items_df.select("order_id", all_blocks, block_id, "product_id").toDF(
        *join_keys, "product_b"
    )
    return (
        left_df.join(right_df, join_keys)
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("n_both"))
    )
