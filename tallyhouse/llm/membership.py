"""Bloom filter for pre-filtering a wide table by id before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Four ids per 64-bit word and four bits per id give a false positive rate of about 1 in 200.
_IDS_PER_WORD, _BITS_PER_ID = 4, 4
_MAX_FILTER_WORDS = 1 << 22


def with_bloom_filter_match(
    df: DataFrame, ids_df: DataFrame, max_words: int = _MAX_FILTER_WORDS
) -> DataFrame:
    """Add an `is_likely` column, true for every row whose `id` is in the materialized `ids_df`.

    The filter is broadcast and capped at `max_words` 64-bit words. The false positive rate rises
    beyond 16 million ids, so follow this with an exact join.
    """
    n_words = min(ids_df.count() // _IDS_PER_WORD + 1, max_words)
    word_idx = pmod(xxhash64("id"), lit(n_words))
    mask = expr(
        " | ".join(f"shiftleft(1L, hash(id, {bit}))" for bit in range(_BITS_PER_ID))
    )
    bloom_df = ids_df.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    is_likely = col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("is_likely")
    joined_df = df.join(broadcast(bloom_df), word_idx == col("word"), "left")
    return joined_df.select(*df.columns, is_likely)
