import random

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan, rows


def reference_shard_assignments(
    records: list[tuple], max_bytes: int, shard_id: int = 1
) -> list[tuple]:
    """Assign `(id, hash, size)` records to shards by recursively splitting on the next hash bit."""
    depth = shard_id.bit_length() - 1
    total_bytes = sum(size for _, _, size in records)
    if total_bytes <= max_bytes or len({key_hash for _, key_hash, _ in records}) == 1:
        return [
            (
                record[0],
                shard_id,
                depth,
                len(records),
                total_bytes,
                total_bytes > max_bytes,
            )
            for record in records
        ]
    buckets = [
        [record for record in records if record[1] >> (63 - depth) & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        row
        for bit in (0, 1)
        for row in reference_shard_assignments(
            buckets[bit], max_bytes, 2 * shard_id + bit
        )
    ]


def test_shard_assignments_match_reference_with_edge_case_rows(spark):
    rng = random.Random(1)
    texts = ["é" * rng.choice([0, 5, 20, 400]) for _ in range(300)] + [
        None,
        "x" * 100_000,
    ]
    texts += ["one hot key"] * 150 + ["no key"] * 3
    docs = documents(spark, texts, [*range(302), *[1000] * 150, *[None] * 3])
    records = rows(
        docs.selectExpr("doc_id", "xxhash64(doc_id)", "nvl(octet_length(text), 0)")
    )
    sharded_df = assign_shards(docs, 1000).drop("text")
    actual = rows(sharded_df)
    assert_rows_equal(actual, reference_shard_assignments(records, 1000))
    assert {row[0] for row in actual if row[-1]} == {301, 1000}
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "SortMergeJoin")
    )


def test_composite_key_splits_skewed_group_into_separate_shard_files(spark, tmp_path):
    docs = documents(spark, ["x" * 10] * 60, source=["hot"] * 60)
    docs = with_clashing_columns(docs, "hash", "row", "depth", "a.b")
    sharded_df = assign_shards(docs, 200, ["source", "doc_id"], max_broadcast_entries=0)
    written_df = write_shards(sharded_df, str(tmp_path))
    assert_rows_equal(
        written_df.select("doc_id", "hash", "`a.b`"),
        [(n, "mine", "mine") for n in range(60)],
    )
    sizes_df = written_df.groupBy("_metadata.file_path").agg(
        F.sum(length("text")), F.max("shard_bytes")
    )
    assert all(
        actual_bytes == reported_bytes <= 200
        for _, actual_bytes, reported_bytes in rows(sizes_df)
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(assign_shards(documents(spark, []), 100), str(tmp_path)).count()
        == 0
    )
