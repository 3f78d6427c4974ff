from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import read_published
from tests.llm.corpus import (
    collect_column,
    documents,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = f"{random_text(1, 20)}? {random_text(2, 6)}"


@pytest.fixture
def corpus(spark, tmp_path):
    records = [
        (0, random_text(3, 200)),
        (1, None),
        (2, "12 34"),
        (3, f"{random_text(3, 200)} more"),
        (4, f"{random_text(4, 80)} {BENCHMARK_ITEM}"),
        # The password is a fake test value.
        (5, f"{random_text(5, 30)} password%3Dnot-a-real-one"),
        (6, random_text(6, 30_000)),
        (7, random_text(7, 30)),
        (7, random_text(7, 30)),
        (8, ""),
    ]
    ids, texts = zip(*records)
    docs = documents(
        spark, texts, ids, lang=["xx"] * 7 + [None] * 3, source=[None] * 10
    )
    benchmark_df = create_literal_table(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    return with_clashing_columns(
        docs, "id", "class_id", "leaks", "token_ids", "decoded"
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    tokens_df = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        read_published(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [collect_column(df, "doc_id") for df in stage_outputs] == [
        [0, 3, 4, 5, 6, 7, 7],
        [0, 4, 5, 6, 7],
        *[[0, 5, 6, 7]] * 3,
    ]
    assert all(df.dtypes == corpus.dtypes for df in stage_outputs[:-1])
    redacted = stage_outputs[3].filter("doc_id = 5").first()
    assert redacted.text.endswith("password%3D[REDACTED]")
    assert redacted.n_chars == len(redacted.text)
    assert all(row.round_trips and row.n_tokens > 0 for row in tokens_df.collect())


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("near_dedup", [0, 1, 2, 4, 5, 6, 7]),
        ("decontamination", [0, 1, 2, 3, 5, 6, 7, 7, 8]),
        ("secret_scan", [0, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("bpe_encoding", [0, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, corpus, tmp_path, name, kept
):
    corpus_with_null_row = corpus.unionByName(
        spark.range(1).drop("id"), allowMissingColumns=True
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, corpus_with_null_row, str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter([*kept, None])


def test_empty_corpus_returns_no_tokens(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
