"""Corpus pipeline: language filtering, deduplication, decontamination, redaction, tokenization.

Each stage reads the previous stage's output and writes its result as Parquet. All stages except
the last preserve the input columns, and every stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from tallyhouse.llm import (
    decontamination,
    languages,
    near_duplicates,
    secret_scan,
    tokenization,
)
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.llm.tasks import spread
from tallyhouse.session import build_session
from tallyhouse.sources.versions import publish
from tallyhouse.sources.workspace import create_temp_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly in an unknown language.

    The language model is fitted on rows with a `lang` label. Unlabelled rows are filtered on their
    text like any other; if no row is labelled, every document containing a letter is kept.
    """
    return languages.keep_known_languages(docs, languages.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and all rows with a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Rows with null or empty text are kept."""
    benchmark_items = decontamination.parse_benchmark_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and recompute `n_chars`. Null text becomes empty."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document.

    Returns `doc_id`, `lang`, `source`, packed `token_ids`, `n_tokens` and `round_trips`, which is
    true if decoding the ids reproduces the text. Null or empty text produces no token ids.
    """
    return tokenization.round_trip(docs, tokenization.load_vocabulary(spark)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        tokenization.token_count().alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Publish every stage's result under `<output_dir>/<stage>`, and return the last one."""
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = publish(
            transform(spark, spread(docs), sf_dir), f"{output_dir}/{stage_name}"
        )
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing their results to the shared workspace."""
    return run_pipeline(spark, sf_dir, create_temp_folder(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    tokens = run_pipeline(build_session(), arguments.tables, arguments.output)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
