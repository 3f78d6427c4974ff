"""Queries that run the corpus operators with default settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from tallyhouse.llm import (
    decontamination,
    importance,
    infilling,
    languages,
    licenses,
    near_duplicates,
    repeats,
    search,
    secret_scan,
    sharding,
    tokenization,
    toxicity,
    url_filter,
)
from tallyhouse.llm.tasks import spread
from tallyhouse.sources.tables import table_location
from tallyhouse.sources.workspace import create_temp_folder

SHARD_BYTES = 16 << 20
TOXICITY_THRESHOLD = 0.3
# Static URL allow and block rules, keyed by host and path.
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of `documents`, `embeddings`, `pages`, `labels` or `benchmark`."""
    return spark.read.parquet(table_location(spark, data_dir, table_name))


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out as the test set."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind, their span hash, and all spans."""
    scanned = secret_scan.find_secrets(
        _read_documents(spark, data_dir), whole_match=True
    )
    plaintext_secrets = F.filter("secrets", lambda secret: size(secret.encodings) == 0)

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("bigint")

    return scanned.select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in secret_scan.RULES],
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("bigint").alias("n_encoded"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language shares; training omits held-out rows."""
    docs = _read_documents(spark, data_dir)
    model = languages.fit_language_model(docs.filter(~held_out()))
    return languages.identify_languages(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.shares").alias("n_languages"),
        to_json("language.shares").alias("shares"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging all but each cluster's smallest id."""
    clusters = near_duplicates.near_duplicate_classes(_read_documents(spark, data_dir))
    return clusters.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and return the shard assignments."""
    sharded = sharding.assign_shards(read_corpus_table(spark, data_dir), SHARD_BYTES)
    written = sharding.write_shards(sharded, create_temp_folder(spark, "shards"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return written.select("doc_id", n_bytes.alias("n_bytes"), *sharding.SHARD_COLUMNS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability; training omits held-out labels."""
    docs = _read_documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license match positions and the labels of all notices found.

    `score` is the similarity of the closest match, or 0 if there are no matches.
    """
    scanned = licenses.find_licenses(_read_documents(spark, data_dir))
    matches = col("licenses.matches")
    exact_matches = F.filter(
        matches, lambda match: match.notice < len(licenses.EXACT_NOTICES)
    )
    spans = transform(
        matches, lambda match: concat_ws(":", match.label, match.start, match.end)
    )

    def format_labels(license_matches: Column) -> Column:
        return array_join(array_sort(array_distinct(license_matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "licenses.n_words",
        size(exact_matches).cast("bigint").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["similarity"]), lit(0.0)).alias("score"),
        array_join(array_distinct(spans), ",").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding")).alias("embedding")
    )
    return search.top_k_inner_products(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte windows, and hash the remainder."""
    return repeats.remove_repeats(_read_documents(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    vocabulary = tokenization.load_vocabulary(spark)
    return tokenization.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        tokenization.token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and highest scores."""
    items = decontamination.parse_benchmark_items(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    scanned = decontamination.find_leaks(_read_documents(spark, data_dir), items)
    metrics = ("score", "question_overlap", "answer_overlap")
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
        *[
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ],
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and hashes of its output and restored text."""
    text = col("infill.text")
    form = col("infill.form")
    parts = infilling.extract_parts(text, form)
    return infilling.fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        col("infill.n_units").alias("n"),
        form,
        length(parts.prefix).cast("bigint").alias("prefix_chars"),
        length(parts.middle).cast("bigint").alias("middle_chars"),
        sha2(text, 256).alias("output_sha256"),
        sha2(infilling.restore_original_text(text, form), 256).alias("restored_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a weakly supervised tree model."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.weak_labels(pages, URL_RULES))
    classified = url_filter.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank those in the 10% sample."""
    target = read_corpus_table(spark, data_dir, "benchmark")
    ranked = importance.rank_by_importance(_read_documents(spark, data_dir), target)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir))
