"""URL-based page filtering, using only DataFrame operations.

Matching rules take precedence, whether hand-written or from a list of any size. Other URLs are
classified by gradient-boosted trees, using lexical features and per-suffix label statistics.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.boosting import BoostingSettings, Ensemble, fit_ensemble
from tallyhouse.llm.url_features import (
    extract_lexical_features,
    extract_suffixes,
    parse_url_parts,
)
from tallyhouse.llm.url_rules import ALLOW, BLOCK, Rules, with_matching_rule
from tallyhouse.operators.sampling import sample_fraction
from tallyhouse.sources.filesystem import read_text, write_text
from tallyhouse.sources.versions import new_version, require_latest_version
from tallyhouse.sources.workspace import stage

RESULT_COLUMNS = ("host", "path", "rule", "block_score", "verdict")
_TREES_FILE = "trees.json"

# Host keywords that indicate adult content, gambling, drug sales, piracy, advertising or abuse.
UNWANTED_HOST_WORDS = """
    adult porn porno xxx escort escorts
    casino casinos poker bet bets betting slots lottery
    pills viagra cialis
    torrent torrents warez keygen
    ads adserver popunder tracker
    spam phishing malware
""".split()


@dataclass(frozen=True)
class UrlSettings:
    """Training settings for the URL model.

    Training uses at most `max_examples` distinct labelled URLs, sampled by hash. A suffix needs at
    least `min_suffix_examples` examples to get its own statistics; with fewer, its block rate
    would leak their labels.
    """

    max_examples: int = 50_000
    min_suffix_examples: int = 20
    boosting: BoostingSettings = BoostingSettings()


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble and a materialized statistics table for each suffix type."""

    trees: Ensemble
    suffix_statistics: Mapping[str, DataFrame]


def weak_labels(
    pages: DataFrame,
    rules: Rules,
    words: Sequence[str] = UNWANTED_HOST_WORDS,
    url: str = "url",
) -> DataFrame:
    """Generate weakly labelled training rows (`url`, `blocked`) from an unlabelled crawl.

    A URL is labelled blocked if its host contains one of `words` with no adjacent letters, or if
    its matching rule blocks it. All other URLs are labelled allowed. Null URLs are dropped.
    """
    matched_df = with_matching_rule(
        _with_url_parts(pages.filter(named(url).isNotNull()), url), rules
    )
    has_keyword = col("host").rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    )
    is_blocked = (has_keyword & lit(bool(words))) | col("fitting.verdict").eqNullSafe(
        BLOCK
    )
    return matched_df.select("url", is_blocked.cast("int").alias("blocked"))


def fit_url_model(
    labelled_df: DataFrame,
    settings: UrlSettings = UrlSettings(),
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Train a model on the URLs whose `label` is 1 (block) or 0 (allow).

    Null URLs and other labels are ignored. URLs are deduplicated, and block wins if labels
    conflict. Single-class input gives a constant score; empty input gives a score of 0.5.
    """
    labels_df = labelled_df.select(
        named(url).alias("url"), named(label).try_cast("int").alias("label")
    )
    valid_df = labels_df.filter(col("url").isNotNull() & col("label").isin(0, 1))
    n_urls = valid_df.agg(approx_count_distinct("url")).first()[0]
    # Downsample to about twice the target size first, so the shuffle does not grow with the crawl.
    sample_df = stage(
        sample_fraction(valid_df, "url", 2 * settings.max_examples / max(n_urls, 1))
        .groupBy("url")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("url"), "url")
        .limit(settings.max_examples)
        .repartition(labelled_df.sparkSession.sparkContext.defaultParallelism, "url")
    )
    examples_df = _with_url_parts(sample_df, "url", col("label"))
    statistics = {
        suffix_type: stage(
            _compute_suffix_statistics(
                examples_df, suffix_type, settings.min_suffix_examples
            )
        )
        for suffix_type in extract_suffixes()
    }
    features_df = _with_features(examples_df, statistics).drop(
        *parse_url_parts(col("url"))
    )
    trees = fit_ensemble(
        stage(features_df), features_df.drop("label").columns, settings.boosting
    )
    return UrlModel(trees, statistics)


def save_url_model(spark: SparkSession, model: UrlModel, model_dir: str) -> None:
    """Save a model as a new version under `model_dir`, so later crawls are scored consistently."""
    with new_version(spark, model_dir) as path:
        for suffix_type, stats_df in model.suffix_statistics.items():
            stats_df.write.parquet(f"{path}/{suffix_type}")
        write_text(spark, f"{path}/{_TREES_FILE}", model.trees.to_json())


def load_url_model(spark: SparkSession, model_dir: str) -> UrlModel:
    """Load the latest complete model that `save_url_model` wrote to `model_dir` in any session."""
    path = require_latest_version(spark, model_dir)
    trees = Ensemble.from_json(read_text(spark, f"{path}/{_TREES_FILE}"))
    return UrlModel(
        trees,
        {
            suffix_type: spark.read.parquet(f"{path}/{suffix_type}")
            for suffix_type in extract_suffixes()
        },
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Rules,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule`, model `block_score` and final `verdict`.

    `rules` is a mapping or DataFrame that assigns `ALLOW` or `BLOCK` to patterns such as
    `example.org/forum/` (see `url_rules`). Unmatched URLs scoring above `threshold` are blocked.

    URLs that are null, empty or missing `://` have an empty host and path, and fall back to the
    model. URLs are never truncated. All rows are kept, including duplicates, and there is no
    shuffle if `rules` is a mapping. Empty input gives empty output. Existing columns with the same
    names as the result columns are overwritten.
    """
    parsed_df = _with_url_parts(
        pages, url, struct(pages.drop(*RESULT_COLUMNS)["*"]).alias("own")
    )
    features_df = _with_features(
        with_matching_rule(parsed_df, rules), model.suffix_statistics
    )
    scored_df = features_df.withColumn("block_score", model.trees.probability())
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "own.*", "host", "path", "fitting.rule", "block_score", verdict
    )


def _with_url_parts(pages: DataFrame, url: str, *extra_cols: Column) -> DataFrame:
    parts = [part.alias(name) for name, part in parse_url_parts(named(url)).items()]
    return pages.select(*parts, *extra_cols)


def _compute_suffix_statistics(
    examples_df: DataFrame, suffix_type: str, min_examples: int
) -> DataFrame:
    """Compute each hashed suffix's share of examples and its block rate minus the overall rate."""
    overall = examples_df.agg(
        struct(count("*").alias("n"), avg("label").alias("rate"))
    ).scalar()
    return (
        examples_df.groupBy(
            xxhash64(extract_suffixes()[suffix_type]).alias(suffix_type)
        )
        .agg(count("*").alias("n"), avg("label").alias("rate"))
        .filter(col("n") >= min_examples)
        .select(
            suffix_type,
            (col("n") / overall["n"]).alias(f"{suffix_type}_share"),
            (col("rate") - overall["rate"]).alias(f"{suffix_type}_risk"),
        )
    )


def _with_features(
    parsed_df: DataFrame, suffix_statistics: Mapping[str, DataFrame]
) -> DataFrame:
    df = parsed_df.withColumns(extract_lexical_features())
    for suffix_type, stats_df in suffix_statistics.items():
        # Safe to broadcast: three numeric columns, at most `max_examples / min_suffix_examples` rows.
        lookup_df = broadcast(stats_df)
        df = df.withColumn(suffix_type, xxhash64(extract_suffixes()[suffix_type])).join(
            lookup_df, suffix_type, "left"
        )
        df = df.drop(suffix_type).fillna(0.0, stats_df.drop(suffix_type).columns)
    return df
