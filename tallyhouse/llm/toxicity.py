"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration.

Some features use a lexicon learned from the labels. To avoid target leakage, the examples are
split into folds, and each example's features use a lexicon fitted on the other folds. One fold is
also held out from tree training for calibration.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_count,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.arrays import HashIndex, lengths_to_offsets, find_run_starts
from tallyhouse.llm.tasks import map_texts, chunk_texts, prepare_workers, sanitize_text
from tallyhouse.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    build_feature_matrix,
    hash_word_terms,
)
from tallyhouse.sources.workspace import stage

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
# A lexicon term must occur in toxic texts in this many folds, which duplicates of one text cannot
# achieve, and its log-odds minus this many standard errors must exceed the minimum weight.
_MIN_TOXIC_FOLDS = 3
_STANDARD_ERRORS = 1.0
_MIN_WEIGHT = 2.0
_MARGIN_DIGITS = 3
_TERM_COUNTS = "term bigint, fold int, label int, n bigint"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training samples up to `max_examples` labelled ids with the smallest hashes. The lexicon keeps
    the top `max_terms` terms by weight, with a warning if that limit is reached. The trees are
    trained on `n_partitions` partitions on any cluster, so the same data gives the same model.
    """

    max_examples: int = 200_000
    max_terms: int = 50_000
    n_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.3
    n_partitions: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, trees and calibration. Predicts a constant unless trained on both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the texts in `docs` whose id has a `label` of 0 or 1 in `labels`.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. Identical
    texts are assigned to the same fold. If the training or calibration split is missing a class,
    both use all folds. If the data has only one class, every score equals that class.
    """
    prepare_workers(docs.sparkSession)
    examples = stage(
        _build_training_examples(docs, labels, settings.max_examples, key, text, label)
    )
    class_counts = np.zeros((_N_FOLDS, 2), np.int64)
    for fold, toxic, n in examples.groupBy("fold", "label").count().collect():
        class_counts[fold, toxic] = n
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts.sum(axis=0).all():
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _fit_lexicons(examples, class_counts, settings.max_terms)
    train_df = calibration_df = stage(_with_fold_features(examples, fold_lexicons))
    if (
        class_counts[_CALIBRATION_FOLD].all()
        and (class_counts.sum(axis=0) - class_counts[_CALIBRATION_FOLD]).all()
    ):
        train_df = train_df.filter(col("fold") != _CALIBRATION_FOLD)
        calibration_df = calibration_df.filter(col("fold") == _CALIBRATION_FOLD)
    trees = _fit_trees(train_df, settings)
    return ToxicityModel(
        base_rate, lexicon, trees, _fit_calibration(calibration_df, trees)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add a column `output` with the calibrated probability that each text is toxic.

    Null texts are scored as empty strings, and texts are never truncated. All rows are preserved,
    without a shuffle. The score depends only on the text, so duplicates get the same score. Empty
    input gives empty output, and an existing `output` column is replaced.
    """
    if model.trees is None:
        return docs.withColumn(output, lit(model.base_rate))
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)

    def extract_features(texts: list[str]) -> list[np.ndarray]:
        return list(build_feature_matrix(texts, broadcast_lexicon.value))

    temp_aliases = [f"own_{i}" for i in range(len(docs.columns))]
    features_df = docs.select(
        "*", map_texts(docs, text, "array<double>", extract_features)
    ).toDF(*temp_aliases, "values")
    scored_df = model.calibration.transform(_with_margin(features_df, model.trees))
    passthrough_cols = [
        col(alias).alias(name)
        for alias, name in zip(temp_aliases, docs.columns)
        if name != output
    ]
    return scored_df.select(*passthrough_cols, col("calibrated").alias(output))


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    key: str,
    text: str,
    label: str,
) -> DataFrame:
    """Return training rows of `id`, `text`, `label` and `fold` without shuffling the texts."""
    id_labels = labels.select(
        named(key).alias("id"), named(label).cast("int").alias("label")
    )
    sample = (
        id_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(named(key).alias("id"), named(text).alias("text"))
    examples = texts.join(broadcast(stage(sample)), "id").withColumn(
        "text", sanitize_text("text")
    )
    return examples.withColumn(
        "fold", pmod(xxhash64("text"), lit(_N_FOLDS)).cast("int")
    )


def _fit_lexicons(
    examples: DataFrame, class_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""

    def compute_term_weight(held_out_fold: int) -> Column:
        n_clean, n_toxic = (
            class_counts[np.arange(_N_FOLDS) != held_out_fold].sum(axis=0).tolist()
        )
        clean_freq, toxic_freq = (
            expr(f"sum(if(fold != {held_out_fold} AND label = {label}, n, 0))") + 0.5
            for label in (0, 1)
        )
        log_odds = log(toxic_freq / (n_toxic + 1) / clean_freq * (n_clean + 1))
        lower_bound = log_odds - _STANDARD_ERRORS * sqrt(
            1 / toxic_freq + 1 / clean_freq
        )
        toxic_fold_mask = expr(
            f"bit_or(if(fold != {held_out_fold}, shiftleft(label, fold), 0))"
        )
        return when(
            (bit_count(toxic_fold_mask) >= _MIN_TOXIC_FOLDS)
            & (lower_bound > _MIN_WEIGHT),
            lower_bound,
        )

    weight_cols = [f"weight_{held_out_fold}" for held_out_fold in range(_N_FOLDS + 1)]
    terms, *lexicon_weights = map(
        np.asarray,
        examples.mapInArrow(_count_terms, _TERM_COUNTS)
        .groupBy("term")
        .agg(
            *[
                compute_term_weight(held_out_fold).alias(name)
                for held_out_fold, name in enumerate(weight_cols)
            ]
        )
        .filter(greatest(*weight_cols).isNotNull())
        .orderBy(greatest(*weight_cols).desc(), "term")
        .limit(max_terms)
        .toArrow()
        .columns,
    )
    if len(terms) == max_terms:
        _log.warning(
            "The lexicon is full at max_terms=%d; weaker terms are left out", max_terms
        )
    return [
        Lexicon(HashIndex(terms[weights > 0].view(np.uint64)), weights[weights > 0])
        for weights in lexicon_weights
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, per batch."""
    for batch in batches:
        for (fold, label), texts in _group_texts_by(batch, "fold", "label").items():
            terms, text_idx = hash_word_terms(list(texts.values()))
            split_points = lengths_to_offsets(
                np.bincount(text_idx, minlength=len(texts))
            )[1:-1]
            sorted_terms = [
                np.sort(doc_terms, axis=None)
                for doc_terms in np.hsplit(terms, split_points)
            ]
            per_doc_unique_terms = np.sort(
                np.concatenate(
                    [
                        doc_terms[find_run_starts(doc_terms)]
                        for doc_terms in sorted_terms
                    ]
                )
            )
            run_starts = find_run_starts(per_doc_unique_terms)
            yield pa.record_batch(
                {
                    "term": per_doc_unique_terms[run_starts].view(np.int64),
                    "fold": np.full(len(run_starts), fold, np.int32),
                    "label": np.full(len(run_starts), label, np.int32),
                    "n": np.diff(run_starts, append=len(per_doc_unique_terms)),
                }
            )


def _with_fold_features(examples: DataFrame, fold_lexicons: list[Lexicon]) -> DataFrame:
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(fold_lexicons)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        batch = pa.record_batch({"text": texts, "fold": folds})
        for (fold,), fold_texts in _group_texts_by(batch, "fold").items():
            chunk_features = [
                build_feature_matrix(chunk, broadcast_lexicons.value[fold])
                for chunk in chunk_texts(fold_texts.values())
            ]
            matrix[list(fold_texts)] = np.vstack(chunk_features)
        return pa.array(list(matrix), pa.list_(pa.float64()))

    return examples.select(
        "id", "fold", "label", extract_features("text", "fold").alias("values")
    )


def _group_texts_by(
    batch: pa.RecordBatch, *columns: str
) -> dict[tuple, dict[int, str]]:
    """Group a batch's texts by `columns`, mapping row index to text within each group."""
    groups = defaultdict(dict)
    group_keys = zip(*(batch[name].to_pylist() for name in columns))
    for row_idx, (group_key, text) in enumerate(
        zip(group_keys, batch["text"].to_pylist())
    ):
        groups[group_key][row_idx] = text
    return groups


def _fit_trees(
    examples: DataFrame, settings: ToxicitySettings
) -> GBTClassificationModel:
    repartitioned_df = examples.repartition(
        settings.n_partitions, "id"
    ).sortWithinPartitions("id", "values")
    return GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=3,
        maxBins=64,
        seed=0,
    ).fit(repartitioned_df.select("label", array_to_vector("values").alias("features")))


def _fit_calibration(
    examples: DataFrame, trees: GBTClassificationModel
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from margins to the observed fraction of toxic texts."""
    toxic_rates = (
        _with_margin(examples, trees)
        .groupBy("margin")
        .agg(avg("label").alias("label"), count("*").alias("n"))
    )
    regression = IsotonicRegression(
        featuresCol="margin", weightCol="n", predictionCol="calibrated"
    )
    return regression.fit(toxic_rates)


def _with_margin(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions = trees.transform(
        rows.withColumn("features", array_to_vector("values"))
    )
    return predictions.withColumn(
        "margin", F.round(vector_to_array("rawPrediction")[1], _MARGIN_DIGITS)
    )
