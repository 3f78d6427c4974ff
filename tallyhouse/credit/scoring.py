"""Applicant scoring and prediction summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, struct, when

from tallyhouse.credit.applications import LABELS
from tallyhouse.credit.uploads import get_accepted_uploads, parse_accepted_uploads
from tallyhouse.functions.numbers import rounded_percent
from tallyhouse.functions.text import percent_label
from tallyhouse.functions.values import recode
from tallyhouse.learning.effects import compute_ablation_scores
from tallyhouse.learning.model import Model
from tallyhouse.operators.columns import conform_columns, column_name_at
from tallyhouse.operators.distributions import histogram

# An applicant is predicted Good if the probability of Good is strictly above this threshold.
DECISION_THRESHOLD = 0.5
PREDICTION_COLUMNS = ("prob_good", "prediction", "risk_class")
_EFFECT_TOLERANCE = 1e-9


def with_predictions(applicants: DataFrame, model: Model) -> DataFrame:
    """Add `prob_good`, the 0/1 `prediction` and its `risk_class`."""
    prediction = (col("prob_good") > DECISION_THRESHOLD).cast("int")
    risk_class = recode(prediction, {label: name for name, label in LABELS.items()})
    scored = model.with_probability(applicants, "prob_good")
    return scored.withColumns({"prediction": prediction, "risk_class": risk_class})


def score_batch(
    applicants: DataFrame, model: Model, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `keep`, the raw features in model order and predictions; fail on missing columns."""
    return with_predictions(
        conform_columns(applicants, model.preparation.features, keep), model
    )


def score_uploads(
    uploads: DataFrame, model: Model, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw features and prediction for every record in the accepted uploads."""
    return with_predictions(
        parse_accepted_uploads(uploads, model.preparation.features, keep), model
    )


def compute_class_probabilities(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per applicant and class, with its probability (%) and `is_predicted` flag."""
    good_pct = col("prob_good") * 100
    is_good = good_pct > DECISION_THRESHOLD * 100
    class_probs = stack(
        lit(2), lit("Good"), good_pct, is_good, lit("Bad"), 100 - good_pct, ~is_good
    )
    return scored.select(
        *keys, class_probs.alias("risk_class", "pct", "is_predicted")
    ).select(
        *keys,
        "risk_class",
        "pct",
        percent_label(col("pct")).alias("pct_text"),
        "is_predicted",
    )


def explain_scores(applicants: DataFrame, model: Model, key: str) -> DataFrame:
    """Return each applicant's `prob_good` and the features that lower and raise it the most.

    A feature's effect is the drop in score when only that feature is replaced with its median.
    The `worst_*` and `best_*` columns hold the `feature`, `value` and `effect`, and are null if no
    feature moves the score in that direction. Ties are broken by ascending feature name.

    `key` must be unique. Each task partially aggregates an applicant's ablation rows before the
    single shuffle on `key`.
    """
    features = sorted(model.preparation.features)
    scores = (
        compute_ablation_scores(
            conform_columns(applicants, features, [key]), model, features
        )
        .groupBy(key)
        .agg(
            F.max(when(col("blanked") < 0, col("prob"))).alias("prob_good"),
            F.min(struct(-col("prob"), "blanked", "value", "prob")).alias("worst"),
            F.min(struct("prob", "blanked", "value")).alias("best"),
        )
    )

    def build_effect_columns(prefix: str, sign: int) -> list[Column]:
        effect = col("prob_good") - col(f"{prefix}.prob")
        exprs = {
            "feature": column_name_at(features, f"{prefix}.blanked"),
            "value": col(f"{prefix}.value"),
        }
        return [
            when(sign * effect > _EFFECT_TOLERANCE, expr).alias(f"{prefix}_{suffix}")
            for suffix, expr in (exprs | {"effect": effect}).items()
        ]

    return scores.select(
        key,
        "prob_good",
        *build_effect_columns("worst", -1),
        *build_effect_columns("best", 1),
    )


def good_share(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the applicant count and the percentage predicted Good, overall or per group."""
    n_rows = count("prediction")
    n_good = count_if(col("prediction") == LABELS["Good"])
    good_pct = rounded_percent(n_good, n_rows)
    return scored.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_good.alias("n_good"),
        good_pct.alias("good_pct"),
        percent_label(good_pct).alias("good_text"),
    )


def compute_good_rate_per_upload(uploads: DataFrame, model: Model) -> DataFrame:
    """Compute `good_share` for each accepted upload, including header-only files."""
    predictions = score_uploads(uploads, model).select("upload_id", "prediction")
    accepted_ids = get_accepted_uploads(uploads, model.preparation.features).select(
        "upload_id"
    )
    return good_share(
        predictions.unionByName(accepted_ids, allowMissingColumns=True), ["upload_id"]
    )


def compute_score_histogram(scored: DataFrame) -> DataFrame:
    """Compute a histogram of `prob_good` with 20 bins from 0 to 1."""
    return histogram(scored, ["prob_good"], bounds=(0, 1)).drop("column_name")
