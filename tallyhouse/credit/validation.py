"""Credit model validation: score calibration, feature drift and train/test leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    ln,
    posexplode,
    when,
)

from tallyhouse.credit.applications import nullify_invalid_values
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.columns import column_name_at
from tallyhouse.operators.quantiles import column_quantiles
from tallyhouse.sources.schemas import CREDIT_FEATURES

N_SCORE_BANDS = 20
# By the usual rule of thumb, a population stability index (PSI) above this indicates drift.
PSI_DRIFT_THRESHOLD = 0.25

_DECILES = [step / 10 for step in range(1, 10)]
# Additive smoothing keeps the PSI finite when a decile is empty in one of the datasets.
_SMOOTHING = 0.5


def compute_calibration_by_band(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed repayment rates for each non-empty `prob_good` band.

    `approved_pct` and `approved_bad_pct` are the approval rate and the bad rate among approvals
    with `band_low` as the cut-off. `scored` needs the true `label` and should be held-out data.
    """
    band_idx = least(floor(col("prob_good") * N_SCORE_BANDS), lit(N_SCORE_BANDS - 1))
    band_totals = scored.groupBy((band_idx / N_SCORE_BANDS).alias("band_low")).agg(
        count("*").alias("n"),
        F.sum("prob_good").alias("promised"),
        F.sum("label").alias("good"),
    )
    n, n_good = col("n"), col("good")
    cumulative_window = Window.orderBy(desc("band_low"))
    n_approved = F.sum(n).over(cumulative_window)
    return band_totals.select(
        "band_low",
        n,
        percent(col("promised"), n).alias("predicted_good_pct"),
        percent(n_good, n).alias("observed_good_pct"),
        percent(n_approved, F.sum(n).over(Window.partitionBy())).alias("approved_pct"),
        percent(F.sum(n - n_good).over(cumulative_window), n_approved).alias(
            "approved_bad_pct"
        ),
    )


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (`psi`), sorted in descending order.

    Both datasets are binned by the deciles of `baseline`, with a separate bin for missing values.
    The PSI is null if either dataset is empty.
    """
    baseline, current = (
        nullify_invalid_values(df.select(*CREDIT_FEATURES))
        for df in (baseline, current)
    )
    deciles = column_quantiles(baseline, CREDIT_FEATURES, _DECILES)
    combined = baseline.withColumn("is_past", lit(True)).union(
        current.select("*", lit(False))
    )
    decile_counts = (
        combined.select(
            "is_past", posexplode(array(*CREDIT_FEATURES)).alias("column_no", "value")
        )
        .groupBy("column_no", _assign_decile(col("value"), list(deciles.values())))
        .agg(
            count_if("is_past").alias("n_past"),
            count_if(~col("is_past")).alias("n_now"),
        )
    )
    feature_window = Window.partitionBy("column_no")
    expected, actual = (
        (col(count_col) + _SMOOTHING)
        / F.sum(col(count_col) + _SMOOTHING).over(feature_window)
        for count_col in ("n_past", "n_now")
    )
    n_baseline = F.sum("n_past")
    n_current = F.sum("n_now")
    return (
        decile_counts.withColumn("term", (actual - expected) * ln(actual / expected))
        .groupBy(column_name_at(CREDIT_FEATURES).alias("feature"))
        .agg(
            n_baseline.alias("n_past"),
            n_current.alias("n_current"),
            when((n_baseline > 0) & (n_current > 0), F.sum("term")).alias("psi"),
        )
        .withColumn("has_shifted", col("psi") > PSI_DRIFT_THRESHOLD)
        .orderBy(desc("psi"), "feature")
    )


def count_leaked_test_rows(applications: DataFrame) -> DataFrame:
    """Count, per label, the test rows whose features and label duplicate a training row.

    Applications resubmitted under a new ID inflate the test AUC. Rows with no valid features
    match each other without being the same applicant, so they are not counted as leaked.
    """
    has_features = coalesce(*CREDIT_FEATURES).isNotNull()
    is_test = col("split") == "test"
    n_test = F.sum("n_test")
    n_leaked = F.sum("n_refiled")
    return (
        nullify_invalid_values(applications)
        .groupBy("label", *CREDIT_FEATURES)
        .agg(count_if(is_test).alias("n_test"), bool_or(~is_test).alias("is_learned"))
        .withColumn(
            "n_refiled", col("n_test") * (col("is_learned") & has_features).cast("int")
        )
        .groupBy("label")
        .agg(
            n_test.alias("n_test"),
            n_leaked.alias("n_refiled"),
            percent(n_leaked, n_test).alias("refiled_pct"),
        )
    )


def _assign_decile(
    value: Column, edges_per_column: Sequence[Sequence[float | None]]
) -> Column:
    """Return the decile index (the number of its column's edges below `value`); null if missing."""
    edges = lit(edges_per_column).cast("array<array<double>>")[col("column_no")]
    return sum((value > edges[i]).cast("int") for i in range(len(_DECILES)))
