"""Loading, labelling and feature profiling for historical credit applications."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    skewness,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import band
from tallyhouse.functions.values import named, recode
from tallyhouse.learning.model import Problem
from tallyhouse.learning.preparation import Preparation, fit_medians, nullify_invalid
from tallyhouse.operators.cleaning import sentinels_to_null
from tallyhouse.operators.columns import (
    aggregate_per_column,
    cast_columns,
    column_name_at,
    normalize_column_names,
    unpivot_numeric,
    add_missing_rows,
)
from tallyhouse.operators.correlation import correlation_pairs
from tallyhouse.operators.crosstabs import target_rate
from tallyhouse.operators.encoding import log1p_columns
from tallyhouse.operators.evaluation import roc_auc
from tallyhouse.operators.outliers import validate_ranges
from tallyhouse.sources.csv_files import (
    MISSING_MARKERS,
    infer_types,
    read_csv_as_strings,
)
from tallyhouse.sources.schemas import CREDIT_FEATURES, SCHEMAS
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import stage

# Class label for each outcome: Bad means defaulted, Good means repaid.
LABELS = {"Bad": 0, "Good": 1}
# Credit bureau sentinel values for "does not apply", "no usable value" and "no record".
SPECIAL_CODES = (-7, -8, -9)
# Bands of the bureau's risk estimate, mapped to their inclusive upper bounds.
RISK_BANDS = {"0-60": 60, "61-70": 70, "71-80": 80, "81+": math.inf}
APPLICANT_NULL_MARKERS = (*MISSING_MARKERS, "?")
REPAYMENT_PROBLEM = Problem(
    key="application_id", features=CREDIT_FEATURES, label="label"
)


def normalize_applications(df: DataFrame) -> DataFrame:
    """Normalize camel-case column names and add `application_id` if it is missing.

    The generated id is a row hash, which also keeps duplicate rows on the same side of any split.
    """
    df = normalize_column_names(df, SCHEMAS["credit_applications"])
    if "application_id" in df.columns:
        return df
    # Materialize the id as a plain column. If it stayed an expression over all the features,
    # filtering on it would cause a blowup in the optimizer's constraint inference.
    return stage(df.withColumn("application_id", xxhash64(to_json(struct("*")))))


def read_applicant_csv(
    spark: SparkSession,
    path: str,
    null_markers: Collection[str] = APPLICANT_NULL_MARKERS,
) -> DataFrame:
    """Read applicant CSV exports from other systems, converting `null_markers` to null.

    Every file must have all feature columns, in any order and case, with or without underscores.
    A malformed record, or a feature value that is neither numeric nor a null marker, is an error.
    """
    schema = SCHEMAS["credit_applications"]
    raw_df = read_csv_as_strings(
        spark, path, null_markers, required=CREDIT_FEATURES, respell=schema
    )
    types = infer_types(
        raw_df, [name for name in raw_df.columns if name not in CREDIT_FEATURES]
    )
    trimmed_df = raw_df.withColumns({name: trim(name) for name in CREDIT_FEATURES})
    cleaned_df = sentinels_to_null(trimmed_df, CREDIT_FEATURES, ["", *null_markers])
    return normalize_applications(
        cast_columns(cleaned_df, types | dict.fromkeys(CREDIT_FEATURES, "double"))
    )


def get_labelled_applications(applications: DataFrame) -> DataFrame:
    """Return applications with a known outcome, adding `label` (1 if repaid, otherwise 0)."""
    outcome = col("risk_performance")
    return applications.filter(outcome.isin(*LABELS)).withColumn(
        "label", recode(outcome, LABELS)
    )


def with_standard_split(applications: DataFrame) -> DataFrame:
    """Return labelled applications with `split`: `test` for ids divisible by 5, else `train`.

    All models are evaluated on the same test set, regardless of when they were trained.
    """
    is_test = col("application_id") % 5 == 0
    return get_labelled_applications(applications).withColumn(
        "split", when(is_test, "test").otherwise("train")
    )


def nullify_invalid_values(applications: DataFrame) -> DataFrame:
    """Replace missing feature values and special codes with null."""
    return applications.withColumns(
        {name: nullify_invalid(name) for name in CREDIT_FEATURES}
    )


def profile_features(applications: DataFrame) -> DataFrame:
    """Compute each feature's special code counts and skewness before and after log1p."""
    value = nullify_invalid("value")
    code_counts = {
        f"n_code_{-code}": count_if(col("value") == code) for code in SPECIAL_CODES
    }
    has_variance = F.min(value) < F.max(value)
    stats = {
        "n_present": count(value),
        "mean": avg(value),
        "skewness": when(has_variance, skewness(value)),
        "log_skewness": when(has_variance, skewness(log1p(value))),
    }
    profile = (
        unpivot_numeric(applications, [named(name) for name in CREDIT_FEATURES])
        .groupBy("column_no")
        .agg(*[expr.alias(name) for name, expr in (code_counts | stats).items()])
        .withColumn("feature", column_name_at(CREDIT_FEATURES))
    )
    count_cols = [*code_counts, "n_present"]
    n_other = applications.agg(count("*")).scalar() - sum(map(col, count_cols))
    return (
        add_missing_rows(profile, "feature", CREDIT_FEATURES)
        .fillna(0, count_cols)
        .withColumn("n_other_missing", n_other)
        .select("feature", *code_counts, "n_other_missing", *stats)
    )


def compute_feature_medians(applications: DataFrame) -> DataFrame:
    """Return each feature's position (`feature_no`), valid and missing counts, and medians."""
    medians = fit_medians(applications, CREDIT_FEATURES)
    rows = [
        (name, position, *medians[name])
        for position, name in enumerate(medians, start=1)
    ]
    ddl = "feature string, feature_no int, median double, log_median double"
    feature_counts = aggregate_per_column(
        applications,
        CREDIT_FEATURES,
        lambda name: [
            count(nullify_invalid(name)).alias("n_present"),
            count("*").alias("n"),
        ],
    ).select(
        col("column_name").alias("feature"),
        "n_present",
        (col("n") - col("n_present")).alias("n_missing"),
    )
    return feature_counts.join(
        create_literal_table(applications.sparkSession, rows, ddl), "feature"
    )


def prepare_features(applications: DataFrame, log_first: bool = False) -> DataFrame:
    """Preprocess features for all applications, using medians fitted on the labelled rows."""
    preprocessor = Preparation.fit(
        get_labelled_applications(applications), CREDIT_FEATURES, log_first
    )
    return applications.select("application_id", *preprocessor.columns)


def compute_feature_correlations(applications: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the log-transformed features, without imputation."""
    pairs = correlation_pairs(
        log1p_columns(applications, CREDIT_FEATURES), CREDIT_FEATURES
    )
    return pairs.toDF("feature_a", "feature_b", "n", "r")


def compute_feature_aucs(applications: DataFrame) -> DataFrame:
    """Compute each feature's univariate AUC; below 0.5, higher values indicate higher risk."""
    cleaned_df = nullify_invalid_values(get_labelled_applications(applications))
    aucs = roc_auc(cleaned_df, CREDIT_FEATURES, "label").toDF(
        "feature", "n_good", "n_bad", "auc"
    )
    return add_missing_rows(aucs, "feature", CREDIT_FEATURES).fillna(
        0, ["n_good", "n_bad"]
    )


def compute_bad_rate_by_band(applications: DataFrame) -> DataFrame:
    """Compute the default rate per bureau risk band; rows with no estimate fall in `missing`."""
    risk_band = band(nullify_invalid("external_risk_estimate"), RISK_BANDS)
    outcomes = get_labelled_applications(applications).select(
        coalesce(risk_band, lit("missing")).alias("band"),
        (1 - col("label")).alias("is_bad"),
    )
    return target_rate(outcomes, ["band"], "is_bad").select(
        "band", "n", col("n_positive").alias("n_bad"), col("rate_pct").alias("bad_pct")
    )


def find_range_violations(
    applications: DataFrame, bounds: Mapping[str, tuple[float, float]], keys: list[str]
) -> DataFrame:
    """Return one row per out-of-range value, with `keys`, `feature`, `value` and `side`.

    Special codes represent missing values, so they do not count as violations.
    """
    cleaned_df = sentinels_to_null(
        applications.select(*keys, *bounds), list(bounds), SPECIAL_CODES
    )
    return validate_ranges(cleaned_df, bounds).select(
        *keys,
        col("column_name").alias("feature"),
        col("outlier").alias("value"),
        "side",
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    """Count the rows from `find_range_violations` per feature, omitting features with none."""
    return violations.groupBy("feature").agg(count("*").alias("n_violations"))
