"""End-to-end exploratory analysis of passenger data, from the raw table to published reports."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.numbers import percent
from tallyhouse.operators import profiling
from tallyhouse.passengers import survival, variables
from tallyhouse.passengers.preparation import OUTCOME, clean_passengers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.versions import publish

RAW_REPORTS = {
    "schema_profile": profiling.schema_profile,
    "numeric_summary": profiling.describe_numeric,
    "text_summary": profiling.describe_categorical,
    "value_counts": profiling.value_counts,
    "missing_patterns": profiling.missing_patterns,
}
CLEANED_REPORTS = {
    "box_stats": variables.box_stats,
    "outlier_summary": variables.outlier_summary,
    "correlation_matrix": variables.correlation_matrix,
    "histograms": variables.histograms,
    "ages_by_outcome": variables.ages_by_outcome,
    "fares_by_outcome": variables.fares_by_outcome,
    "survival_by_factor": survival.counts_by_factor,
    "survival_by_deck": survival.by_deck,
    "survival_by_class_and_sex": survival.by_class_and_sex,
    "survival_by_age_band": survival.by_age_band,
    "survival_by_family_size": survival.by_family_size,
    "contingency_tables": survival.contingency_tables,
    "independence_tests": survival.independence_tests,
}


def write_cleaned_passengers(
    raw_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the `cleaned` table, then `missing_counts` for the raw and published data."""
    cleaned_df = publish(clean_passengers(raw_df), f"{output_dir}/cleaned")
    missing_df = publish(
        variables.missing_counts_by_stage(raw_df, cleaned_df),
        f"{output_dir}/missing_counts",
    )
    return {"cleaned": cleaned_df, "missing_counts": missing_df}


def explore_passengers(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish every report under `<output_dir>/<name>` and return the summary metrics."""
    published = write_cleaned_passengers(raw_df, output_dir)
    builders = {name: partial(build, raw_df) for name, build in RAW_REPORTS.items()}
    builders |= {
        name: partial(build, published["cleaned"])
        for name, build in CLEANED_REPORTS.items()
    }

    def publish_report(name: str) -> tuple[str, DataFrame]:
        return name, publish(builders[name](), f"{output_dir}/{name}")

    published.update(run_concurrently(raw_df.sparkSession, publish_report, builders))
    return _build_summary_metrics(published)


def _build_summary_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Extract (`measure`, `subject`, `figure`) rows from the reports; undefined metrics are null."""
    missing_df = reports["missing_counts"]
    raw_missing_df = missing_df.filter(col("stage") == "raw")
    outcome_corr_df = reports["correlation_matrix"].filter(col("column_b") == OUTCOME)
    rates_df = _survival_rates(reports["contingency_tables"])
    outliers_df = reports["outlier_summary"]
    chi_square_df = reports["independence_tests"]
    metrics = {
        "rows": _extract_metrics(missing_df, "n_rows", "stage", ["raw", "clean"]),
        "missing": _extract_metrics(
            raw_missing_df, "n_missing", "column_name", ["age", "cabin", "embarked"]
        ),
        "outliers": _extract_metrics(
            outliers_df, "n_outliers", "column_name", variables.CONTINUOUS
        ),
        "correlation": _extract_metrics(
            outcome_corr_df, "r", "column_a", ["pclass", "fare", "sex"]
        ),
        "survival_pct": _extract_metrics(
            rates_df, "survival_pct", "group", ["all", "female", "male"]
        ),
        "p_value": _extract_metrics(
            chi_square_df, "p_value", "factor", survival.TESTED_FACTORS
        ),
    }
    metric_dfs = [
        df.select(lit(name).alias("measure"), "*") for name, df in metrics.items()
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def _survival_rates(contingency_tables: DataFrame) -> DataFrame:
    # `embarked` is never null after cleaning, so summing over ports covers all passengers.
    group_key = when(col("factor") == "embarked", "all").when(
        (col("factor") == "sex") & col("level").isin("female", "male"), col("level")
    )
    n_survived = F.sum("n_survived")
    return contingency_tables.groupBy(group_key.alias("group")).agg(
        percent(n_survived, n_survived + F.sum("n_died")).alias("survival_pct")
    )


def _extract_metrics(
    report_df: DataFrame, metric_column: str, key_column: str, subjects: Sequence[str]
) -> DataFrame:
    value = col(metric_column).cast("double")
    agg_exprs = [
        F.max(when(col(key_column) == subject, value)).alias(subject)
        for subject in subjects
    ]
    return report_df.agg(*agg_exprs).unpivot([], list(subjects), "subject", "figure")
