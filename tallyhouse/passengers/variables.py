"""Missing values, distributions and correlations of the cleaned passenger variables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators import correlation, distributions, outliers, profiling
from tallyhouse.passengers.preparation import (
    OUTCOME,
    OUTCOMES,
    PREDICTORS,
    encode_passengers,
)

CATEGORICAL = ("sex", "pclass", "embarked", "parch", "sibsp")
CONTINUOUS = ("age", "fare")
NUMERIC = ("pclass", "sibsp", "parch", *CONTINUOUS)


def missing_counts_by_stage(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count missing values per column before and after cleaning."""
    raw_counts_df = profiling.missing_counts(raw).select(lit("raw").alias("stage"), "*")
    clean_counts_df = profiling.missing_counts(cleaned).select(
        lit("clean").alias("stage"), "*"
    )
    return raw_counts_df.unionByName(clean_counts_df)


def box_stats(cleaned: DataFrame) -> DataFrame:
    """Compute box plot statistics for the numeric variables."""
    return outliers.box_stats(cleaned, NUMERIC)


def outlier_summary(cleaned: DataFrame) -> DataFrame:
    """Count the age and fare values outside their outlier fences."""
    return outliers.outlier_summary(cleaned, CONTINUOUS)


def histograms(cleaned: DataFrame) -> DataFrame:
    """Compute 20-bin histograms of age and fare."""
    return distributions.histogram(cleaned, CONTINUOUS)


def fares_by_outcome(cleaned: DataFrame) -> DataFrame:
    """Compute fare histograms by outcome in 50 shared bins, log-scaled because fares are skewed."""
    histogram_df = distributions.log_histogram(cleaned, "fare", OUTCOME, OUTCOMES)
    return histogram_df.withColumnsRenamed(
        {"bin_low": "fare_low", "bin_high": "fare_high"}
    )


def ages_by_outcome(cleaned: DataFrame) -> DataFrame:
    """Estimate the age density for survivors and non-survivors."""
    labelled_df = cleaned.filter(col(OUTCOME).isin(*OUTCOMES))
    return distributions.estimate_grouped_density(labelled_df, "age", [OUTCOME])


def correlation_matrix(cleaned: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the encoded variables."""
    return correlation.correlation_matrix(
        encode_passengers(cleaned), [OUTCOME, *PREDICTORS]
    )


def survival_correlations(cleaned: DataFrame) -> DataFrame:
    """Rank the encoded variables by their correlation with survival."""
    encoded_df = encode_passengers(cleaned)
    return correlation.target_correlations(encoded_df, [OUTCOME, *PREDICTORS], OUTCOME)
