"""Passenger reports and jobs. Each reads the passenger table from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import first_character
from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import fill_group_median
from tallyhouse.operators.outliers import find_iqr_outliers
from tallyhouse.operators.sampling import sample_rows
from tallyhouse.passengers import models, survival, variables
from tallyhouse.passengers.preparation import clean_passengers, encode_passengers
from tallyhouse.plans.level_tables import read_level_tables, write_level_tables
from tallyhouse.plans.passenger_exploration import (
    explore_passengers,
    write_cleaned_passengers,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import new_unique_path


def passenger_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 passengers as a preview."""
    return sample_rows(
        _read_raw_passengers(spark, data_dir), "passenger_id", size=20, seed=42
    )


def passenger_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-missing count of each raw column."""
    return profiling.schema_profile(_read_raw_passengers(spark, data_dir))


def passenger_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the raw numeric columns, to spot skew and entry errors."""
    return profiling.describe_numeric(_read_raw_passengers(spark, data_dir))


def passenger_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and most frequent value of each raw string column."""
    return profiling.describe_categorical(_read_raw_passengers(spark, data_dir))


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of each raw string column."""
    return profiling.value_counts(_read_raw_passengers(spark, data_dir))


def passenger_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with a frequency below 1%, which may be noise or typos."""
    return profiling.find_rare_categories(
        _read_raw_passengers(spark, data_dir), variables.CATEGORICAL
    )


def passenger_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which raw columns are missing together, to check for a common cause."""
    return profiling.missing_patterns(_read_raw_passengers(spark, data_dir))


def approx_passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large datasets in one scan, with approximate distinct counts and quartiles."""
    return profiling.approx_profile(_read_raw_passengers(spark, data_dir))


def passenger_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before and after cleaning, to show its effect."""
    raw = _read_raw_passengers(spark, data_dir)
    return variables.missing_counts_by_stage(raw, clean_passengers(raw))


def passenger_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned passenger table and return its rows."""
    return write_cleaned_passengers(
        _read_raw_passengers(spark, data_dir), new_unique_path(spark, "passengers")
    )["cleaned"]


def passenger_age_fill_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages with the median by sex and class, a better estimate than the global median."""
    imputed = fill_group_median(
        _read_raw_passengers(spark, data_dir), "age", by=["sex", "pclass"]
    )
    return imputed.select("passenger_id", "age", "age_source")


def passenger_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cleaned passengers as numeric columns for correlations and models."""
    return encode_passengers(
        _read_cleaned_passengers(spark, data_dir)
    ).withColumnRenamed("sex", "sex_code")


def passenger_level_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write indicators, and crosstabs by sex and class, for each distinct port and deck value."""
    passengers = _read_cleaned_passengers(spark, data_dir).withColumn(
        "deck", first_character(col("cabin"))
    )
    table_args = (
        ["embarked", "deck"],
        ["sex", "pclass"],
        new_unique_path(spark, "levels"),
    )
    write_level_tables(passengers, *table_args)
    return read_level_tables(spark, *table_args)


def passenger_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for five numeric columns."""
    return variables.box_stats(_read_cleaned_passengers(spark, data_dir))


def passenger_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers whose age or fare is an IQR outlier, for inspection."""
    return find_iqr_outliers(
        _read_cleaned_passengers(spark, data_dir), variables.CONTINUOUS
    ).drop("outlier")


def passenger_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of age and fare outliers."""
    return variables.outlier_summary(_read_cleaned_passengers(spark, data_dir))


def passenger_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age and fare."""
    return variables.histograms(_read_cleaned_passengers(spark, data_dir))


def passenger_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise correlations, to detect collinear variables."""
    return variables.correlation_matrix(_read_cleaned_passengers(spark, data_dir))


def survival_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the variables by correlation with survival, from most negative to most positive."""
    return variables.survival_correlations(_read_cleaned_passengers(spark, data_dir))


def fare_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale fare histograms for survivors and non-survivors."""
    return variables.fares_by_outcome(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def age_density_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age density of survivors and non-survivors, as shown in a violin plot."""
    return variables.ages_by_outcome(_read_cleaned_passengers(spark, data_dir))


def survival_counts_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survivors and non-survivors by sex, class, port and number of relatives."""
    return survival.counts_by_factor(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def survival_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise survival by cabin deck."""
    return survival.by_deck(_read_cleaned_passengers(spark, data_dir, fill_age=False))


def survival_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise survival by class and sex, to check for an interaction."""
    return survival.by_class_and_sex(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def survival_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise survival by age band, to compare children and older passengers with the rest."""
    return survival.by_age_band(_read_cleaned_passengers(spark, data_dir))


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise survival by family size, to compare solo travellers and small and large families."""
    return survival.by_family_size(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def port_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution by port, to check whether port is just a proxy for class."""
    return survival.port_class_mix(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def survival_contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency tables used by the independence tests."""
    return survival.contingency_tables(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def survival_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence between survival and each of sex, class and port."""
    return survival.independence_tests(
        _read_cleaned_passengers(spark, data_dir, fill_age=False)
    )


def survival_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's adjusted effect on the odds of survival."""
    return models.logistic_regression(_read_cleaned_passengers(spark, data_dir))


def survival_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run likelihood-ratio tests for six effects on survival, each controlling for the others."""
    return models.run_likelihood_ratio_tests(_read_cleaned_passengers(spark, data_dir))


def survival_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors by random forest feature importance."""
    return models.compute_feature_importance(_read_cleaned_passengers(spark, data_dir))


def survival_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random forest partial dependence for five factors, to reveal non-linear effects."""
    return models.response_curves(_read_cleaned_passengers(spark, data_dir))


def passenger_exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory analysis reports and return the key metrics."""
    return explore_passengers(
        _read_raw_passengers(spark, data_dir), new_unique_path(spark, "exploration")
    )


def _read_raw_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _read_cleaned_passengers(
    spark: SparkSession, data_dir: str, fill_age: bool = True
) -> DataFrame:
    return clean_passengers(_read_raw_passengers(spark, data_dir), fill_age)
