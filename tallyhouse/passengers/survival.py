"""Survival counts, rates and independence tests on the cleaned passenger data."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.functions.numbers import percent, rounded_percent
from tallyhouse.functions.text import first_character
from tallyhouse.operators.columns import unpivot_categorical
from tallyhouse.operators.crosstabs import (
    target_rate_by_band,
    crosstab,
    share_within_group,
    target_rate,
)
from tallyhouse.operators.independence import chi_square
from tallyhouse.passengers.preparation import OUTCOME, OUTCOMES
from tallyhouse.passengers.variables import CATEGORICAL

TESTED_FACTORS = ("sex", "pclass", "embarked")
# Band labels mapped to inclusive upper bounds, for age in years and number of relatives aboard.
AGE_BANDS = {
    "0-10": 10,
    "11-20": 20,
    "21-30": 30,
    "31-40": 40,
    "41-50": 50,
    "51-60": 60,
    "61+": math.inf,
}
FAMILY_BANDS = {"0": 0, "1-2": 2, "3+": math.inf}


def counts_by_factor(cleaned: DataFrame) -> DataFrame:
    """Return each outcome's count and percentage within each level of the categorical variables."""
    unpivoted_df = unpivot_categorical(cleaned, CATEGORICAL, keep=[OUTCOME])
    shares_df = share_within_group(unpivoted_df, ["factor", "level"], OUTCOME)
    return shares_df.filter(col(OUTCOME).isin(*OUTCOMES))


def by_deck(cleaned: DataFrame) -> DataFrame:
    """Return the survival rate by deck (cabin initial), highest first; unknown cabins map to U."""
    with_deck_df = cleaned.withColumn("deck", first_character(col("cabin")))
    return (
        target_rate(with_deck_df, ["deck"], OUTCOME)
        .select("deck", "n", col("rate_pct").alias("survival_pct"))
        .orderBy(desc("survival_pct"), "deck")
    )


def by_class_and_sex(cleaned: DataFrame) -> DataFrame:
    """Return the survival rate and both outcome percentages by sex and ticket class."""
    n, n_survived = col("n"), col("n_positive")
    return target_rate(cleaned, ["sex", "pclass"], OUTCOME).select(
        "sex",
        "pclass",
        n,
        col("rate").alias("survival_rate"),
        rounded_percent(n - n_survived, n).alias("died_pct"),
        col("rate_pct").alias("survived_pct"),
    )


def by_age_band(cleaned: DataFrame) -> DataFrame:
    """Return the survival rate by ten-year age band."""
    return _format_band_rates(
        target_rate_by_band(cleaned, col("age"), AGE_BANDS, OUTCOME), "age_band"
    )


def by_family_size(cleaned: DataFrame) -> DataFrame:
    """Return the survival rate by number of relatives aboard."""
    valid_df = cleaned.filter((col("sibsp") >= 0) & (col("parch") >= 0))
    n_relatives = col("sibsp").cast("bigint") + col("parch")
    return _format_band_rates(
        target_rate_by_band(valid_df, n_relatives, FAMILY_BANDS, OUTCOME), "relatives"
    )


def port_class_mix(cleaned: DataFrame) -> DataFrame:
    """Return each class's share and survival rate per port, plus its overall survival rate."""
    n, n_survived = col("n"), col("n_positive")
    port_window = Window.partitionBy("embarked")
    class_window = Window.partitionBy("pclass")
    class_survival_pct = percent(
        F.sum(n_survived).over(class_window), F.sum(n).over(class_window)
    )
    return target_rate(cleaned, ["embarked", "pclass"], OUTCOME).select(
        "embarked",
        "pclass",
        n,
        percent(n, F.sum(n).over(port_window)).alias("class_share_pct"),
        percent(n_survived, n).alias("survival_pct"),
        class_survival_pct.alias("class_survival_pct"),
    )


def contingency_tables(cleaned: DataFrame) -> DataFrame:
    """Build zero-filled contingency tables of sex, class and port against the outcome."""
    unpivoted_df = unpivot_categorical(cleaned, TESTED_FACTORS, keep=[OUTCOME])
    crosstab_df = crosstab(unpivoted_df, ["factor", "level"], OUTCOME, OUTCOMES)
    return crosstab_df.withColumnsRenamed({"0": "n_died", "1": "n_survived"})


def independence_tests(cleaned: DataFrame) -> DataFrame:
    """Run chi-square independence tests of sex, class and port against the outcome."""
    return chi_square(
        cleaned.filter(col(OUTCOME).isin(*OUTCOMES)), TESTED_FACTORS, OUTCOME
    )


def _format_band_rates(rates_df: DataFrame, band_column: str) -> DataFrame:
    return rates_df.select(
        col("band").alias(band_column),
        "n",
        col("n_positive").alias("n_survived"),
        col("rate_pct").alias("survival_pct"),
    )
