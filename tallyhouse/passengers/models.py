"""Multivariable models of passenger survival."""

from collections import Counter
from collections.abc import Sequence
from itertools import chain

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    exp,
    expr,
    least,
    when,
    zeroifnull,
)

from tallyhouse.functions.probability import chi_square_tail
from tallyhouse.functions.values import double
from tallyhouse.learning.estimators import random_forest
from tallyhouse.learning.model import Model, NoExamplesError, Problem, TrainingSet
from tallyhouse.learning.response import compute_partial_dependence, build_quantile_grid
from tallyhouse.learning.selection import compute_holdout_aucs
from tallyhouse.operators.cleaning import drop_missing
from tallyhouse.operators.independence import SIGNIFICANCE_LEVEL
from tallyhouse.operators.sampling import split_train_test, get_train_test_splits
from tallyhouse.passengers.preparation import (
    OUTCOME,
    OUTCOMES,
    PREDICTORS,
    encode_passengers,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import stage

SURVIVAL_PROBLEM = Problem(key="passenger_id", features=PREDICTORS, label=OUTCOME)

# The effects to test with their regression terms, followed by the terms included in every model.
EFFECTS = {
    "sex_by_class": ("sex = 1 AND pclass = 2", "sex = 1 AND pclass = 3"),
    "age": ("age",),
    "child": ("age <= 10",),
    "log_fare": ("log1p(fare)",),
    "family": ("sibsp + parch IN (1, 2)", "sibsp + parch > 2"),
    "port": ("emb_q", "emb_s"),
}
_BASELINE_TERMS = ("sex", "pclass = 2", "pclass = 3")
CURVE_FACTORS = ("age", "fare", "pclass", "sibsp", "parch")
_INDICATOR_TO_FACTOR = {"emb_q": "embarked", "emb_s": "embarked"}


def logistic_regression(cleaned: DataFrame) -> DataFrame:
    """Estimate each predictor's effect on the odds of survival, controlling for the others.

    The fit is unpenalised and uses the `n` passengers with an outcome and all predictors.
    Iteratively reweighted least squares converges in a few passes over the data.
    """
    complete_cases = stage(
        drop_missing(get_labelled_passengers(cleaned), PREDICTORS).drop(
            SURVIVAL_PROBLEM.key
        )
    )
    n = complete_cases.count()
    terms = ["intercept", *PREDICTORS]
    coefficients = [None] * len(terms)
    if n:
        train = complete_cases.select(
            OUTCOME, array_to_vector(array(*PREDICTORS)).alias("features")
        )
        model = GeneralizedLinearRegression(family="binomial", labelCol=OUTCOME).fit(
            train
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    rows = [(term, n, value) for term, value in zip(terms, coefficients, strict=True)]
    table = create_literal_table(
        cleaned.sparkSession, rows, "term string, n bigint, coefficient double"
    )
    return table.withColumn("odds_ratio", exp("coefficient"))


def run_likelihood_ratio_tests(cleaned: DataFrame) -> DataFrame:
    """Run a likelihood-ratio test for each of `EFFECTS` by dropping it from a logistic regression.

    All models use the same `n` passengers: those used by `logistic_regression`, excluding any with
    a negative fare or number of relatives. Passengers with identical terms and outcome are first
    aggregated into one weighted row. The test results are null unless both outcomes occur.
    """
    spark = cleaned.sparkSession
    complete_cases = drop_missing(get_labelled_passengers(cleaned), PREDICTORS)
    terms = [*_BASELINE_TERMS, *chain(*EFFECTS.values())]
    weighted_rows = stage(
        complete_cases.filter(least("fare", "sibsp", "parch") >= 0)
        .groupBy(
            OUTCOME,
            array(*[expr(term).cast("double") for term in terms]).alias("terms"),
        )
        .count()
    )
    n, n_outcomes = weighted_rows.agg(
        zeroifnull(F.sum("count")), count_distinct(OUTCOME)
    ).first()

    def compute_deviance(excluded_terms: Sequence[str]) -> float | None:
        if n_outcomes < 2:
            return None
        features = [
            col("terms")[i]
            for i, term in enumerate(terms)
            if term not in excluded_terms
        ]
        train = weighted_rows.withColumn("features", array_to_vector(array(*features)))
        estimator = GeneralizedLinearRegression(
            family="binomial", labelCol=OUTCOME, weightCol="count"
        )
        return estimator.fit(train).summary.deviance

    full_deviance, *reduced_deviances = run_concurrently(
        spark, compute_deviance, [(), *EFFECTS.values()]
    )
    rows = [
        (
            effect,
            n,
            len(effect_terms),
            None if full_deviance is None else max(deviance - full_deviance, 0.0),
        )
        for (effect, effect_terms), deviance in zip(
            EFFECTS.items(), reduced_deviances, strict=True
        )
    ]
    statistic = col("statistic")
    p_value = when(statistic.isNotNull(), chi_square_tail(statistic, col("dof")))
    return (
        create_literal_table(
            spark, rows, "effect string, n bigint, dof bigint, statistic double"
        )
        .withColumn("p_value", p_value)
        .withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def compute_feature_importance(cleaned: DataFrame) -> DataFrame:
    """Rank the factors by impurity-based random forest importance, in descending order.

    A random forest also captures thresholds and interactions that a regression misses. It uses the
    same passengers as `logistic_regression`. `holdout_auc`, measured on a 20% holdout set,
    indicates how reliable the model is.
    """
    model, test = _split_and_fit_forest(
        drop_missing(get_labelled_passengers(cleaned), PREDICTORS)
    )
    auc = compute_holdout_aucs({"forest": model}, test, OUTCOME)["forest"]

    importances = Counter()
    for predictor, importance in model.importances().items():
        importances[_INDICATOR_TO_FACTOR.get(predictor, predictor)] += importance
    rows = [
        (*entry, rank, auc)
        for rank, entry in enumerate(importances.most_common(), start=1)
    ]
    ddl = "factor string, importance double, importance_rank int, holdout_auc double"
    return create_literal_table(cleaned.sparkSession, rows, ddl)


def response_curves(cleaned: DataFrame) -> DataFrame:
    """Compute the partial dependence of survival probability on each of `CURVE_FACTORS`.

    Uses the same random forest as `compute_feature_importance` and averages over all `n`
    passengers in the train and test sets. `mean_prob` is null if the training set is empty.
    """
    complete_cases = stage(drop_missing(get_labelled_passengers(cleaned), PREDICTORS))
    try:
        model, _ = _split_and_fit_forest(complete_cases)
    except NoExamplesError:
        return build_quantile_grid(complete_cases, CURVE_FACTORS).withColumn(
            "mean_prob", double(None)
        )
    return compute_partial_dependence(model, complete_cases, CURVE_FACTORS)


def get_labelled_passengers(cleaned: DataFrame) -> DataFrame:
    """Return the encoded passengers that have a valid outcome label."""
    return encode_passengers(cleaned).filter(col(OUTCOME).isin(*OUTCOMES))


def _split_and_fit_forest(complete_cases: DataFrame) -> tuple[Model, DataFrame]:
    train, test = get_train_test_splits(
        split_train_test(complete_cases, SURVIVAL_PROBLEM.key)
    )
    return TrainingSet.of(train, SURVIVAL_PROBLEM).fit(random_forest()), test
