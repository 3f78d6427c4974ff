"""Tests for the parts of the passenger analysis that cannot be expressed in SQL."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.sampling import split_train_test
from tallyhouse.passengers import models, queries
from tallyhouse.passengers.preparation import (
    PREDICTORS,
    clean_passengers,
    load_passenger_csv,
)
from tallyhouse.plans import passenger_exploration
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import read_published
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_close_in_rank,
    assert_rows_equal,
    data_dir,
    rows,
    make_input_df,
)

DEFAULT_PASSENGER = {
    "pclass": 3,
    "sex": "male",
    "sibsp": 0,
    "parch": 0,
    "fare": 8.0,
    "embarked": "S",
}


@pytest.fixture(scope="module")
def odd_passengers(spark):
    return make_input_df(
        spark, "passengers", generate_edge_case_tables(seed=4)["passengers"]
    )


@pytest.mark.parametrize(
    "header",
    [
        "survived,passenger_id,pclass,full_name,sex,age,sibsp,parch,ticket,fare,cabin,embarked",
        "Survived,PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    ],
)
def test_load_passenger_csv_casts_types_and_preserves_strings(spark, tmp_path, header):
    # Synthetic passenger records.
    (tmp_path / "list.csv").write_text(
        f"{header}\n"
        '1,1,3," Doe, ""Jo"" ",female,22,0,0,007,inf,,S\n'
        "NA,2,1.0,null,male,NaN,1,0,12,7.25,,\n"
    )
    expected = [
        (1, 1, 3, ' Doe, "Jo" ', "female", 22.0, 0, 0, "007", None, None, "S"),
        (2, None, 1, None, "male", None, 1, 0, "12", 7.25, None, None),
    ]
    loaded_df = load_passenger_csv(spark, str(tmp_path))
    assert rows(loaded_df) == expected
    assert loaded_df.dtypes == make_input_df(spark, "passengers", []).dtypes


def test_clean_passengers_is_idempotent(odd_passengers):
    cleaned_df = clean_passengers(odd_passengers)
    assert_rows_equal(clean_passengers(cleaned_df), rows(cleaned_df))


def test_explore_passengers_publishes_all_reports(spark, odd_passengers, tmp_path):
    summary_df = passenger_exploration.explore_passengers(odd_passengers, str(tmp_path))
    assert summary_df.count() == 16
    reports = [
        *passenger_exploration.RAW_REPORTS,
        *passenger_exploration.CLEANED_REPORTS,
    ]
    for name in ["cleaned", "missing_counts", *reports]:
        assert not read_published(spark, f"{tmp_path}/{name}").isEmpty()


def test_passenger_sample_returns_twenty_source_rows(spark):
    input_dir = data_dir("sf0.001")
    sample_df = queries.passenger_sample(spark, input_dir)
    assert (
        sample_df.intersect(read_table(spark, input_dir, "passengers")).count()
        == sample_df.count()
        == 20
    )


def test_deck_survival_rates_and_correlations_are_sorted(spark):
    input_dir = data_dir("sf0.01")
    rates = [
        row.survival_pct for row in queries.survival_by_deck(spark, input_dir).collect()
    ]
    correlations = [
        row.r for row in queries.survival_correlations(spark, input_dir).collect()
    ]
    assert rates == sorted(rates, reverse=True) and correlations == sorted(correlations)


def test_approx_profile_is_close_to_exact_profile(spark):
    input_dir = data_dir("sf0.1")
    passengers_pdf = pd.read_parquet(f"{input_dir}/passengers.parquet")
    for name, n, n_distinct, *quartiles in rows(
        queries.approx_passenger_profile(spark, input_dir)
    ):
        values = passengers_pdf[name].dropna()
        assert n == len(values) and n_distinct == pytest.approx(
            values.nunique(), rel=0.05
        )
        if pd.api.types.is_numeric_dtype(values):
            assert_close_in_rank(quartiles, values.to_numpy())
        else:
            assert quartiles == [None] * 3


def test_logistic_regression_matches_newtons_method(spark):
    cleaned_df = clean_passengers(read_table(spark, data_dir("sf0.01"), "passengers"))
    complete_pdf = models.get_labelled_passengers(cleaned_df).toPandas().dropna()
    x = np.column_stack([np.ones(len(complete_pdf)), complete_pdf[list(PREDICTORS)]])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x, x.T @ (complete_pdf.survived - probs)
        )

    actual = {row.term: row for row in models.logistic_regression(cleaned_df).collect()}
    for term, weight in zip(["intercept", *PREDICTORS], weights, strict=True):
        assert actual[term][1:] == pytest.approx(
            (len(complete_pdf), weight, math.exp(weight)), rel=1e-8
        )


@pytest.mark.parametrize("outcomes", [[], [1], [1, 1, 1], [0, 0, 1, 1]])
def test_logistic_regression_handles_data_without_unique_mle(spark, outcomes):
    records = [
        DEFAULT_PASSENGER | {"passenger_id": i, "age": 20.0 + i, "survived": outcome}
        for i, outcome in enumerate(outcomes)
    ]
    actual_df = models.logistic_regression(make_input_df(spark, "passengers", records))
    assert [row.n for row in actual_df.collect()] == [len(outcomes)] * 9


def test_random_forest_detects_nonlinear_effect(spark):
    ages = [float(i % 60) for i in range(600)]
    records = [
        DEFAULT_PASSENGER
        | {"passenger_id": i, "age": age, "survived": int(abs(age - 30) > 15)}
        for i, age in enumerate(ages)
    ]
    records += [
        {"passenger_id": 600, "survived": 1, "embarked": "Q"},
        {"passenger_id": 601},
    ]
    actual = models.compute_feature_importance(
        make_input_df(spark, "passengers", records)
    ).collect()
    assert (actual[0].factor, actual[0].importance_rank) == ("age", 1) and actual[
        0
    ].holdout_auc > 0.95
    assert len(actual) == 7 and sum(row.importance for row in actual) == pytest.approx(
        1
    )


def test_response_curves_predict_higher_survival_for_first_class_and_children(spark):
    actual = rows(queries.survival_response_curves(spark, data_dir("sf0.01")))
    curves = {
        name: sorted(row[1:] for row in actual if row[0] == name)
        for name in models.CURVE_FACTORS
    }
    assert len({n for _, _, n, _ in actual}) == 1 and all(
        0 <= row[3] <= 1 for row in actual
    )
    assert (
        all(curves.values()) and curves["pclass"][0][2] > curves["pclass"][2][2] + 0.05
    )
    assert curves["age"][0][2] > curves["age"][len(curves["age"]) // 2][2] + 0.05


def test_response_curves_handle_empty_training_set(spark):
    records = [
        DEFAULT_PASSENGER | {"passenger_id": n, "survived": 1, "age": 30.0}
        for n in range(20)
    ]
    split_df = split_train_test(
        make_input_df(spark, "passengers", records), "passenger_id"
    )
    test_df = split_df.where("split = 'test'").drop("split")
    values = {"age": 30.0, "fare": 8.0, "pclass": 3.0, "sibsp": 0.0, "parch": 0.0}
    expected = [(*point, test_df.count(), None) for point in values.items()]
    assert_rows_equal(models.response_curves(test_df), expected)
    assert models.response_curves(test_df.limit(0)).count() == 0


def test_likelihood_ratio_tests_match_newtons_method(spark):
    raw_pdf = read_table(spark, data_dir("sf0.01"), "passengers").toPandas()
    pdf = raw_pdf.assign(
        age=raw_pdf.age.fillna(raw_pdf.age.median()),
        sex=raw_pdf.sex.map({"male": 0, "female": 1}),
    )
    pdf = pdf.dropna(subset=["survived", "pclass", "sex", "embarked"])
    pdf = pdf[(pdf.fare >= 0) & (pdf.sibsp >= 0) & (pdf.parch >= 0)]
    effects = {
        "sex_by_class": [pdf.sex * (pdf.pclass == 2), pdf.sex * (pdf.pclass == 3)],
        "age": [pdf.age],
        "child": [pdf.age <= 10],
        "log_fare": [np.log1p(pdf.fare)],
        "family": [(pdf.sibsp + pdf.parch).between(1, 2), pdf.sibsp + pdf.parch > 2],
        "port": [pdf.embarked == "Q", pdf.embarked == "S"],
    }

    def compute_log_likelihood(excluded_effect: str | None) -> float:
        terms = [
            term
            for name, effect_terms in effects.items()
            if name != excluded_effect
            for term in effect_terms
        ]
        x = np.array(
            [np.ones(len(pdf)), pdf.sex, pdf.pclass == 2, pdf.pclass == 3, *terms],
            float,
        ).T
        y = pdf.survived.to_numpy()
        weights = np.zeros(x.shape[1])
        for _ in range(25):
            probs = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.solve(x.T * probs * (1 - probs) @ x, x.T @ (y - probs))
        return float(np.log(np.where(y == 1, probs, 1 - probs)).sum())

    actual = queries.survival_effect_tests(spark, data_dir("sf0.01")).collect()
    assert [(row.effect, row.n, row.dof) for row in actual] == [
        (name, len(pdf), len(terms)) for name, terms in effects.items()
    ]
    for row in actual:
        statistic = 2 * (
            compute_log_likelihood(None) - compute_log_likelihood(row.effect)
        )
        p_value = (
            math.erfc(math.sqrt(statistic / 2))
            if row.dof == 1
            else math.exp(-statistic / 2)
        )
        assert (row.statistic, row.p_value) == pytest.approx(
            (statistic, p_value), abs=1e-6
        )
        assert row.significant == (p_value < 0.05)


@pytest.mark.parametrize("outcomes", [[], [0, 1, 1]])
def test_likelihood_ratio_tests_handle_degenerate_data(spark, outcomes):
    records = [
        DEFAULT_PASSENGER | {"survived": outcome, "age": 30.0} for outcome in outcomes
    ]
    actual_df = models.run_likelihood_ratio_tests(
        clean_passengers(make_input_df(spark, "passengers", records))
    )
    assert rows(actual_df.select("n")) == [(len(outcomes),)] * 6
