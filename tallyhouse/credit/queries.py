"""Credit reports and jobs that run on the tables in `data_dir`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.credit import applications, scoring, uploads, validation
from tallyhouse.credit.form import ApplicationForm
from tallyhouse.learning.estimators import random_forest
from tallyhouse.learning.model import Model, NoExamplesError, load_model, save_model
from tallyhouse.operators.sampling import (
    split_train_test,
    assign_stratified_folds,
    get_train_test_splits,
)
from tallyhouse.plans import credit_scoring, credit_training
from tallyhouse.plans.credit_training import get_or_train_model
from tallyhouse.sources.tables import read_table, create_literal_table
from tallyhouse.sources.versions import publish
from tallyhouse.sources.workspace import new_unique_path

_SAME_SCORE_TOLERANCE = 1e-12
_SCORE_COLUMNS = (
    "application_id bigint, split string, label int, prob_good double, prediction int"
)


def credit_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile special codes and skewness per feature, which motivate imputation and log1p."""
    return applications.profile_features(_read_applications(spark, data_dir))


def credit_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return applications.compute_feature_correlations(
        _read_applications(spark, data_dir)
    )


def credit_bad_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by bureau risk estimate to assess how well it ranks applicants."""
    return applications.compute_bad_rate_by_band(_read_applications(spark, data_dir))


def credit_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC as a baseline for model performance."""
    return applications.compute_feature_aucs(_read_applications(spark, data_dir))


def credit_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the values that fall outside the application form's bounds."""
    return credit_scoring.check_ranges(
        _read_applications(spark, data_dir),
        _read_form(spark, data_dir),
        new_unique_path(spark, "ranges"),
    )


def credit_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputation medians fitted on labelled applications, with the feature order."""
    medians = applications.compute_feature_medians(
        _read_labelled_applications(spark, data_dir)
    )
    return publish(medians, new_unique_path(spark, "medians")).drop("feature_no")


def credit_prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input features, imputed and then log-transformed."""
    return applications.prepare_features(_read_applications(spark, data_dir))


def credit_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the labelled applications to the test set."""
    labels = _read_labelled_applications(spark, data_dir).select(
        "application_id", "label"
    )
    return split_train_test(labels, "application_id", test_share=0.2, seed=42)


def credit_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applications to five cross-validation folds, stratified by label."""
    labels = _read_labelled_applications(spark, data_dir).select(
        "application_id", "label"
    )
    return assign_stratified_folds(labels, "label", "application_id", k=5)


def credit_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model used by the scoring jobs, and score the labelled applications."""
    applications_df = _read_applications(spark, data_dir)
    model_dir = credit_training.get_model_dir(spark, data_dir)
    return _train_and_score(
        applications_df,
        lambda: credit_training.train_credit_model(applications_df, model_dir).model,
    )


def credit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled applications with a random forest as an alternative to boosting."""
    applications_df = _read_applications(spark, data_dir)
    return _train_and_score(
        applications_df,
        lambda: credit_training.fit_credit_model(applications_df, random_forest()),
    )


def credit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three models on held-out rows and show the improvement from tuning."""
    return credit_training.compare_credit_models(_read_applications(spark, data_dir))


def credit_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC of four boosting configurations; refit and save the best."""
    model_dir = new_unique_path(spark, "tuned-model")
    return credit_training.tune_credit_model(
        _read_applications(spark, data_dir), model_dir
    )


def credit_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each application's score before and after a model save/load, as a release check."""
    applications_df = _read_applications(spark, data_dir)
    model_dir = new_unique_path(spark, "model")
    model = credit_training.fit_credit_model(applications_df)
    save_model(spark, model, model_dir)
    baseline_df = model.with_probability(applications_df, "prob_before")
    comparison_df = load_model(spark, model_dir).with_probability(
        baseline_df, "prob_after"
    )
    scores_match = (
        F.abs(col("prob_before") - col("prob_after")) <= _SAME_SCORE_TOLERANCE
    )
    return comparison_df.select(
        "application_id", "prob_before", "prob_after", scores_match.alias("same_score")
    )


def credit_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's calibration on the test set and the approvals at each cutoff."""
    _, test_df = get_train_test_splits(
        applications.with_standard_split(_read_applications(spark, data_dir))
    )
    return validation.compute_calibration_by_band(
        get_or_train_model(spark, data_dir).with_probability(test_df, "prob_good")
    )


def credit_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows that duplicate a training row and therefore inflate the test AUC."""
    split_df = applications.with_standard_split(_read_applications(spark, data_dir))
    return validation.count_leaked_test_rows(split_df)


def applicant_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's Good and Bad class probabilities, formatted for display."""
    model = get_or_train_model(spark, data_dir)
    scored = model.with_probability(_read_applications(spark, data_dir), "prob_good")
    return scoring.compute_class_probabilities(scored, ["application_id"])


def credit_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each prediction with the features that lower and raise the score the most."""
    model = get_or_train_model(spark, data_dir)
    return scoring.explain_scores(
        _read_applications(spark, data_dir), model, "application_id"
    )


def upload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing columns per uploaded file, so the sender can fix them at once."""
    form_fields = read_table(spark, data_dir, "credit_form_fields")
    return uploads.validate_columns(_read_uploads(spark, data_dir), form_fields)


def upload_conformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applicants from all accepted uploads to one typed table and return it."""
    return credit_scoring.load_uploads(
        _read_uploads(spark, data_dir), new_unique_path(spark, "uploads")
    )


def upload_default_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill incomplete uploads with the form's defaults, as a lenient alternative to rejection."""
    return uploads.parse_uploads_with_defaults(
        _read_uploads(spark, data_dir), _read_form(spark, data_dir).defaults
    )


def upload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the uploads, as a retraining signal."""
    train_df, _ = get_train_test_splits(
        applications.with_standard_split(_read_applications(spark, data_dir))
    )
    return validation.compute_feature_drift(
        train_df, uploads.parse_accepted_uploads(_read_uploads(spark, data_dir))
    )


def credit_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploads with the saved model, then export and return the predictions."""
    return credit_scoring.run_batch_scoring(
        _read_uploads(spark, data_dir),
        get_or_train_model(spark, data_dir),
        new_unique_path(spark, "scoring"),
    )


def upload_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of applicants predicted Good in each accepted upload."""
    return scoring.compute_good_rate_per_upload(
        _read_uploads(spark, data_dir), get_or_train_model(spark, data_dir)
    )


def upload_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution of uploaded applicants to show how many are borderline."""
    scored = scoring.score_uploads(
        _read_uploads(spark, data_dir), get_or_train_model(spark, data_dir)
    )
    return scoring.compute_score_histogram(scored)


def _train_and_score(
    applications_df: DataFrame, train_fn: Callable[[], Model]
) -> DataFrame:
    """Train a model and score the labelled applications; the result is empty if there are none."""
    try:
        return credit_training.score_labelled_applications(applications_df, train_fn())
    except NoExamplesError:
        if not applications.get_labelled_applications(applications_df).isEmpty():
            raise
        return create_literal_table(applications_df.sparkSession, [], _SCORE_COLUMNS)


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_applications")


def _read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return applications.get_labelled_applications(_read_applications(spark, data_dir))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_uploads")


def _read_form(spark: SparkSession, data_dir: str) -> ApplicationForm:
    return ApplicationForm.from_table(read_table(spark, data_dir, "credit_form_fields"))
