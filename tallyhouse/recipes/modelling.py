"""Individual modelling steps: feature preparation, splitting, training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.credit import applications, scoring
from tallyhouse.credit.form import ApplicationForm
from tallyhouse.credit.sql import (
    LABELLED_APPLICATIONS,
    CLEANED_APPLICATIONS,
    build_feature_medians_sql,
    build_feature_select_list,
)
from tallyhouse.credit.uploads import parse_uploads_with_defaults
from tallyhouse.functions.dates import month_start
from tallyhouse.learning.estimators import (
    build_default_gbt,
    random_forest,
    tuned_boosting,
)
from tallyhouse.learning.model import Model, TrainingSet, load_model, save_model
from tallyhouse.learning.selection import compare_models, grid_search
from tallyhouse.operators.evaluation import roc_auc
from tallyhouse.operators.sampling import (
    split_train_test,
    assign_stratified_folds,
    get_train_test_splits,
)
from tallyhouse.passengers.models import SURVIVAL_PROBLEM, get_labelled_passengers
from tallyhouse.passengers.preparation import clean_passengers
from tallyhouse.plans.credit_training import (
    fit_credit_model,
    score_labelled_applications,
    get_or_train_model,
)
from tallyhouse.sources.tables import read_table, create_literal_table
from tallyhouse.sources.workspace import new_unique_path


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training-set feature medians that the credit model uses for imputation."""
    train, _ = get_train_test_splits(
        applications.with_standard_split(_read_applications(spark, data_dir))
    )
    return applications.compute_feature_medians(train).drop("feature_no")


TRAINING_MEDIANS = build_feature_medians_sql(
    f"(FROM {LABELLED_APPLICATIONS} WHERE application_id % 5 <> 0)"
)


def log_then_impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the credit features, applying the log transform before imputation."""
    return applications.prepare_features(
        _read_applications(spark, data_dir), log_first=True
    )


LOG_THEN_IMPUTE_FEATURES = f"""
    SELECT application_id,
           {build_feature_select_list("coalesce(ln(1 + $), median(ln(1 + $)) FILTER (label >= 0) OVER (), 0)")}
    FROM {CLEANED_APPLICATIONS}
"""


def repayment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each application's probability of `Good` with the saved model."""
    model = get_or_train_model(spark, data_dir)
    scored = model.with_probability(_read_applications(spark, data_dir), "prob_good")
    return scored.select("application_id", "prob_good")


def confusion_matrix_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix separately for the train and test splits."""
    split_applications = applications.with_standard_split(
        _read_applications(spark, data_dir)
    )
    scored = scoring.with_predictions(
        split_applications, get_or_train_model(spark, data_dir)
    )
    grouped = scored.groupBy("split", "risk_performance", "prediction", "risk_class")
    return grouped.agg(count("*").alias("n"))


def upload_scores_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded applicants, applying form defaults instead of rejecting incomplete uploads."""
    form = ApplicationForm.from_table(read_table(spark, data_dir, "credit_form_fields"))
    applicants = parse_uploads_with_defaults(
        read_table(spark, data_dir, "credit_uploads"), form.defaults
    )
    passthrough_columns = ["upload_id", "row_no", "n_defaulted"]
    return scoring.score_batch(
        applicants, get_or_train_model(spark, data_dir), passthrough_columns
    )


def uploaded_applicant_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `Good` and `Bad` class probabilities for each uploaded applicant."""
    return scoring.compute_class_probabilities(
        _score_uploads(spark, data_dir), ["upload_id", "row_no"]
    )


def monthly_good_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of applicants predicted `Good` per upload month to monitor drift."""
    month = month_start("uploaded_at")
    scored = _score_uploads(spark, data_dir).withColumn("month_start", month)
    return scoring.good_share(scored, by=["month_start"])


def model_auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's train and test ROC AUC; a large gap indicates overfitting."""
    scores = score_labelled_applications(
        _read_applications(spark, data_dir), get_or_train_model(spark, data_dir)
    )
    return roc_auc(scores, ["prob_good"], "label", by=["split"])


def boosting_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank credit features by descending importance in the tuned gradient-boosted trees model."""
    return _get_feature_importances(
        spark, fit_credit_model(_read_applications(spark, data_dir), tuned_boosting())
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank credit features by descending importance in a random forest."""
    return _get_feature_importances(
        spark, fit_credit_model(_read_applications(spark, data_dir), random_forest())
    )


def passenger_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the encoded passengers to a random 80/20 train/test split."""
    return split_train_test(
        _read_labelled_passengers(spark, data_dir), SURVIVAL_PROBLEM.key
    )


def passenger_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the encoded passengers to five folds, stratified by survival."""
    return assign_stratified_folds(
        _read_labelled_passengers(spark, data_dir),
        SURVIVAL_PROBLEM.label,
        SURVIVAL_PROBLEM.key,
    )


def survival_probabilities_from_saved_model(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Fit, save and reload a random forest, then predict each passenger's survival probability."""
    passengers = _read_labelled_passengers(spark, data_dir)
    model_path = new_unique_path(spark, "survival-model")
    save_model(
        spark,
        TrainingSet.of(passengers, SURVIVAL_PROBLEM).fit(random_forest()),
        model_path,
    )
    scored = load_model(spark, model_path).with_probability(passengers, "chance")
    return scored.select(SURVIVAL_PROBLEM.key, SURVIVAL_PROBLEM.label, "chance")


def survival_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-validated grid search over tree depth for the survival random forest."""
    candidates = {f"depth {depth}": random_forest(20, depth) for depth in (3, 6)}
    return grid_search(
        _read_labelled_passengers(spark, data_dir), SURVIVAL_PROBLEM, candidates
    ).scores


def survival_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest and gradient-boosted survival classifiers on the test split."""
    train, test = get_train_test_splits(passenger_split(spark, data_dir))
    candidates = {
        "random_forest": random_forest(),
        "boosted_default": build_default_gbt(),
    }
    return compare_models(
        train, test, SURVIVAL_PROBLEM, candidates, baseline="boosted_default"
    )


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_applications")


def _score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = read_table(spark, data_dir, "credit_uploads")
    return scoring.score_uploads(
        uploads, get_or_train_model(spark, data_dir), keep=["uploaded_at"]
    )


def _read_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Leave missing ages unfilled so that each model imputes them from its own training set.
    cleaned = clean_passengers(
        read_table(spark, data_dir, "passengers"), fill_age=False
    )
    return get_labelled_passengers(cleaned)


def _get_feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    ranked = sorted(model.importances().items(), key=lambda item: -item[1])
    return create_literal_table(spark, ranked, "feature string, importance double")
