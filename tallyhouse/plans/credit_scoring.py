"""Pipelines that ingest applicant uploads, validate them and export predictions."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.credit.applications import (
    APPLICANT_NULL_MARKERS,
    find_range_violations,
    read_applicant_csv,
    violation_counts,
)
from tallyhouse.credit.form import ApplicationForm
from tallyhouse.credit.scoring import (
    good_share,
    score_batch,
    compute_score_histogram,
    score_uploads,
)
from tallyhouse.credit.uploads import (
    parse_accepted_uploads,
    get_rejected_uploads,
    normalize_headers,
)
from tallyhouse.learning.model import Model
from tallyhouse.session import short_methods
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.versions import new_version, publish, publish_tables

PREVIEW_ROWS = 10


def load_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Publish accepted uploads as one `applicants` table and list the rest in `rejected`."""
    tables = {
        "applicants": parse_accepted_uploads(uploads),
        "rejected": get_rejected_uploads(uploads),
    }
    return publish_tables(uploads.sparkSession, tables, output_dir)["applicants"]


def check_ranges(
    applications: DataFrame, form: ApplicationForm, output_dir: str
) -> DataFrame:
    """Publish the `violations` of the form's bounds and their `violation_counts` per feature."""
    violations_df = find_range_violations(
        applications, form.bounds, keys=["application_id"]
    )
    published_df = publish(violations_df, f"{output_dir}/violations")
    publish(violation_counts(published_df), f"{output_dir}/violation_counts")
    return published_df


def export_predictions(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish `predictions`, a `predictions_csv` copy, and `good_share` and `histogram` summaries.

    Each applicant is scored only once; the other outputs read the published predictions.
    """
    spark = scored_df.sparkSession
    with short_methods(spark):
        predictions = publish(scored_df, f"{output_dir}/predictions")
    with new_version(spark, f"{output_dir}/predictions_csv") as path:
        write_csv(predictions, path)
    summaries = {
        "good_share": good_share(predictions),
        "histogram": compute_score_histogram(predictions),
    }
    publish_tables(spark, summaries, output_dir)
    return predictions


def score_applicant_csv(
    spark: SparkSession,
    path: str,
    model: Model,
    output_dir: str,
    passthrough_columns: Sequence[str] = (),
    null_markers: Collection[str] = APPLICANT_NULL_MARKERS,
) -> DataFrame:
    """Score a CSV of any size, then export and return predictions with `passthrough_columns`."""
    applicants = read_applicant_csv(spark, path, null_markers)
    return export_predictions(
        score_batch(applicants, model, passthrough_columns), output_dir
    )


def run_batch_scoring(
    uploads: DataFrame,
    model: Model,
    output_dir: str,
    passthrough_columns: Sequence[str] = (),
    any_spelling: bool = False,
) -> DataFrame:
    """Score all uploads, then export and return predictions with `passthrough_columns`.

    Also publishes a `preview` of each upload's first rows, and the `rejected` uploads with their
    missing columns. If `any_spelling` is set, header matching ignores case and underscores.
    """
    if any_spelling:
        uploads = normalize_headers(uploads, model.preparation.features)
    predictions = export_predictions(
        score_uploads(uploads, model, passthrough_columns), output_dir
    )
    reports = {
        "preview": predictions.filter(col("row_no") <= PREVIEW_ROWS),
        "rejected": get_rejected_uploads(uploads, model.preparation.features),
    }
    publish_tables(uploads.sparkSession, reports, output_dir)
    return predictions
