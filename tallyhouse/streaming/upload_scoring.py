"""Streaming predictions for uploaded applicant files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.credit.scoring import PREDICTION_COLUMNS, score_uploads
from tallyhouse.credit.uploads import get_rejected_uploads, normalize_headers
from tallyhouse.learning.model import Model, load_model, save_model
from tallyhouse.sources.versions import find_latest_version
from tallyhouse.streaming.running import start

_PREDICTIONS_SCHEMA = (
    "upload_id bigint, row_no int, uploaded_at timestamp_ntz, "
    "prob_good double, prediction int, risk_class string"
)


def start_upload_scoring(
    uploads: DataFrame,
    model: Model,
    folder: str,
    interval: str | None = None,
    any_spelling: bool = False,
) -> list[StreamingQuery]:
    """Start queries that append `predictions` and `rejected` uploads under `folder` exactly once.

    The first run saves a copy of `model` there and restarts reload it, so all predictions in the
    table come from the same model. To change the model, use a new folder.
    If `any_spelling` is set, header matching ignores case and underscores.
    """
    spark = uploads.sparkSession
    if find_latest_version(spark, f"{folder}/model") is None:
        save_model(spark, model, f"{folder}/model")
    else:
        model = load_model(spark, f"{folder}/model")
    if any_spelling:
        uploads = normalize_headers(uploads, model.preparation.features)
    scored = score_uploads(uploads, model, keep=["uploaded_at"])
    outputs = {
        "predictions": scored.select(
            "upload_id", "row_no", "uploaded_at", *PREDICTION_COLUMNS
        ),
        "rejected": get_rejected_uploads(uploads, model.preparation.features),
    }
    queries = []
    for name, df in outputs.items():
        writer = df.writeStream.format("parquet").option("path", f"{folder}/{name}")
        queries.append(start(spark, writer, f"{folder}/checkpoint/{name}", interval))
    return queries


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions from all completed batches."""
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")
