"""Tests for streaming inference with a model trained by block-based boosting."""

from tallyhouse.credit.scoring import score_uploads
from tallyhouse.learning import model as models
from tallyhouse.learning.estimators import tuned_boosting
from tallyhouse.plans.credit_training import fit_credit_model
from tallyhouse.sources.tables import read_parquet_stream
from tallyhouse.streaming.running import await_all
from tallyhouse.streaming.upload_scoring import read_predictions, start_upload_scoring
from tests.credit.samples import make_upload_record
from tests.support import assert_rows_equal, rows, make_input_df, write_table


def test_streaming_scores_match_batch_scores_across_restart(
    spark, applications, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "_MIN_ROWS_FOR_BLOCKS", 0)
    model = fit_credit_model(applications, tuned_boosting(n_trees=2))
    uploads = [make_upload_record(1, 95, 40), make_upload_record(2, 70)]
    output_dir = f"{tmp_path}/out"
    for upload in uploads:
        write_table(
            tmp_path / "inbox" / f"{upload['upload_id']}.parquet",
            "credit_uploads",
            [upload],
        )
        upload_stream = read_parquet_stream(
            spark, f"{tmp_path}/inbox", "credit_uploads"
        )
        await_all(start_upload_scoring(upload_stream, model, output_dir))
    actual_df = read_predictions(spark, output_dir)
    expected_df = score_uploads(
        make_input_df(spark, "credit_uploads", uploads), model, ["uploaded_at"]
    )
    assert_rows_equal(actual_df, rows(expected_df.select(*actual_df.columns)))
