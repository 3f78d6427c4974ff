"""Tests for parsing, casting and scoring a wide applicant table in a single stage."""

from pyspark.sql import DataFrameWriter

from tallyhouse.credit.applications import read_applicant_csv
from tallyhouse.credit.scoring import score_batch
from tallyhouse.plans.credit_scoring import score_applicant_csv
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tests.support import record_method_limits, rows


def test_csv_scoring_limits_codegen_method_size(
    spark, small_model, tmp_path, monkeypatch
):
    values = [" 7.5 ", "-8", "1e2", "NA", ""]
    csv_path = tmp_path / "in.csv"
    keep_columns = ["application_id"]
    records = [
        [str(n), *[value] * len(CREDIT_FEATURES)] for n, value in enumerate(values)
    ]
    csv_path.write_text(
        "\n".join(map(",".join, [[*keep_columns, *CREDIT_FEATURES], *records]))
    )
    expected = rows(
        score_batch(read_applicant_csv(spark, str(csv_path)), small_model, keep_columns)
    )
    limits = record_method_limits(spark, monkeypatch, DataFrameWriter, "parquet")
    actual = score_applicant_csv(
        spark, str(csv_path), small_model, f"{tmp_path}/out", keep_columns
    )
    assert limits[0] == 8_000
    assert sorted(rows(actual)) == sorted(expected) and len(expected) == len(values)
