"""Tests for credit predictions, score summaries and the batch scoring job."""

import csv
import math
from itertools import batched
from pathlib import Path

import pytest

from tallyhouse.credit import scoring
from tallyhouse.credit.form import ApplicationForm
from tallyhouse.operators.columns import MissingColumnsError
from tallyhouse.plans.credit_scoring import (
    check_ranges,
    run_batch_scoring,
    score_applicant_csv,
)
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import read_published, require_latest_version
from tests.credit.samples import make_application_records, make_upload_record
from tests.support import assert_rows_equal, get_executed_plan, rows, make_input_df


def test_missing_values_are_imputed_with_median(spark, small_model):
    median = small_model.preparation.fills["external_risk_estimate"]
    values = [median, None, math.nan, math.inf, -1.0, -7.0, -8.0, -9.0]
    df = make_input_df(
        spark, "credit_applications", [{"external_risk_estimate": x} for x in values]
    )
    (probability,) = {
        row.prob_good for row in scoring.score_batch(df, small_model).collect()
    }
    assert 0 < probability < 1


def test_scoring_preserves_raw_features_without_shuffle_or_python_udfs(
    applications, small_model
):
    reordered_df = applications.select(*reversed(applications.columns))
    scored = scoring.score_batch(reordered_df, small_model, keep=["application_id"])
    assert scored.columns == [
        "application_id",
        *CREDIT_FEATURES,
        *scoring.PREDICTION_COLUMNS,
    ]
    assert scored.filter("max_delq_ever = -7").count() > 0
    predictions = {
        (row.prob_good > 0.5, row.prediction, row.risk_class)
        for row in scored.collect()
    }
    assert predictions == {(True, 1, "Good"), (False, 0, "Bad")}
    assert "Exchange" not in get_executed_plan(
        scored
    ) and "Python" not in get_executed_plan(scored)


def test_error_lists_all_missing_features(applications, small_model):
    with pytest.raises(MissingColumnsError, match="max_delq_ever, num_total_trades"):
        scoring.score_batch(
            applications.drop("num_total_trades", "max_delq_ever"), small_model
        )


def test_tied_probabilities_predict_bad(spark):
    scored = create_literal_table(
        spark, [(1, 0.53), (2, 0.5)], "id int, prob_good double"
    )
    expected = [
        (1, "Good", 53.0, "53.0%", True),
        (1, "Bad", 47.0, "47.0%", False),
        (2, "Good", 50.0, "50.0%", False),
        (2, "Bad", 50.0, "50.0%", True),
    ]
    assert_rows_equal(scoring.compute_class_probabilities(scored, ["id"]), expected)


def test_header_only_upload_has_null_good_rate(spark, small_model):
    records = [
        make_upload_record(1, 95, 95, 40),
        make_upload_record(2),
        make_upload_record(3, 95, header=CREDIT_FEATURES[1:]),
    ]
    good_rates = scoring.compute_good_rate_per_upload(
        make_input_df(spark, "credit_uploads", records), small_model
    )
    assert_rows_equal(good_rates, [(1, 3, 2, 66.7, "66.7%"), (2, 0, 0, None, None)])


def test_score_histogram_has_fixed_bins_and_includes_upper_bound(spark):
    scored = create_literal_table(
        spark, [(0.0,), (0.05,), (0.97,), (1.0,)], "prob_good double"
    )
    counts = {0: 1, 1: 1, 19: 2}
    expected = [(n, n / 20, (n + 1) / 20, counts.get(n, 0)) for n in range(20)]
    assert_rows_equal(scoring.compute_score_histogram(scored), expected)


def test_scoring_job_publishes_all_outputs(spark, small_model, tmp_path):
    records = [
        make_upload_record(1, *[95] * 12),
        make_upload_record(2, 95, 40, 40, header=CREDIT_FEATURES[::-1]),
        make_upload_record(3, 95, header=CREDIT_FEATURES[:-1]),
    ]
    uploads = make_input_df(spark, "credit_uploads", records)
    predictions = run_batch_scoring(uploads, small_model, str(tmp_path))
    assert predictions.select("prob_good").distinct().count() == 2

    def read_output(name):
        return read_published(spark, f"{tmp_path}/{name}")

    assert_rows_equal(
        read_output("preview").groupBy("upload_id").count(), [(1, 10), (2, 3)]
    )
    assert_rows_equal(read_output("good_share"), [(15, 13, 86.7, "86.7%")])
    assert read_output("rejected").first().missing_columns == "percent_trades_w_balance"
    assert sum(row.n for row in read_output("histogram").collect()) == 15

    files = Path(require_latest_version(spark, f"{tmp_path}/predictions_csv")).glob(
        "*.csv"
    )
    exported = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(exported[0]) == predictions.columns
    assert_rows_equal(
        predictions.select("prob_good"),
        [(float(row["prob_good"]),) for row in exported],
    )


def test_range_check_counts_violations_per_feature(spark, tmp_path):
    records = [
        {"application_id": n, "max_delq_ever": x}
        for n, x in enumerate([-7, -3, 10, 11])
    ]
    form = ApplicationForm(bounds={"max_delq_ever": (0, 10)}, defaults={})
    violations = check_ranges(
        make_input_df(spark, "credit_applications", records), form, str(tmp_path)
    )
    assert_rows_equal(
        violations,
        [(1, "max_delq_ever", -3.0, "low"), (3, "max_delq_ever", 11.0, "high")],
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/violation_counts"), [("max_delq_ever", 2)]
    )


def test_explanations_match_per_feature_median_substitution(spark, small_model):
    records = make_application_records(12)
    medians = small_model.preparation.fills
    overrides = [{}, *({name: medians[name]} for name in sorted(medians))]
    variants = make_input_df(
        spark,
        "credit_applications",
        [r | override for r in records for override in overrides],
    )
    scores = [
        p for (p,) in rows(small_model.with_probability(variants, "p").select("p"))
    ]
    expected = []
    for record, (base_score, *variant_scores) in zip(
        records, batched(scores, len(overrides))
    ):
        effects = [
            (name, record[name], base_score - p)
            for name, p in zip(sorted(medians), variant_scores)
        ]
        worst, best = (
            agg_fn(effects, key=lambda effect: effect[2]) for agg_fn in (min, max)
        )
        worst = worst if worst[2] < -1e-9 else [None] * 3
        best = best if best[2] > 1e-9 else [None] * 3
        expected.append((record["application_id"], base_score, *worst, *best))
    applicants = make_input_df(spark, "credit_applications", records)
    assert_rows_equal(
        scoring.explain_scores(applicants, small_model, "application_id"), expected
    )
    assert "external_risk_estimate" in {row[2] for row in expected}


def test_external_csv_null_markers_are_imputed_with_median(
    spark, small_model, tmp_path
):
    estimates = [
        small_model.preparation.fills["external_risk_estimate"],
        "n/a",
        " ? ",
        "NULL",
        "",
    ]
    csv_text = make_upload_record(1, *estimates)["csv_text"].replace("\n", "\r\n", 2)
    (tmp_path / "in.csv").write_bytes(
        csv_text.replace("max_delq_ever", "MaxDelqEver").encode()
    )
    scored = score_applicant_csv(
        spark, f"{tmp_path}/in.csv", small_model, f"{tmp_path}/out"
    )
    assert scored.filter("external_risk_estimate IS NULL").count() == 4
    assert rows(scored.groupBy("prob_good").count().select("count")) == [(5,)]


def test_csv_scoring_reports_features_missing_from_any_file(
    spark, small_model, tmp_path
):
    (tmp_path / "whole.csv").write_text(make_upload_record(1, 70)["csv_text"])
    (tmp_path / "short.csv").write_text(
        make_upload_record(2, 70, header=CREDIT_FEATURES[:-2])["csv_text"]
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        score_applicant_csv(spark, str(tmp_path), small_model, f"{tmp_path}/out")
    assert exc_info.value.columns == tuple(CREDIT_FEATURES[-2:])


@pytest.mark.parametrize("any_spelling", [False, True])
def test_camel_case_headers_require_any_spelling(
    spark, small_model, tmp_path, any_spelling
):
    header, body = make_upload_record(1, 95, 40)["csv_text"].split("\n", 1)
    csv_text = f'\ufeff\r\n{header.title().replace("_", "")},"a,""b"\r\n{body}'
    uploads = make_input_df(
        spark,
        "credit_uploads",
        [make_upload_record(1) | {"csv_text": csv_text}, {"upload_id": 2}],
    )
    scored = run_batch_scoring(
        uploads, small_model, str(tmp_path), any_spelling=any_spelling
    )
    assert_rows_equal(
        scored.select("row_no", "risk_class"), [(1, "Good"), (2, "Bad")] * any_spelling
    )
