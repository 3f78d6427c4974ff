"""Tests for validating and parsing uploaded files."""

from pyspark.sql.functions import spark_partition_id

from tallyhouse.credit import uploads
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tests.credit.samples import UPLOADED_AT, make_upload_record
from tests.support import assert_rows_equal, make_input_df


def make_uploads_df(spark, *csv_texts):
    records = [
        {"upload_id": upload_id, "csv_text": text}
        for upload_id, text in enumerate(csv_texts)
    ]
    return make_input_df(spark, "credit_uploads", records)


def test_each_upload_is_parsed_with_its_own_header(spark):
    messy_csv = '\ufeff\r\n"b",note,a,a\r\n4,"x,y",3,9\r\n'
    uploads_df = make_uploads_df(spark, "a,b\n1,2\n1,2", messy_csv, "a,B\n5,6")
    expected = [(0, 1, 1.0, 2.0), (0, 2, 1.0, 2.0), (1, 1, 3.0, 4.0)]
    assert_rows_equal(uploads.parse_accepted_uploads(uploads_df, ["a", "b"]), expected)


def test_parses_only_plain_decimals_and_skips_empty_lines(spark):
    uploads_df = make_uploads_df(spark, 'a,b\n -7 ," 2.5 "\n\nNA,1e3\n3\n,\n4,5,6')
    values = [(-7.0, 2.5), (None, None), (3.0, None), (None, None), (4.0, 5.0)]
    expected = [(0, row_no, *pair) for row_no, pair in enumerate(values, start=1)]
    assert_rows_equal(uploads.parse_accepted_uploads(uploads_df, ["a", "b"]), expected)


def test_large_file_is_split_across_partitions_and_preserves_row_numbers(
    spark, as_if_large
):
    uploads_df = make_uploads_df(spark, "a\n" + "\n".join(map(str, range(1, 10_001))))
    actual = (
        uploads.parse_accepted_uploads(uploads_df, ["a"])
        .select("*", spark_partition_id())
        .collect()
    )
    assert sorted((row.row_no, row.a) for row in actual) == [
        (n, n) for n in range(1, 10_001)
    ]
    assert len({row[-1] for row in actual}) > 2


def test_column_validation_lists_all_missing_columns(spark):
    form = make_input_df(
        spark, "credit_form_fields", [{"feature": name} for name in "cab"]
    )
    uploads_df = make_uploads_df(spark, "b,a,c,c,x\n1\n2", "A, b,c", None)
    expected = [
        (0, True, 0, "", 1, 2),
        (1, False, 2, "a,b", 2, 0),
        (2, False, 3, "a,b,c", 0, 0),
    ]
    assert_rows_equal(uploads.validate_columns(uploads_df, form), expected)


def test_rejected_uploads_preserve_metadata(spark):
    uploads_df = make_input_df(
        spark,
        "credit_uploads",
        [make_upload_record(1), make_upload_record(2, header=CREDIT_FEATURES[2:])],
    )
    missing_columns = "external_risk_estimate,m_since_oldest_trade_open"
    assert_rows_equal(
        uploads.get_rejected_uploads(uploads_df),
        [(2, UPLOADED_AT, "2.csv", missing_columns)],
    )


def test_defaults_fill_missing_values_in_single_feature_upload(spark):
    uploads_df = make_uploads_df(spark, "external_risk_estimate\n-9\n?", "unrelated\n1")
    defaults = {"external_risk_estimate": 70.0, "max_delq_ever": 1.0}
    filled_df = uploads.parse_uploads_with_defaults(uploads_df, defaults)
    actual = filled_df.select("row_no", *defaults, "num_total_trades", "n_defaulted")
    assert_rows_equal(actual, [(1, -9.0, 1.0, None, 1), (2, 70.0, 1.0, None, 2)])
