"""Tests for incremental import of new and changed CSV files. All malformed data is synthetic."""

import os

import pytest

from tallyhouse.sources import csv_ledger
from tallyhouse.sources.csv_import import load_csv
from tallyhouse.sources.csv_ledger import import_new_files, read_imported, read_ledger
from tests.sources.csv_samples import write_files
from tests.support import assert_rows_equal, get_executed_plan, rows

SCHEMA = {"id": "int", "the.note": "string"}
HEADER = "id,the.note\n"
NAME = "substring_index(file, '/', -1)"


@pytest.fixture
def files_read(monkeypatch):
    """Record the file names passed to `load_csv` for each batch."""
    batches = []

    def load_csv_spy(spark, paths, *args, **kwargs):
        batches.append([path.rpartition("/")[2].replace("\\", "") for path in paths])
        return load_csv(spark, paths, *args, **kwargs)

    monkeypatch.setattr(csv_ledger, "load_csv", load_csv_spy)
    return batches


def test_incremental_import_reads_only_changes_and_matches_full_load(
    spark, tmp_path, files_read
):
    initial_files = {
        "a [1] 5%.csv": HEADER + '1,"x\ny"\n1,"x\ny"\n2\n',
        "mended.csv": HEADER + "3,old\nfour,bad\n",
        "refused.csv": HEADER + '5,"open\n',
        "empty.csv": "",
    }
    input_dir = write_files(tmp_path / "inbox", initial_files)
    output_dir = f"{tmp_path}/table"
    initial_result = import_new_files(spark, input_dir, SCHEMA, output_dir)
    assert "Join" not in get_executed_plan(initial_result.loaded)

    changed_files = {
        "mended.csv": "3,new\n4,good\n",
        "refused.csv": '5,"shut"\n',
        "new.csv": "6,\n",
    }
    write_files(
        tmp_path / "inbox",
        {name: HEADER + body for name, body in changed_files.items()},
    )
    import_new_files(spark, input_dir, SCHEMA, output_dir)
    final_result = import_new_files(spark, input_dir, SCHEMA, output_dir)
    assert files_read == [sorted(initial_files), sorted(changed_files)]

    for actual_df, expected_df in zip(
        final_result, load_csv(spark, input_dir, SCHEMA, with_source=True)
    ):
        assert actual_df.drop("source_batch", "batch").dtypes == expected_df.dtypes
        assert_rows_equal(actual_df.drop("source_batch", "batch"), rows(expected_df))
    assert_rows_equal(
        initial_result.loaded.select("id", "source_batch"), [(1, 1), (1, 1), (3, 1)]
    )
    history_df = (
        read_ledger(spark, output_dir)
        .filter("NOT is_current")
        .selectExpr(NAME, "refusal")
    )
    assert_rows_equal(
        history_df, [("mended.csv", None), ("refused.csv", "unclosed_quote")]
    )


def test_failed_import_resumes_after_last_committed_batch(
    spark, tmp_path, monkeypatch, files_read
):
    input_dir = write_files(
        tmp_path / "inbox", {f"{n}.csv": f"{HEADER}{n},x\n" for n in range(3)}
    )
    output_dir = f"{tmp_path}/table"
    original_publish = csv_ledger._publish_ledger

    def fail_on_second_batch(*args):
        if len(files_read) == 2:
            raise ConnectionError
        original_publish(*args)

    monkeypatch.setattr(csv_ledger, "_publish_ledger", fail_on_second_batch)
    with pytest.raises(ConnectionError):
        import_new_files(spark, input_dir, SCHEMA, output_dir, files_per_batch=2)
    assert_rows_equal(
        read_imported(spark, output_dir).loaded.select("id"), [(0,), (1,)]
    )
    resumed_result = import_new_files(
        spark, input_dir, SCHEMA, output_dir, files_per_batch=2
    )
    assert_rows_equal(
        resumed_result.loaded.select("id", "source_batch"), [(0, 1), (1, 1), (2, 2)]
    )
    assert files_read == [["0.csv", "1.csv"], ["2.csv"], ["2.csv"]]


def test_detects_same_size_change_and_retains_rows_of_deleted_file(spark, tmp_path):
    input_path = tmp_path / "inbox"
    output_dir = f"{tmp_path}/table"
    input_dir = write_files(
        input_path, {"a.csv": HEADER + "1,x\n", "b.csv": HEADER + "2,x\n"}
    )
    import_new_files(spark, input_dir, SCHEMA, output_dir)
    write_files(input_path, {"a.csv": HEADER + "9,x\n"})
    os.utime(input_path / "a.csv", (1000, 1000))
    (input_path / "b.csv").unlink()
    loaded_df = import_new_files(spark, input_dir, SCHEMA, output_dir).loaded
    assert_rows_equal(loaded_df.select("id", "source_batch"), [(9, 2), (2, 1)])


def test_empty_input_creates_empty_tables_with_enforced_schema(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    output_dir = f"{tmp_path}/table"
    result = import_new_files(spark, input_dir, SCHEMA, output_dir)
    assert [df.count() for df in result] == [0, 0, 0]
    assert result.loaded.columns == [*SCHEMA, "source_file", "source_batch"]
    with pytest.raises(ValueError, match="other columns"):
        import_new_files(spark, input_dir, SCHEMA | {"id": "bigint"}, output_dir)
    with pytest.raises(ValueError, match="reserved"):
        import_new_files(spark, input_dir, {"Source_Batch": "int"}, output_dir)
