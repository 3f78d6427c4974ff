"""Tests for versioned outputs, catalog tables and the staging workspace."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallyhouse.session import run_concurrently
from tallyhouse.sources import catalog, workspace
from tallyhouse.sources.clustered import Layout, write_clustered
from tallyhouse.sources.filesystem import fingerprint
from tallyhouse.sources.versions import new_version, publish, read_published
from tests.support import assert_rows_equal


def test_publish_can_replace_its_source_table(spark, tmp_path):
    initial_df = publish(spark.range(2), str(tmp_path))
    publish(initial_df.select((col("id") + 10).alias("id")), str(tmp_path))
    assert_rows_equal(read_published(spark, str(tmp_path)), [(10,), (11,)])


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), new_version(spark, str(tmp_path)) as path:
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt
    assert read_published(spark, str(tmp_path)).count() == 1
    publish(spark.range(2), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "nothing"))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "part").write_text("a")
    initial_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "part").write_text("ab")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = workspace.stage(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def make_unconfigured_session(master: str, checkpoint_dir: str | None = None):
    checkpoint_dirs = [checkpoint_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_unconfigured_local_session_reuses_one_temp_dir():
    session = make_unconfigured_session("local[2]")
    work_dir = workspace.get_shared_folder(session, "work")
    assert (
        workspace.get_shared_folder(session, "work") == work_dir
        and Path(work_dir).parents[1].is_dir()
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_workspace_uses_spark_context_checkpoint_dir(master):
    session = make_unconfigured_session(master, "hdfs:///checkpoints/7")
    assert (
        workspace.get_shared_folder(session, "work")
        == "hdfs:///checkpoints/7/tallyhouse/work"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_unique_path(make_unconfigured_session(master), "work")


def test_relative_output_path_resolves_against_working_directory(spark, tmp_path):
    catalog.save_tables(
        spark, {"numbers": spark.range(3)}, "relative", os.path.relpath(tmp_path)
    )
    assert read_published(spark, f"{tmp_path}/numbers").count() == 3
    assert spark.table("relative.numbers").count() == 3


def test_write_clustered_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        write_clustered(spark.range(1), "someone_elses", str(tmp_path), Layout("id", 2))
    assert spark.table("someone_elses").count() == 3


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
