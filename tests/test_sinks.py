"""Tests for atomic table writes and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stocktide.folder import Folder
from stocktide.sinks import Table, materialize
from stocktide.sinks.workspace import shared_folder
from stocktide.streaming.monitor import make_sum_aggregator
from tests.support.compare import collect_sorted_tuples
from tests.support.sources import columns


@pytest.fixture
def table(spark, tmp_path):
    """Return a table partitioned by day, with rows in partitions 1 and 2."""
    partitioned_table = Table(spark, str(tmp_path / "table"), F.col("day"))
    partitioned_table.replace(
        columns(spark, day=[1, 1, 2], cases=[1, 2, 3]), step="first"
    )
    return partitioned_table


def test_failed_write_preserves_previous_rows_and_metadata(spark, table):
    failing_df = spark.range(4).select(
        F.lit(1).alias("day"),
        F.when(F.col("id") == 3, F.raise_error("lost")).cast("long"),
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("day", "cases"), step="second")
    assert (collect_sorted_tuples(table.read()), table.note("step")) == (
        [(1, 1), (1, 2), (2, 3)],
        "first",
    )


def test_uncommitted_rows_are_not_visible(spark, table, stop_at_commit):
    with stop_at_commit(1):
        table.append(columns(spark, day=[1], cases=[50]))
    table.append(columns(spark, day=[3], cases=[4]))
    assert collect_sorted_tuples(table.read()) == [(1, 1), (1, 2), (2, 3), (3, 4)]


def test_reader_keeps_its_snapshot_after_table_is_replaced(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.limit(0))
    assert (snapshot_df.count(), table.read().count(), table.read().columns) == (
        3,
        0,
        ["day", "cases"],
    )
    assert len(table.superseded_folders()) == 2


def test_replace_partitions_with_empty_input_clears_only_target_partition(table):
    untouched_dirs = table.folders([2])
    table.replace_partitions(table.read().limit(0), [1])
    assert (collect_sorted_tuples(table.read()), table.folders()) == (
        [(2, 3)],
        untouched_dirs,
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    untouched_dirs = table.folders([2])
    table.merge(columns(spark, day=[1, 5], cases=[10, 7]), make_sum_aggregator(["day"]))
    assert (collect_sorted_tuples(table.read()), table.folders([2])) == (
        [(1, 13), (2, 3), (5, 7)],
        untouched_dirs,
    )


def test_compaction_merges_appends_without_changing_rows(spark, table):
    for cases in (4, 5):
        table.append(columns(spark, day=[1], cases=[cases]))
    rows_before = collect_sorted_tuples(table.read())
    table.compact(max_folders=2)
    assert (
        collect_sorted_tuples(table.read()),
        len(table.folders([1])),
        table.note("step"),
    ) == (rows_before, 1, "first")


def test_unwritten_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema="day int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_version_file_is_never_overwritten(spark, tmp_path):
    directory = Folder(spark, str(tmp_path))
    directory.create_text("1.json", "ours")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "theirs")
    assert directory.read_text("1.json") == "ours"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 3 and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
