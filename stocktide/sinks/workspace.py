"""Scratch storage and DataFrame materialization in the folder shared by all executors."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stocktide.folder import ScratchDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[ScratchDirectory]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stocktide-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's output path: ``name`` under ``output_dir``, or under a new shared folder if that is unset."""
    root = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/output-{uuid4().hex}"
    )
    return f"{root}/{name}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back. The files are kept for the duration of the run.

    Unlike caching, this truncates the lineage and survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only if it really is small. ``partition_by``
    enables partition pruning for filters on that column.
    """
    return _materialize_to_parquet(
        rows, _create_scratch_folder(rows.sparkSession), partition_by
    )


def repeat_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``. Each iteration materializes its result and deletes the intermediate data."""
    folder = _create_scratch_folder(rows.sparkSession)
    rows = _materialize_to_parquet(rows, folder)
    while not is_done(rows):
        previous_folder = folder
        folder = _create_scratch_folder(rows.sparkSession)
        with short_lived_copies():
            rows = _materialize_to_parquet(step(rows), folder)
        previous_folder.remove()
    return rows


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that scratch files don't accumulate in long runs."""
    created_folders: list[ScratchDirectory] = []
    token = _temp_folders.set(created_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _create_scratch_folder(spark: SparkSession) -> ScratchDirectory:
    folder = ScratchDirectory(spark, shared_folder(spark))
    _temp_folders.get([]).append(folder)
    return folder


def _materialize_to_parquet(
    rows: DataFrame, folder: ScratchDirectory, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
