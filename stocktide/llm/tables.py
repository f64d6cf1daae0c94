"""Helpers for materializing intermediate tables in the shared folder and joining them back to documents."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.folder import ScratchDirectory
from stocktide.sinks.workspace import shared_folder
from stocktide.skew.joins import MAX_BROADCAST_KEYS, lookup, salted_lookup

# Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
IDENTITY = ("doc_id", "text_hash")

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so check page sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def materialize(df: DataFrame, scope: ExitStack | None = None) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately. The Parquet copy is deleted when ``scope`` closes, or
    when the application ends if no scope is given.
    """
    spark = df.sparkSession
    scratch_dir = ScratchDirectory(spark, shared_folder(spark))
    if scope is not None:
        scope.callback(scratch_dir.remove)
    previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(f"{scratch_dir.path}/rows")
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows")


def identity_columns() -> list[Column]:
    """Return the expressions for a document's ``IDENTITY`` columns."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def nest_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``keys`` to avoid name collisions. Select ``row.*`` to unnest."""
    return docs.select(F.struct("*").alias("row"), *keys)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    size: int | None = None,
) -> DataFrame:
    """Join a materialized ``lookup_df`` to ``df``, broadcasting it if its count is small and salting hot keys otherwise.

    The join is null-safe. If ``lookup_df`` holds arrays, pass their total element count as ``size``.
    """
    if (lookup_df.count() if size is None else size) <= MAX_BROADCAST_KEYS:
        return lookup(df, F.broadcast(lookup_df), keys, how, nulls_match=True)
    return salted_lookup(df, lookup_df, keys, how, nulls_match=True)
