"""Tracks which source files have been ingested into a table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.sinks import Table, materialize
from stocktide.sources.files import FILE_METADATA_SCHEMA, get_file_metadata
from stocktide.sources.schemas import to_ddl


class FileIngestionTracker:
    """Tracks ingestion per file. Unlike a timestamp high-water mark, this never misses late-arriving files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._taken = Table(spark, path, schema=to_ddl(FILE_METADATA_SCHEMA))

    @contextmanager
    def new_rows(self, source: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of new or modified files, skipping all other files.

        Files are marked as ingested only when the ``with`` block succeeds. After a failure their rows are
        yielded again, so the block must be idempotent.
        """
        new_files = materialize(
            get_file_metadata(source).join(
                self._taken.read(), list(FILE_METADATA_SCHEMA), "anti"
            )
        )
        if self._taken.exists():
            # Safe to collect: the driver already holds these paths from Spark's file listing.
            source = source.filter(
                F.col("_metadata.file_path").isin(
                    [file.file_path for file in new_files.collect()]
                )
            )
        yield source
        self._taken.append(new_files)
        self._taken.compact()
