"""Base class and helpers for streaming jobs: query setup, checkpointing and exactly-once table updates.

Lines can be entered weeks after delivery and must not be dropped, so no watermark could safely close a window.
Per-product or per-line state would grow unbounded in Spark's state store, so it is persisted in tables instead.
A micro-batch appends partial sums and, for other state, reads only the partitions that contain its keys.

On restart, Spark replays the unfinished micro-batch with the same ID. Each table commits its last batch ID
atomically with the data, so a batch that was already applied is skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.dates import trunc_month
from stocktide.sinks import Table, key_range
from stocktide.sinks.workspace import short_lived_copies
from stocktide.stores.records import RecordTable

PRODUCT_RANGE_BITS = 12


class Monitor(ABC):
    """Base streaming job. Its tables and checkpoint share one directory and must be kept or moved together.

    Attributes:
        follows: Source table names, in the order their streams are passed to ``start``.
        output_mode: Whether a micro-batch contains new rows (``append``) or changed aggregates (``update``).
    """

    follows: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._folder = base_path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build a single stream with only the data the job needs. Filters here are pushed down to the source."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the tables. Must be idempotent on replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. Trigger every ``interval`` (e.g. ``"1 minute"``), or stop once caught up if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._take_in)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_copies():
            self.apply(batch, batch_id)


def is_batch_pending(table: Table | RecordTable, batch_id: int) -> bool:
    """Return whether ``table`` has yet to apply this micro-batch. Callers must commit with ``batch=batch_id``."""
    last_batch_id = table.note("batch", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"the checkpoint is at batch {batch_id}, behind a table at {last_batch_id}: it was lost or replaced"
        )
    return last_batch_id < batch_id


def make_sum_aggregator(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that combines stored and new rows by grouping on ``keys`` and summing all other columns."""

    def sum_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return sum_by_keys


def append_partial_sums(
    table: Table, partial_sums: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Append a batch's partial sums. Compaction aggregates them only once a partition has accumulated many."""
    table.append(partial_sums, batch=batch_id)
    table.compact(combine=make_sum_aggregator(keys))


def read_sums(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the totals of a table written by ``append_partial_sums``."""
    return (
        make_sum_aggregator(keys)(table.read())
        if table.scattered(max_folders=1)
        else table.read()
    )


def build_signed_changelog(
    table: RecordTable, before: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the before images (``sign`` -1) and after images (``sign`` 1) of the changed records.

    Adding the signed sum of these rows to a total updates it incrementally, avoiding a full recomputation.
    """
    after = table.newest(before.unionByName(changes, allowMissingColumns=True))
    return before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )


def product_range_partition(date_col: str | None = None) -> Column:
    """Return the state partition expression: a product ID range, prefixed by the month of ``date_col`` if given."""
    product_range = key_range("product_id", PRODUCT_RANGE_BITS)
    return (
        product_range
        if date_col is None
        else F.concat_ws("_", trunc_month(date_col), product_range)
    )
