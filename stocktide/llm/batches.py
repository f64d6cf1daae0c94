"""Helpers for running NumPy code on DataFrame partitions in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.llm.arrays import run_start_mask, segment_ids_at

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
ROW_BYTES = 128
SPANS_TYPE = "array<struct<start:long,end:long>>"


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns as lists, NumPy arrays or Arrow arrays."""
    spark_schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(spark_schema)

    def to_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in fields],
                schema=fields,
            )

    return rows.mapInArrow(process_partition, spark_schema)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``size`` bytes each. Texts are never split, so a slice may run over by one text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    total_bytes = max(int(row_sizes.sum()), 1)
    chunk_ids = (
        (np.cumsum(row_sizes) - row_sizes) * -(-total_bytes // size) // total_bytes
    )
    return [
        slice(start, end)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(texts)]
        )
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"], size)
        )


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to chunks of rows with about ``size`` bytes of ``text`` each."""
    return map_batches(
        rows, lambda batches: map(function, iter_text_chunks(batches, size)), schema
    )


def map_blocks(
    blocks: DataFrame,
    function: Callable[[Mapping[str, pa.Scalar]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each row of a DataFrame that stores entire arrays per row."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(function, batch.to_struct_array())

    return map_batches(blocks, process_partition, schema)


def map_groups(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, sorted by ``group``. The caller must bound group size."""
    has_text = "text" in rows.columns

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in iter_text_chunks(batches) if has_text else batches:
            batch = pa.concat_batches([*pending, batch])
            groups = batch["group"].to_numpy()
            if last_group_start := int(np.searchsorted(groups, groups[-1])):
                yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
        yield from pending

    partitioned = rows.repartition("group").sortWithinPartitions("group")
    return map_batches(
        partitioned, lambda batches: map(function, rebatch_by_group(batches)), schema
    )


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted global spans to one ``SPANS_TYPE`` value per text, with offsets relative to that text."""
    text_starts = offsets[segment_ids_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )
