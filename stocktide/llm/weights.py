"""Model weights stored as a small Parquet table, so a model can be trained once and reused by later runs."""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_weights(
    spark: SparkSession, path: str, weights: Mapping[str, ArrayLike]
) -> None:
    """Write one row per named array, serialized in NumPy's ``.npy`` format. ``path`` must not already exist."""
    table = pa.table(
        {"name": list(weights), "npy": list(map(_to_npy_bytes, weights.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_weights``. Pickle is disabled, so a stored model cannot execute code."""
    return {
        row.name: np.load(BytesIO(row.npy), allow_pickle=False)
        for row in spark.read.parquet(path).collect()
    }


def _to_npy_bytes(values: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
