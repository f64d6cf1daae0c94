"""File metadata and fingerprints for detecting new or changed source files."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_METADATA_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


def get_file_metadata(df: DataFrame) -> DataFrame:
    """Return the path, size and modification time of each input file of ``df``, without opening the files."""
    paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    return df.sparkSession.read.load(paths, "binaryFile").select(
        *(f"_metadata.{name}" for name in FILE_METADATA_SCHEMA)
    )


def compute_files_fingerprint(df: DataFrame) -> int:
    """Return a hash that changes when an input file of ``df`` is added, removed or rewritten."""
    return (
        get_file_metadata(df)
        .agg(F.bit_xor(F.xxhash64(*FILE_METADATA_SCHEMA)))
        .first()[0]
        or 0
    )
