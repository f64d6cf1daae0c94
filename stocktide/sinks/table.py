"""A versioned table with atomic commits.

Overwriting a folder empties it first, so a failed write leaves readers with no data. Instead, each commit
writes to a new folder under ``data``, then creates a manifest under ``_versions`` listing the table's
folders. Readers see the previous version until that manifest exists, and no files are ever deleted.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.folder import Folder
from stocktide.sinks.workspace import materialize

MAX_FOLDERS_PER_PARTITION = 32
MAX_KEY_RANGES = 1024
_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
UNPARTITIONED = "all"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table, optionally split into partitions that can be read and overwritten independently.

    Write methods accept ``notes``: JSON-serializable metadata, such as the last batch applied, that is
    committed atomically with the data and retained until a later commit overwrites it.

    Args:
        path: The table's root folder.
        partition_by: A partition expression that evaluates to a non-null date, integer or path-safe string.
        schema: Schema of the empty DataFrame that ``read`` returns before the first write. If omitted,
            reading before the first write raises an error.
        file_format: ``parquet``, or ``csv`` for tables that people open in a spreadsheet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.path = path
        self._spark = spark
        self._partition_by = partition_by
        self._schema = schema
        self._file_options = {"format": file_format, **_FORMAT_OPTIONS[file_format]}
        self._versions = Folder(spark, f"{path}/{_VERSIONS_DIR}")
        self._last_seen = _TableVersion()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._current().number > 0

    def note(self, name: str, default: Any = None) -> Any:
        """Return the commit metadata value for ``name``, or ``default`` if it is not set."""
        return self._current().notes.get(name, default)

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        return set(self._current().folders)

    def folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the data folder paths for the whole table or the given partitions."""
        return self._folders(self._current(), partitions)

    def snapshot(self) -> tuple[list[str], dict[str, Any]]:
        """Return the data folders and commit metadata, both read from the same version."""
        version = self._current()
        return self._folders(version, None), version.notes

    def superseded_folders(self) -> list[str]:
        """Return the data folders that the table no longer references, for a retention policy to delete."""
        version = self._current()
        referenced_folders = {
            folder.split("/")[0]
            for folders in version.folders.values()
            for folder in folders
        }
        all_folders = Folder(self._spark, f"{self.path}/data").names()
        candidate_folders = [
            name for name in all_folders if int(name.split("-")[0]) <= version.number
        ]
        return [
            f"{self.path}/data/{name}"
            for name in candidate_folders
            if name not in referenced_folders
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot that later commits don't affect. Only files in the requested partitions are listed."""
        version = self._current()
        schema = StructType.fromJson(version.schema) if version.schema else self._schema
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        folders = self._folders(version, partitions)
        # CSV's default null value is the empty string, so a quoted empty field would be read back as null.
        df = self._spark.read.load(
            folders, schema=schema, nullValue="\0", **self._file_options
        )
        return df if folders else df.limit(0)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``. An unpartitioned table preserves row order in its files."""
        self._commit(df, notes, keep=lambda partition: False)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` without modifying existing files."""
        self._commit(df, notes, keep=lambda partition: True)

    def append_unsplit(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` as a single folder in the ``UNPARTITIONED`` partition, ignoring the partition expression."""
        self._commit(df, notes, keep=lambda partition: True, split=False)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object], **notes: Any
    ) -> None:
        """Drop the given partitions, including those with no new rows, and append ``df``."""
        replaced_partitions = set(map(str, partitions))
        self._commit(
            df, notes, keep=lambda partition: partition not in replaced_partitions
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df`` as strings."""
        if self._partition_by is None:
            return {UNPARTITIONED}
        return {
            name
            for (name,) in df.select(self._partition_by.cast("string"))
            .distinct()
            .collect()
        }

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Rewrite the partitions affected by ``df``, applying ``combine`` to the union of existing and new rows."""
        affected_partitions: set[str] = set()
        if self.partitions():
            df = materialize(df)
            affected_partitions = self.partitions_of(df)
            df = df.unionByName(self.read(affected_partitions))
        self.replace_partitions(combine(df), affected_partitions, **notes)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys aren't in the table. Only partitions present in ``df`` are scanned."""
        if not self.partitions():
            return df
        return df.join(self.read(self.partitions_of(df)), list(keys), "anti").select(
            *df.columns
        )

    def scattered(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> list[str]:
        """Return the partitions that repeated appends have fragmented into more than ``max_folders`` folders."""
        return [
            name
            for name, folders in self._current().folders.items()
            if len(folders) > max_folders
        ]

    def compact(
        self,
        max_folders: int = MAX_FOLDERS_PER_PARTITION,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the fragmented partitions, optionally applying ``combine`` to their rows."""
        if fragmented_partitions := self.scattered(max_folders):
            df = self.read(fragmented_partitions)
            self.replace_partitions(
                combine(df) if combine else df, fragmented_partitions
            )

    def _current(self) -> _TableVersion:
        """Return the latest version. Once one is cached, check for the next manifest instead of listing them all."""
        version = self._last_seen
        name = (
            _version_file_name(version.number + 1)
            if version.number
            else self._versions.last_name("[0-9]*.json")
        )
        while name and self._versions.has(name):
            version = _TableVersion(**json.loads(self._versions.read_text(name)))
            name = _version_file_name(version.number + 1)
        self._last_seen = version
        return version

    def _folders(
        self, version: _TableVersion, partitions: Iterable[object] | None
    ) -> list[str]:
        partition_names = sorted(
            version.folders if partitions is None else set(map(str, partitions))
        )
        return [
            f"{self.path}/data/{folder}"
            for name in partition_names
            for folder in version.folders.get(name, [])
        ]

    def _commit(
        self,
        df: DataFrame,
        notes: dict[str, Any],
        keep: Callable[[str], bool],
        split: bool = True,
    ) -> None:
        previous = self._current()
        version_number = previous.number + 1
        folders = {
            name: existing_folders
            for name, existing_folders in previous.folders.items()
            if keep(name)
        }
        for name, folder in self._write(
            df, f"{version_number:010d}-{uuid4().hex}", split
        ).items():
            folders[name] = [*folders.get(name, []), folder]
        version = _TableVersion(
            version_number, df.schema.jsonValue(), folders, {**previous.notes, **notes}
        )
        self._versions.create_text(
            _version_file_name(version_number), json.dumps(asdict(version))
        )

    def _write(self, df: DataFrame, folder_name: str, split: bool) -> dict[str, str]:
        """Write ``df`` to a new folder and return a mapping from partition value to relative path."""
        target_path = f"{self.path}/data/{folder_name}"
        if self._partition_by is None or not split:
            df.write.save(target_path, **self._file_options)
            return {UNPARTITIONED: folder_name}
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).save(
            target_path, **self._file_options
        )
        prefix = f"{_PARTITION_COLUMN}="
        partition_folders = Folder(self._spark, target_path).names(f"{prefix}*")
        return {
            entry.removeprefix(prefix): f"{folder_name}/{entry}"
            for entry in partition_folders
        }


def key_range(key: str, bits: int) -> Column:
    """Bucket IDs into ranges of ``2 ** bits`` values, modulo ``MAX_KEY_RANGES`` to limit the partition count."""
    return F.pmod(F.shiftright(key, bits), F.lit(MAX_KEY_RANGES))


def find_tables(spark: SparkSession, path: str) -> Iterator[Table]:
    """Recursively yield every table at or below ``path``."""
    subfolders = Folder(spark, path).subfolder_names()
    if _VERSIONS_DIR in subfolders:
        yield Table(spark, path)
    else:
        for name in subfolders:
            yield from find_tables(spark, f"{path}/{name}")


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
