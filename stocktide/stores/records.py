"""Merge-on-read table of versioned records, in which the latest version of each key is current."""

from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.sinks import Table, key_range
from stocktide.sinks.table import UNPARTITIONED
from stocktide.skew import latest
from stocktide.sources.files import compute_files_fingerprint

MAX_RECENT_BATCHES = 32
RANGE_BITS = 15


class RecordTable:
    """Merge-on-read table keyed by non-null ``keys``. The record with the highest ``version`` is current.

    Records are partitioned by ``partition_by``, an expression over the keys that defaults to ranges of the first
    key, so lookups can prune partitions. Each batch is appended to a delta table (``recent``) alongside the base
    table (``settled``) and is visible immediately. A partition's deltas are compacted into the base table once it
    has ``max_recent_batches`` of them. Conflicts are resolved by version alone, so batches may be replayed or
    arrive out of order. A null version is treated as the oldest.

    A ``wide`` batch, whose keys span the whole table, would create a small file in every partition. It is written
    unpartitioned instead, so every lookup scans it until ``max_recent_batches`` such batches trigger compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str],
        schema: str | None = None,
        max_recent_batches: int = MAX_RECENT_BATCHES,
        partition_by: Column | None = None,
    ) -> None:
        partition_by = (
            key_range(keys[0], RANGE_BITS) if partition_by is None else partition_by
        )
        self._settled = Table(spark, f"{path}/settled", partition_by, schema)
        self._recent = Table(spark, f"{path}/recent", partition_by)
        self._partition_by = partition_by
        self._keys = list(keys)
        self._version = version
        self._max_recent_batches = max_recent_batches

    def start_from(
        self,
        records: DataFrame,
        transform_changes: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Load a full extract with one record per key, and commit its file fingerprint as ``extract`` metadata.

        Reloading the same extract is a no-op. A different extract replaces the previous one, and changes already
        merged are reapplied on top. Pass ``transform_changes`` to adapt those changes to the new extract.
        """
        fingerprint = compute_files_fingerprint(records)
        if self._settled.note("extract") == fingerprint:
            return
        if self._settled.exists():
            self.settle()
            changes = self._settled.read().filter(F.isnotnull(self._version[0]))
            changes = transform_changes(changes) if transform_changes else changes
            records = self._among(records, changes, "anti").unionByName(changes)
        self._settled.replace(records, extract=fingerprint)

    def replace(self, records: DataFrame, **metadata: Any) -> None:
        """Overwrite the base table with ``records``, which must be unique by key, and clear the deltas."""
        self._settled.replace(records, **metadata)
        if self._recent.exists():
            self._recent.replace(records.limit(0), **metadata)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value, checking the delta table before the base table."""
        return self._recent.note(name, self._settled.note(name, default))

    def newest(self, versions: DataFrame) -> DataFrame:
        """Deduplicate ``versions`` to the latest version of each key."""
        return latest(versions, self._keys, self._version)

    def upsert(
        self, changes: DataFrame, *, wide: bool = False, **metadata: Any
    ) -> None:
        """Merge a batch of record versions atomically. A stale version never overrides a newer one."""
        append = self._recent.append_unsplit if wide else self._recent.append
        append(changes, **metadata)
        self.settle(self._recent.scattered(self._max_recent_batches))

    def settle(self, partitions: Iterable[str] | None = None) -> None:
        """Compact the deltas into some or all base partitions. An interruption leaves only harmless duplicates."""
        if partitions := set(
            self._recent.partitions() if partitions is None else partitions
        ):
            if UNPARTITIONED in partitions:
                partitions |= self._settled.partitions_of(
                    self._recent.read([UNPARTITIONED])
                )
            records = self.read(partitions)
            self._settled.replace_partitions(records, partitions)
            self._recent.replace_partitions(records.limit(0), partitions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current version of every record. Records without deltas bypass deduplication."""
        if not self._recent.exists():
            return self._settled.read(partitions)
        # Read the deltas first, so batches compacted between the two reads are duplicated rather than missed.
        deltas = self._recent_in(partitions)
        base = self._settled.read(partitions)
        # Any change supersedes an unversioned record, so most of an extract can skip the deduplication shuffle.
        versioned = base.dropna(how="all", subset=list(self._version))
        candidates = self._among(versioned, deltas, "semi").unionByName(deltas)
        return self._among(base, deltas, "anti").unionByName(self.newest(candidates))

    def read_some(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current records matching ``lookup_keys``, which should be cheap to evaluate twice."""
        partitions = self._settled.partitions_of(lookup_keys)
        versions = self._settled.read(partitions)
        if self._recent.exists():
            versions = versions.unionByName(self._recent_in(partitions))
        return self.newest(self._among(versions, lookup_keys, "semi"))

    def has_newer(self, lower_bound: Column) -> bool:
        """Return whether any stored row's first version column is at least ``lower_bound``."""
        dfs = (
            table.read() for table in (self._recent, self._settled) if table.exists()
        )
        return any(
            not df.filter(F.col(self._version[0]) >= lower_bound).isEmpty()
            for df in dfs
        )

    def _recent_in(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None or UNPARTITIONED not in self._recent.partitions():
            return self._recent.read(partitions)
        partition_filter = self._partition_by.cast("string").isin(list(partitions))
        return self._recent.read([*partitions, UNPARTITIONED]).filter(partition_filter)

    def _among(self, records: DataFrame, lookup_keys: DataFrame, how: str) -> DataFrame:
        return records.join(lookup_keys.select(*self._keys).distinct(), self._keys, how)
