"""Skew-aware lookup joins and deduplication by latest version."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.sinks.workspace import materialize

# Keys with more rows than this are treated as hot keys.
MAX_ROWS_PER_KEY = 50_000
MAX_BROADCAST_KEYS = 200_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to the per-key aggregates in ``lookup_df``.

    Adaptive query execution (AQE) splits a skewed partition only when both join sides come directly from a
    shuffle. In a plain join an aggregated side keeps its partitioning, and the hot key ends up in one
    task. Null-safe equality hashes differently, which reshuffles the small side and enables the split.
    There is no broadcast hint: Spark broadcasts ``lookup_df`` only if its measured size is small.

    AQE detects skew by compressed size, which duplicate rows barely increase. Use ``salted_lookup`` when
    ``df`` is a fact table.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    return _join(df, lookup_df, keys, how, nulls_match=True)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``keys_df`` if its row count is small. Otherwise it is shuffled."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join instead of a sort-merge join for ``lookup_df``, which has about one row per key.

    The hint would prevent a broadcast join, so it is skipped if ``lookup_df`` is small enough to broadcast.
    """
    return (
        lookup_df if _will_be_broadcast(lookup_df) else lookup_df.hint("shuffle_hash")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows, with the number of shards each needs in ``_shards``."""
    num_shards = F.ceil(F.count("*") / max_rows).alias("_shards")
    return broadcast_if_small(
        materialize(df.groupBy(*keys).agg(num_shards).filter(F.col("_shards") > 1))
    )


def condense_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    max_rows: int,
) -> DataFrame:
    """Pre-aggregate only the keys with more than ``max_rows`` rows, to avoid skew when shuffling by ``keys``.

    The other keys skip the aggregation shuffle, which helps when aggregating would barely reduce their row count.
    If there are too many hot keys to broadcast, all keys are aggregated. ``aggregate`` must return the same
    columns as ``df``, which is read up to three times.
    """
    hot_keys = find_hot_keys(df, keys, max_rows)
    if hot_keys.count() > MAX_BROADCAST_KEYS:
        return aggregate(df)
    non_skewed_df = lookup(df, hot_keys, keys, "anti", nulls_match=True)
    return non_skewed_df.unionByName(
        aggregate(lookup(df, hot_keys, keys, "semi", nulls_match=True))
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    max_rows: int = MAX_ROWS_PER_KEY,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, salting hot keys. ``df`` may have millions of duplicates and should be cheap to reread.

    Salting is skipped if ``lookup_df`` is small enough to broadcast. Otherwise hot keys are found by counting,
    their rows are salted across shards, and their lookup rows are replicated to each shard. This leaves no skew
    for AQE to split, so an aggregated ``lookup_df`` isn't reshuffled unless ``nulls_match`` is set.

    If ``df`` is expensive to read twice, pass ``origin``: a subset of the key columns, selected from its source
    table. Hot keys are then counted there, or not at all if that table is small.
    """
    keys_df = df.select(*keys) if origin is None else origin
    is_small = (
        origin is not None and _will_be_broadcast(origin)
    ) or _will_be_broadcast(lookup_df)
    if (
        is_small
        or (hot_keys := find_hot_keys(keys_df, keys_df.columns, max_rows)).isEmpty()
    ):
        return _join(df, lookup_df, keys, how, nulls_match)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(side_df, hot_keys, keys_df.columns, nulls_match=True)
            .withColumn("_salt", salt)
            .drop("_shards")
        )

    num_shards = F.coalesce("_shards", F.lit(1))
    # Duplicate rows differ only by input partition ID, which, unlike a random salt, is stable across task retries.
    salted_df = add_salt(df, F.spark_partition_id() % num_shards)
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return _join(
        salted_df, replicated_lookup_df, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    key_aliases = {key: f"_their_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    join_conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def latest(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``version``, treating a null version as the oldest.

    Spark also applies the window limit before the shuffle, so a hot key shuffles only one row per task.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, version))
    return (
        df.withColumn("_age", F.row_number().over(window_spec))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
