"""Skew-resistant run-length encoding and as-of joins that split a key's timeline across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_hour
from stocktide.sinks.workspace import materialize
from stocktide.skew.joins import MAX_ROWS_PER_KEY, find_hot_keys, lookup
from stocktide.skew.ordering import in_blocks


def runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same non-null ``value_col``. Expects one row per key and ``time_col``.

    Returns the keys, ``value_col``, ``valid_from``, ``valid_to`` (the start of the next run, null for the
    last one) and ``row_count``. A window partition holds one clock hour of a key's rows, or up to two rows per hour.
    """
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.col("_position")
    hourly_runs = (
        df.select(*keys, time_col, value_col, trunc_hour(time_col).alias("_hour"))
        .withColumns(
            {
                "_position": F.row_number().over(hour_window),
                "_end": F.count(F.lit(1)).over(full_hour_window) + 1,
                "_repeats": F.lag(value_col)
                .over(hour_window)
                .eqNullSafe(F.col(value_col)),
            }
        )
        .filter(~F.col("_repeats"))
        .select(
            *keys,
            value_col,
            "_hour",
            (position == 1).alias("_opens_hour"),
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(hour_window).alias("valid_to"),
            (F.coalesce(F.lead(position).over(hour_window), "_end") - position).alias(
                "row_count"
            ),
        )
    )

    # Only an hour's first and last runs can merge across hours. They share the partition where _lane is null.
    interior_hour = F.when(
        ~F.col("_opens_hour") & F.col("valid_to").isNotNull(), F.col("_hour")
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("valid_from")
    continues_run = F.col("_opens_hour") & F.lag(value_col).over(
        merge_window
    ).eqNullSafe(F.col(value_col))
    return (
        hourly_runs.withColumn("_lane", interior_hour)
        .withColumns(
            {
                "_starts": ~continues_run,
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(merge_window)
                ),
            }
        )
        .withColumn("_run", F.count_if("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_lane", "_run")
    )


def with_state_at(
    events: DataFrame,
    event_time_col: str,
    states: DataFrame,
    state_time_col: str,
    keys: Sequence[str],
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """As-of join each event to its key's latest row in ``states`` at or before the event time, as ``state``.

    ``state`` is null if there is no match, and null keys never match. Expects one state per key and time. The
    inputs are unioned and sorted rather than joined, so the work is linear in both. Only hot keys with more
    than ``max_rows`` rows are split into blocks. Both inputs are scanned more than once.
    """
    value_columns = [
        name for name in states.columns if name not in (*keys, state_time_col)
    ]
    state_rows = states.dropna(subset=list(keys)).select(
        *keys,
        F.col(state_time_col).alias("_time"),
        F.struct(state_time_col, *value_columns).alias("state"),
    )
    event_rows = events.withColumns(
        {"_time": F.col(event_time_col), "_is_event": F.lit(True)}
    )
    timeline = event_rows.unionByName(state_rows, allowMissingColumns=True)

    hot_keys = find_hot_keys(timeline, keys, max_rows)
    if not hot_keys.isEmpty():
        cold_rows = lookup(timeline, hot_keys, keys, "anti", nulls_match=True)
        blocks = _split_into_blocks(
            lookup(timeline, hot_keys, keys, "semi", nulls_match=True), keys
        )
        timeline, keys = cold_rows.unionByName(blocks, allowMissingColumns=True), [
            *keys,
            "_block",
        ]

    # Nulls sort first: a carried-forward state (null _time) leads its block, and states precede events on ties.
    timeline_window = Window.partitionBy(*keys).orderBy("_time", "_is_event")
    running_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn(
            "state", F.last("state", ignorenulls=True).over(running_window)
        )
        .filter("_is_event")
        .select(*events.columns, "state")
    )


def _split_into_blocks(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the timeline into blocks and seed each with the latest state from the preceding blocks."""
    # The input partition ID is the last sort key, so events with the same timestamp can be split across blocks.
    with_partition_id = timeline.withColumn("_source", F.spark_partition_id())
    blocks = materialize(
        in_blocks(with_partition_id, [*keys, "_time", "_is_event", "_source"]).drop(
            "_source"
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        blocks.groupBy(*keys, "_block")
        .agg(F.max("state").alias("state"))
        .withColumn("state", F.last("state", ignorenulls=True).over(preceding_window))
    )
    return blocks.unionByName(initial_states, allowMissingColumns=True)
