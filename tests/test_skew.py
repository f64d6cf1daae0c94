"""Tests that compare the skew utilities with brute-force results when a third of the rows share one key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from stocktide import skew
from stocktide.skew import components, joins, pairs
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.sources import columns


@pytest.fixture(autouse=True)
def many_blocks(configure):
    """Disable AQE partition coalescing so that even small series are split into multiple blocks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def dice():
    return random.Random(5)


def draw_skewed_key(rng):
    return rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None])


def instant(rng):
    return datetime(2025, 3, 9) + timedelta(
        minutes=rng.choice([rng.randrange(300), rng.randrange(9000)])
    )


def make_df(spark, rows, column_names):
    return columns(spark, **dict(zip(column_names.split(), map(list, zip(*rows)))))


def test_lookup_matches_null_keys_only_with_nulls_match(spark):
    df = columns(spark, key=[1, 2, None])
    lookup_df = columns(spark, key=[1, None], fact=["one", "none"])
    assert collect_sorted_tuples(skew.lookup(df, lookup_df, ["key"])) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_tuples(
        skew.lookup(df, lookup_df, ["key"], nulls_match=True)
    ) == [(1, "one"), (2, None), (None, "none")]


def test_lookup_uses_aqe_skew_join_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(0, 300_000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = skew.lookup(df, df.groupBy("key").count(), ["key"]).select(
        F.max(F.col("count") + F.col("id"))
    )
    assert joined_df.collect()[0][0] == 100_000 + 299_997
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_lookup(
    spark, dice, configure, how, nulls_match
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = columns(spark, key=[draw_skewed_key(dice) for _ in range(300)] + [7, 8])
    lookup_df = columns(spark, key=[1, 1, 3, 7, None], fact=list("abcde"))
    salted_df = skew.salted_lookup(
        df, lookup_df, ["key"], how, nulls_match=nulls_match, max_rows=10
    )
    assert (
        collect_sorted_tuples(salted_df)
        == collect_sorted_tuples(
            skew.lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match)
        )
        != []
    )


def summed(rows):
    return rows.groupBy("key").agg(F.sum("cases").alias("cases"))


def test_preaggregates_only_hot_keys_including_null(spark):
    df = columns(
        spark, key=[1, 1, 1, None, None, None, 2, 2], cases=[1, 2, 3, 4, None, 6, 7, 7]
    )
    assert collect_sorted_tuples(
        skew.condense_hot_keys(df, ["key"], summed, max_rows=2)
    ) == [(1, 6), (2, 7), (2, 7), (None, 10)]
    assert collect_sorted_tuples(
        skew.condense_hot_keys(df, ["key"], summed, max_rows=3)
    ) == collect_sorted_tuples(df)
    assert (
        collect_sorted_tuples(
            skew.condense_hot_keys(df.limit(0), ["key"], summed, max_rows=2)
        )
        == []
    )


def test_preaggregates_all_keys_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    df = columns(spark, key=[1, 1, 1, 2, 2, 2, 3, 3], cases=[1] * 8)
    aggregated_df = skew.condense_hot_keys(df, ["key"], summed, max_rows=2)
    assert collect_sorted_tuples(aggregated_df) == [(1, 3), (2, 3), (3, 2)]
    assert "Join" not in aggregated_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def copies(spark):
    """Return a skewed DataFrame in which a third of the rows are identical."""
    return spark.range(0, 240_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "TIMESTAMP_NTZ '2025-05-05' AS at"
    )


def largest_task_share(rows):
    partition_sizes = [
        size
        for _, size in rows.groupBy(F.spark_partition_id())
        .agg(F.count(rows.columns[-1]))
        .collect()
    ]
    assert sum(partition_sizes) == 240_000
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_lookup_distributes_duplicate_rows_across_tasks(
    spark, configure, copies
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    lookup_df = spark.range(240_000).selectExpr("id AS key", "-id AS fact")
    assert largest_task_share(skew.lookup(copies, lookup_df, ["key"])) > 1 / 3
    assert (
        largest_task_share(
            skew.salted_lookup(copies, lookup_df, ["key"], max_rows=5000)
        )
        < 1 / 6
    )


def test_salted_lookup_without_hot_keys_shuffles_each_side_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1000).selectExpr("nullif(id % 100, 0) AS key")
    joined_df = skew.salted_lookup(df, df.groupBy("key").count(), ["key"])
    assert (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )


def test_large_component_edges_are_distributed_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    star_edges_df = spark.range(1, 240_001, 1, 16).selectExpr(
        "id AS high", "id DIV 1000000 AS low"
    )
    assert largest_task_share(components._large_star(star_edges_df)) < 1 / 2


def test_as_of_join_distributes_same_timestamp_events_across_tasks(
    spark, configure, copies
):
    configure({"spark.sql.shuffle.partitions": "32"})
    states_df = spark.range(240_000).selectExpr(
        "id AS key", "TIMESTAMP_NTZ '2025-05-05' AS since", "1 AS level"
    )
    assert (
        largest_task_share(
            skew.with_state_at(copies, "at", states_df, "since", ["key"])
        )
        < 1 / 6
    )


def test_runs_groups_consecutive_equal_values(spark, dice):
    levels = {
        (draw_skewed_key(dice), instant(dice)): dice.choice([0, 0, 0, 1, 2])
        for _ in range(1500)
    }
    expected = []
    for key in {key for key, _ in levels}:
        timeline = sorted(
            (timestamp, level)
            for (row_key, timestamp), level in levels.items()
            if row_key == key
        )
        runs = [
            list(run) for _, run in groupby(timeline, key=lambda reading: reading[1])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], run[0][0], end_time, len(run))
            for run, end_time in zip(runs, end_times)
        ]

    input_df = make_df(
        spark,
        [(*key_and_time, level) for key_and_time, level in levels.items()],
        "key at level",
    )
    result_df = skew.runs(
        input_df.withColumn("at", F.col("at").cast("timestamp_ntz")),
        ["key"],
        "at",
        "level",
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "max_rows", [1, 200, 10_000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_as_of_join_matches_brute_force(spark, dice, max_rows):
    states = {(draw_skewed_key(dice), instant(dice)): level for level in range(300)}
    events = [
        (dice.choice([draw_skewed_key(dice), 99]), instant(dice)) for _ in range(600)
    ] + list(states)[:50]

    def get_expected_state(key, event_time):
        prior_states = [
            (since, level)
            for (state_key, since), level in states.items()
            if key and state_key == key and since <= event_time
        ]
        return max(prior_states, default=(None, None))[1]

    states_df = make_df(
        spark,
        [(*key_and_time, level) for key_and_time, level in states.items()],
        "key since level",
    )
    result_df = skew.with_state_at(
        make_df(spark, events, "key at"), "at", states_df, "since", ["key"], max_rows
    )
    expected = [(*event, get_expected_state(*event)) for event in events]
    assert_same_rows(result_df.select("key", "at", "state.level").collect(), expected)


def test_connected_components_handles_long_chain_and_large_star(spark, dice):
    chain = dice.sample(range(200), 200)
    edges = [
        (member, f"chain {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "star") for member in range(300, 500)] + [
        (600, "alone"),
        (601, None),
        (602, None),
    ]
    result_df = skew.connected_components(
        make_df(spark, edges * 2, "member shared"), "member", "shared"
    )
    assert collect_sorted_tuples(result_df) == [
        (member, 0) for member in range(1, 200)
    ] + [(member, 300) for member in range(301, 500)]


def test_connected_components_keeps_only_last_materialized_iteration(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "stocktide.sinks.workspace.shared_folder", lambda _: str(tmp_path)
    )
    chain_df = spark.range(12).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS shared"
    )
    assert collect_sorted_tuples(
        skew.connected_components(chain_df, "member", "shared")
    ) == [(member, 0) for member in range(1, 12)]
    assert len(list(tmp_path.iterdir())) == 1


def test_connected_components_matches_brute_force_on_random_graph(spark, dice):
    edges = [(dice.randrange(300), dice.randrange(300)) for _ in range(330)]
    members_by_key = defaultdict(set)
    for member, shared_key in edges:
        members_by_key[shared_key].add(member)
    labels = {member: member for member, _ in edges}
    for _ in edges:
        for members in members_by_key.values():
            labels.update(
                dict.fromkeys(members, min(labels[member] for member in members))
            )

    result_df = skew.connected_components(
        make_df(spark, edges, "member shared"), "member", "shared"
    )
    assert dict(result_df.collect()) == {
        member: label for member, label in labels.items() if member != label
    }


@pytest.mark.parametrize(
    ("tile_size", "min_baskets"), [(100, 4), (5, 4), (5, 1), (2, 12)]
)
def test_frequent_pairs_is_exact_for_any_basket_size(
    spark, dice, tile_size, min_baskets
):
    basket_sizes = [dice.randrange(1, 6) for _ in range(120)] + [
        40,
        40,
        35,
        20,
        20,
        12,
        9,
        7,
    ] * 2
    baskets = [sorted(dice.sample(range(40), size)) for size in basket_sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]

    result_df = skew.frequent_pairs(
        make_df(spark, basket_items + basket_items[::3], "basket item"),
        min_baskets,
        tile_size,
    )
    assert collect_sorted_tuples(result_df) == sorted(expected) != []


def test_frequent_pairs_counts_full_catalog_basket_without_pair_expansion(
    spark, monkeypatch
):
    items_df = spark.range(40_000).withColumnRenamed("id", "item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, item DIV 2)) AS basket", "item"
    )
    pair_row_counts, original_count = [], pairs._count
    monkeypatch.setattr(
        pairs,
        "_count",
        lambda rows: pair_row_counts.append(rows.count()) or original_count(rows),
    )

    result_df = skew.frequent_pairs(basket_items_df, min_baskets=3)
    assert collect_sorted_tuples(result_df) == [
        (item, item + 1, 3, 3, 3, 20_002) for item in range(0, 40_000, 2)
    ]
    assert pair_row_counts == [20_000]


@pytest.mark.parametrize(("baskets", "length"), [(600, 100), (70, 300)])
def test_frequent_pairs_parallelizes_small_input_with_many_pairs(
    spark, configure, monkeypatch, baskets, length
):
    configure({"spark.sql.shuffle.partitions": "1"})
    basket_items_df = spark.range(baskets * length).selectExpr(
        f"id DIV {length} AS basket", f"id % {length} AS item"
    )
    partition_sizes, original_count = [], pairs._count

    def count_spy(rows):
        partition_sizes.extend(
            size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_count(rows)

    monkeypatch.setattr(pairs, "_count", count_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    result_df = skew.frequent_pairs(basket_items_df, min_baskets=2)
    assert collect_sorted_tuples(result_df, "item_a", "item_b", "baskets") == [
        (*pair, baskets) for pair in combinations(range(length), 2)
    ]
    assert max(partition_sizes) < 1_250_000 < sum(partition_sizes) / 2
