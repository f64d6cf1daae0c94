"""Test SimHash clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from stocktide.llm import queries
from stocktide.llm.simhash import (
    SimHashSettings,
    cluster_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.sources import columns


@pytest.mark.parametrize(
    ("segments", "chain_length"), [(8, 5), (4, 1), (4, 3), (6, 5), (7, 6)]
)
def test_chains_cover_all_diffs_within_max_distance_including_split_buckets(
    segments, chain_length
):
    settings = SimHashSettings(segments=segments, chain_length=chain_length)
    diff_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(64), n)
        ],
        "u8",
    )
    for equal_bits in (0, next(settings.chains()).key):
        unmatched = diff_masks[diff_masks & np.uint64(equal_bits) == 0]
        for chain in settings.chains(equal_bits):
            prefix_distances = np.bitwise_count(
                unmatched[:, None] & np.array(chain.prefixes, "u8")
            )
            unmatched = unmatched[
                (unmatched & np.uint64(chain.key) != 0)
                | (prefix_distances > settings.budgets).any(axis=1)
            ]
        assert not len(unmatched)


def test_splitting_oversized_buckets_preserves_clusters(spark):
    rng = random.Random(1)
    center = rng.getrandbits(63)
    dense_cluster = [
        center ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(300)
    ]
    chain = [(1 << 3 * steps) - 1 for steps in range(9)]
    fingerprints = (
        dense_cluster
        + chain
        + [(1 << 28) - 1]
        + [rng.getrandbits(63) for _ in range(200)]
    )
    clusters_df = cluster_fingerprints(
        columns(spark, fingerprint=fingerprints), SimHashSettings(max_bucket=24)
    )
    clusters = brute_force.close_groups(fingerprints)
    assert dict(collect_sorted_tuples(clusters_df)) == {
        fingerprint: min(cluster)
        for fingerprint, cluster in clusters.items()
        if fingerprint != min(cluster)
    }
    assert clusters[0] == set(chain)


def test_near_duplicates_match_brute_force_on_edge_cases(odd, odd_docs):
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in find_near_duplicates(odd_docs).collect()
    ]
    assert_same_rows(actual, brute_force.near_duplicates(odd))


def test_dedup_keeps_one_full_row_per_cluster_and_shuffles_text_once(
    odd, odd_docs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(odd_docs)
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    clusters = brute_force.close_groups(brute_force.simhash(text) for _, text in odd)
    min_id_by_cluster = {
        clusters[fingerprint]: min_id
        for _, fingerprint, min_id in brute_force.near_duplicates(odd)
    }
    rows = deduped_df.collect()
    assert deduped_df.schema == odd_docs.schema and set(rows) <= set(odd_docs.collect())
    assert (
        len(rows) == len(min_id_by_cluster)
        and plan.count("Exchange hashpartitioning") == 2
    )
    assert {
        clusters[brute_force.simhash(row.text)]: row.doc_id for row in rows
    } == min_id_by_cluster


def test_near_duplicates_match_brute_force_on_sample_documents(spark, small_dir, small):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force.near_duplicates(small)
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, small_dir)
    ) == sorted(expected)


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_rejects_too_few_segments_for_max_distance():
    with pytest.raises(ValueError, match="more segments"):
        SimHashSettings(max_distance=8)
