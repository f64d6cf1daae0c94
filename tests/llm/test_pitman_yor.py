"""Test the distributed sampler against exact distributions, a sequential Gibbs sampler and held-out text."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm import queries
from stocktide.llm.pitman_yor import SamplerConfig, score_texts
from stocktide.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    STRENGTH_GRID,
    sample_table_counts,
    log_stirling,
    strength_log_likelihood,
)
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.support.compare import assert_same_rows, collect_sorted_tuples

DISCOUNT = SamplerConfig().discount
FAST_SAMPLING = SamplerConfig(burn_in=1, samples=1, block_bytes=1 << 16)
BASE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def test_sampled_table_counts_match_exact_distribution():
    rate, seatings = 0.8, {(): 1.0}
    for _ in range(6):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[(*sizes, 1)] += weight * rate
            for table, size in enumerate(sizes):
                next_seatings[
                    (*sizes[:table], size + 1, *sizes[table + 1 :])
                ] += weight * (size - DISCOUNT)
        seatings = next_seatings
    expected = np.bincount(list(map(len, seatings)), list(seatings.values()))
    samples = sample_table_counts(
        np.full(100_000, 6), rate, DISCOUNT, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        expected / expected.sum(), abs=0.005
    )


@pytest.mark.parametrize("rate", [1e-9, 0.5, 20, 400, 1e7])
def test_large_count_approximation_matches_exact_mean_and_std(rate):
    customers = 3 * MAX_EXACT_CUSTOMERS
    tables = np.arange(3 * MAX_EXACT_CUSTOMERS + 1)
    weights = log_stirling(customers, DISCOUNT)[customers] + tables * np.log(rate)
    weights = np.exp(weights - weights.max())
    mean = np.average(tables, weights=weights)
    samples = sample_table_counts(
        np.full(20_000, customers), rate, DISCOUNT, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=1.5)
    assert samples.std() == pytest.approx(
        np.average((tables - mean) ** 2, weights=weights) ** 0.5, rel=0.05, abs=0.2
    )


def test_strength_log_likelihood_matches_seating_probability():
    def log_weight(strength):
        return np.log(
            strength
            * (strength + DISCOUNT)
            / (strength * (strength + 1) * (strength + 2))
        )

    log_likelihood = strength_log_likelihood(
        np.array([3, 0, 1]), np.array([2, 0, 1]), DISCOUNT
    )
    assert np.ptp(log_likelihood - log_weight(STRENGTH_GRID)) < 1e-6


def run_reference_sampler(texts, sweeps=50):
    """Return mean predictive probabilities from a standard Gibbs sampler that tracks every table's size."""
    rng = random.Random(0)
    bigrams = [
        pair for text in texts for pair in pairwise([None, *brute_force.tokens(text)])
    ]
    vocabulary = {word for _, word in bigrams} | {"unknown"}
    tables = defaultdict(lambda: defaultdict(list))
    strengths = defaultdict(lambda: strength, parent=1.0)

    def get_totals(restaurant):
        return sum(map(sum, tables[restaurant].values())), sum(
            map(len, tables[restaurant].values())
        )

    def get_table_weights(restaurant, word):
        base_probability = (
            1 / len(vocabulary)
            if restaurant == "parent"
            else get_probability("parent", word)
        )
        new_table_weight = (
            strengths[restaurant] + DISCOUNT * get_totals(restaurant)[1]
        ) * base_probability
        return [
            *(size - DISCOUNT for size in tables[restaurant][word]),
            new_table_weight,
        ]

    def get_probability(restaurant, word):
        return sum(get_table_weights(restaurant, word)) / (
            strengths[restaurant] + get_totals(restaurant)[0]
        )

    def update_seating(restaurant, word, delta):
        sizes = [*tables[restaurant][word], 0]
        sizes[
            rng.choices(
                range(len(sizes)),
                get_table_weights(restaurant, word) if delta > 0 else sizes,
            )[0]
        ] += delta
        tables[restaurant][word] = list(filter(None, sizes))
        if len(tables[restaurant][word]) != len(sizes) - 1 and restaurant != "parent":
            update_seating("parent", word, delta)

    strength, mean_probabilities = 1.0, Counter()
    for sweep in range(sweeps + 10):
        for context, word in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(context, word, delta)
        log_likelihood = strength_log_likelihood(
            *np.array(list(map(get_totals, vocabulary))).T, DISCOUNT
        )
        strengths.update(
            dict.fromkeys(
                vocabulary,
                rng.choices(
                    STRENGTH_GRID, np.exp(log_likelihood - log_likelihood.max())
                )[0],
            )
        )
        if sweep >= 10:
            mean_probabilities.update(
                {
                    (a, b): get_probability(a, b) / sweeps
                    for a in vocabulary
                    for b in vocabulary
                }
            )
    return mean_probabilities


def test_scores_match_sequential_reference_sampler(spark):
    rng = random.Random(4)
    phrases = ["a b", "a c", "b d e", "f", "a", "g h", "c a b", "i", "j k l"]
    texts = [" ".join(rng.choices(phrases, range(9, 0, -1), k=6)) for _ in range(40)]
    held_out_texts = ["a b d e", "e d b a", "unknown a", "l k j", ""]
    rows = list(enumerate(texts + held_out_texts))
    config = SamplerConfig(strength=1, burn_in=4, samples=4)
    scored_df = score_texts(
        documents(spark, rows), F.col("doc_id") < len(texts), config
    )

    expected = run_reference_sampler(texts)
    for (_, text), (_, score) in zip(
        rows, collect_sorted_tuples(scored_df, "doc_id", "score"), strict=True
    ):
        bigrams = list(pairwise([None, *brute_force.tokens(text)]))
        tolerance = 0.02 if text in texts else 0.2
        assert score == pytest.approx(
            sum(np.log10(expected[pair]) for pair in bigrams),
            abs=tolerance * len(bigrams),
        )


def test_edge_case_counts_are_exact_and_scores_are_partition_invariant(odd, odd_docs):
    is_training = F.col("doc_id") % 2 != 0
    scored_df = score_texts(odd_docs, is_training, FAST_SAMPLING)
    expected = brute_force.compute_unigram_scores(
        odd, lambda doc_id: doc_id is not None and doc_id % 2
    )
    assert_same_rows(collect_sorted_tuples(scored_df, *BASE_COLUMNS), expected)
    assert all(
        -np.inf < row.score < 0 and row.perplexity > 1 for row in scored_df.collect()
    )
    assert_same_rows(
        score_texts(odd_docs.repartition(2), is_training, FAST_SAMPLING).collect(),
        scored_df.collect(),
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, small_dir, small):
    def is_training(doc_id):
        return crc32(str(doc_id).encode()) % 5 != 1

    scored_df = queries.language_model_scores(spark, small_dir)
    assert_same_rows(
        collect_sorted_tuples(scored_df, *BASE_COLUMNS),
        brute_force.compute_unigram_scores(small, is_training),
    )
    held_out = scored_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id, _ in small if not is_training(doc_id)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    untrained_df = score_texts(
        documents(spark, [(1, "a b")]), F.lit(False), FAST_SAMPLING
    )
    assert collect_sorted_tuples(untrained_df, *BASE_COLUMNS, "score") == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(no_docs, F.lit(True), FAST_SAMPLING).collect() == []
