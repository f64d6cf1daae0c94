"""Test passage and byte deduplication against brute-force window counts, and suffix sorting against a naive sort."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.llm import passages, queries
from stocktide.llm.arrays import run_start_mask, lengths_to_offsets
from stocktide.llm.substring_dedup import remove_repeated_passages
from stocktide.llm.suffix_dedup import remove_repeated_bytes
from stocktide.llm.suffix_sort import PRIME, Suffixes, sort_suffixes
from stocktide.llm.winnowing import winnow
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support.compare import assert_same_rows, collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


def generate_small_alphabet_texts(seed, separator):
    """Generate texts over a small alphabet so seeds recur in many contexts, including shared prefixes and periodic texts."""
    rng = random.Random(seed)
    texts = [rng.choices("abc", [5, 3, 1], k=rng.randrange(70)) for _ in range(120)]
    texts += [texts[0][:30] + text[:9] for text in texts[:60]] + [
        "a" * 300,
        "ab" * 90,
        "aab" * 4,
    ]
    return list(zip(rng.sample(range(1000), len(texts)), map(separator.join, texts)))


def test_each_window_has_one_content_defined_anchor():
    units = np.random.default_rng(0).integers(0, 3, 80_000, np.uint8)
    offsets = lengths_to_offsets([5, 0, 12, 11, 79_972])
    anchors_by_window, starts = {}, []
    for position, seed_hash, span_start, span_end in zip(
        *winnow(units, offsets, window=12, seed=4)
    ):
        for start in range(span_start, span_end - 11):
            starts.append(start)
            anchor = position - start, seed_hash
            assert (
                anchors_by_window.setdefault(
                    units[start : start + 12].tobytes(), anchor
                )
                == anchor
                and 0 <= anchor[0] <= 8
            )
    assert starts == [5, *range(28, 80_000 - 11)]


def build_suffixes(text, groups):
    starts = np.arange(len(text))
    return Suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        np.minimum(len(text) - starts, 9),
        run_start_mask(groups),
    )


@HYPOTHESIS_SETTINGS
@given(st.text("ab\0", min_size=1, max_size=70).map(str.encode), st.integers(1, 70))
def test_hashed_mergesort_sorts_each_group_even_after_collisions(text, group_size):
    groups = np.arange(len(text)) // group_size
    order, lcp = sort_suffixes(
        build_suffixes(text, groups), hashes=[(2, 3), (3, 7), (1_000_003, PRIME)]
    )
    expected = sorted(
        (group, text[start : start + 9]) for start, group in enumerate(groups)
    )
    assert [(groups[start], text[start : start + 9]) for start in order] == expected
    expected_lcp = [
        len(commonprefix([a[1], b[1]])) * (a[0] == b[0])
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp[1:].tolist() == expected_lcp


def test_unresolved_hash_collision_raises():
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            build_suffixes(b"abbabaabbaababba", np.zeros(16)), hashes=[(1, PRIME)]
        )


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the size of the largest group in each ``map_groups`` call."""
    sizes, map_groups = [], passages.map_groups

    def map_groups_spy(df, *args):
        sizes.append(
            max(
                (count for _, count in df.groupBy("group").count().collect()), default=0
            )
        )
        return map_groups(df, *args)

    monkeypatch.setattr(passages, "map_groups", map_groups_spy)
    return sizes


@pytest.mark.parametrize(
    ("window", "seed", "max_group"),
    [(12, 2, 10_000), (11, 2, 12), (3, 3, 40), (1, 1, 10_000)],
)
def test_passage_dedup_matches_brute_force_on_small_vocabulary(
    spark, configure, group_sizes, window, seed, max_group
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = generate_small_alphabet_texts(window, " ")
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, seed, keep_layout=False, max_group=max_group
    )
    assert_same_rows(
        deduped_df.collect(), brute_force.deduplicate_passages(rows, window)
    )
    assert max(group_sizes) < 2.5 * max_group and (len(group_sizes) > 1) == (
        max_group < 100
    )


@pytest.mark.parametrize(
    ("window", "seed", "max_group"), [(14, 2, 10_000), (13, 3, 12), (9, 9, 40)]
)
def test_byte_dedup_matches_brute_force_on_small_alphabet(
    spark, configure, group_sizes, window, seed, max_group
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = generate_small_alphabet_texts(window, "")
    deduped_df = remove_repeated_bytes(documents(spark, rows), window, seed, max_group)
    assert_same_rows(
        deduped_df.collect(), brute_force.deduplicate_byte_spans(rows, window)
    )
    assert max(group_sizes) < 2.5 * max_group and (len(group_sizes) > 1) == (
        max_group < 100
    )


def test_passage_dedup_matches_brute_force_on_edge_cases(odd, odd_docs):
    deduped_df = remove_repeated_passages(odd_docs, keep_layout=False)
    assert_same_rows(deduped_df.collect(), brute_force.deduplicate_passages(odd))


def test_byte_dedup_matches_brute_force_on_edge_cases(odd, odd_docs):
    assert_same_rows(
        remove_repeated_bytes(odd_docs).collect(),
        brute_force.deduplicate_byte_spans(odd),
    )


def test_preserves_layout_and_distinguishes_long_words_with_colliding_hashes(spark):
    long_words = ["12345678" + middle + "12345678" for middle in "xy"]
    rows = [
        (1, f"a b c {long_words[0]} d e"),
        (2, f"Title\n\na  b\tc\n{long_words[1]} d e\n"),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), min_words=3, seed_words=2
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, f"Title\n\n\n{long_words[1]} d e\n"),
    ]


def test_byte_matches_do_not_cross_document_boundaries(spark):
    text = generate_text("halves", 80).encode("ascii", "ignore").decode()[:300]
    deduped_df = remove_repeated_bytes(
        documents(spark, [(1, text[:150]), (2, text[150:]), (3, text)], partitions=1)
    )
    assert collect_sorted_tuples(deduped_df, "n_removed") == [(0,)] * 3


def test_dedup_queries_match_brute_force_on_sample_documents(spark, small_dir, small):
    expected_by_words = [
        (*row[:3], brute_force.sha256(row[4]))
        for row in brute_force.deduplicate_passages(small)
    ]
    assert collect_sorted_tuples(
        queries.repeated_passage_removal(spark, small_dir)
    ) == sorted(expected_by_words)
    deduped_rows = brute_force.deduplicate_byte_spans(small)
    expected_by_bytes = [
        (*row[:3], len(row[3]), brute_force.sha256(row[4])) for row in deduped_rows
    ]
    assert collect_sorted_tuples(
        queries.repeated_byte_removal(spark, small_dir)
    ) == sorted(expected_by_bytes)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(spark, no_docs, remove):
    assert remove(no_docs).collect() == []
    assert collect_sorted_tuples(
        remove(documents(spark, [(1, None)])), "doc_id", "n_removed", "spans"
    ) == [(1, 0, [])]
