"""Test suffix arrays against a naive sort, and the repetition rules against brute-force window counts."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.llm import queries
from stocktide.llm.arrays import lengths_to_offsets
from stocktide.llm.repetition import (
    RepetitionThresholds,
    evaluate_repetition,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support.compare import assert_same_rows, collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
TEXTS = st.lists(st.integers(0, 2), max_size=30)
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_suffix_array_matches_naive_sort(text):
    text = [*text, -1]
    order, lcp = build_suffix_array(np.array(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert lcp[1:].tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=3), st.integers(1, 4))
def test_maximal_repeats_cannot_be_extended_and_cover_all_repeated_windows(
    texts, window_size
):
    words = np.array(sum(texts, []), np.int32)
    offsets = lengths_to_offsets(list(map(len, texts)))
    repeats = find_maximal_repeats(words, offsets, window_size)
    for text, offset in zip(texts, offsets):
        doc_repeats = [
            (start - offset, length)
            for start, length in zip(*repeats)
            if offset <= start < offset + len(text)
        ]
        covered_positions = {
            start + i for start, length in doc_repeats for i in range(length)
        }
        assert covered_positions == brute_force.find_repeated_window_positions(
            text, window_size
        )
        for start, length in doc_repeats:
            windows = brute_force.sliding_windows(["begin", *text, "end"], length + 2)
            before, *_, after = zip(
                *(
                    window
                    for window in windows
                    if list(window[1:-1]) == text[start : start + length]
                )
            )
            assert len(set(before)) > 1 and len(set(after)) > 1


def test_edge_case_stats_match_brute_force_without_shuffle(odd, odd_docs):
    result_df = evaluate_repetition(odd_docs)
    assert_same_rows(
        collect_sorted_tuples(result_df, *BASE_COLUMNS),
        [(doc_id, *brute_force.compute_repetition_stats(text)) for doc_id, text in odd],
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_thresholds_are_inclusive(spark):
    def make_repeated_text(n_repeat, n_total):
        return f"{generate_text('repeat', n_repeat)} {generate_text('filler', n_total - 2 * n_repeat)} {generate_text('repeat', n_repeat)}"

    texts = [
        make_repeated_text(6, 40),
        make_repeated_text(6, 39),
        make_repeated_text(12, 200),
        make_repeated_text(13, 200),
        generate_text(1, 20),
        generate_text(1, 19),
    ]
    result_df = evaluate_repetition(
        documents(spark, list(enumerate(texts))), RepetitionThresholds(max_repeat=12)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "longest_repeat", "repeat_spans", "base_failed", "kept"
    ) == [
        (0, 6, [(0, 6), (34, 40)], False, True),
        (1, 6, [(0, 6), (33, 39)], False, False),
        (2, 12, [(0, 12), (188, 200)], False, True),
        (3, 13, [(0, 13), (187, 200)], False, False),
        (4, 0, [], False, True),
        (5, 0, [], True, False),
    ]


def test_keeps_high_quality_sample_documents_that_pass_base_rules(
    spark, small_dir, small
):
    result_df = queries.repetition_filter_results(spark, small_dir)
    assert collect_sorted_tuples(result_df, *BASE_COLUMNS) == sorted(
        (doc_id, *brute_force.compute_repetition_stats(text)) for doc_id, text in small
    )
    high_quality_ids = {
        (doc_id,)
        for doc_id, quality in read_rows(small_dir, "labels", "doc_id", "quality")
        if quality
    }
    assert not high_quality_ids & set(
        collect_sorted_tuples(
            result_df.filter("NOT kept AND NOT base_failed"), "doc_id"
        )
    )


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert evaluate_repetition(no_docs).collect() == []
    assert collect_sorted_tuples(
        evaluate_repetition(documents(spark, [(1, None)])), "n_words", "kept"
    ) == [(0, False)]
