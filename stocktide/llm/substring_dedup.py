"""Passage deduplication by seed-and-extend matching, keeping the first occurrence of each repeat.

Documents are grouped by their winnowed anchors. Each occurrence of an anchor is paired only with the first, and
the match is extended word by word in both directions. On a mismatch, the differing word is added to the seed,
and the occurrences that share the extended seed are paired again. This finds every repeat that meets the length
threshold, with work proportional to the number of occurrences rather than the number of pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    merge_spans,
    lengths_to_offsets,
    segment_ids_at,
    run_start_indices,
    segment_sums,
)
from stocktide.llm.batches import SPANS_TYPE, Columns, build_span_lists
from stocktide.llm.passages import (
    BlockMatches,
    RepeatSearch,
    search_repeats,
    word_units,
)
from stocktide.llm.texts import Texts, WordSpans
from stocktide.llm.winnowing import Anchors


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    seed_words: int = 8,
    keep_layout: bool = True,
    max_group: int = 4096,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same text; matching uses the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word offsets, and the
    remaining ``text``. ``keep_layout`` preserves whitespace; otherwise words are joined by single spaces.

    Null texts are returned as empty strings, and null ids sort last. Rows that share an id are ordered by text
    hash, and exactly one of several identical rows counts as the first. ``seed_words`` and ``max_group`` affect
    only performance.
    """
    search = RepeatSearch(
        word_units,
        partial(_find_maximal_repeats, min_words),
        min_words,
        seed_words,
        max_group,
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    deduplicated_df = search_repeats(
        docs, search, partial(_remove_spans, keep_layout), schema
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


def _find_maximal_repeats(
    min_words: int, passages: pa.RecordBatch, offsets: np.ndarray, anchors: Anchors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the later occurrence of each match of at least ``min_words`` words, clipped to its anchor's span."""
    texts = Texts.of(passages["text"])
    word_ids, _ = texts.numbered(texts.words())
    order, is_group_start = _sort_anchors(passages, offsets, anchors.positions)
    seeds = anchors.positions[order]
    starts = anchors.starts[order]
    ends = anchors.ends[order]
    repeats = [np.empty((2, 0), np.int64)]
    while not is_group_start.all():
        group_heads = run_start_indices(is_group_start)[~is_group_start]
        ref_seeds = seeds[group_heads]
        seeds = seeds[~is_group_start]
        starts = starts[~is_group_start]
        ends = ends[~is_group_start]
        ref_rows = segment_ids_at(offsets, ref_seeds)
        left_lengths = _extend_matches(
            word_ids,
            seeds - 1,
            ref_seeds - 1,
            -1,
            np.minimum(seeds - starts, ref_seeds - offsets[ref_rows]),
        )
        right_lengths = _extend_matches(
            word_ids,
            seeds,
            ref_seeds,
            1,
            np.minimum(ends - seeds, offsets[ref_rows + 1] - ref_seeds),
        )
        match_starts = seeds - left_lengths
        match_ends = seeds + right_lengths
        repeats.append(
            np.stack([match_starts, match_ends])[
                :, match_ends - match_starts >= min_words
            ]
        )

        # Any remaining repeat must include the word just before the match, or else the word just after it.
        left_candidates = [
            group_heads,
            seeds,
            match_starts - 1,
            starts,
            np.minimum(ends, match_starts - 1 + min_words),
        ]
        right_candidates = [
            group_heads,
            seeds,
            match_ends,
            np.maximum(match_starts, match_ends + 1 - min_words),
            ends,
        ]
        candidates = np.hstack([left_candidates, right_candidates])
        group_heads, seeds, mismatch_positions, starts, ends = candidates[
            :, candidates[4] - candidates[3] >= min_words
        ]
        extended_seeds = np.stack(
            [word_ids[mismatch_positions], mismatch_positions - seeds, group_heads]
        )
        order = np.lexsort(extended_seeds)
        seeds = seeds[order]
        starts = starts[order]
        ends = ends[order]
        is_group_start = run_start_mask(*extended_seeds[:, order])
    return tuple(np.hstack(repeats))


def _sort_anchors(
    passages: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort anchors by group and corpus position, and a mask of each group's first anchor."""
    row_indices = segment_ids_at(offsets, positions)
    start, block, text_hash, doc_id, group = (
        passages[name].fill_null(0).to_numpy()[row_indices]
        for name in ("start", "block", "text_hash", "doc_id", "group")
    )
    has_null_id = (
        passages["doc_id"].is_null().to_numpy(zero_copy_only=False)[row_indices]
    )
    order = np.lexsort(
        [
            start + positions - offsets[row_indices],
            block,
            text_hash,
            doc_id,
            has_null_id,
            group,
        ]
    )
    return order, run_start_mask(group[order])


def _extend_matches(
    word_ids: np.ndarray,
    positions: np.ndarray,
    ref_positions: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, advancing by ``step`` up to the pair's limit."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    while len(active := active[lengths[active] < limits[active]]):
        shift = step * lengths[active]
        active = active[
            word_ids[positions[active] + shift]
            == word_ids[ref_positions[active] + shift]
        ]
        lengths[active] += 1
    return lengths


def _remove_spans(keep_layout: bool, block: BlockMatches) -> Columns:
    words = block.texts.words()
    starts, ends = merge_spans(block.starts, block.ends, words.offsets)
    removed_mask = spans_to_mask(starts, ends, len(words.starts))
    cleaned_texts = (
        _remove_preserving_whitespace(block.texts, words, starts, ends)
        if keep_layout
        else _join_kept_words(block.texts, words, ~removed_mask)
    )
    return {
        "doc_id": block.doc_ids,
        "n_words": np.diff(words.offsets),
        "n_removed": segment_sums(removed_mask, words.offsets),
        "spans": build_span_lists(starts, ends, words.offsets),
        "text": cleaned_texts.column(),
    }


def _remove_preserving_whitespace(
    texts: Texts, words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> Texts:
    """Remove the given word spans from the texts, preserving the whitespace around each span."""
    keep_mask = ~spans_to_mask(
        words.starts[starts], words.ends[ends - 1], len(texts.data)
    )
    return Texts(
        texts.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, texts.offsets)),
    )


def _join_kept_words(texts: Texts, words: WordSpans, keep_mask: np.ndarray) -> Texts:
    """Join the words selected by ``keep_mask`` in each text with single spaces."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask] + 1
    offsets = lengths_to_offsets(segment_sums(keep_mask, words.offsets))
    ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
    normalized = np.where(texts.in_word(), texts.data, ord(" "))
    return Texts(
        normalized[spans_to_mask(starts, ends, len(normalized))],
        lengths_to_offsets(ends - starts)[offsets],
    )
