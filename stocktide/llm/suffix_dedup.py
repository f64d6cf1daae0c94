"""Exact substring deduplication using hash-sorted suffix arrays, removing every occurrence of each long repeat.

Identical windows have their winnowed anchor at the same offset, so only suffixes that start at anchors need to
be sorted, bucketed by prefix: a sparse suffix array. A second array is built over the text read backwards from
the anchors. A window with its anchor at byte offset ``k`` is a repeat if and only if another suffix shares both
its LCP interval of depth ``k`` in the backward array and its interval of the remaining depth in the forward array.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocktide.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    merge_spans,
    lengths_to_offsets,
    segment_ids_at,
    segment_sums,
)
from stocktide.llm.batches import SPANS_TYPE, Columns, build_span_lists
from stocktide.llm.passages import (
    BlockMatches,
    RepeatSearch,
    byte_units,
    search_repeats,
)
from stocktide.llm.suffix_sort import SuffixArray, Suffixes, sort_suffixes
from stocktide.llm.texts import Texts
from stocktide.llm.winnowing import Anchors


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, seed_bytes: int = 64, max_group: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    Substrings may overlap but never cross documents, and matching uses the original input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which may contain partial
    UTF-8 characters.

    Null texts are treated as empty. Matching ignores ids: each row is a separate document, so duplicate rows
    count as repeats of each other. ``seed_bytes`` and ``max_group`` affect only performance.
    """
    search = RepeatSearch(
        byte_units,
        partial(_find_repeated_windows, min_bytes),
        min_bytes,
        seed_bytes,
        max_group,
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return search_repeats(docs, search, _remove_spans, schema)


def _find_repeated_windows(
    window: int, passages: pa.RecordBatch, offsets: np.ndarray, anchors: Anchors
) -> tuple[np.ndarray, np.ndarray]:
    data = Texts.of(passages["text"]).data
    positions = anchors.positions
    is_group_start = run_start_mask(
        passages["group"].to_numpy()[segment_ids_at(offsets, positions)]
    )
    backward_lengths = positions - anchors.starts
    forward_lengths = anchors.ends - positions
    backward = sort_suffixes(
        Suffixes(
            data[::-1].copy(), len(data) - positions, backward_lengths, is_group_start
        )
    )
    forward = sort_suffixes(Suffixes(data, positions, forward_lengths, is_group_start))

    # Most anchors are well inside a repeat, so their full span matches. Only the other buckets need per-window checks.
    is_full_match = _has_matching_anchor(
        backward,
        _full_match_depths(backward, backward_lengths),
        forward,
        _full_match_depths(forward, forward_lengths),
    )
    bucket_ids = np.cumsum(is_group_start)
    is_unresolved = np.isin(bucket_ids, bucket_ids[~is_full_match])
    new_indices = np.cumsum(is_unresolved) - 1
    backward, forward = (
        SuffixArray(new_indices[order[is_unresolved]], lcp[is_unresolved])
        for order, lcp in (backward, forward)
    )
    positions = positions[is_unresolved]
    is_repeat_start = np.zeros(len(data) + 1, bool)
    for depth in range(backward.lcp.max(initial=0) + 1):
        is_repeat_start[
            positions[_has_matching_anchor(backward, depth, forward, window - depth)]
            - depth
        ] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    return np.append(anchors.starts[is_full_match], starts), np.append(
        anchors.ends[is_full_match], stops - 1 + window
    )


def _full_match_depths(suffix_array: SuffixArray, lengths: np.ndarray) -> np.ndarray:
    """Return the common prefix length required for each suffix to equal its predecessor."""
    return np.maximum(
        lengths[suffix_array.order], np.roll(lengths[suffix_array.order], 1)
    )


def _has_matching_anchor(
    backward: SuffixArray,
    backward_depth: np.ndarray | int,
    forward: SuffixArray,
    forward_depth: np.ndarray | int,
) -> np.ndarray:
    """Return a mask of the anchors that share both LCP intervals, at the given depths, with the same other anchor."""
    n_anchors = len(forward.order)
    interval_keys = np.empty(n_anchors, np.int64)
    interval_keys[forward.order] = np.cumsum(forward.lcp < forward_depth) * (
        n_anchors + 1
    )
    interval_keys[backward.order] += np.cumsum(backward.lcp < backward_depth)
    _, inverse, counts = np.unique(
        interval_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1


def _remove_spans(block: BlockMatches) -> Columns:
    data, offsets = block.texts
    starts, ends = merge_spans(block.starts, block.ends, offsets)
    n_bytes = np.diff(offsets)
    n_removed = segment_sums(ends - starts, np.searchsorted(starts, offsets))
    return {
        "doc_id": block.doc_ids,
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": build_span_lists(starts, ends, offsets),
        "kept": Texts(
            data[~spans_to_mask(starts, ends, len(data))],
            lengths_to_offsets(n_bytes - n_removed),
        ).column(),
    }
