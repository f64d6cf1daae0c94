"""Quality rules that filter out repetitive texts using a word-level suffix array.

Suffixes with a common prefix are adjacent in the array and form a longest-common-prefix (LCP) interval.
An interval's shared prefix cannot be extended to the right; it is a maximal repeat if its occurrences are
also not all preceded by the same word (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays", 2004). Texts are processed independently, so no shuffle is required.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    merge_spans,
    segment_ids_at,
    segment_ids,
    run_start_indices,
    segment_sums,
)
from stocktide.llm.batches import SPANS_TYPE, Columns, map_texts, build_span_lists
from stocktide.llm.texts import Texts, text_bytes

# Characters that are typical of markup and menus rather than prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = f"""doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_covered_words long, longest_repeat long, repeat_spans {SPANS_TYPE}"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a text must satisfy to pass the filter. Lengths are in words."""

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    max_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each text and flag those that pass as ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words, including null or empty ones, or with too many
    words (``n_repeat_words``) in duplicate windows. Other texts are kept if their maximal repeats of at least
    ``min_repeat`` words are within the inclusive thresholds on ``covered_fraction`` and ``longest_repeat``.
    ``repeat_spans`` is the union of those repeats, as word offsets. Rows are evaluated independently, so null
    IDs and duplicate rows do not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    num_words = F.col("n_words")
    base_failed = (num_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * num_words
    )
    coverage = F.col("n_covered_words") / F.greatest(num_words, F.lit(1))
    within_limits = (coverage <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat
    )
    result_cols = {
        "covered_fraction": coverage,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
    }
    return map_texts(
        texts, partial(_compute_metrics, rules), _METRICS_SCHEMA
    ).withColumns(result_cols)


class Repeats(NamedTuple):
    """Occurrences of maximal repeats."""

    starts: np.ndarray
    lengths: np.ndarray

    def union(
        self, min_length: int, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged spans covered by repeats of at least ``min_length`` words."""
        meets_min_length = self.lengths >= min_length
        return merge_spans(
            self.starts[meets_min_length],
            self.starts[meets_min_length] + self.lengths[meets_min_length],
            offsets,
        )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with each suffix's LCP with its predecessor.

    The last symbol must be a unique sentinel. Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int32)
    levels = []
    tied, keys = np.arange(size), symbols
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = tied[run_start_indices(is_run_start)]
        levels.append(ranks.copy())
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            ranks[suffix_array[tied]].astype(np.int64) * size
            + ranks[suffix_array[tied] + (1 << len(levels) - 1)]
        )

    # Equal ranks at level k imply 2**k matching symbols, so each LCP can be computed one bit at a time.
    lcp = np.zeros(size, np.int64)
    match_indexes = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    left = suffix_array[match_indexes - 1]
    right = suffix_array[match_indexes]
    for level in reversed(range(len(levels))):
        step = (levels[level][left] == levels[level][right]) * (1 << level)
        left, right = left + step, right + step
    lcp[match_indexes] = right - suffix_array[match_indexes]
    return suffix_array, lcp


def find_maximal_repeats(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> Repeats:
    """Find the maximal repeats within each text. Occurrences nested in a longer repeat may be omitted."""
    # Give each text a disjoint alphabet and a unique sentinel so all texts can share one suffix array.
    text_ids = np.arange(len(offsets) - 1)
    alphabet_size = int(word_ids.max(initial=0)) + 1
    symbols = np.insert(
        segment_ids(offsets) * alphabet_size + word_ids, offsets[1:], -1 - text_ids
    )
    suffix_array, lcp = build_suffix_array(symbols)

    candidates = np.flatnonzero(lcp >= min_length)
    first, last = _lcp_interval_bounds(lcp, candidates)
    preceding_changes = np.cumsum(run_start_mask(symbols[suffix_array - 1]))
    maximal = candidates[preceding_changes[last] > preceding_changes[first]]
    starts = suffix_array[np.concatenate([maximal - 1, maximal])]
    return Repeats(
        starts - segment_ids_at(offsets[:-1] + text_ids, starts),
        np.tile(lcp[maximal], 2),
    )


def _lcp_interval_bounds(
    lcp: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of the LCP interval at each position.

    ``positions`` must be exactly the indexes whose LCP exceeds some threshold.
    """
    depths = lcp[positions].tolist()
    run_ids = (positions - np.arange(len(positions))).tolist()

    def find_bounds(indexes: range) -> np.ndarray:
        bounds, stack = list(range(len(positions))), []
        for index in indexes:
            while (
                stack
                and run_ids[stack[-1]] == run_ids[index]
                and depths[stack[-1]] >= depths[index]
            ):
                bounds[index] = bounds[stack.pop()]
            stack.append(index)
        return positions[bounds]

    return find_bounds(range(len(positions))) - 1, find_bounds(
        range(len(positions))[::-1]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(rules: RepetitionThresholds, chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words()
    word_ids, _ = texts.numbered(words)
    repeats = find_maximal_repeats(
        word_ids, words.offsets, min(rules.window, rules.min_repeat)
    )
    spans = repeats.union(rules.min_repeat, words.offsets)
    longest_repeat = np.zeros(len(chunk), np.int64)
    np.maximum.at(
        longest_repeat, segment_ids_at(words.offsets, repeats.starts), repeats.lengths
    )
    raw_texts = chunk["text"].to_pylist()
    return {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(
            texts.in_word() & (texts.data & 0xC0 != 0x80), texts.offsets
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, raw_texts)),
        "n_repeat_words": segment_sums(
            spans_to_mask(*repeats.union(rules.window, words.offsets), len(word_ids)),
            words.offsets,
        ),
        "n_covered_words": segment_sums(
            spans_to_mask(*spans, len(word_ids)), words.offsets
        ),
        "longest_repeat": np.where(
            longest_repeat >= rules.min_repeat, longest_repeat, 0
        ),
        "repeat_spans": build_span_lists(*spans, words.offsets),
    }
