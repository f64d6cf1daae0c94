"""Collects the passages of a corpus that may contain duplicate windows into groups of bounded size.

1. Documents are stored in compressed blocks of bounded size. A block id and an offset identify any position in
   the corpus, independently of document ids.
2. Blocks are split into passages, which are runs of windows with the same winnowed anchor. Only anchor hashes
   are shuffled at first. A passage with a unique anchor contains no duplicates, so its text is never shuffled.
3. The remaining passages are grouped by anchor and passed to the operator's search function.
4. Hot anchors are sharded across several groups. Their passages are then deduplicated within each group, split
   again with longer seeds and searched again. This terminates because each round removes duplicates and
   separates distinct passages.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    run_start_mask,
    compress,
    decompress_array,
    merge_spans,
    lengths_to_offsets,
    segment_ids_at,
    run_start_indices,
)
from stocktide.llm.batches import SPANS_TYPE, Columns, map_blocks, map_groups, map_texts
from stocktide.llm.tables import (
    IDENTITY,
    identity_columns,
    broadcast_or_salted_join,
    materialize,
)
from stocktide.llm.texts import Texts, text_bytes
from stocktide.llm.winnowing import Anchors, winnow

_BLOCK_BYTES = 2 << 20
# Periodic text has an anchor in every period. Up to this many are merged into one passage.
_MAX_ANCHORS = 32
_PLACE = (*IDENTITY, "block", "start")
_PASSAGES = (
    "anchor long, text binary, doc_id long, text_hash long, block long, start long"
)


class TextUnits(NamedTuple):
    """Texts split into units (bytes or words), with a hash per unit and a function that maps unit ranges to text."""

    hashes: np.ndarray
    offsets: np.ndarray
    spell: Callable[[np.ndarray, np.ndarray], list[bytes]]


def byte_units(texts: Texts) -> TextUnits:
    """Split texts into byte units."""
    return TextUnits(texts.data, texts.offsets, partial(_slice_bytes, texts))


def word_units(texts: Texts) -> TextUnits:
    """Split texts into word units, normalizing the whitespace between them."""
    words = texts.words()

    def extract_text(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            b" ".join(text.split())
            for text in _slice_bytes(texts, words.starts[starts], words.ends[ends - 1])
        ]

    return TextUnits(texts.sketches(words), words.offsets, extract_text)


@dataclass(frozen=True)
class RepeatSearch:
    """Configures a search for repeated windows of ``window`` units, in groups of up to about ``max_group`` passages.

    ``find`` receives complete groups of passages, their unit offsets and their anchors. It returns the starts and
    ends of the spans to remove. Among identical passages, it may keep only the first occurrence in the corpus.
    """

    units: Callable[[Texts], TextUnits]
    find: Callable[[pa.RecordBatch, np.ndarray, Anchors], tuple[np.ndarray, np.ndarray]]
    window: int
    seed: int
    max_group: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.window or self.max_group < 2:
            raise ValueError(
                "a seed must fit in a window, and a group must have room for two passages"
            )


class BlockMatches(NamedTuple):
    """A block's documents and their matched spans, measured in units. Spans may overlap."""

    doc_ids: pa.Array
    texts: Texts
    starts: np.ndarray
    ends: np.ndarray


def search_repeats(
    docs: DataFrame,
    search: RepeatSearch,
    build_output: Callable[[BlockMatches], Columns],
    schema: str,
) -> DataFrame:
    """Run ``search`` over all of ``docs``, then call ``build_output`` to produce each block's result rows."""
    blocks = map_texts(
        docs.select(*identity_columns(), text_bytes()),
        _pack_block,
        "doc_id array<long>, text_hash array<long>, lengths binary, text binary",
        _BLOCK_BYTES,
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    with ExitStack() as scope:
        spans = materialize(
            _find_repeated_spans(
                _find_candidate_passages(blocks, search), search, scope
            )
        )

    def finalize_block(block: Mapping[str, pa.Scalar]) -> Columns:
        bounds = (field.to_numpy() for field in block["spans"].values.flatten())
        return build_output(
            BlockMatches(block["doc_id"].values, _unpack_texts(block), *bounds)
        )

    spans_by_block = spans.groupBy("block").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    blocks_with_spans = blocks.join(spans_by_block, "block", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    return map_blocks(blocks_with_spans, finalize_block, schema)


def _find_candidate_passages(blocks: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return passages with a repeated anchor. Excluding the unique anchors avoids a skewed join on the anchor key."""

    def list_anchors(block: Mapping[str, pa.Scalar]) -> Columns:
        hashes, counts, _, _ = _passage_bounds(
            search.units(_unpack_texts(block)), search
        )
        block_ids = np.full(len(hashes), block["block"].as_py())
        return {
            "anchor": hashes,
            "block": block_ids,
            "passage": np.arange(len(hashes)),
            "anchors": counts,
        }

    def extract_passages(block: Mapping[str, pa.Scalar]) -> Columns:
        units = search.units(_unpack_texts(block))
        block_ids = pa.repeat(block["block"], len(units.offsets) - 1)
        locations = pa.record_batch(
            [*(block[name].values for name in IDENTITY), block_ids, units.offsets[:-1]],
            _PLACE,
        )
        return _split_passages(units, locations, search, block["lone"].values)

    anchors = map_blocks(
        blocks, list_anchors, "anchor long, block long, passage long, anchors long"
    )
    agg_exprs = (
        F.sum("anchors").alias("anchors"),
        F.min("block").alias("block"),
        F.min("passage").alias("passage"),
    )
    singletons = anchors.groupBy("anchor").agg(*agg_exprs).filter(F.col("anchors") == 1)
    singletons = singletons.groupBy("block").agg(
        F.collect_list(F.col("passage").cast("int")).alias("lone")
    )
    return map_blocks(
        blocks.join(singletons, "block", "left"), extract_passages, _PASSAGES
    )


def _find_repeated_spans(
    passages: DataFrame, search: RepeatSearch, scope: ExitStack
) -> DataFrame:
    span_dfs = []
    while True:
        if search.seed == search.window:
            # The seed is at its maximum length, so hash the full text to separate windows with colliding anchors.
            passages = passages.withColumn("anchor", F.xxhash64("text"))
        passages = materialize(passages, scope)
        num_shards = F.ceil(F.count("*") / search.max_group).alias("shards")
        hot_anchors = materialize(
            passages.groupBy("anchor").agg(num_shards).filter(F.col("shards") > 1),
            scope,
        )
        salted_key = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("block", "start"), "shards")
        )
        grouped = broadcast_or_salted_join(
            passages, hot_anchors, ["anchor"], "left"
        ).withColumn("group", salted_key)
        members = grouped.select("group", "text", *_PLACE)
        span_dfs.append(
            map_groups(
                members,
                partial(_search_groups, search),
                "block long, start long, end long",
            )
        )
        if hot_anchors.isEmpty():
            return reduce(DataFrame.union, span_dfs)

        first_occurrence = F.min(F.struct(F.isnull("doc_id"), *_PLACE)).alias("first")
        deduplicated = (
            grouped.filter(F.col("shards").isNotNull())
            .groupBy("group", "text")
            .agg(first_occurrence)
        )
        deduplicated = deduplicated.select(
            "text", *(f"first.{name}" for name in _PLACE)
        )
        search = replace(
            search, seed=search.window - (search.window - search.seed) // 8
        )
        passages = map_texts(
            deduplicated,
            partial(_resplit_passages, search),
            _PASSAGES,
            _BLOCK_BYTES // 16,
        )


def _pack_block(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    identity_arrays = {
        name: pa.ListArray.from_arrays([0, len(chunk)], chunk[name])
        for name in IDENTITY
    }
    return {
        **identity_arrays,
        "lengths": [compress(np.diff(texts.offsets))],
        "text": [compress(texts.data)],
    }


def _unpack_texts(block: Mapping[str, pa.Scalar]) -> Texts:
    return Texts(
        decompress_array(block["text"].as_py()),
        lengths_to_offsets(decompress_array(block["lengths"].as_py())),
    )


def _slice_bytes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = texts.data.tobytes()
    return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _passage_bounds(
    units: TextUnits, search: RepeatSearch
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's anchor hash, anchor count, start and end. Every window belongs to exactly one passage."""
    anchors = winnow(units.hashes, units.offsets, search.window, search.seed)
    is_run_start = run_start_mask(anchors.hashes)
    is_run_start[1:] |= anchors.starts[1:] != anchors.ends[:-1] - search.window + 1
    first_indices = np.flatnonzero(
        (np.arange(len(is_run_start)) - run_start_indices(is_run_start))
        % min(_MAX_ANCHORS, search.window - search.seed + 1)
        == 0
    )
    counts = np.diff(first_indices, append=len(is_run_start))
    return (
        anchors.hashes[first_indices],
        counts,
        anchors.starts[first_indices],
        anchors.ends[first_indices + counts - 1],
    )


def _split_passages(
    units: TextUnits,
    locations: pa.RecordBatch,
    search: RepeatSearch,
    excluded: pa.Array | None = None,
) -> Columns:
    """Split the texts at corpus ``locations`` into passages, omitting the passage indices in ``excluded``."""
    excluded_indices = [] if excluded is None else excluded.to_numpy()
    hashes, _, starts, ends = (
        np.delete(column, excluded_indices) for column in _passage_bounds(units, search)
    )
    return {
        "anchor": hashes,
        "text": units.spell(starts, ends),
        **_to_corpus_positions(starts, units.offsets, locations),
    }


def _resplit_passages(search: RepeatSearch, passages: pa.RecordBatch) -> Columns:
    return _split_passages(search.units(Texts.of(passages["text"])), passages, search)


def _to_corpus_positions(
    positions: np.ndarray, offsets: np.ndarray, locations: pa.RecordBatch
) -> Columns:
    """Convert batch-relative positions to corpus positions, given the ``locations`` at which the texts start."""
    rows = segment_ids_at(offsets, positions)
    location_columns = {name: locations[name].take(rows) for name in _PLACE}
    return {
        **location_columns,
        "start": location_columns["start"].to_numpy() + positions - offsets[rows],
    }


def _search_groups(search: RepeatSearch, passages: pa.RecordBatch) -> Columns:
    units = search.units(Texts.of(passages["text"]))
    anchors = winnow(units.hashes, units.offsets, search.window, search.seed)
    starts, ends = merge_spans(
        *search.find(passages, units.offsets, anchors), units.offsets
    )
    location_columns = _to_corpus_positions(starts, units.offsets, passages)
    return {**location_columns, "end": location_columns["start"] + ends - starts}
