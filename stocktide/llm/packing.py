"""Packs tokenized documents into training sequences, splitting only those that exceed the sequence length.

Uses bounded-space best-fit bin packing (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better
than First", 2001). Each partition is packed independently, so there is no shuffle, and a piece is never moved
once it has been placed.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import lengths_to_offsets, segment_ids
from stocktide.llm.batches import Columns, map_batches, iter_text_chunks
from stocktide.llm.texts import Texts, text_bytes
from stocktide.llm.tokenizing import BatchTokenizer

# Larger chunks let the tokenizer deduplicate more words, and give the packer more pieces to choose from.
_CHUNK_BYTES = 16 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"


class OpenBins:
    """Tracks up to ``max_open`` open bins, using a bitset where bit ``n`` is set if a bin has ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = {}
        self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin, and return the bin id and the item's offset.

        If no bin has room, open a new one, closing the fullest bin if ``max_open`` would be exceeded.
        """
        if fit_mask := self._free_spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if size < self._capacity and self._open == self._max_open:
                self._take(_lowest_set_bit(self._free_spaces))
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if remaining := free_space - size:
            self._bins_by_space.setdefault(remaining, []).append(bin_id)
            self._free_spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    open_bins: int = 1024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize every row, append ``eos_token_id``, and assign each of its pieces a sequence and an offset.

    A document over ``max_tokens`` is split into full-length pieces, with any remainder in the first piece. Returns
    ``doc_id``, ``piece``, ``start`` (in the document), ``length``, ``token_ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` (in the sequence).

    A null or empty text yields one piece containing ``eos_token_id``. Duplicate rows and rows with null ids are
    all packed. Rows are first sorted within each partition, so packing is deterministic across task retries.
    """
    if max_tokens < 1 or open_bins < 1:
        raise ValueError("max_tokens and open_bins must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = None
        bins = OpenBins(max_tokens, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << 36
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            token_ids, offsets = tokenizer.encode(Texts.of(chunk["text"]))
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            rows, piece_indices, starts, lengths = _split_documents(
                np.diff(offsets) + 1, max_tokens
            )
            # Pack each chunk's longest pieces first so that the shorter ones can fill the gaps.
            packing_order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[packing_order] = [
                bins.place(length) for length in lengths[packing_order].tolist()
            ]
            yield {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices,
                "start": starts,
                "length": lengths,
                "token_ids": Texts(
                    token_ids.view(np.uint8),
                    lengths_to_offsets(lengths) * token_ids.itemsize,
                ).column(),
                "sequence_id": base_sequence_id + placements[:, 0],
                "offset": placements[:, 1],
            }

    sanitized_docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    texts = sanitized_docs.select("doc_id", text_bytes())
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``token_ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("token_ids")
    metadata_columns = F.col("parts.doc_id").alias("doc_ids"), F.col(
        "parts.offset"
    ).alias("offsets")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, *metadata_columns)
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_documents(
    token_counts: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, piece index, start and length of every piece, given each document's token count."""
    piece_offsets = lengths_to_offsets(-(-token_counts // max_tokens))
    rows = segment_ids(piece_offsets)
    piece_indices = np.arange(len(rows)) - piece_offsets[rows]
    ends = (token_counts[rows] - 1) % max_tokens + 1 + piece_indices * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    return rows, piece_indices, starts, ends - starts
