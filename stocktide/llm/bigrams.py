"""Exact word and bigram counts for a corpus, stored in three tables whose rows hold arrays of bounded size.

- A *block* holds a batch of documents encoded as token ids.
- A *shard* holds a partition of the vocabulary. It assigns word ids and aggregates word counts.
- A *cell* holds a hash partition of the bigrams, so even the most frequent word's contexts span all cells.

A block sends each distinct word and bigram once and receives responses in request order. The numbers of
shards and cells scale with corpus size.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stocktide.llm.arrays import (
    compress,
    decompress_array,
    lengths_to_offsets,
    segment_ids,
    mix64,
    segment_sums,
)
from stocktide.llm.batches import ROW_BYTES, Columns, map_blocks, map_texts
from stocktide.llm.parcels import MESSAGES_TYPE, Parcels, route_messages
from stocktide.llm.tables import materialize
from stocktide.llm.texts import Texts, text_bytes

Row = Mapping[str, pa.Scalar]

# End-of-text token, also the context of the first word. Words are lowercased, so it can't collide with one.
_BOUNDARY_TOKEN = b"END"
_MIN_PARTITIONS = 8
_CELLS_PER_SHARD = 3
_WORD_DTYPE = np.dtype([("index", "<u4"), ("count", "<i8")])


class ShardLayout(NamedTuple):
    """The partitioning of words and bigrams. A word's id is ``shard * width`` plus its index within the shard."""

    shards: int
    width: int
    cells: int

    @property
    def bigram(self) -> np.dtype:
        """The structured dtype for a bigram's two word ids and its count within a block."""
        return np.dtype(
            [
                ("ids", np.min_scalar_type(-self.shards * self.width - 1), 2),
                ("count", "<u4"),
            ]
        )


@dataclass(frozen=True)
class NumberedCorpus:
    """A materialized, encoded corpus with counts of ``tokens`` and distinct ``types`` in the training set.

    ``blocks`` stores tokens with their word ids and counts, and ``shards`` stores per-word ``counts``.
    Words that occur only outside the training set have a count of 0.
    """

    blocks: DataFrame
    shards: DataFrame
    layout: ShardLayout
    tokens: int
    types: int

    @classmethod
    def of(
        cls, docs: DataFrame, training: Column, block_bytes: int, scope: ExitStack
    ) -> "NumberedCorpus":
        """Encode all rows as token ids, counting tokens only in rows where ``training`` is true."""
        texts = docs.select(
            F.col("doc_id").cast("long"),
            training.eqNullSafe(True).alias("training"),
            text_bytes(),
        )
        total_bytes = texts.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 0
        n_cells = _MIN_PARTITIONS + total_bytes // block_bytes
        n_shards = max(_MIN_PARTITIONS, n_cells // _CELLS_PER_SHARD)

        array_fields = (
            "doc_id array<long>, training binary, lengths binary, tokens binary"
        )
        schema = f"{array_fields}, spelled {MESSAGES_TYPE}, seen {MESSAGES_TYPE}"
        blocks = map_texts(texts, partial(_encode_block, n_shards), schema, block_bytes)
        with ExitStack() as temp_scope:
            blocks = materialize(
                blocks.withColumn("id", F.monotonically_increasing_id()), temp_scope
            )
            requests = route_messages(blocks, "spelled").join(
                route_messages(blocks, "seen"), "id"
            )
            schema = f"id long, counts binary, tokens long, types long, width long, words {MESSAGES_TYPE}"
            shards = materialize(map_blocks(requests, _count_words, schema), temp_scope)
            n_tokens, n_types, width = shards.agg(
                F.sum("tokens"), F.sum("types"), F.max("width")
            ).first()
            blocks = materialize(
                blocks.drop("spelled", "seen").join(
                    route_messages(shards, "words"), "id"
                ),
                scope,
            )
            shards = materialize(shards.select("id", "counts"), scope)
        return cls(
            blocks,
            shards,
            ShardLayout(n_shards, width or 1, n_cells),
            n_tokens or 0,
            n_types or 0,
        )

    def cells(self) -> DataFrame:
        """Count bigrams, returning one row per cell. Use ``cell_bigrams`` to decode a row.

        Bigrams with a count of 2 or more are also stored in ``busy_ids`` (all context ids, then all next-word ids)
        and ``busy_counts``.
        """
        requests = map_blocks(
            self.blocks,
            partial(_build_bigram_requests, self.layout),
            f"id long, bigrams {MESSAGES_TYPE}",
        )
        columns = (
            "words",
            "contexts",
            "dishes",
            "counts",
            "busy_ids",
            "busy_counts",
            "senders",
            "offsets",
            "slots",
        )
        schema = ", ".join(["id long", *(f"{name} binary" for name in columns)])
        return map_blocks(
            route_messages(requests, "bigrams"),
            partial(_count_bigrams, self.layout),
            schema,
        )

    def document_scores(self, cell_scores: DataFrame) -> DataFrame:
        """Sum the ``scores`` from ``build_score_messages`` per document, with an add-half smoothed unigram baseline."""
        blocks = self.blocks.join(route_messages(cell_scores, "scores"), "id")
        sum_scores = partial(
            _sum_by_document, self.layout, self.tokens + 0.5 * (self.types + 1)
        )
        schema = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
        return map_blocks(blocks, sum_scores, schema)


def read_array(row: Row, name: str) -> np.ndarray:
    """Decompress an array column of a block, shard or cell."""
    return decompress_array(row[name].as_py())


def cell_word_ids(cell: Row) -> np.ndarray:
    """Return the sorted ids of all words in a cell's bigrams."""
    return np.cumsum(read_array(cell, "words"))


def cell_bigrams(cell: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram's context and next-word indices into ``cell_word_ids``, and its count."""
    return (
        np.cumsum(read_array(cell, "contexts")),
        read_array(cell, "dishes"),
        read_array(cell, "counts"),
    )


def build_score_messages(cell: Row, scores: np.ndarray) -> list:
    """Build the messages that send each block its bigram scores, given one score per bigram in the cell."""
    responses = scores.astype("<f4")[np.cumsum(read_array(cell, "slots"))]
    return Parcels(
        read_array(cell, "senders"), read_array(cell, "offsets"), responses
    ).column()


def _encode_block(shards: int, chunk: pa.RecordBatch) -> Columns:
    data, offsets = Texts.of(chunk["text"])
    texts = Texts(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    words = texts.words()
    local_ids, vocabulary = texts.numbered(words)
    terms = [*vocabulary.to_pylist(), _BOUNDARY_TOKEN]
    shard_ids = (np.fromiter(map(xxh3_64_intdigest, terms), np.uint64) % shards).astype(
        np.int64
    )
    shard_order = np.argsort(shard_ids, kind="stable")
    tokens = np.argsort(shard_order).astype(np.int32)[
        np.insert(local_ids, words.offsets[1:], len(vocabulary))
    ]

    lengths = np.diff(words.offsets) + 1
    training = chunk["training"].to_numpy(zero_copy_only=False)
    count_msgs = Parcels.to(
        shard_ids[shard_order],
        np.bincount(tokens, np.repeat(training, lengths)).astype("<u4"),
    )
    word_bytes = np.frombuffer(
        b" ".join([terms[local_id] for local_id in shard_order.tolist()]) + b" ",
        np.uint8,
    )
    word_offsets = np.append(0, np.flatnonzero(word_bytes == ord(" ")) + 1)
    return {
        "doc_id": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
        "training": [compress(training)],
        "lengths": [compress(lengths)],
        "tokens": [compress(tokens)],
        "spelled": Parcels(
            count_msgs.addresses, word_offsets[count_msgs.offsets], word_bytes
        ).column(),
        "seen": count_msgs.column(),
    }


def _count_words(shard: Row) -> Columns:
    word_msgs = Parcels.read(shard["spelled"], np.uint8)
    count_msgs = Parcels.read(shard["seen"], "<u4")
    texts = Texts(word_msgs.records, word_msgs.offsets)
    local_ids, vocabulary = texts.numbered(texts.words())
    # Assign word ids alphabetically so they don't depend on how the corpus is partitioned.
    indices = np.argsort(pc.sort_indices(vocabulary).to_numpy())[local_ids]
    counts = np.bincount(indices, count_msgs.records).astype(np.int64)
    return {
        "id": [shard["id"].as_py()],
        "counts": [compress(counts)],
        "tokens": [counts.sum()],
        "types": [np.count_nonzero(counts)],
        "width": [len(counts)],
        "words": count_msgs.answered(
            np.rec.fromarrays([indices, counts[indices]], _WORD_DTYPE)
        ).column(),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray, bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their inverse indices. All values must be less than ``bound``."""
    keys, inverse = np.unique(left * bound + right, return_inverse=True)
    return np.column_stack(np.divmod(keys, bound)), inverse


class _BlockBigrams(NamedTuple):
    ids: np.ndarray
    of_token: np.ndarray
    cells: np.ndarray
    by_cell: np.ndarray

    @classmethod
    def of(cls, block: Row, layout: ShardLayout) -> "_BlockBigrams":
        words = Parcels.read(block["words"], _WORD_DTYPE)
        ids = (
            words.addresses[segment_ids(words.offsets)] * layout.width
            + words.records["index"]
        )
        ids, ranks = np.unique(ids, return_inverse=True)
        tokens = ranks[read_array(block, "tokens")]
        # Every text ends with the boundary token, so rolling by one makes it the context of each first word.
        pairs, inverse = _distinct_pairs(np.roll(tokens, 1), tokens, len(ids))
        pairs = ids[pairs]
        cell_ids = (
            mix64(mix64(pairs[:, 0]) + pairs[:, 1].astype(np.uint64)) % layout.cells
        )
        cell_ids = cell_ids.astype(np.min_scalar_type(layout.cells))
        return cls(pairs, inverse, cell_ids, np.argsort(cell_ids, kind="stable"))


def _build_bigram_requests(layout: ShardLayout, block: Row) -> Columns:
    bigrams = _BlockBigrams.of(block, layout)
    counts = np.bincount(
        bigrams.of_token,
        np.repeat(read_array(block, "training"), read_array(block, "lengths")),
    )
    records = np.rec.fromarrays(
        [bigrams.ids[bigrams.by_cell], counts[bigrams.by_cell]], layout.bigram
    )
    return {
        "id": [block["id"].as_py()],
        "bigrams": Parcels.to(bigrams.cells[bigrams.by_cell], records).column(),
    }


def _count_bigrams(layout: ShardLayout, cell: Row) -> Columns:
    requests = Parcels.read(cell["bigrams"], layout.bigram)
    word_ids, positions = np.unique(requests.records["ids"], return_inverse=True)
    pairs, inverse = _distinct_pairs(*positions.T, len(word_ids))
    counts = np.bincount(inverse, requests.records["count"]).astype(np.int64)
    arrays = {
        "words": np.diff(word_ids, prepend=0),
        "contexts": np.diff(pairs[:, 0], prepend=0).astype(np.int32),
        "dishes": pairs[:, 1].astype(np.int32),
        "counts": counts,
        "busy_ids": word_ids[pairs[counts > 1].T],
        "busy_counts": counts[counts > 1],
        "senders": requests.addresses,
        "offsets": requests.offsets,
        "slots": np.diff(inverse, prepend=0).astype(np.int32),
    }
    return {
        "id": [cell["id"].as_py()],
        **{name: [compress(values)] for name, values in arrays.items()},
    }


def _sum_by_document(layout: ShardLayout, smoothed_total: float, block: Row) -> Columns:
    bigrams = _BlockBigrams.of(block, layout)
    lengths = read_array(block, "lengths")
    scores = np.empty(len(bigrams.ids))
    offsets = lengths_to_offsets(lengths)
    scores[bigrams.by_cell] = Parcels.read(block["scores"], "<f4").records
    counts = Parcels.read(block["words"], _WORD_DTYPE).records["count"][
        read_array(block, "tokens")
    ]
    return {
        "doc_id": block["doc_id"].values,
        "training": read_array(block, "training"),
        "n_tokens": lengths,
        "n_known": segment_sums(counts > 0, offsets),
        "base_score": segment_sums(np.log10((counts + 0.5) / smoothed_total), offsets),
        "score": segment_sums(scores[bigrams.of_token], offsets),
    }
