"""Batches of texts stored in a contiguous UTF-8 buffer, with vectorized word splitting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.llm.arrays import mix64


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as ``text``. Nulls become empty byte strings."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


class WordSpans(NamedTuple):
    """The byte range of every word, and the offsets at which each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Texts concatenated into one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self) -> WordSpans:
        """Split each text on ASCII whitespace and return the word spans."""
        is_word_byte = self.in_word()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def numbered(self, words: WordSpans) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a collision-free id for each word and the id-to-word dictionary."""
        boundaries = np.append(
            np.column_stack([words.starts, words.ends]), len(self.data)
        )
        words_and_gaps = Texts(self.data, boundaries).column()
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def sketches(self, words: WordSpans) -> np.ndarray:
        """Compute a fast hash of each word's length and its first and last eight bytes. Longer words may collide."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = words.ends - words.starts
        capped_lengths = np.minimum(lengths, 8)
        excess_bits = (64 - 8 * capped_lengths).astype(np.uint64)
        head = uint64_windows[words.starts] << excess_bits
        tail = uint64_windows[words.ends - capped_lengths] << excess_bits
        return mix64(mix64(head + lengths.astype(np.uint64)) + tail)
