"""Tests that compare bin packing with a list-based reference, and packed sequences with tokenizer output."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stocktide.llm import queries
from stocktide.llm.packing import OpenBins, assemble_sequences, pack_documents
from stocktide.llm.texts import Texts
from stocktide.llm.tokenizing import BatchTokenizer
from tests.support.compare import assert_same_rows, collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [*"a \n\t'7é\xa0\x85\u2003漢🍷", "The", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def pieces_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def split_into_pieces(rows, max_tokens):
        """Yield the document ID, piece index, start offset, length and serialized token IDs of each piece."""
        for doc_id, text in rows:
            token_ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
            )
            for piece_index, end in enumerate(
                range(
                    len(token_ids) % max_tokens or max_tokens,
                    len(token_ids) + 1,
                    max_tokens,
                )
            ):
                start = max(end - max_tokens, 0)
                yield doc_id, piece_index, start, end - start, token_ids[
                    start:end
                ].tobytes()

    return split_into_pieces


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_uses_best_fit_and_closes_fullest_bin_first(sizes, max_open):
    bins, free_capacities, used_by_bin = OpenBins(12, max_open), [], defaultdict(int)
    for size in sizes:
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= size), default=12
        )
        if capacity < 12 or (len(free_capacities) == max_open and size < 12):
            free_capacities.remove(capacity if capacity < 12 else min(free_capacities))
        free_capacities += [capacity - size] * (capacity > size)
        bin_id, offset = bins.place(size)
        assert offset == 12 - capacity == used_by_bin[bin_id]
        used_by_bin[bin_id] += size


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference_token_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    batch_tokenizer = BatchTokenizer(tokenizer.to_str())

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = batch_tokenizer.encode(Texts.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_edge_cases_round_trip_through_packed_sequences(
    odd, odd_docs, tokenizer_file, pieces_of
):
    packed_df = pack_documents(odd_docs, tokenizer_file, max_tokens=64, open_bins=2)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in pieces
    ]
    assert_same_rows(unpacked, pieces_of(odd, 64))
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == 4 * sum(row.length for row in pieces)


def test_packing_is_near_optimal_on_sample_data(spark, small_dir, small, pieces_of):
    rows = collect_sorted_tuples(queries.packed_pieces(spark, small_dir))
    assert [row[:5] for row in rows] == sorted(
        (*piece[:4], crc32(piece[4])) for piece in pieces_of(small, 2048)
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted((*row[5:], row[3]) for row in rows):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2
    )


def test_handles_empty_input(no_docs, tokenizer_file):
    assert pack_documents(no_docs, tokenizer_file).collect() == []
