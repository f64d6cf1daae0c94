"""Batch tokenization from a ``tokenizers`` definition, encoding each distinct word in a batch only once."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stocktide.llm.arrays import lengths_to_offsets
from stocktide.llm.texts import Texts

# The overhead of a tokenizer call is about the cost of encoding one word, so words are encoded in batches.
_WORDS_PER_CALL = 128


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    Words are deduplicated only for plain byte-level BPE, which never merges whitespace with a preceding visible
    character and whose tokens reproduce the text byte for byte. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Texts must be valid UTF-8."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        is_boundary = _word_end_mask(texts.data)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Texts(texts.data, boundaries).column().dictionary_encode()
        token_ids = self._encode_words(Texts.of(words.dictionary)).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _encode_words(self, words: Texts) -> pa.Array:
        """Return each word's token ids. Words are concatenated for encoding only at guaranteed word boundaries."""
        is_batch_boundary = ~_word_end_mask(words.data)[words.offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        token_ids, _ = self._encode_whole(
            Texts(words.data, words.offsets[is_batch_boundary])
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), words.offsets
            ),
            token_ids,
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = [
            np.array(encode([text.decode()])[0].ids, np.uint32)
            for text in texts.column().to_pylist()
        ]
        return np.concatenate([np.empty(0, np.uint32), *token_ids]), lengths_to_offsets(
            list(map(len, token_ids))
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    if (
        tokenizer.normalizer is not None
        or not (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        or not isinstance(tokenizer.model, BPE)
        or tokenizer.model.continuing_subword_prefix
        or tokenizer.model.end_of_word_suffix
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
        or any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens.values()
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a space or newline follows a visible character."""
    # Visible ASCII and U+00C0 to U+07FF contain no whitespace. No boundary is marked after any other character.
    is_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[2:-1] = is_visible & ((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    return is_word_end
