"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-size windows, so they can be processed in large batches regardless of
their lengths. The network classifies every byte, and the byte probabilities are mean-pooled for each text. The
per-byte predictions also show where a text changes language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from stocktide.llm.batches import Columns, map_texts
from stocktide.llm.gru import PAD, Network, train
from stocktide.llm.tables import broadcast_or_salted_join, materialize
from stocktide.llm.texts import Texts, text_bytes
from stocktide.llm.weights import load_weights, save_weights

UNDETERMINED = "und"

_INFERENCE_BATCH_SIZE = 256
_OVERSAMPLE_MARGIN = 100
# Letter case says little about the language, and the sample would have too few uppercase letters to learn from.
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Model and training hyperparameters.

    The training sample has at most ``max_examples`` rows in total and ``max_per_language`` per language. Each row
    contributes a passage of up to ``example_bytes`` bytes, at an offset derived from its text hash.
    """

    max_examples: int = 20_000
    max_per_language: int = 1000
    example_bytes: int = 1024
    window: int = 64
    units: int = 16
    steps: int = 200
    batch_size: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the mapping from class index to language."""

    languages: tuple[str, ...]
    network: Network
    window: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        If no rows remain, the model labels every text as undetermined.
        """
        sample = _sample_training_passages(docs, config).toArrow()
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        rng = np.random.default_rng(config.seed)
        network = Network.untrained(config.units, max(len(languages), 1), rng)
        if len(languages):
            batches = _iter_training_batches(
                Texts.of(sample["passage"].combine_chunks()), labels, config, rng
            )
            train(
                network,
                batches,
                np.linspace(
                    config.learning_rate, 0, config.steps, endpoint=False
                ).tolist(),
            )
        return cls(tuple(languages), network, config.window)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model that ``save`` wrote to ``path``."""
        weights = load_weights(spark, path)
        languages = weights.pop("languages")
        window_size = weights.pop("window")
        return cls(tuple(languages.tolist()), Network(**weights), int(window_size))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_weights(
            spark,
            path,
            {
                "languages": self.languages,
                "window": self.window,
                **self.network._asdict(),
            },
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's most likely language as ``lang_pred`` and its pooled probability as ``score``.

        A text that is null or has no letters gets ``und`` with score 0. Ties are broken alphabetically by language.
        Predictions depend only on the text, so null ids and duplicate rows don't affect them.
        """
        class_names = np.array([*self.languages, UNDETERMINED], object)
        network = self.network
        window_size = self.window

        def predict_chunk(chunk: pa.RecordBatch) -> Columns:
            probs = pooled_probabilities(network, window_size, Texts.of(chunk["text"]))
            has_prediction = (probs.sum(axis=1) > 0) & (len(class_names) > 1)
            labels = np.where(has_prediction, probs.argmax(axis=1), -1)
            score = has_prediction * probs.max(axis=1).clip(0, 1)
            return {
                "doc_id": chunk["doc_id"],
                "lang_pred": class_names[labels],
                "score": score,
            }

        return map_texts(
            _prepare_texts(docs),
            predict_chunk,
            "doc_id long, lang_pred string, score double",
        )

    def segment(self, docs: DataFrame, reach: int = 100) -> DataFrame:
        """Segment each text into ``spans`` of one ``lang``, to detect and split mixed-language documents.

        Span offsets are in code points. Each character gets the most frequent label within ``reach`` characters on
        either side, with ties broken alphabetically by language. A text that is null or has no letters has no
        spans. Rows are segmented independently, regardless of id.
        """
        class_names = np.array(self.languages or [UNDETERMINED], object)
        network = self.network
        window_size = self.window

        def segment_chunk(chunk: pa.RecordBatch) -> Columns:
            labels, offsets = predict_character_labels(
                network, window_size, Texts.of(chunk["text"])
            )
            labels = sliding_mode(labels, offsets, reach)
            rows = segment_ids(offsets)
            starts = np.flatnonzero(run_start_mask(labels, rows))
            ends = np.append(starts, len(labels))[1:]
            text_starts = offsets[rows[starts]]
            fields = (
                pa.array(class_names[labels[starts]], pa.string()),
                starts - text_starts,
                ends - text_starts,
            )
            spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
            span_offsets = np.searchsorted(starts, offsets).astype(np.int32)
            return {
                "doc_id": chunk["doc_id"],
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
            }

        return map_texts(
            _prepare_texts(docs),
            segment_chunk,
            "doc_id long, spans array<struct<lang:string,start:long,end:long>>",
        )


def pooled_probabilities(
    network: Network, window_size: int, texts: Texts
) -> np.ndarray:
    """Return each text's language probabilities, averaged over its bytes."""
    lengths = np.diff(texts.offsets)
    totals = np.zeros((len(lengths), len(network.bias)))
    for rows, windows in _iter_window_batches(texts, window_size):
        np.add.at(totals, rows, network.label(windows).sum(axis=0).T)
    return totals / np.maximum(lengths, 1)[:, None]


def predict_character_labels(
    network: Network, window_size: int, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted class of each character's first byte, and the character offset of each text."""
    batches = (windows for _, windows in _iter_window_batches(texts, window_size))
    labels = [
        network.label(windows).argmax(axis=1).T[windows.T != PAD] for windows in batches
    ]
    is_lead_byte = texts.data & 0xC0 != 0x80
    return np.concatenate([np.empty(0, np.intp), *labels])[
        is_lead_byte
    ], lengths_to_offsets(segment_sums(is_lead_byte, texts.offsets))


def sliding_mode(labels: np.ndarray, offsets: np.ndarray, reach: int) -> np.ndarray:
    """Return the most frequent label within ``reach`` of each position in the same text. Ties go to the lowest."""
    rows = segment_ids(offsets)
    positions = np.arange(len(labels))
    starts = np.maximum(positions - reach, offsets[rows])
    ends = np.minimum(positions + reach + 1, offsets[rows + 1])
    modes = np.zeros_like(labels)
    max_counts = np.zeros_like(positions)
    for label in np.flatnonzero(np.bincount(labels)):
        prefix_counts = lengths_to_offsets(labels == label)
        counts = prefix_counts[ends] - prefix_counts[starts]
        modes[counts > max_counts] = label
        max_counts = np.maximum(max_counts, counts)
    return modes


def _iter_window_batches(
    texts: Texts, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, windows) batches that cover all bytes in order."""
    window_offsets = lengths_to_offsets(-(-np.diff(texts.offsets) // window_size))
    rows = segment_ids(window_offsets)
    starts = (
        texts.offsets[rows]
        + (np.arange(len(rows)) - window_offsets[rows]) * window_size
    )
    for batch_start in range(0, len(rows), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        yield rows[batch_slice], _extract_windows(
            texts, rows[batch_slice], starts[batch_slice], window_size
        )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text as bytes. Texts with no letters become empty."""
    masked_docs = docs.select(
        "doc_id", F.when(_has_letter(), F.col("text")).alias("text")
    )
    return masked_docs.select(F.col("doc_id").cast("long"), text_bytes())


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_passages(
    docs: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample passages from the texts with the lowest hashes, round-robin across languages.

    Each language's row count gives an estimated hash cutoff, so only a small multiple of the sample is shuffled.
    """
    candidates = docs.filter(F.col("lang").isNotNull() & _has_letter())
    candidates = candidates.select(
        "lang", text_bytes(), F.xxhash64("text").alias("draw")
    )
    candidates = broadcast_or_salted_join(
        candidates, materialize(candidates.groupBy("lang").count()), ["lang"], "inner"
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = candidates.filter(
        expected_rank <= 2 * config.max_per_language + _OVERSAMPLE_MARGIN
    )
    start = (
        F.pmod(
            "draw", F.greatest(F.length("text") - config.example_bytes + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    passages = candidates.select(
        "lang",
        "draw",
        F.substring("text", start, config.example_bytes).alias("passage"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = passages.withColumn("turn", rank).filter(
        F.col("turn") <= config.max_per_language
    )
    return sample.orderBy("turn", "lang").limit(config.max_examples)


def _extract_windows(
    texts: Texts, rows: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    positions = starts + np.arange(window_size)[:, None]
    return np.where(
        positions < texts.offsets[rows + 1],
        _LOWERCASE_TABLE[texts.data.take(positions, mode="clip")],
        PAD,
    )


def _iter_training_batches(
    texts: Texts,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    start_limits = np.maximum(np.diff(texts.offsets) - config.window // 4, 1)
    while True:
        rows = rng.integers(len(labels), size=config.batch_size)
        yield _extract_windows(
            texts,
            rows,
            texts.offsets[rows] + rng.integers(start_limits[rows]),
            config.window,
        ), labels[rows]
