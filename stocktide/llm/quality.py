"""A k-nearest-neighbors text quality classifier in a latent semantic space.

Each text is represented as a term-frequency vector over hashed words, bytes and word shapes. A word shape encodes
the first and last byte classes, the length, and whether the word repeats one of the previous two. The top singular
vectors of the training matrix span the latent space (Deerwester et al., 1990). The labelled vectors are
broadcast and every text is compared with all of them, so scoring is exact and requires no shuffle.
"""

from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.arrays import segment_ids
from stocktide.llm.batches import Columns, chunk_slices, map_texts
from stocktide.llm.tables import materialize
from stocktide.llm.texts import Texts, text_bytes
from stocktide.llm.weights import load_weights, save_weights

_EXAMPLE_ARRAYS = ("basis", "vectors", "labels")
_INFERENCE_BATCH_SIZE = 128
_WORD_BUCKETS = 512
# Upper bounds of the word length bins, in bytes. Longer words go in an overflow bin.
_WORD_LENGTH_BINS = (1, 3, 5, 8, 16)
# Byte classes: lowercase or non-ASCII, uppercase, digits, and punctuation. All other bytes are class 0.
_CLASS_MEMBERS = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:",
)
_BYTE_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_CLASS_MEMBERS, 1)
)
_WORD_SHAPE_DIMS = (
    len(_CLASS_MEMBERS) + 1,
    len(_CLASS_MEMBERS) + 1,
    len(_WORD_LENGTH_BINS) + 1,
    2,
)
_NUM_FEATURES = _WORD_BUCKETS + 256 + int(np.prod(_WORD_SHAPE_DIMS))


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters. ``max_examples`` caps the hash-sampled labelled rows to collect, factorize and broadcast."""

    max_examples: int = 8192
    dimensions: int = 48
    neighbours: int = 7
    # Votes are weighted by cosine similarity to this power, so a few close neighbors outweigh many distant ones.
    sharpness: int = 8


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model backed by a broadcast of the latent basis, the training unit vectors and their labels."""

    examples: Broadcast
    training: QualityTrainingConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: QualityTrainingConfig = QualityTrainingConfig(),
    ) -> "QualityModel":
        """Fit the model on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

        Null labels and IDs are skipped, multiple labels for an ID are averaged, and rows are deduplicated.
        """
        sample = _labelled_vectors(docs, labels, config.max_examples).toArrow()
        matrix = (
            Texts.of(sample["vector"].combine_chunks())
            .data.view(np.float32)
            .reshape(-1, _NUM_FEATURES)
        )
        _, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
        basis = np.ascontiguousarray(
            eigenvectors[:, ::-1][:, : min(config.dimensions, len(matrix))]
        )
        examples = basis, _l2_normalize(matrix @ basis), sample["label"].to_numpy()
        return cls(docs.sparkSession.sparkContext.broadcast(examples), config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written to ``path`` by ``save``."""
        weights = load_weights(spark, path)
        examples = tuple(map(weights.pop, _EXAMPLE_ARRAYS))
        config = QualityTrainingConfig(
            **{name: value.item() for name, value in weights.items()}
        )
        return cls(spark.sparkContext.broadcast(examples), config)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The output contains vectors and labels, but no text."""
        save_weights(
            spark,
            path,
            dict(zip(_EXAMPLE_ARRAYS, self.examples.value)) | asdict(self.training),
        )

    def score(self, column: str = "text") -> Column:
        """Return the weighted mean label of each text's k nearest neighbors, including ties with the k-th.

        A text with no similar example, such as a null or empty one, gets the mean label of all examples. A
        model with no examples returns 0.5.
        """
        examples, config = self.examples, self.training

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            basis, vectors, labels = examples.value
            scores = [np.empty(0)]
            for chunk_slice in chunk_slices(texts):
                embeddings = _l2_normalize(
                    term_vectors(Texts.of(texts[chunk_slice])) @ basis
                )
                for start in range(0, len(embeddings), _INFERENCE_BATCH_SIZE):
                    scores.append(
                        score_by_neighbors(
                            embeddings[start : start + _INFERENCE_BATCH_SIZE]
                            @ vectors.T,
                            labels,
                            config,
                        )
                    )
            return pa.array(np.concatenate(scores))

        return quality_score(text_bytes(column))


def term_vectors(texts: Texts) -> np.ndarray:
    """Return one row of square-root term frequencies per text, with each feature group L2-normalized."""
    words = texts.words()
    word_hashes = texts.sketches(words)
    text_ids = segment_ids(words.offsets)
    is_repeat = np.zeros(len(text_ids), np.intp)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    boundary_classes = (
        _BYTE_CLASS[texts.data[words.starts]],
        _BYTE_CLASS[texts.data[words.ends - 1]],
    )
    word_shapes = np.ravel_multi_index(
        (
            *boundary_classes,
            np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts),
            is_repeat,
        ),
        _WORD_SHAPE_DIMS,
    )

    def vectorize(
        row_ids: np.ndarray, term_ids: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_terms + term_ids,
            minlength=(len(texts.offsets) - 1) * num_terms,
        )
        return _l2_normalize(np.sqrt(counts.reshape(-1, num_terms).astype(np.float32)))

    word_features = vectorize(
        text_ids, (word_hashes % _WORD_BUCKETS).astype(np.intp), _WORD_BUCKETS
    )
    return np.hstack(
        [
            word_features,
            vectorize(segment_ids(texts.offsets), texts.data, 256),
            vectorize(text_ids, word_shapes, np.prod(_WORD_SHAPE_DIMS)),
        ]
    )


def score_by_neighbors(
    similarities: np.ndarray, labels: np.ndarray, config: QualityTrainingConfig
) -> np.ndarray:
    """Compute a weighted k-NN score from each row of cosine similarities to the labelled vectors."""
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = -min(config.neighbours, len(labels))
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth, None], 1e-6
    )
    rows, neighbors = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(labels)
    )
    weights = similarities[rows, neighbors].astype(float) ** config.sharpness
    positive_weight, total_weight = (
        np.bincount(rows, values, len(similarities))
        for values in (weights * labels[neighbors], weights)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(similarities), labels.mean()),
        where=total_weight > 0,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _labelled_vectors(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    def vectorize(chunk: pa.RecordBatch) -> Columns:
        vectors = [vector.tobytes() for vector in term_vectors(Texts.of(chunk["text"]))]
        return {"draw": chunk["draw"], "label": chunk["label"], "vector": vectors}

    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(
        materialize(matched_labels.orderBy(F.xxhash64("doc_id")).limit(limit))
    )
    texts = docs.select("doc_id", text_bytes()).join(sampled_labels, "doc_id")
    texts = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text")
    # One ID can map to many distinct texts, so apply the limit again.
    return (
        map_texts(texts, vectorize, "draw long, label double, vector binary")
        .distinct()
        .orderBy("draw")
        .limit(limit)
    )
