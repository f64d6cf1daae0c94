"""Tests for GRU gradients and language identification, including accuracy on held-out documents."""

import subprocess
import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stocktide.llm import queries
from stocktide.llm.gru import PAD, Network
from stocktide.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    sliding_mode,
    pooled_probabilities,
)
from stocktide.llm.texts import Texts
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support.compare import assert_same_rows, collect_sorted_tuples

SYLLABLES = {"hard": ["krt", "pt", "ska", "tik"], "soft": ["lu", "mö", "nei", "wa"]}
FAST_TRAINING = LanguageTrainingConfig(max_per_language=5, window=16, units=4, steps=30)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30, SYLLABLES["hard" if doc_id % 2 else "soft"]))
        for doc_id in range(20)
    ]
    docs = documents(spark, [*rows, (20, None), (21, "123"), (None, "no language")])
    language = F.get(F.lit(["soft", "hard"]), (docs.doc_id % 2).cast("int"))
    return LanguageModel.fit(docs.withColumn("lang", language), FAST_TRAINING)


@pytest.fixture
def network():
    return Network(
        *(
            weights.astype(float)
            for weights in Network.untrained(3, 2, np.random.default_rng(0))
        )
    )


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2], [2, 0], [0, PAD], [1, PAD]])
    classes = np.array([1, 0])

    def compute_loss():
        return -np.log(
            network.label(windows)[:, classes, [0, 1]][windows != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        perturbation = 1e-7 * np.random.default_rng(1).normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-4
        )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict_middle(*symbols):
        return network.label(np.array(symbols)[:, None])[1, 0, 0]

    assert (
        len({predict_middle(1, 2, 3), predict_middle(4, 2, 3), predict_middle(1, 2, 4)})
        == 3
    )
    assert predict_middle(1, 2, 3, PAD, PAD) == predict_middle(1, 2, 3)


def test_pooling_uses_every_byte_of_long_text(model):
    soft_text = generate_text(1, 3000, SYLLABLES["soft"])
    hard_text = generate_text(2, 9000, SYLLABLES["hard"])
    (probabilities,) = pooled_probabilities(
        model.network, model.window, Texts.of(pa.array([soft_text + hard_text]))
    )
    assert model.languages == ("hard", "soft")
    assert probabilities[0] == pytest.approx(
        len(hard_text) / len((soft_text + hard_text).encode()), abs=0.05
    )


def test_predict_handles_edge_cases(model, odd, odd_docs):
    predictions = model.predict(odd_docs).collect()
    expected = [(doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in odd]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_segment_splits_text_at_language_boundaries(spark, model):
    soft_text = generate_text(1, 80, SYLLABLES["soft"])
    hard_text = generate_text(2, 60, SYLLABLES["hard"])
    spans = (
        model.segment(
            documents(spark, [(1, f"{soft_text} {hard_text} {soft_text}")]), reach=30
        )
        .first()
        .spans
    )
    assert [span.lang for span in spans] == ["soft", "hard", "soft"]
    assert [span.start for span in spans] == pytest.approx(
        [0, len(soft_text), len(soft_text + hard_text)], abs=10
    )


def test_spans_fully_cover_texts_containing_letters(
    spark, model, odd, odd_docs, no_docs
):
    segmented_rows = model.segment(odd_docs).collect()
    assert all(
        [0, *(span.end for span in spans)][:-1] == [span.start for span in spans]
        for _, spans in segmented_rows
    )
    expected = [
        (doc_id, len(text) if any(map(str.isalpha, text or "")) else 0)
        for doc_id, text in odd
    ]
    assert_same_rows(
        [(doc_id, spans[-1].end if spans else 0) for doc_id, spans in segmented_rows],
        expected,
    )
    assert collect_sorted_tuples(model.segment(documents(spark, [(1, None)]))) == [
        (1, [])
    ]
    assert model.segment(no_docs).collect() == []


@pytest.mark.parametrize("reach", [0, 1, 4, 50])
def test_sliding_mode_respects_document_boundaries(reach):
    labels = np.random.default_rng(0).integers(3, size=40)
    offsets = np.array([0, 0, 1, 15, 15, 40])
    labels_by_doc = np.split(labels, offsets[1:-1])
    windows = [
        doc_labels[max(pos - reach, 0) : pos + reach + 1]
        for doc_labels in labels_by_doc
        for pos in range(len(doc_labels))
    ]
    assert sliding_mode(labels, offsets, reach).tolist() == [
        np.bincount(window).argmax() for window in windows
    ]


def test_save_and_load_preserves_predictions(spark, model, odd_docs, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert collect_sorted_tuples(
        LanguageModel.load(spark, f"{tmp_path}/model").predict(odd_docs)
    ) == collect_sorted_tuples(model.predict(odd_docs))


def test_udf_deserializes_without_library_installed(
    model, no_docs, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        type(no_docs),
        "mapInArrow",
        lambda df, function, schema: cloudpickle.dumps(function),
    )
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-E", "-c", unpickle_script],
        input=model.predict(no_docs),
        cwd=tmp_path,
        check=True,
    )


def test_handles_non_alphabetic_text_empty_training_set_and_empty_input(
    spark, model, no_docs
):
    docs = documents(spark, [(1, "12 + 3 🍷"), (2, "LUNEIWA")])
    assert collect_sorted_tuples(model.predict(docs), "doc_id", "lang_pred") == [
        (1, "und"),
        (2, "soft"),
    ]
    assert collect_sorted_tuples(LanguageModel.fit(no_docs).predict(docs)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert model.predict(no_docs).collect() == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    docs = queries.read_table(spark, sample_dir, "documents")
    masked_lang = F.when(docs.doc_id.isin(held_out_ids), "hidden").otherwise(docs.lang)
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")

    predictions = dict(
        collect_sorted_tuples(
            queries.language_predictions(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert (
        set(predictions) == held_out_ids
        and np.mean(
            [predictions[doc_id] == true_labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )
