"""Test k-nearest-neighbor quality scoring against brute-force cosine ranking and held-out labels."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocktide.llm import queries
from stocktide.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    term_vectors,
    score_by_neighbors,
)
from stocktide.llm.texts import Texts
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support.compare import collect_sorted_tuples
from tests.support.sources import columns


def test_neighbor_votes_are_weighted_by_similarity_and_include_ties():
    cosines = np.array([[0.9, 0.3, 0.3, 0.1], [-0.5, 0.0, -0.1, 0.0]])
    scores = score_by_neighbors(
        cosines,
        np.array([1.0, 0.0, 0.0, 0.0]),
        QualityTrainingConfig(neighbours=2, sharpness=1),
    )
    assert scores == pytest.approx([0.9 / 1.5, 0.25])


def test_edge_case_scores_match_brute_force_knn(spark, odd, odd_docs):
    label_rows = [
        (7, 1),
        (8, 1),
        (8, 0),
        (9, 1),
        (12, 0),
        (13, 0),
        (14, 0),
        (40, 0),
        (43, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    config = QualityTrainingConfig(dimensions=5, neighbours=3)
    model = QualityModel.fit(odd_docs, labels_df, config)
    basis, vectors, train_labels = model.examples.value
    assert sorted(train_labels) == [
        0,
        0,
        0,
        0,
        0.5,
        0.5,
        1,
        1,
    ] and basis.T @ basis == pytest.approx(np.eye(5), abs=1e-5)

    scored_rows = odd_docs.select("text", model.score()).collect()
    assert len(scored_rows) == len(odd)
    for text, score in scored_rows:
        (embedding,) = term_vectors(Texts.of(pa.array([text or ""]))) @ basis
        neighbors = sorted(zip(vectors @ embedding, train_labels), reverse=True)[:3]
        weights = [
            float(similarity) ** config.sharpness * (similarity > 0)
            for similarity, _ in neighbors
        ]
        expected = (
            np.average([label for _, label in neighbors], weights=weights)
            if text
            else train_labels.mean()
        )
        assert score == pytest.approx(expected, abs=1e-4)


def test_max_examples_is_enforced_with_duplicate_doc_ids(spark):
    docs_df = documents(spark, [(i % 2 * i, generate_text(i, 9)) for i in range(40)])
    model = QualityModel.fit(
        docs_df,
        columns(spark, doc_id=[0, 1, 3], quality=[1, 0, 1]),
        QualityTrainingConfig(max_examples=4),
    )
    assert len(model.examples.value[1]) == 4


def test_handles_empty_training_set_and_empty_input(spark, odd_docs, no_docs):
    model = QualityModel.fit(no_docs, columns(spark, doc_id=[1], quality=[1]))
    assert collect_sorted_tuples(odd_docs.select(model.score()).distinct()) == [(0.5,)]
    assert no_docs.select(model.score()).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 5 == 0
    }
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_quality = F.when(
        labels_df.doc_id.isin(held_out_ids), 1 - labels_df.quality
    ).otherwise(labels_df.quality)
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    predictions = dict(
        collect_sorted_tuples(
            queries.quality_scores(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in held_out_ids
                    if true_labels[doc_id] == label
                ]
            )
            > 0.9
        )


def test_save_and_load_preserves_scores(spark, odd_docs, tmp_path):
    labels_df = spark.range(7, 20).selectExpr("id AS doc_id", "id % 2 AS quality")
    fitted = QualityModel.fit(odd_docs, labels_df, QualityTrainingConfig(neighbours=3))
    fitted.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded.training == fitted.training
    assert all(
        before == after
        for before, after in odd_docs.select(fitted.score(), loaded.score()).collect()
    )
