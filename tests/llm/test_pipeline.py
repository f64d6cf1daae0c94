"""End-to-end tests that every stage's changes propagate to the packed sequences. The password is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from stocktide.llm import queries
from stocktide.llm.tables import materialize
from tests.llm.corpora import make_documents_table, make_edge_case_rows, generate_text
from tests.support.compare import collect_sorted_tuples

QUESTION = generate_text("question", 20)


def write_folder(data_dir, rows, labels):
    doc_ids, quality_labels = (
        pa.array(values, pa.int64()) for values in (labels, labels.values())
    )
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": quality_labels}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(100 + i, generate_text(100 + i, 80)) for i in range(12)]
    low_quality_rows = [
        (200 + i, generate_text(200 + i, 80).upper().replace(" ", "!! "))
        for i in range(9)
    ]
    texts_with_leaks = [
        f"{generate_text(301, 80)} {QUESTION}",
        f"{generate_text(302, 80)} secret=made-up-password",
    ]
    injected_rows = list(enumerate([clean_rows[0][1], *texts_with_leaks], start=300))
    labels = {
        doc_id: int(doc_id < 200) for doc_id, _ in clean_rows[1:] + low_quality_rows[1:]
    }
    data_dir = write_folder(
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + make_edge_case_rows(),
        labels,
    )

    docs = original_docs = queries.read_table(spark, data_dir, "documents")
    expected_ids = {
        doc_id for doc_id, _ in clean_rows + low_quality_rows + injected_rows
    }
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(dict(low_quality_rows)), {300}, {301}, set()]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, data_dir)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == original_docs.dtypes
        assert collect_sorted_tuples(
            docs.filter("doc_id BETWEEN 100 AND 400"), "doc_id"
        ) == [(doc_id,) for doc_id in sorted(expected_ids)]
    redacted_text = f"{generate_text(302, 80)} [REDACTED]"
    assert collect_sorted_tuples(docs.filter("doc_id = 302"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    piece_cols = "doc_id", "piece", "length", "ids_crc32"
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), *piece_cols
    ) == collect_sorted_tuples(queries.packing_layout(docs), *piece_cols)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [], {})).collect() == []
