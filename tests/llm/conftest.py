"""Fixtures for the training-data operator tests."""

from pathlib import Path

import pytest

from tests.llm.corpora import BENCHMARK_ITEMS, documents, make_edge_case_rows, read_rows


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use few shuffle partitions to reduce task overhead on these small tables."""
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd):
    return documents(spark, odd)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def odd_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    """Return the path to the smallest sample tables, which keep the brute-force references fast."""
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def small(small_dir):
    return read_rows(small_dir, "documents", "doc_id", "text")
