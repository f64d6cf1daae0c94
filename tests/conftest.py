"""Shared test fixtures."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from stocktide.folder import Folder
from stocktide.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.sources import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving, which must not affect any result."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables at a scale factor large enough to exercise every rule."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, NaNs, ties, boundary dates and hot keys."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write source tables that are all empty except for the sites."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes a source directory from lists of rows keyed by table name."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at_commit():
    """Return a context manager that simulates a crash by failing the nth and later commits across all tables."""

    @contextmanager
    def fail_from_commit(commit_number):
        commit_counter = count(1)
        original_create_text = Folder.create_text

        def failing_create_text(directory, name, text):
            if next(commit_counter) >= commit_number:
                raise InterruptedError("stopped for the test")
            original_create_text(directory, name, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return fail_from_commit
