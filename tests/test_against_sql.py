"""Check every job that has reference SQL against that query's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stocktide import catalog
from tests.support.compare import assert_matches_sql

JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if catalog.get_reference_sql(job)
}
SOURCES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because jobs this small leave most cores idle."""
    source_dirs = {
        fixture_name: request.getfixturevalue(fixture_name) for fixture_name in SOURCES
    }

    def compare(name, tables):
        job, source_dir = JOBS[name], source_dirs[tables]
        return assert_matches_sql(
            job(spark, source_dir), source_dir, catalog.get_reference_sql(job)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SOURCES)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert (
        row_count > 0 or tables == "empty_dir"
    ), "the tables give this job nothing to show"
