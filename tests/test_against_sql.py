"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.tables import assert_same_rows, run_sql
from touchline.cli import jobs
from touchline.plans.sql import sql_files

JOBS = {name: job for name, job in jobs().items() if name in sql_files()}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Yield a future for each selected job. Jobs run concurrently because they mostly wait on inputs this small."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(data_dir, results, name):
    actual = results[name].result()
    expected = run_sql(name, data_dir)
    assert actual.column_names == list(expected[0])
    assert_same_rows(actual.to_pylist(), expected)
