"""Tests that each job with an SQL definition returns exactly the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldpost.definitions import list_definition_files, load_sql_definition
from fieldpost.jobs import JOBS
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, write_tables

DEFINED_JOBS = [name for name in JOBS if name in list_definition_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, awkward_tables, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since one job on small tables leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(name, value)
    inputs = {
        "sample": (spark, tables),
        "awkward": (cluster_like_session, awkward_tables),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(data, name):
        session, tables_dir = inputs[data]
        assert_matches_sql(
            JOBS[name](session, tables_dir), tables_dir, load_sql_definition(name)
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(comparisons, data, name):
    comparisons[data, name].result()
