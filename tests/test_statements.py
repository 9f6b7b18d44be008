"""Check job results against their reference SQL queries, for every job that has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    changed_settings,
    with_batch_bytes,
)
from tests.statements import REFERENCE_QUERIES

# Scenario name -> (data directory fixture, Spark session config, streaming batch size in bytes).
SCENARIOS = {
    "shop data": ("medium_dir", {}, 200_000),
    "awkward rows in partitions, as if large": (
        "partitioned_dir",
        LARGE_DATA_CONFIG,
        1,
    ),
    "empty tables": ("empty_dir", {}, 200_000),
}
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module", params=SCENARIOS)
def scene(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, scene):
    """Yield a mapping from each selected job to the future of its SQL comparison.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    fixture_name, spark_config, batch_bytes = SCENARIOS[scene]
    data_dir = request.getfixturevalue(fixture_name)
    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]

    def compare_with_reference(job):
        result_df = with_batch_bytes(job, batch_bytes)(spark, data_dir)
        return assert_matches_sql(result_df, REFERENCE_QUERIES[job], data_dir)

    with changed_settings(spark, spark_config), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        jobs = [case["job"] for case in cases if case["scene"] == scene]
        yield {job: pool.submit(compare_with_reference, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(comparisons, scene, job):
    assert comparisons[job].result() or scene == "empty tables"
