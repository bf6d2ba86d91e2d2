"""Test every job that has reference SQL against it on supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_jobs_with_reference_sql,
)

JOBS = get_jobs_with_reference_sql()
JOBS_REQUIRING_EXPORT = ("bronze_ingest", "csv_scan", "csv_to_gold_refresh")


def check(spark, name, folder):
    job, sql = JOBS[name]
    result_df = job(spark, folder)
    assert_matches_sql(result_df, sql, folder)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected checks concurrently, since one job on small tables leaves cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(outcomes, name, tables):
    future = outcomes[name, tables]
    if tables == "empty_dir" and name in JOBS_REQUIRING_EXPORT:
        with pytest.raises(ValueError, match="no data rows"):
            future.result()
    else:
        future.result()
