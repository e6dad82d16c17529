"""Tests comparing each job's output with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tracetide.plans import get_all_jobs

JOBS = get_all_jobs()
WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="class")
def comparisons(spark, request, tmp_path_factory):
    """Submit the selected comparisons and yield their futures, keyed by job name and dataset.

    The comparisons run concurrently because each spends most of its time waiting on small Spark stages.
    """

    def submit_comparison(name, data):
        job = JOBS[name]
        data_dir = request.getfixturevalue(data)
        saves_results = "results_dir" in (job.__kwdefaults__ or {})
        job_kwargs = (
            {"results_dir": str(tmp_path_factory.mktemp(name))} if saves_results else {}
        )
        return pool.submit(
            lambda: assert_matches_sql(
                job(spark, data_dir, **job_kwargs), data_dir, get_reference_sql(job)
            )
        )

    pool = ThreadPoolExecutor(4)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    yield {(case["name"], case["data"]): submit_comparison(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("name", WITH_SQL)
    @pytest.mark.parametrize("data", ["small_dir", "hostile_dir", "empty_dir"])
    def test_job_matches_reference_sql(self, comparisons, name, data):
        comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - set(WITH_SQL) - {"approx_metric_quantiles"})
)
def test_job_without_sql_returns_no_rows_for_empty_trace(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
