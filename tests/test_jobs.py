"""Check each built-in job against its reference SQL, where one exists, on sample and edge-case tables."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablehaul import jobs
from tests.expected import assert_matches_sql


def find_jobs():
    """Yield each job ``some_name`` with the ``SOME_NAME`` query from its sibling ``_sql`` module, or None if absent."""
    for module_info in pkgutil.iter_modules(jobs.__path__, "tablehaul.jobs."):
        for name, job in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if job.__module__ == module_info.name and list(
                job.__annotations__.values()
            ) == [SparkSession, str, DataFrame]:
                yield job, getattr(
                    import_module(f"{module_info.name}_sql"), name.upper(), None
                )


JOBS = dict(find_jobs())


def compare(spark, job, data_dir):
    assert_matches_sql(job(spark.newSession(), data_dir), JOBS[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs are dominated by single-threaded query planning."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        data_dir = request.getfixturevalue(case["tables"])
        futures[case["job"], case["tables"]] = pool.submit(
            compare, spark, case["job"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_only_estimate_jobs_lack_reference_sql():
    assert {job.__module__ for job, sql in JOBS.items() if sql is None} == {
        "tablehaul.jobs.estimates"
    }


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
@pytest.mark.parametrize("job", [job for job, sql in JOBS.items() if sql])
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
