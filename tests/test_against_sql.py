"""Check that each job with a reference SQL file returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketlake.cli import discover_jobs
from docketlake.plans.specs import sql_files, build_sql
from tests.support import assert_rows_equal, collect_rows, run_duckdb_query


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because one job cannot use all cores on small tables."""

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        result = discover_jobs()[name](spark, data_dir)
        return result.columns, collect_rows(result)

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name in sql_files()]
)
def test_job_matches_reference_sql(data_dir, results, name):
    expected_columns, expected_rows = run_duckdb_query(build_sql(name), data_dir)
    columns, rows = results[name].result()
    assert expected_rows
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)
