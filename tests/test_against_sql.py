"""Check that every job with a SQL spec matches the result of running that SQL in DuckDB."""

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.sql_specs import load_sql, find_sql_files
from tests.comparison import (
    assert_columns,
    assert_same_rows,
    load_documented_schemas,
    run_sql,
)
from tests.support import run_selected_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in find_sql_files()]
ORDERED_JOBS = {
    "monthly_net_sales",
    "net_sales_for_year",
    "top_products",
    "country_ranking",
    "sales_and_returns",
    "quality_trend",
}


@pytest.fixture(scope="module")
def results(request, spark, each_data):
    return run_selected_jobs(request, spark, JOBS, each_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_spec(each_data, results, name):
    expected = run_sql(each_data, load_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected, ordered=name in ORDERED_JOBS)
    assert_columns(results[name].result(), load_documented_schemas()[name])
