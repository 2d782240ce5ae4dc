import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.governance.masking import SECRET_CONF_KEY
from tallyhouse.sql_specs import find_sql_files
from tests.comparison import assert_columns, load_documented_schemas
from tests.support import configured, run_selected_jobs


@pytest.fixture(scope="module")
def results(request, spark, small_data):
    with configured(spark, {SECRET_CONF_KEY: "made up for the test"}):
        return run_selected_jobs(request, spark, discover_jobs(), small_data)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in find_sql_files()]
)
def test_job_without_sql_spec_matches_documented_schema(results, name):
    assert_columns(results[name].result(), load_documented_schemas()[name])


def test_job_runs_from_cli(spark, odd_data, tmp_path):
    output_dir = tmp_path / "out"
    result_path = tmp_path / "result"
    assert (
        main(
            [
                "job",
                "run_ledger",
                odd_data,
                "--out",
                str(output_dir),
                "--save",
                str(result_path),
            ],
            spark,
        )
        == 0
    )
    assert (
        pq.read_table(result_path).num_rows
        == pq.read_table(output_dir / "metadata/etl_runs").num_rows
        > 0
    )
