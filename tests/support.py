"""Helpers for building test input and inspecting job execution."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import folders
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.inputs import SCHEMAS, input_path
from tallyhouse.sources.table import create_local_dataframe

# Disable automatic broadcast joins, keep multiple shuffle partitions, and use a time zone with daylight saving time.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

CRASH_POINTS = ("before", "during", "after")


@contextmanager
def crashing(point: str, commit: int) -> Iterator[None]:
    """Inject a failure before, during or after writing the given commit's record, and expect the block to raise it."""
    original_add = CommitLog.add

    def add_with_failure(log: CommitLog, commit_number: int, record: dict) -> None:
        if commit_number != commit or point == "after":
            original_add(log, commit_number, record)
        elif point == "during":
            folders.write_text(log.spark, f"{log.folder}/_draft-torn", '{"tables": {')
        if commit_number == commit:
            raise OSError("died at the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="died at the commit"
    ):
        patch.setattr(CommitLog, "add", add_with_failure)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written in the block, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        plans.append(
            df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield plans


def extract_shuffles(*plans: str) -> list[str]:
    """Return the input columns and partitioning of each shuffle in the given plans."""
    return [
        exchange
        for plan in plans
        for exchange in re.findall(r"^\(\d+\) Exchange\n(.*\n.*)", plan, re.MULTILINE)
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_selected_jobs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    jobs: Mapping[str, Callable],
    data_dir: str,
) -> dict[str, Future]:
    """Concurrently run the jobs given by the ``name`` parameter of the module's selected tests. Return their futures."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs[name])
            for name in job_names
        }


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_feed_rows(*overrides: Mapping[str, object]) -> list[dict]:
    """Build one numbered feed row per mapping of overrides, using valid defaults for the other columns."""
    defaults = {
        "invoice_no": "1001",
        "stock_code": "A1",
        "description": "Red mug",
        "quantity": "2",
        "invoice_date": "2011-03-04 09:15:00",
        "unit_price": "2.50",
        "customer_id": "501.0",
        "country": "France",
        "arrived_at": parse_utc("2011-03-04 10:00"),
    }
    return [
        {"source_row_number": i, **defaults, **override}
        for i, override in enumerate(overrides, start=1)
    ]


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def feed(spark: SparkSession, *overrides: Mapping[str, object]) -> DataFrame:
    return make_input_df(spark, "invoice_feed", make_feed_rows(*overrides))


def write_input(
    folder: Path, table_name: str, rows: Sequence[Mapping], part: int | None = None
) -> str:
    """Write an input table as a single Parquet file, or add a numbered part file to its directory."""
    path = Path(input_path(str(folder), table_name))
    file = path if part is None else path / f"part-{part}.parquet"
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        file,
    )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of every file under a folder, keyed by path."""
    files = Path(str(folder).removeprefix("file:")).rglob("*")
    return {str(file): file.stat().st_mtime_ns for file in files if file.is_file()}


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
