"""Entry points for a scheduler or ``spark-submit``. The exit code is non-zero if a load or a health check fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from tallyhouse.errors import DataQualityError
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.quality.checks import Thresholds, health
from tallyhouse.plans.refresh.job import refresh
from tallyhouse.plans.refresh.sources import ArchivedVersion, CsvSource
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.plans.reports.published import TABLE_REPORTS, WAREHOUSE_REPORTS, report
from tallyhouse.plans.reports.standard import net_sales_for_year
from tallyhouse.session import start_session

logger = logging.getLogger("tallyhouse")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return options.command(spark or start_session(), options) or 0
    except (DataQualityError, FileNotFoundError) as error:
        print(json.dumps({"status": "FAILED", "error_message": str(error)}))
        return 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files into a warehouse and print the run summary."""
    summary = refresh(
        Warehouse(spark, options.warehouse),
        CsvSource(options.source),
        _build_thresholds(options),
    )
    print(json.dumps(asdict(summary)))


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll a warehouse back to an archived source version and print the run summary."""
    summary = refresh(
        Warehouse(spark, options.warehouse),
        ArchivedVersion(options.version),
        _build_thresholds(options),
    )
    print(json.dumps(asdict(summary)))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a warehouse's tables, which go by names like warehouse.fact_sales."""
    Warehouse(spark, options.warehouse).register()
    spark.sql(options.statement).show(options.rows, truncate=False)


def _quality(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the stored quality report for a run."""
    report_df = Warehouse(spark, options.warehouse).quality.open_report(options.run_id)
    if (report_row := report_df.selectExpr("to_json(struct(*))").first()) is None:
        raise FileNotFoundError(
            f"{options.warehouse} has no quality report of {options.run_id}."
        )
    print(report_row[0])


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rerun the quality checks on the stored tables."""
    checks = health(
        Warehouse(spark, options.warehouse).tables(options.run_id),
        _build_thresholds(options),
    ).collect()
    print(
        json.dumps(
            {"status": checks[0].status, "checks": [check.asDict() for check in checks]}
        )
    )
    return int(checks[0].status != "PASS")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a report on a warehouse."""
    report(Warehouse(spark, options.warehouse), options.name, options.run_id).show(
        options.rows, truncate=False
    )


def _year(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one year's monthly net sales."""
    monthly_sales_df = net_sales_for_year(
        Warehouse(spark, options.warehouse).tables(options.run_id), options.year
    )
    if options.explain:
        monthly_sales_df.explain("formatted")
    monthly_sales_df.show(truncate=False)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job on a directory of input tables and show the first rows of its result."""
    job = discover_jobs()[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, options.data, **({"out_dir": options.out} if accepts_out_dir else {})
    )
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.schema(result_df.schema).parquet(options.save)
    result_df.show(options.rows, truncate=False)


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (_refresh, _restore, _check, _quality, _report, _sql, _year, _job):
        commands[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        commands[command].set_defaults(command=command)

    for command in commands.keys() - {_job}:
        commands[command].add_argument("warehouse", help="the warehouse's root folder")
    for command in (_check, _report, _year):
        commands[command].add_argument(
            "--run-id", help="read this run's tables and not the published ones"
        )
    for command in (_refresh, _restore, _check):
        for field in fields(Thresholds):
            flag = "--" + field.name.replace("_", "-")
            commands[command].add_argument(
                flag, type=type(field.default), default=field.default, metavar="N"
            )
    for command in (_report, _sql, _job):
        commands[command].add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )

    commands[_refresh].add_argument(
        "source", help="a CSV file, a folder of them or a glob pattern"
    )
    commands[_restore].add_argument(
        "version", help="the twelve digits of the source version"
    )
    commands[_quality].add_argument("run_id")
    commands[_sql].add_argument("statement")
    commands[_report].add_argument("name", choices=[*TABLE_REPORTS, *WAREHOUSE_REPORTS])
    commands[_year].add_argument("year", type=int)
    commands[_year].add_argument(
        "--explain", action="store_true", help="also print Spark's plan"
    )
    commands[_job].add_argument(
        "name",
        choices=list(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    commands[_job].add_argument("data", help="the folder of input tables")
    commands[_job].add_argument(
        "--out", help="where a job that stores tables keeps them"
    )
    commands[_job].add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    return parser
