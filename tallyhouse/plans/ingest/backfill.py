"""Backfill many files at once. Each file is an independent source, so lines are deduplicated only within a file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import union_all
from tallyhouse.plans.cleaning import lines
from tallyhouse.plans.ingest.deliveries import is_loadable, parse_files
from tallyhouse.plans.operations.ledger import FAILED, ROW_COUNT_COLUMNS, SUCCESS
from tallyhouse.plans.quality.checks import Thresholds, percentage_of_raw
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import released_afterwards, stage
from tallyhouse.sources.table import Table

# Table path and schema for each outcome, keyed by its row count column.
OUTCOME_TABLES = {
    "clean_rows": (
        "staging/file_lines",
        f"{lines.TYPED_SCHEMA}, copies bigint, later_rows array<bigint>",
    ),
    "rejected_rows": ("quarantine/invalid_file_lines", lines.INVALID_SCHEMA),
    "duplicate_rows": ("quarantine/duplicate_file_lines", lines.TYPED_SCHEMA),
}
_RUN_SCHEMA = """file_id bigint, status string, failure string, raw_rows bigint, clean_rows bigint,
    rejected_rows bigint, duplicate_rows bigint, warnings int"""


def route_records(
    records: DataFrame,
    source_col: str,
    write_lines: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Route raw records to the clean, rejected or duplicate table and aggregate the written rows by ``source_col``.

    ``write_lines`` takes an ``OUTCOME_TABLES`` key and the lines to write, and returns the written rows.
    """
    typed = stage(lines.parse_lines(records), "typed")
    accepted = lines.filter_accepted_lines(typed)
    clean = write_lines(
        "clean_rows", lines.deduplicate_with_counts(accepted, [source_col])
    )
    rejected, duplicates = run_in_parallel(
        records.sparkSession,
        lambda: write_lines("rejected_rows", lines.filter_invalid_lines(typed)),
        lambda: write_lines(
            "duplicate_rows", lines.find_duplicate_lines(accepted, clean, [source_col])
        ),
    )
    outputs = zip(OUTCOME_TABLES, (clean, rejected, duplicates))
    tagged = union_all(
        *(
            df.select(source_col, "line_amount", F.lit(name).alias("outcome"))
            for name, df in outputs
        )
    )
    outcome = F.col("outcome")
    return tagged.groupBy(source_col).agg(
        F.count("*").alias("raw_rows"),
        *(F.count_if(outcome == name).alias(name) for name in OUTCOME_TABLES),
        coalesce_zero(
            F.sum(F.when(outcome == "clean_rows", F.col("line_amount")))
        ).alias("net_sales"),
    )


@released_afterwards()
def backfill(
    files: DataFrame, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Load every delivered file, write its lines with their ``file_id``, and return one stored run record per file."""
    spark = files.sparkSession

    def write_lines(outcome: str, df: DataFrame) -> DataFrame:
        path, schema = OUTCOME_TABLES[outcome]
        return (
            Table(spark, f"{folder}/{path}", f"file_id bigint, {schema}")
            .replace(df)
            .read()
        )

    parsed = parse_files(files)
    totals = route_records(parsed.records(), "file_id", write_lines)
    file_metrics = parsed.verdicts.join(totals, "file_id", "left").fillna(
        0, list(ROW_COUNT_COLUMNS)
    )
    runs_table = Table(spark, f"{folder}/metadata/backfill_runs", _RUN_SCHEMA)
    return runs_table.replace(_build_run_records(file_metrics, thresholds)).read()


def _build_run_records(file_metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    failure_reason = (
        F.when(~is_loadable(), F.col("file_status"))
        .when(F.col("raw_rows") < thresholds.minimum_valid_rows, "NO_ROWS")
        .when(F.col("clean_rows") < thresholds.minimum_valid_rows, "NO_VALID_ROWS")
    )
    max_percentages = {
        "rejected_rows": thresholds.maximum_rejected_percentage,
        "duplicate_rows": thresholds.maximum_duplicate_percentage,
    }
    warning_count = sum(
        (percentage_of_raw(count_col) > limit).cast("int")
        for count_col, limit in max_percentages.items()
    )
    succeeded = F.col("failure").isNull()
    return file_metrics.withColumns(
        {"failure": failure_reason, "warnings": warning_count}
    ).select(
        "file_id",
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
        "failure",
        *(
            F.when(succeeded, F.col(name)).alias(name)
            for name in (*ROW_COUNT_COLUMNS, "warnings")
        ),
    )
