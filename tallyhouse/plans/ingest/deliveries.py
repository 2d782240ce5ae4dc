"""Validate and parse delivered CSV files, represented as rows with their bytes in ``file_content``.

Each file is validated independently in the task that scans it, so a bad file never blocks the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.functions.parsing import with_optimizer_barrier
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.inputs import RAW_COLUMNS, SOURCE_HEADER
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.table import Table

OK = "OK"
MISSING = "MISSING"
DRIFT = "DRIFT"
MALFORMED = "MALFORMED"

DELIVERY_ORDER = ("delivered_at", "file_id")
REJECTED_FILES_SCHEMA = "file_id bigint, source_path string, file_status string"


def is_loadable() -> Column:
    return F.col("file_status") == OK


def has_expected_header() -> Column:
    """Check whether the header matches the expected column names, including order and case. Never null."""
    return _header_fields().eqNullSafe(F.lit(list(SOURCE_HEADER)))


def audit_headers(files: DataFrame) -> DataFrame:
    """Return each file's ``|``-delimited header, its field count and whether it matches the expected header."""
    column_names = F.col("names")
    return files.select("file_id", _header_fields().alias("names")).select(
        "file_id",
        F.array_join(column_names, "|").alias("header"),
        F.array_size(column_names).alias("field_count"),
        column_names.eqNullSafe(F.lit(list(SOURCE_HEADER))).alias("matches"),
    )


def triage(files: DataFrame) -> DataFrame:
    """Validate each file and add ``file_status``, plus ``records`` and ``record_count`` for loadable files.

    The status is ``MISSING`` for null content, ``DRIFT`` for an unexpected header, and ``MALFORMED``
    for invalid UTF-8, invalid quoting or a record that does not have exactly eight fields.
    """
    body = F.regexp_replace(F.try_validate_utf8(_file_text()), r"\A[^\n]*+", "")
    parsed = with_optimizer_barrier(
        _fits=has_expected_header(),
        records=csv_text.split_records(body, len(RAW_COLUMNS)),
    )
    records = F.col("records")
    status = (
        F.when(F.col("file_content").isNull(), MISSING)
        .when(~F.col("_fits"), DRIFT)
        .when(records.isNull() | F.array_contains(records, ""), MALFORMED)
        .otherwise(OK)
    )
    validated = (
        files.select("*", parsed).withColumn("file_status", status).drop("_fits")
    )
    validated = validated.withColumn("records", F.when(is_loadable(), records))
    return validated.withColumn("record_count", F.array_size(records).cast("bigint"))


def read_records(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode loadable files into records: ``passthrough_cols``, a 1-based row number per file and the raw text fields."""
    return _split_fields(
        validated.select(
            *passthrough_cols, F.posexplode("records").alias("position", "record")
        ),
        passthrough_cols,
    )


@dataclass(frozen=True)
class ParsedFiles:
    """Result of :func:`parse_files`. ``verdicts`` is the :func:`triage` output without file contents or records."""

    verdicts: DataFrame
    _records: DataFrame

    def records(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return the records of all loadable files, inner-joined to ``selected_files`` on ``file_id`` if given."""
        if selected_files is None:
            return _split_fields(self._records, ["file_id"])
        return _split_fields(
            lookup(self._records, selected_files, "file_id", "inner"),
            selected_files.columns,
        )


def parse_files(files: DataFrame) -> ParsedFiles:
    """Parse every file once and stage the output, for jobs that need validation results before reading records."""
    validated = triage(files).drop("file_content")
    validation_result = F.struct(
        *(name for name in validated.columns if name != "records")
    )
    records = validated.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    # Store each file's validation result with its first record, or on its own row if the file has no records.
    first_row_result = F.when(
        F.coalesce("position", F.lit(0)) == 0, validation_result
    ).alias("verdict")
    staged = stage(
        records.select("file_id", "position", "record", first_row_result), "parsed"
    )
    return ParsedFiles(
        staged.dropna(subset="verdict").select("verdict.*"),
        staged.drop("verdict").dropna(),
    )


def rejected_files_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/quarantine/refused_files", REJECTED_FILES_SCHEMA)


def _split_fields(records: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    row_number = (F.col("position").cast("bigint") + 1).alias("source_row_number")
    fields = records.select(
        *passthrough_cols,
        row_number,
        csv_text.split_fields(F.col("record")).alias("fields"),
    )
    return fields.select(
        *passthrough_cols,
        "source_row_number",
        *csv_text.extract_field_values(F.col("fields"), RAW_COLUMNS),
    )


def _file_text() -> Column:
    return F.col("file_content").cast("string")


def _header_fields() -> Column:
    return csv_text.parse_header(F.substring_index(_file_text(), "\n", 1))
