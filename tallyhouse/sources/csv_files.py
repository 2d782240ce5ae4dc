"""Read CSV files of any size as raw records with sequential row numbers.

The files are read as text lines, which Spark splits across tasks. A record's row number is its position
in its split plus the sizes of the preceding splits, so numbering needs no shuffle. Only the lines of
multiline records are shuffled for reassembly, and a record may span any number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions import csv_text
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import (
    running_maxima,
    running_sums,
    with_bounded_window_columns,
)
from tallyhouse.sources import folders
from tallyhouse.sources.inputs import RAW_COLUMNS, SOURCE_HEADER
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.table import create_local_dataframe


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the files matching a file path, folder or glob pattern."""
    files = spark.read.text(path).inputFiles() if folders.matches(spark, path) else []
    if not files:
        raise FileNotFoundError(f"There is no source file at {path}.")
    return files


def read_csv_source(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight string columns and add ``source_row_number`` (1 to N, ordered by file name, then position).

    Raises :class:`DataQualityError` if any file has an unexpected header or a malformed record.
    """
    files = list_files(spark, path)
    lines = stage(_read_lines(spark, path), "lines", "zstd")
    splits = stage(_describe_splits(lines), "splits")
    header_count, partial_count, line_count = splits.select(
        F.count("header_line"), F.sum("partial_lines"), F.sum("lines")
    ).first()
    if header_count < len(files):
        invalid_file = _find_file_without_header(files, splits)
        raise DataQualityError(
            f"{invalid_file} does not start with the header {','.join(SOURCE_HEADER)}."
        )

    numbered_df = _number_lines(lines, splits)
    records = (
        _merge_multiline_records(numbered_df, line_count)
        if partial_count
        else numbered_df.dropna(subset="number")
    )
    row_number = F.col("number").alias("source_row_number")
    fields_df = records.select(
        row_number,
        csv_text.split_fields(_strip_trailing_cr(F.col("value"))).alias("fields"),
    )
    return fields_df.select(
        "source_row_number",
        *csv_text.extract_field_values(F.col("fields"), RAW_COLUMNS),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its split, two IDs that are consecutive within the split, and a partial-record flag."""
    text = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        # This ID increments only when evaluated, so it skips empty lines.
        F.when(~_is_empty(text), F.monotonically_increasing_id()).alias("filled_line"),
        (~_is_empty(text) & ~_is_complete_record(text)).alias("is_partial"),
        text,
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Summarize each split: line counts, last line IDs, the line ID of a valid header, and the partial-line count."""
    header_names = csv_text.parse_header(F.min_by("value", "line"))
    has_header = (F.col("split") == 0) & header_names.eqNullSafe(
        F.lit(list(SOURCE_HEADER))
    )
    return lines.groupBy("file", "split").agg(
        F.count("line").alias("lines"),
        (F.count("filled_line") - has_header.cast("int")).alias("filled_lines"),
        F.max("line").alias("last_line"),
        F.max("filled_line").alias("last_filled_line"),
        F.when(has_header, F.min("line")).alias("header_line"),
        F.count_if("is_partial").alias("partial_lines"),
    )


def _find_file_without_header(files: Sequence[str], splits: DataFrame) -> str:
    """Return the first path without the expected header. Uses the file list because an empty file has no split."""
    path = _uri_to_path("file").alias("path")
    paths_df = create_local_dataframe(
        splits.sparkSession, [{"file": file} for file in files], "file string"
    ).select(path)
    return (
        paths_df.subtract(splits.dropna(subset="header_line").select(path))
        .select(F.min("path"))
        .first()[0]
    )


def _number_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Drop headers and number lines across all splits: ``line`` counts every line, ``number`` only non-empty ones."""
    line_counts = {
        "lines_so_far": F.col("lines"),
        "filled_so_far": F.col("filled_lines"),
    }
    cumulative_df = running_sums(
        splits, [], [_uri_to_path("file"), "split"], **line_counts
    )
    offset_exprs = (
        "lines_so_far - last_line AS line_shift",
        "filled_so_far - last_filled_line AS shift",
    )
    offsets_df = stage(
        cumulative_df.selectExpr("file", "split", "header_line", *offset_exprs),
        "shifts",
    )
    body_df = lookup(lines, offsets_df, ["file", "split"]).filter(
        "NOT line <=> header_line"
    )
    return body_df.selectExpr(
        "file",
        "line + line_shift AS line",
        "filled_line + shift AS number",
        "is_partial",
        "value",
    )


def _merge_multiline_records(lines: DataFrame, line_count: int) -> DataFrame:
    """Reassemble and renumber records from ``line_count`` numbered lines, some of which end inside a quoted value."""
    annotated_df = _with_preceding_span(
        lines, stage(_find_multiline_spans(lines), "spans"), line_count
    )
    in_span = F.coalesce(F.col("line") <= F.col("last"), F.lit(False))
    row_number = F.when(in_span, F.col("last_number")).otherwise(
        F.col("number")
    ) - F.coalesce("joined", F.lit(0))
    annotated_df = annotated_df.withColumns(
        {"number": row_number, "is_spanned": in_span}
    )
    fragments = stage(annotated_df.filter("is_spanned OR is_partial"), "pieces")
    _validate_field_counts(fragments)
    sorted_values = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    merged_df = fragments.groupBy("number").agg(
        F.array_join(sorted_values, "\n").alias("value")
    )
    return (
        annotated_df.filter("NOT is_spanned AND number IS NOT NULL")
        .select(*merged_df.columns)
        .union(merged_df)
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find each multiline record's ``first`` and ``last`` line; ``joins`` counts its non-empty continuation lines.

    Only lines that could open or close a quoted value affect the quote state. A line that can do
    only one of the two sets the state; a line that could do both toggles it. Every file
    starts outside quotes.
    """
    text = F.col("value")
    opens = F.col("opens")
    closes = F.col("closes")
    transitions = lines.filter(text.contains('"')).withColumns(
        {
            "opens": csv_text.opens_multiline_record(text),
            "closes": csv_text.closes_multiline_record(text),
        }
    )
    transitions = stage(transitions.filter(opens | closes).drop("value"), "quotes")
    transitions = running_sums(
        transitions, ["file"], ["line"], flips=(opens & closes).cast("int")
    )
    known_state = F.when(
        opens != closes,
        F.struct("line", (opens.cast("int") + F.col("flips")).alias("parity")),
    )
    transitions = running_maxima(transitions, ["file"], ["line"], settled=known_state)
    in_quotes = (F.coalesce("settled.parity", F.lit(0)) + F.col("flips")) % 2
    transitions = transitions.select(
        "file", "line", "number", (1 - in_quotes).alias("outside")
    )
    transitions = running_sums(transitions, ["file"], ["line"], ended=F.col("outside"))
    spans = transitions.groupBy("file", F.col("ended") - F.col("outside")).agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        F.max("number").alias("last_number"),
        (F.max("number") - F.min("number")).alias("joins"),
        F.max("outside").alias("closed"),
    )
    # A quote left open at the end of a file produces no span, so its line is reported as malformed.
    return spans.filter("closed = 1 AND first < last").select(
        "first", "last", "last_number", "joins"
    )


def _with_preceding_span(
    lines: DataFrame, spans: DataFrame, line_count: int
) -> DataFrame:
    """Join each line to the latest span starting at or before it; ``joined`` is the running total of ``joins``.

    The range join bins lines into as many blocks as there are spans, so the lookup table has about two rows per span.
    """
    block_size = line_count // max(spans.count(), 1) + 1
    cumulative_df = running_sums(
        spans.withColumn("source", F.lit(0)),
        ["source"],
        ["first"],
        joined=F.col("joins"),
    )
    ranges_df = with_bounded_window_columns(
        cumulative_df,
        ["source"],
        ["first"],
        until=F.lead("first", default=line_count + 1).over,
    )
    blocks = F.explode(
        F.expr(f"sequence(first div {block_size}, (until - 1) div {block_size})")
    ).alias("block")
    lookup_df = stage(
        ranges_df.select(blocks, "first", "last", "until", "last_number", "joined"),
        "stretches",
    )
    binned_df = lines.withColumn("block", F.expr(f"line div {block_size}"))
    return lookup(
        binned_df,
        lookup_df,
        "block",
        condition=F.expr("first <= line AND line < until"),
    )


def _validate_field_counts(fragments: DataFrame) -> None:
    """Validate each record's field count line by line, so distant stray quotes never pull a huge span into one task."""
    opening_quote = F.when(F.col("is_spanned") & (F.col("line") > F.col("first")), '"')
    closing_quote = F.when(F.col("line") < F.col("last"), '"')
    balanced_line = _strip_trailing_cr(
        F.concat_ws("", opening_quote, "value", closing_quote)
    )
    comma_count = F.when(
        F.is_valid_utf8("value"), csv_text.count_fields(balanced_line) - 1
    )
    records = fragments.groupBy("file", "number").agg(
        F.sum(F.coalesce(comma_count, F.lit(len(RAW_COLUMNS)))).alias("commas")
    )
    invalid_df = records.filter(F.col("commas") != len(RAW_COLUMNS) - 1).withColumn(
        "path", _uri_to_path("file")
    )
    if malformed := invalid_df.orderBy("number").first():
        raise DataQualityError(
            f"Record {malformed.number} of the source, in {malformed.path}, "
            f"is not UTF-8 text with {len(RAW_COLUMNS)} well-quoted fields."
        )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _is_complete_record(line: Column) -> Column:
    return F.is_valid_utf8(line) & csv_text.is_valid_record(
        _strip_trailing_cr(line), len(RAW_COLUMNS)
    )


def _uri_to_path(uri_col: str) -> Column:
    """Strip the scheme and host from a file URI and percent-decode its path."""
    path = F.regexp_replace(uri_col, "^[^/]*(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
