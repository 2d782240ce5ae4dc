"""Apply manual corrections to quarantined lines without reloading the source.

The original raw text of every rejected line is preserved. A replay applies the corrections to that text,
routes the changed lines to the appropriate tables, and restates only the affected dates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import latest_per_key, union_all
from tallyhouse.operators.joins import lookup, lookup_sparse
from tallyhouse.plans.cleaning import lines
from tallyhouse.plans.cleaning.lines import ROW_NUMBER
from tallyhouse.plans.incremental.loads import each_row_once
from tallyhouse.plans.star.facts import SUMMARY_SCHEMA, daily_summary
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import RAW_COLUMNS, RAW_SCHEMA, SCHEMAS
from tallyhouse.sources.scratch import released_afterwards, stage
from tallyhouse.sources.store import (
    Revision,
    Store,
    StoredTable,
    collect_distinct_dates,
)

_CORRECTION_SCHEMA = SCHEMAS["line_corrections"]
_latest_corrections = partial(
    latest_per_key,
    keys=[ROW_NUMBER, "column_name"],
    order=["corrected_at", "correction_id"],
)

VALID = StoredTable("valid_sales", lines.TYPED_SCHEMA, lines.invoice_date)
DUPLICATES = StoredTable("duplicate_sales", lines.TYPED_SCHEMA, lines.invoice_date)
INVALID = StoredTable("invalid_sales", lines.INVALID_SCHEMA)
SUMMARY = StoredTable(
    "daily_sales_summary", SUMMARY_SCHEMA, partial(F.col, "full_date")
)
REJECTED_TEXT = StoredTable("rejected_text", RAW_SCHEMA)
APPLIED = StoredTable(
    "applied_corrections", _CORRECTION_SCHEMA, fold=_latest_corrections
)
UNUSABLE = StoredTable(
    "unusable_corrections", f"{_CORRECTION_SCHEMA}, reason string", fold=each_row_once
)


class CorrectableSalesStore:
    """Stores one source's valid lines, both quarantine tables and daily summary, and updates them atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = Store(spark, f"{folder}/staging/mendable_lines")

    def exists(self) -> bool:
        return self.store.current().number > 0

    def read(self, table: StoredTable) -> DataFrame:
        return self.store.current().read(table)

    @released_afterwards()
    def load(self, raw: DataFrame) -> None:
        """Overwrite all tables with a full load of the uncorrected source."""
        raw_text = F.struct(*RAW_COLUMNS).alias("text")
        parsed = lines.parse_lines(raw.select(ROW_NUMBER, *RAW_COLUMNS, raw_text))
        typed = stage(
            parsed.withColumn("text", F.when(lines.is_rejected(), F.col("text"))),
            "typed",
            "zstd",
        )
        clean, duplicates = _split_duplicates(
            lines.filter_accepted_lines(typed).drop("text")
        )
        invalid = lines.filter_invalid_lines(typed)
        tables = {
            VALID: clean,
            DUPLICATES: duplicates,
            INVALID: invalid,
            SUMMARY: daily_summary(clean),
            REJECTED_TEXT: invalid.select(ROW_NUMBER, "text.*"),
            APPLIED: None,
            UNUSABLE: None,
        }
        with self.store.revise() as revision:
            run_in_parallel(
                self.spark,
                *(partial(revision.replace, table, df) for table, df in tables.items()),
            )

    @released_afterwards()
    def replay(self, corrections: DataFrame) -> None:
        """Apply the latest correction per row and column. Replays are idempotent and order-independent."""
        with self.store.revise() as revision:
            validated = stage(
                _validate_corrections(corrections, revision.read(REJECTED_TEXT)),
                "corrections",
            )
            already_applied = revision.read(APPLIED)
            usable = validated.filter(F.isnull("reason")).drop("reason")
            new_corrections = stage(
                _latest_corrections(already_applied.unionByName(usable)).subtract(
                    already_applied
                ),
                "news",
            )
            if not (
                unusable := validated.dropna(subset="reason").subtract(
                    revision.read(UNUSABLE)
                )
            ).isEmpty():
                revision.append(UNUSABLE, unusable)
            if not new_corrections.isEmpty():
                raw_lines = stage(
                    revision.read(REJECTED_TEXT).join(
                        new_corrections, ROW_NUMBER, "left_semi"
                    ),
                    "texts",
                )
                before = stage(_apply_corrections(raw_lines, already_applied), "before")
                revision.append(APPLIED, new_corrections)
                _replace_corrected_lines(
                    revision,
                    before,
                    stage(
                        _apply_corrections(raw_lines, revision.read(APPLIED)), "after"
                    ),
                )

    def outcomes(self) -> DataFrame:
        """Return the current status of each originally rejected line, with daily totals for released lines."""
        current = self.store.current()
        correction_counts = (
            current.read(APPLIED)
            .groupBy(ROW_NUMBER)
            .agg(F.count("*").cast("int").alias("corrected_columns"))
        )
        rejected = stage(
            current.read(REJECTED_TEXT)
            .select(ROW_NUMBER)
            .join(correction_counts, ROW_NUMBER, "left")
            .fillna(0)
        )
        outcome_tables = {
            "RELEASED": VALID,
            "DUPLICATE": DUPLICATES,
            "REJECTED": INVALID,
        }
        all_lines = union_all(
            *(
                current.read(table).withColumn("outcome", F.lit(name))
                for name, table in outcome_tables.items()
            )
        )
        released_invoice_date = F.when(
            F.col("outcome") == "RELEASED", lines.invoice_date()
        )
        matched = lookup_sparse(all_lines, rejected, ROW_NUMBER).withColumn(
            "full_date", released_invoice_date
        )
        daily_totals = current.read(SUMMARY).select(
            "full_date", "invoice_count", "net_sales"
        )
        metric_cols = "day_invoice_count", "day_net_sales"
        return lookup(
            matched, daily_totals.toDF("full_date", *metric_cols), "full_date"
        ).select(
            ROW_NUMBER,
            "corrected_columns",
            "outcome",
            "rejection_reason",
            "invoice_ts",
            "line_amount",
            *metric_cols,
        )


def _split_duplicates(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    clean, lines_with_counts = lines.deduplicate(accepted)
    return clean, lines.find_duplicate_lines(accepted, lines_with_counts)


def _validate_corrections(corrections: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate corrections and add a rejection ``reason``, which is null for usable ones."""
    rejected_keys = rejected.select(ROW_NUMBER, F.lit(True).alias("was_rejected"))
    reason = (
        F.when(F.isnull(ROW_NUMBER), "missing_row_number")
        .when(F.isnull("was_rejected"), "line_was_not_rejected")
        .when(
            ~F.coalesce(F.col("column_name").isin(*RAW_COLUMNS), F.lit(False)),
            "unknown_column",
        )
    )
    joined = lookup(
        corrections.select(*APPLIED.columns).distinct(), rejected_keys, ROW_NUMBER
    )
    return joined.select(*APPLIED.columns, reason.alias("reason"))


def _apply_corrections(raw_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite raw values with their corrections, including nulls, and reparse the lines."""
    correction_map = F.map_from_entries(
        F.collect_list(F.struct("column_name", "new_value"))
    ).alias("edits")
    corrected_cols = {
        name: F.when(F.map_contains_key("edits", name), F.col("edits")[name]).otherwise(
            F.col(name)
        )
        for name in RAW_COLUMNS
    }
    joined = raw_lines.join(
        corrections.groupBy(ROW_NUMBER).agg(correction_map), ROW_NUMBER, "left"
    )
    return lines.parse_lines(joined.withColumns(corrected_cols).drop("edits"))


def _replace_corrected_lines(
    revision: Revision, before: DataFrame, after: DataFrame
) -> None:
    """Delete the previous versions of corrected lines and insert the new versions into the appropriate tables."""

    def exclude_corrected_lines(df: DataFrame) -> DataFrame:
        return df.join(after, ROW_NUMBER, "left_anti")

    revision.replace(
        INVALID,
        exclude_corrected_lines(revision.read(INVALID)).unionByName(
            lines.filter_invalid_lines(after)
        ),
    )
    # Duplicates share an invoice date, so only these dates need to be deduplicated again.
    if affected_dates := collect_distinct_dates(
        lines.filter_accepted_lines(before.unionByName(after)), lines.invoice_date()
    ):
        existing = union_all(
            revision.read_days(VALID, affected_dates),
            revision.read_days(DUPLICATES, affected_dates),
        )
        accepted = exclude_corrected_lines(existing).unionByName(
            lines.filter_accepted_lines(after)
        )
        clean, duplicates = _split_duplicates(stage(accepted, "days", "zstd"))
        tables = {VALID: clean, DUPLICATES: duplicates, SUMMARY: daily_summary(clean)}
        writes = (
            partial(revision.replace_days, table, affected_dates, df)
            for table, df in tables.items()
        )
        run_in_parallel(after.sparkSession, *writes)
