"""The run ledger. Loads only append events, which are aggregated into each run's current record."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import version_from_digest

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

ROW_COUNT_COLUMNS = ("raw_rows", "clean_rows", "rejected_rows", "duplicate_rows")
RUN_SCHEMA = """run_id string, source_hash string, source_path string, started_at timestamp, completed_at timestamp,
    status string, raw_rows bigint, clean_rows bigint, rejected_rows bigint, duplicate_rows bigint,
    error_message string"""
BOUNDS_SCHEMA = """run_id string,
    start struct<event_at: timestamp, event_id: bigint, source_hash: string, source_path: string>,
    finish struct<event_at: timestamp, event_id: bigint, status: string, raw_rows: bigint, clean_rows: bigint,
        rejected_rows: bigint, duplicate_rows: bigint, error_message: string>"""

_IS_KNOWN_STATUS = f"status IN ('{RUNNING}', '{SUCCESS}', '{FAILED}')"
_RUN_BOUNDS_EXPRS = (
    f"min(struct(event_at, event_id, source_hash, source_path)) FILTER (WHERE status = '{RUNNING}') AS start",
    f"""max(struct(event_at, event_id, status, {", ".join(ROW_COUNT_COLUMNS)}, error_message))
        FILTER (WHERE status != '{RUNNING}') AS finish""",
)
_RUN_RECORD_EXPRS = (
    "run_id",
    "start.source_hash",
    "start.source_path",
    "start.event_at AS started_at",
    "finish.event_at AS completed_at",
    f"coalesce(finish.status, '{RUNNING}') AS status",
    *(
        f"if(finish.status = '{SUCCESS}', finish.{name}, NULL) AS {name}"
        for name in ROW_COUNT_COLUMNS
    ),
    f"if(finish.status = '{FAILED}', finish.error_message, NULL) AS error_message",
)


def new_run_id(started_at: datetime) -> str:
    """Generate a run ID from the UTC start time and eight random hex digits."""
    return f"{started_at:%Y%m%dT%H%M%SZ}-{secrets.token_hex(4)}"


def aggregate_run_events(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per run, using its earliest start and latest finish.

    Out-of-order and duplicate events do not affect the result. A run without a finish event is
    still ``RUNNING``, and one without a start event has null source columns.
    """
    return to_run_records(get_run_bounds(events))


def get_run_bounds(events: DataFrame) -> DataFrame:
    """Return each run's earliest ``start`` event and latest ``finish`` event."""
    return (
        events.filter(_IS_KNOWN_STATUS)
        .groupBy("run_id")
        .agg(*map(F.expr, _RUN_BOUNDS_EXPRS))
    )


def to_run_records(bounds: DataFrame) -> DataFrame:
    return bounds.selectExpr(*_RUN_RECORD_EXPRS)


def runs_sql(events_relation: str) -> str:
    """Return the SQL equivalent of :func:`aggregate_run_events`, for use in a view."""
    bounds_sql = f"SELECT run_id, {', '.join(_RUN_BOUNDS_EXPRS)} FROM {events_relation} WHERE {_IS_KNOWN_STATUS} GROUP BY run_id"
    return f"SELECT {', '.join(_RUN_RECORD_EXPRS)} FROM ({bounds_sql})"


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Summarise each run for a scheduler: status, source version, row counts and, once finished, duration."""
    duration_ms = F.unix_millis("completed_at") - F.unix_millis("started_at")
    version = version_from_digest("source_hash").alias("source_version")
    return runs.select(
        "run_id",
        "status",
        version,
        *ROW_COUNT_COLUMNS,
        (duration_ms / 1000).alias("duration_seconds"),
    )
