"""Reliability, freshness and volume monitoring per source, based on the run ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import MICROS_PER_HOUR, MICROS_PER_SECOND
from tallyhouse.operators.ordering import running_sums, with_bounded_window_columns
from tallyhouse.operators.quantiles import cumulative_counts, interpolated_percentile
from tallyhouse.plans.operations.ledger import FAILED, RUNNING, SUCCESS

_SOURCE_COLUMN = "source_path"
_RUN_ORDER = ("started_at", "run_id")


def compute_service_levels(runs: DataFrame) -> DataFrame:
    """Compute each source's status counts, exact successful-run duration percentiles and longest unsuccessful streak."""
    status = F.col("status")
    runs = _filter_runs_with_source(runs).select(
        _SOURCE_COLUMN, *_RUN_ORDER, "completed_at", "status"
    )

    # Gaps and islands: runs between two successes share a cumulative success count, which identifies their streak.
    with_success_count = running_sums(
        runs, [_SOURCE_COLUMN], _RUN_ORDER, successes=(status == SUCCESS).cast("int")
    )
    outcomes = {"succeeded": SUCCESS, "failed": FAILED, "unfinished": RUNNING}
    streaks = with_success_count.groupBy(_SOURCE_COLUMN, "successes").agg(
        *(
            F.count_if(status == outcome).alias(name)
            for name, outcome in outcomes.items()
        )
    )
    totals = streaks.groupBy(_SOURCE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in outcomes),
        F.max(F.col("failed") + F.col("unfinished")).alias("longest_failure_streak"),
    )

    duration_micros = _micros_between("started_at", "completed_at").alias("value")
    histogram = (
        runs.filter(status == SUCCESS).groupBy(_SOURCE_COLUMN, duration_micros).count()
    )
    durations = (
        cumulative_counts(histogram, [_SOURCE_COLUMN])
        .groupBy(_SOURCE_COLUMN)
        .agg(
            (interpolated_percentile(0.5) / MICROS_PER_SECOND).alias("median_seconds"),
            (interpolated_percentile(0.95) / MICROS_PER_SECOND).alias("p95_seconds"),
        )
    )
    service_levels = totals.join(durations, _SOURCE_COLUMN, "left")
    return service_levels.select(
        _SOURCE_COLUMN,
        *outcomes,
        "median_seconds",
        "p95_seconds",
        "longest_failure_streak",
    )


def find_freshness_gaps(
    runs: DataFrame, now: Column, max_gap_hours: float = 26
) -> DataFrame:
    """Find periods in which a source went more than ``max_gap_hours`` without a successful load.

    Freshness is measured from the source's first run. A gap still open at ``now`` has a null ``gap_end``.
    """
    runs = _filter_runs_with_source(runs)
    first_runs = runs.groupBy(_SOURCE_COLUMN).agg(
        F.min("started_at").alias("gap_start")
    )
    successes = runs.filter(F.col("status") == SUCCESS).select(
        _SOURCE_COLUMN, F.col("completed_at").alias("gap_start")
    )
    gap_starts = first_runs.unionByName(successes).distinct()
    gaps = with_bounded_window_columns(
        gap_starts, [_SOURCE_COLUMN], ["gap_start"], gap_end=F.lead("gap_start").over
    )
    gap_hours = (
        _micros_between("gap_start", F.coalesce("gap_end", now)) / MICROS_PER_HOUR
    )
    return gaps.withColumn("gap_hours", gap_hours).filter(
        F.col("gap_hours") > max_gap_hours
    )


def detect_volume_changes(
    runs: DataFrame, lookback_runs: int = 7, minimum_runs: int = 3, factor: float = 2.0
) -> DataFrame:
    """Compare each successful load's row count with the median of its source's previous ``lookback_runs`` loads.

    ``alert`` is ``DROP`` below the median divided by ``factor`` and ``SPIKE`` above the median times ``factor``.
    It is ``NONE`` otherwise, or when there are fewer than ``minimum_runs`` previous loads.
    """
    raw_rows = F.col("raw_rows")
    recent_counts = F.col("recent")
    loads = (
        _filter_runs_with_source(runs)
        .filter((F.col("status") == SUCCESS) & raw_rows.isNotNull())
        .select(_SOURCE_COLUMN, *_RUN_ORDER, raw_rows)
    )

    def collect_sorted_counts(window: WindowSpec) -> Column:
        return F.sort_array(
            F.collect_list(raw_rows.cast("double")).over(
                window.rowsBetween(-lookback_runs, -1)
            )
        )

    with_history = with_bounded_window_columns(
        loads,
        [_SOURCE_COLUMN],
        _RUN_ORDER,
        reach=lookback_runs,
        recent=collect_sorted_counts,
    )
    size = F.size(recent_counts)
    median = (
        F.get(recent_counts, F.shiftright(size - 1, 1))
        + F.get(recent_counts, F.shiftright(size, 1))
    ) / 2
    baseline = F.when(size >= minimum_runs, median)
    alert = (
        F.when(raw_rows < baseline / factor, "DROP")
        .when(raw_rows > baseline * factor, "SPIKE")
        .otherwise("NONE")
    )
    return with_history.select(
        "run_id",
        _SOURCE_COLUMN,
        raw_rows,
        baseline.alias("baseline_rows"),
        alert.alias("alert"),
    )


def _filter_runs_with_source(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col(_SOURCE_COLUMN).isNotNull())


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
