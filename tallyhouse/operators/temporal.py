"""Temporal operators: SCD Type 2 validity periods and point-in-time joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import Lookup, lookup_all
from tallyhouse.operators.ordering import running_maxima, with_bounded_window_columns

SHORT_HISTORY = 64

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def build_validity_periods(
    changes_df: DataFrame, key: str, time: str, attributes: Sequence[str]
) -> DataFrame:
    """Build the periods in which ``attributes`` are unchanged, given at most one change per key and time.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the last period. Comparisons
    are null-safe, and no-op changes do not start a new period.
    """
    state = F.struct(*attributes)
    states_df = changes_df.select(key, *attributes, F.col(time).alias("valid_from"))
    lagged_df = with_bounded_window_columns(
        states_df, [key], ["valid_from"], _before=F.lag(state).over
    )
    period_starts_df = lagged_df.filter(~state.eqNullSafe(F.col("_before"))).drop(
        "_before"
    )
    return with_bounded_window_columns(
        period_starts_df, [key], ["valid_from"], valid_to=F.lead("valid_from").over
    )


def as_of_join(
    rows: DataFrame,
    states_df: DataFrame,
    join_keys: Sequence[str],
    time: str,
    state_time: str,
    row_id: str,
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the latest state for each row's key at or before its time, or null.

    ``states_df`` must have at most one row per key and time. Both inputs are unioned and sorted, and
    states are forward-filled, which avoids joining each row to every state for its key.
    """
    state_struct = F.struct(
        state_time,
        *(
            column
            for column in states_df.columns
            if column not in (*join_keys, state_time)
        ),
    )
    timeline_df = union_all(
        rows.withColumns({"_at": F.col(time), "_is_row": F.lit(True)}),
        states_df.dropna(subset=[*join_keys, state_time]).select(
            *join_keys,
            F.col(state_time).alias("_at"),
            F.lit(False).alias("_is_row"),
            state_struct.alias("_state"),
        ),
    )
    filled_df = running_maxima(
        timeline_df, join_keys, ["_at", "_is_row", row_id], **{name: F.col("_state")}
    )
    return filled_df.filter("_is_row").select(*rows.columns, name)


def join_periods(
    rows: DataFrame, time: str, row_id: str, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the attributes valid at ``time`` from the materialised history table for each join key.

    Attributes are null where no period matches. A history with at most ``SHORT_HISTORY`` periods
    per key uses an equi-join with a range condition. Longer histories use an as-of join.
    """
    short_history_keys = [
        key
        for key, periods_df in histories.items()
        if _has_short_history(periods_df, key)
    ]
    joined_df = lookup_all(
        rows, *(_period_lookup(histories[key], key, time) for key in short_history_keys)
    )
    joined_df = joined_df.drop(
        *(
            f"_{key}_{bound}"
            for key in short_history_keys
            for bound in _VALIDITY_COLUMNS
        )
    )
    for key, periods_df in histories.items():
        if key not in short_history_keys:
            joined_df = _join_long_history(joined_df, periods_df, key, time, row_id)
    return joined_df


def _has_short_history(periods_df: DataFrame, key: str) -> bool:
    return (
        periods_df.groupBy(key).count().filter(F.col("count") > SHORT_HISTORY).isEmpty()
    )


def _is_valid_at(time: str, start: str, end: str) -> Column:
    return (F.col(start) <= F.col(time)) & (
        F.col(end).isNull() | (F.col(time) < F.col(end))
    )


def _period_lookup(periods_df: DataFrame, key: str, time: str) -> Lookup:
    rename_map = {bound: f"_{key}_{bound}" for bound in _VALIDITY_COLUMNS}
    return Lookup(
        periods_df.withColumnsRenamed(rename_map),
        key,
        condition=_is_valid_at(time, *rename_map.values()),
    )


def _join_long_history(
    rows: DataFrame, periods_df: DataFrame, key: str, time: str, row_id: str
) -> DataFrame:
    joined_df = as_of_join(
        rows, periods_df, [key], time, "valid_from", row_id, "_period"
    )
    valid_period = F.when(
        _is_valid_at(time, "_period.valid_from", "_period.valid_to"), F.col("_period")
    )
    return (
        joined_df.withColumn("_period", valid_period)
        .select(*rows.columns, "_period.*")
        .drop(*_VALIDITY_COLUMNS)
    )
