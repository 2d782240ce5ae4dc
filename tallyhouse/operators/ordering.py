"""Row numbers, running aggregates and bounded window functions for groups of any size.

A window function processes each window partition in a single task. These operators instead sort the
rows into balanced range partitions, compute within each, and exchange only the data needed across
partition boundaries. Grouped input that is small enough to broadcast uses a regular window.

``order`` should be unique within a group, because tied rows cannot be split across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.sources.scratch import stage

Order = Sequence[Column | str]
Aggregate = Callable[[Column], Column]
Merge = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 4096


def number_rows(
    rows: DataFrame, order: Order, name: str, start: int = 1, merge: Merge | None = None
) -> DataFrame:
    """Add a column ``name`` with consecutive row numbers, sorted by ``order``.

    Requires one shuffle and collects only per-partition statistics to the driver. ``merge`` can first
    aggregate the rows by the ``order`` columns, reusing the same shuffle.
    """
    partitioned_df = _range_partition_and_sort(rows, order, merge)
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, row_count, min_row_id in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    row_number = F.expr(f"_serial + array({', '.join(map(str, offsets))})[_slice]")
    return partitioned_df.select(
        row_number.alias(name), *partitioned_df.drop("_slice", "_serial").columns
    )


def running_sums(
    rows: DataFrame, group: Sequence[str], order: Order, **measures: Column
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its group total as ``<name>_total``."""
    return _with_running_aggregates(
        rows, group, order, measures, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def running_maxima(
    rows: DataFrame, group: Sequence[str], order: Order, **measures: Column
) -> DataFrame:
    """Like :func:`running_sums`, but compute the maximum, ignoring nulls."""
    return _with_running_aggregates(rows, group, order, measures, F.max, F.greatest)


def with_bounded_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    reach: int = 1,
    **columns: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add window columns that look at most ``reach`` rows back or ahead, such as ``lag`` and ``lead``.

    Large input is split into blocks that each include ``reach`` rows from the adjacent blocks.
    """
    if reach > BLOCK_ROWS:
        raise ValueError(f"reach must not exceed {BLOCK_ROWS}")
    if group and is_broadcastable(rows):
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumns(
            {name: window_fn(window) for name, window_fn in columns.items()}
        )

    def get_block_id(offset: int) -> Column:
        return F.expr(f"(_position + {offset}) div {BLOCK_ROWS}")

    numbered_df = number_rows(rows, [*group, *order], "_position", start=0)
    overlapping_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(get_block_id(-reach), get_block_id(reach)))
    )
    window = Window.partitionBy("_block", *group).orderBy("_position")
    windowed_df = overlapping_df.withColumns(
        {name: window_fn(window) for name, window_fn in columns.items()}
    )
    return windowed_df.filter(F.col("_block") == get_block_id(0)).drop(
        "_block", "_position"
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Order, merge: Merge | None = None
) -> DataFrame:
    """Range-partition and sort, adding the partition id (``_slice``) and consecutive ids within it (``_serial``).

    Range boundaries are sampled, so the result is staged to ensure later steps see the same partitions.
    """
    partitioned_df = rows.repartitionByRange(*order)
    sorted_df = (
        merge(partitioned_df) if merge else partitioned_df
    ).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    return stage(indexed_df, "sorted", "zstd")


def _with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    measures: Mapping[str, Column],
    agg_fn: Aggregate,
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame_ends = {"": Window.currentRow, "_total": Window.unboundedFollowing}
        return {
            name
            + suffix: agg_fn(measure).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, measure in measures.items()
            for suffix, end in frame_ends.items()
        }

    if group and is_broadcastable(rows):
        return rows.withColumns(
            build_window_columns(Window.partitionBy(*group).orderBy(*order))
        )

    partitioned_df = _range_partition_and_sort(
        rows.withColumn("_group", F.struct(*group) if group else F.lit(0)),
        [*group, *order],
    )
    partial_df = partitioned_df.withColumns(
        build_window_columns(Window.partitionBy("_slice", "_group").orderBy("_serial"))
    )
    joined_df = partial_df.join(
        F.broadcast(_compute_slice_carryover(partitioned_df, measures, agg_fn)),
        ["_slice", "_group"],
        "left",
    )
    result_cols = {}
    for name in measures:
        result_cols[name] = combine_fn(F.col(f"_{name}_before"), F.col(name))
        result_cols[f"{name}_total"] = F.coalesce(f"_{name}_total", f"{name}_total")
    return joined_df.withColumns(result_cols).select(*rows.columns, *result_cols)


def _compute_slice_carryover(
    partitioned_df: DataFrame, measures: Mapping[str, Column], agg_fn: Aggregate
) -> DataFrame:
    """For each partition of a multi-partition group, aggregate the preceding partitions and the whole group.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    agg_exprs = (agg_fn(measure).alias(name) for name, measure in measures.items())
    partial_df = partitioned_df.groupBy("_slice", "_group").agg(*agg_exprs)
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return partial_df.select(
        "_slice",
        "_group",
        F.count("*").over(group_window).alias("_pieces"),
        *(
            agg_fn(F.col(name)).over(preceding_window).alias(f"_{name}_before")
            for name in measures
        ),
        *(
            agg_fn(F.col(name)).over(group_window).alias(f"_{name}_total")
            for name in measures
        ),
    ).filter("_pieces > 1")
