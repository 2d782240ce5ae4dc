"""Size checks that operators use to choose between a simple plan and a scalable one."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tallyhouse.sources.scratch import stage

_MIN_BYTES_PER_TASK = 256 << 10
_EXPLODE_PATTERN = re.compile(r"\bGenerate (pos)?explode")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, and so easily fits one task.

    The estimate errs on the large side for filters, aggregates and joins. It does not see how far
    an array explodes, so stage exploded rows before asking.
    """
    return estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def is_exploded(rows: DataFrame) -> bool:
    """Return whether the plan contains an explode, in which case its size estimate may be arbitrarily low."""
    return bool(
        _EXPLODE_PATTERN.search(rows._jdf.queryExecution().optimizedPlan().toString())
    )


def with_known_size(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a reliable size estimate, staging derived results that appear too large to broadcast."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        rows
        if is_broadcastable(rows) or plan.children().isEmpty()
        else stage(rows, "sized")
    )


def repartition_small_scan(scan_df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a scan that has too few splits to use the cluster's cores. Larger scans are not shuffled."""
    size_bytes = estimated_bytes(scan_df)
    num_splits = size_bytes // max(1, _get_sql_conf(scan_df).filesOpenCostInBytes()) + 1
    num_tasks = min(
        scan_df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        scan_df.repartition(num_tasks, unique_col)
        if num_tasks >= 2 * num_splits
        else scan_df
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return _get_sql_conf(rows).numShufflePartitions()


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
