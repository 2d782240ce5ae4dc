"""Data lineage: record each load's source-to-target edges and trace downstream objects to their origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import hops_from_roots
from tallyhouse.plans.operations.ledger import SUCCESS
from tallyhouse.sources.table import Table

LINEAGE_SCHEMA = """run_id string, target_object string, source_object string, transformation string,
    recorded_at timestamp, source_hash string"""

# The (target, source, transformation) of each load step, as named in downstream catalogues.
LOAD_STEPS = (
    (
        "staging.valid_sales",
        "raw.invoice_feed",
        "type conversion, validation, standardization, deduplication",
    ),
    (
        "warehouse.fact_sales",
        "staging.valid_sales",
        "surrogate-key lookup and metric derivation",
    ),
    (
        "data/exports/sales",
        "warehouse.fact_sales",
        "year/month partitioned Parquet export",
    ),
)


def lineage_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/data_lineage", LINEAGE_SCHEMA)


def build_lineage_edges(runs: DataFrame) -> DataFrame:
    """Build the lineage edges of each successful run, tagged with the source version it read."""
    steps = F.array(*(F.struct(*map(F.lit, step)) for step in LOAD_STEPS))
    return runs.filter(F.col("status") == SUCCESS).select(
        "run_id",
        F.inline(steps).alias("target_object", "source_object", "transformation"),
        F.col("completed_at").alias("recorded_at"),
        "source_hash",
    )


def record_lineage(table: Table, runs: DataFrame) -> Table:
    """Append lineage edges for runs that are not already in the table."""
    return table.append(
        build_lineage_edges(
            runs.join(table.read().select("run_id"), "run_id", "left_anti")
        )
    )


def trace_origins(edges: DataFrame) -> DataFrame:
    """Return each object's upstream origins, with the shortest path length as ``hops``.

    An origin is a root of the lineage graph: it appears as a source but never as a target.
    """
    paths = hops_from_roots(edges.select("source_object", "target_object"))
    return paths.toDF("origin_object", "target_object", "hops")
