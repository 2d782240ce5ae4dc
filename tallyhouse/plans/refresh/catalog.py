"""Stable SQL names, like ``warehouse.fact_sales``, for the fifteen tables of a warehouse.

They are views in the session's catalog, so a catalog shows one warehouse at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import folders
from tallyhouse.sources.table import Table


def register_views(
    spark: SparkSession, catalog_dir: str, view_queries: Mapping[str, str]
) -> None:
    """Create or replace each ``layer.table`` view, creating missing layer databases under ``catalog_dir``."""
    for layer in {name.partition(".")[0] for name in view_queries}:
        location = _quote_sql_string(
            folders.qualify_path(spark, f"{catalog_dir}/{layer}")
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION {location}")
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def table_sql(table: Table) -> str:
    """Build a query that re-lists the table's files on each run, or a zero-row query if it has no files yet."""
    data_file_glob = "/".join(
        [table.path, *(f"{name}=*" for name in table.partition_by), "part-*"]
    )
    return parquet_sql(
        table.spark,
        [table.path] if folders.matches(table.spark, data_file_glob) else [],
        table.schema,
    )


def parquet_sql(spark: SparkSession, paths: Sequence[str], schema: str) -> str:
    """Build a query that unions Parquet directories, or a zero-row query with ``schema`` if ``paths`` is empty."""
    fields = StructType.fromDDL(schema)
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in fields
        )
        return f"SELECT {null_columns} WHERE false"
    select_list = ", ".join(f"`{name}`" for name in fields.names)
    locations = (folders.qualify_path(spark, path).replace("`", "``") for path in paths)
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.`{location}`" for location in locations
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
