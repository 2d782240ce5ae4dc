"""The data tables that a load produces, each stored as ``<folder>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cleaning.lines import INVALID_SCHEMA, TYPED_SCHEMA, VALID_SCHEMA
from tallyhouse.plans.star.dimensions import (
    CUSTOMER_SCHEMA,
    DATE_SCHEMA,
    INVOICE_SCHEMA,
    PRODUCT_SCHEMA,
)
from tallyhouse.plans.star.facts import (
    FACT_ENCODING,
    FACT_ORDER,
    FACT_PARTITIONS,
    FACT_SCHEMA,
    SUMMARY_SCHEMA,
    Star,
    build_star,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import LINE_ENCODING, RAW_SCHEMA
from tallyhouse.sources.scratch import output_folder
from tallyhouse.sources.table import ZSTD, Table

RAW_TABLE = "invoice_feed"


class TableLayout(NamedTuple):
    """Storage layout of a table. Sorting enables data skipping based on Parquet statistics."""

    layer: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    digests: tuple[str, ...] = ()
    options: Mapping[str, str] = ZSTD


TABLE_LAYOUTS = {
    RAW_TABLE: TableLayout("raw", RAW_SCHEMA, options=LINE_ENCODING),
    "typed_sales": TableLayout("staging", TYPED_SCHEMA, options=LINE_ENCODING),
    "valid_sales": TableLayout("staging", VALID_SCHEMA, options=LINE_ENCODING),
    "invalid_sales": TableLayout("quarantine", INVALID_SCHEMA, options=LINE_ENCODING),
    "duplicate_sales": TableLayout("quarantine", TYPED_SCHEMA, options=LINE_ENCODING),
    "dim_product": TableLayout("warehouse", PRODUCT_SCHEMA),
    "dim_customer": TableLayout("warehouse", CUSTOMER_SCHEMA),
    "dim_date": TableLayout("warehouse", DATE_SCHEMA),
    "dim_invoice": TableLayout("warehouse", INVOICE_SCHEMA),
    "fact_sales": TableLayout(
        "warehouse",
        FACT_SCHEMA,
        FACT_PARTITIONS,
        FACT_ORDER,
        ("sales_key",),
        FACT_ENCODING,
    ),
    "daily_sales_summary": TableLayout("cache", SUMMARY_SCHEMA),
}


@dataclass(frozen=True)
class Layers:
    """The data tables under one folder. ``raw_path`` points the raw table at an external snapshot, avoiding a copy."""

    spark: SparkSession
    folder: str
    raw_path: str | None = None

    @classmethod
    def for_output(cls, spark: SparkSession, out_dir: str | None) -> Layers:
        return cls(spark, output_folder(spark, out_dir))

    def table(self, name: str) -> Table:
        layer, schema, partition_by, sort_by, digests, options = TABLE_LAYOUTS[name]
        path = (
            self.raw_path
            if name == RAW_TABLE and self.raw_path
            else f"{self.folder}/{layer}/{name}"
        )
        return Table(
            self.spark,
            path,
            schema,
            partition_by,
            sort_by,
            options=options,
            digests=digests,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_star(self) -> Star:
        return Star(*map(self.read, Star._fields))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).replace(df).read()

    def write_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def write_star(self, valid_lines: DataFrame) -> None:
        """Rebuild and overwrite the fact and dimension tables from materialized valid lines."""
        self.write_clustered_star(build_star(valid_lines, by_month=True))

    def write_clustered_star(self, star: Star) -> None:
        """Overwrite the star schema without shuffling facts. They must be clustered by month, as stored facts are."""
        tables = star._asdict()
        write_fact = partial(
            self.table("fact_sales").replace, tables.pop("fact_sales"), clustered=True
        )
        run_in_parallel(self.spark, write_fact, partial(self.write_all, **tables))
