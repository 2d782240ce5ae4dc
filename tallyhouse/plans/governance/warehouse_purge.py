"""Apply the retention policy to every published layer and exported version of a warehouse.

Keys are not reassigned and derived values are not recomputed. Snapshots and run history are left unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.calendar import cast_to_date, timestamp_ntz_literal
from tallyhouse.functions.hashing import VERSION_LENGTH
from tallyhouse.functions.parsing import parse_customer_id, parse_invoice_ts
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.plans.cleaning.lines import filter_accepted_lines, parse_lines
from tallyhouse.plans.governance.retention import erase_matching_values
from tallyhouse.plans.layers import RAW_TABLE, TABLE_LAYOUTS, Layers
from tallyhouse.plans.masterdata.customers import get_deleted_customers
from tallyhouse.plans.quality import audits, checks
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.plans.star.dimensions import (
    UNKNOWN_CUSTOMER_KEY,
    add_unknown_member,
    dim_customer,
)
from tallyhouse.plans.star.facts import FACT_PARTITIONS
from tallyhouse.sources import folders, scratch
from tallyhouse.sources.store import RemoveCallback
from tallyhouse.sources.table import create_local_dataframe

_LINE_TABLES = ("typed_sales", "valid_sales", "invalid_sales", "duplicate_sales")


@scratch.released_afterwards()
def purge_warehouse(
    warehouse: Warehouse,
    first_kept_day: str,
    customer_changes: DataFrame,
    remove: RemoveCallback | None = None,
) -> None:
    """Delete lines dated before ``first_kept_day`` (an ISO date) and erase the IDs of deleted customers.

    Superseded files must also be deleted, but the library never deletes files from an earlier run. Unless
    this run built the warehouse, the caller must pass ``remove``, which is called with each superseded
    folder. The purge is idempotent, and rerunning it completes an interrupted purge.
    """
    spark, run = warehouse.spark, warehouse.find_run()
    if remove is None:
        replaceable_paths = [
            *warehouse.build_folders(),
            *map(warehouse.export.folder_of, warehouse.export.versions()),
        ]
        if unowned_paths := [
            path for path in replaceable_paths if not scratch.is_owned_path(path)
        ]:
            raise PermissionError(
                f"{unowned_paths[0]} was not made by this run. Pass a function that may remove folders."
            )
        remove = partial(scratch.remove, spark)
    deleted_customers = scratch.stage(
        get_deleted_customers(customer_changes), "deleted"
    )
    cutoff = cast_to_date(timestamp_ntz_literal(first_kept_day))

    # Purge exports first: their customer keys must be looked up before the published dimension is purged.
    for version in warehouse.export.versions():
        is_published = run is not None and version == run.source_hash[:VERSION_LENGTH]
        customers = (
            warehouse.tables().read("dim_customer")
            if is_published
            else _get_customers_for_version(warehouse, version)
        )
        _purge_export(
            warehouse,
            version,
            cutoff,
            _get_deleted_customer_keys(deleted_customers, customers),
            remove,
        )

    if run is not None and _needs_purge(
        tables := warehouse.tables(), cutoff, deleted_customers
    ):
        with warehouse.new_build(run.run_id, snapshot=None) as purged_tables:
            _write_purged_tables(tables, purged_tables, cutoff, deleted_customers)
            _validate_purged_tables(purged_tables)
        warehouse.update_names()
    if folders.exists(spark, spare_folder := warehouse.spare_folder()):
        remove(spare_folder)


def census(warehouse: Warehouse) -> DataFrame:
    """Return the row count, identified-customer row count and total amount of each published table and the export."""
    tables = warehouse.tables() if warehouse.find_run() else None
    table_dfs = {
        f"{layout.layer}.{name}": (
            tables.read(name)
            if tables
            else create_local_dataframe(warehouse.spark, [], layout.schema)
        )
        for name, layout in TABLE_LAYOUTS.items()
    }
    return union_all(
        *(
            _summarize_table(name, df)
            for name, df in {**table_dfs, "export": warehouse.export.read()}.items()
        )
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    has_customer = F.lit(False)
    if "customer_key" in df.columns:
        has_customer = F.col("customer_key") != UNKNOWN_CUSTOMER_KEY
    elif "customer_id" in df.columns:
        has_customer = F.isnotnull(
            parse_customer_id("customer_id")
            if name.endswith(RAW_TABLE)
            else "customer_id"
        )
    amount_col = next(
        (column for column in ("line_amount", "net_sales") if column in df.columns),
        F.lit(None),
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("rows"),
        F.count_if(has_customer).alias("identified_rows"),
        F.sum(amount_col).cast("decimal(38,4)").alias("amount"),
    )


def _is_expired(time_col: Column | str, cutoff: Column) -> Column:
    """Check whether a date is before the cutoff. Nulls yield false, so lines with unparseable timestamps are retained."""
    return F.coalesce(cast_to_date(time_col) < cutoff, F.lit(False))


def _get_customers_for_version(warehouse: Warehouse, version: str) -> DataFrame:
    """Rebuild an earlier export's customer dimension from its snapshot, since surrogate keys are version-specific."""
    snapshot = warehouse.snapshots.records(version)
    if not snapshot.exists():
        raise FileNotFoundError(
            f"The export {version} has no snapshot, so its customers cannot be told."
        )
    return dim_customer(filter_accepted_lines(parse_lines(snapshot.read())))


def _get_deleted_customer_keys(
    deleted_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    return scratch.stage(
        customers.join(deleted_customers, "customer_id").select("customer_key"), "keys"
    )


def _purge_facts(facts: DataFrame, cutoff: Column, keys: DataFrame) -> DataFrame:
    """Drop expired facts and erase the given customer keys. Preserves month clustering if ``keys`` can be broadcast."""
    return erase_matching_values(
        facts.filter(~_is_expired("invoice_ts", cutoff)),
        "customer_key",
        keys,
        blank=UNKNOWN_CUSTOMER_KEY,
    )


def _find_affected_groups(
    df: DataFrame, cutoff: Column, deleted_ids: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the ``group_cols`` values of groups that contain an expired row or a deleted ID."""
    group_customers = df.select(
        *group_cols,
        *deleted_ids.columns,
        _is_expired("invoice_ts", cutoff).alias("expired"),
    ).distinct()
    flagged = group_customers.join(
        deleted_ids.withColumn("erase", F.lit(True)), deleted_ids.columns, "left"
    )
    return flagged.filter("expired OR erase").select(*group_cols)


def _needs_purge(tables: Layers, cutoff: Column, deleted_customers: DataFrame) -> bool:
    return not _find_affected_groups(
        tables.read("typed_sales"), cutoff, deleted_customers
    ).isEmpty()


def _purge_export(
    warehouse: Warehouse,
    version: str,
    cutoff: Column,
    keys: DataFrame,
    remove: RemoveCallback,
) -> None:
    warehouse.export.finish_amending(version, remove)
    facts = warehouse.export.table(version).read()
    if months := [
        tuple(month)
        for month in _find_affected_groups(facts, cutoff, keys, *FACT_PARTITIONS)
        .distinct()
        .collect()
    ]:
        partition_filter = F.expr("partition_year * 100 + partition_month").isin(
            [100 * year + month for year, month in months]
        )
        purged_facts = _purge_facts(facts.filter(partition_filter), cutoff, keys)
        warehouse.export.amend(
            version, months, purged_facts, remove, clustered=is_broadcastable(keys)
        )


def _write_purged_tables(
    source: Layers, target: Layers, cutoff: Column, deleted_customers: DataFrame
) -> None:
    def read_unexpired(name: str, time_col: Column | str = "invoice_ts") -> DataFrame:
        return source.read(name).filter(~_is_expired(time_col, cutoff))

    raw = read_unexpired(RAW_TABLE, parse_invoice_ts("invoice_date"))
    target.write_all(
        **{
            RAW_TABLE: erase_matching_values(
                raw,
                "customer_id",
                deleted_customers,
                typed=parse_customer_id("customer_id"),
            )
        },
        **{
            name: erase_matching_values(
                read_unexpired(name), "customer_id", deleted_customers
            )
            for name in _LINE_TABLES
        },
        daily_sales_summary=read_unexpired("daily_sales_summary", "full_date"),
    )
    keys = _get_deleted_customer_keys(deleted_customers, source.read("dim_customer"))
    target.table("fact_sales").replace(
        _purge_facts(source.read("fact_sales"), cutoff, keys),
        clustered=is_broadcastable(keys),
    )

    def read_referenced_members(dimension: str) -> DataFrame:
        referenced_keys = (
            target.read("fact_sales").select(f"{dimension}_key").distinct()
        )
        return source.read(f"dim_{dimension}").join(
            referenced_keys, referenced_keys.columns, "left_semi"
        )

    target.write_all(
        dim_product=read_referenced_members("product"),
        dim_customer=add_unknown_member(
            read_referenced_members("customer").filter(
                F.col("customer_key") != UNKNOWN_CUSTOMER_KEY
            )
        ),
        dim_date=read_referenced_members("date"),
        dim_invoice=erase_matching_values(
            read_referenced_members("invoice"), "customer_id", deleted_customers
        ),
    )


def _validate_purged_tables(tables: Layers) -> None:
    counts_reconcile = "raw_rows = clean_rows + rejected_rows + duplicate_rows AND fact_rows = clean_rows"
    if (
        checks.measure(tables.read).filter(counts_reconcile).isEmpty()
        or not audits.find_orphan_keys(tables.read_star()).isEmpty()
    ):
        raise DataQualityError(
            "The purged tables do not reconcile, and are not published."
        )
