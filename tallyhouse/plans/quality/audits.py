"""Read-only audits of stored tables and their source invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start, to_utc_date
from tallyhouse.functions.hashing import pack_digest, unpack_digest
from tallyhouse.operators.grouping import (
    row_count,
    combine_single_rows,
    totals,
    union_all,
)
from tallyhouse.operators.joins import Lookup, lookup, lookup_all
from tallyhouse.plans.cleaning.lines import LINE_KEY, ROW_NUMBER, validation_rules
from tallyhouse.plans.layers import Layers
from tallyhouse.plans.star.facts import FACT_PARTITIONS, Star
from tallyhouse.sources.scratch import stage

DIMENSION_NAMES = ("product", "customer", "date", "invoice")
_MISSING_KEY_COLUMNS = [f"missing_{dim_name}" for dim_name in DIMENSION_NAMES]


def find_orphan_rows(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return fact rows whose ``key`` has no match in ``dimension``."""
    return lookup(fact, dimension.select(key), key, "left_anti")


def find_orphan_keys(star: Star) -> DataFrame:
    """Return each foreign ``key`` missing from its dimension (``subject``), in one scan of the fact table."""
    keys = star.fact_sales.select(
        *(
            F.col(f"{dim_name}_key").cast("bigint").alias(dim_name)
            for dim_name in DIMENSION_NAMES
        )
    )
    fact_keys = keys.unpivot([], list(DIMENSION_NAMES), "subject", "key").distinct()
    dim_keys = (
        star.dimension(dim_name).select(F.lit(dim_name), f"{dim_name}_key")
        for dim_name in DIMENSION_NAMES
    )
    return fact_keys.join(
        union_all(*(df.toDF(*fact_keys.columns) for df in dim_keys)),
        fact_keys.columns,
        "left_anti",
    )


def unresolved_facts(star: Star) -> DataFrame:
    """Return fact rows with a null or orphaned foreign key, flagged per dimension.

    Joining to the orphan keys instead of the dimensions avoids shuffling the facts when referential integrity holds.
    """
    orphan_keys = stage(find_orphan_keys(star), "lost")
    keys = [f"{dim_name}_key" for dim_name in DIMENSION_NAMES]
    lookups = [
        Lookup(
            orphan_keys.filter(F.col("subject") == dim_name).toDF(flag_col, key), key
        )
        for dim_name, key, flag_col in zip(DIMENSION_NAMES, keys, _MISSING_KEY_COLUMNS)
    ]
    flags = {
        flag_col: F.col(flag_col).isNotNull() | F.col(key).isNull()
        for key, flag_col in zip(keys, _MISSING_KEY_COLUMNS)
    }
    facts = star.fact_sales.select(
        pack_digest("sales_key").alias("digest"), "line_amount", *keys
    )
    unresolved = (
        lookup_all(facts, *lookups)
        .withColumns(flags)
        .filter(F.greatest(*_MISSING_KEY_COLUMNS))
    )
    return unresolved.withColumn("digest", unpack_digest("digest")).withColumnRenamed(
        "digest", "sales_key"
    )


def orphan_facts(star: Star) -> DataFrame:
    """Return one row per ``sales_key`` with an unresolved foreign key, flagging the affected dimensions."""
    orphans = (
        unresolved_facts(star)
        .withColumn("digest", pack_digest("sales_key"))
        .groupBy("digest")
    )
    summary = orphans.agg(
        *(F.bool_or(flag_col).alias(flag_col) for flag_col in _MISSING_KEY_COLUMNS),
        F.count("*").alias("stored_copies"),
        F.min("line_amount").alias("line_amount"),
    )
    return summary.withColumn("digest", unpack_digest("digest")).withColumnRenamed(
        "digest", "sales_key"
    )


def audit_foreign_keys(star: Star) -> DataFrame:
    """Count fact rows with at least one unresolved foreign key. Each row is counted once."""
    return row_count(unresolved_facts(star), "unresolved_facts")


def audit_key_uniqueness(fact: DataFrame) -> DataFrame:
    """Count fact rows and distinct sales keys, which must be equal."""
    distinct_keys = F.count_distinct(pack_digest("sales_key"))
    return fact.agg(
        F.count("*").alias("fact_rows"), distinct_keys.alias("distinct_sales_keys")
    )


def acceptance(valid_sales: DataFrame, star: Star) -> DataFrame:
    """Return one metrics row, ``accepted`` if there is one uniquely keyed, fully resolved fact per valid line."""
    metrics = combine_single_rows(
        row_count(valid_sales, "valid_rows"),
        audit_key_uniqueness(star.fact_sales),
        audit_foreign_keys(star),
    )
    is_accepted = F.expr(
        "fact_rows = valid_rows AND fact_rows = distinct_sales_keys AND unresolved_facts = 0"
    )
    return metrics.withColumn("accepted", is_accepted)


def reconcile_layers(layers: Layers, exported: DataFrame) -> DataFrame:
    """Reconcile monthly net sales across the valid lines, fact table, daily summary and export."""
    valid_sales = layers.read("valid_sales")
    sales_by_layer = {
        "valid_net_sales": valid_sales.select(
            F.year("invoice_ts"), F.month("invoice_ts"), "line_amount"
        ),
        "fact_net_sales": layers.read("fact_sales").select(
            *FACT_PARTITIONS, "line_amount"
        ),
        "summary_net_sales": layers.read("daily_sales_summary").select(
            "year", "month", "net_sales"
        ),
        "export_net_sales": exported.select(*FACT_PARTITIONS, "line_amount"),
    }
    layer_totals = (
        totals(df.toDF("year", "month", name).groupBy("year", "month"), name)
        for name, df in sales_by_layer.items()
    )
    monthly_totals = totals(
        union_all(*layer_totals).groupBy("year", "month"), *sales_by_layer
    )
    return monthly_totals.withColumn(
        "agrees", F.array_size(F.array_distinct(F.array(*sales_by_layer))) == 1
    )


def find_line_key_collisions(lines: DataFrame) -> DataFrame:
    """Return line keys shared by multiple stored lines. The result is empty if the key is unique."""
    key_cols = list(LINE_KEY)
    duplicate_keys = lines.groupBy(*key_cols).count().filter("count > 1").drop("count")
    # Multiple distinct counts expand their input rows, so filter to the colliding lines first.
    colliding = lookup(lines, duplicate_keys, key_cols, "left_semi")
    return colliding.groupBy(*key_cols).agg(
        F.count("*").alias("lines"),
        F.min(ROW_NUMBER).alias("first_row_number"),
        F.max(ROW_NUMBER).alias("last_row_number"),
        F.count_distinct("quantity").alias("distinct_quantities"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.sum("line_amount").alias("net_amount"),
    )


def summarize_rejections(typed_lines: DataFrame) -> DataFrame:
    """Return the rejected row count, percentage and first row number per arrival month (UTC) and violated rule."""
    rule_stats = [
        F.struct(
            F.lit(name).alias("reason"),
            F.count_if(is_violated).alias("rejected_rows"),
            (100.0 * F.count_if(is_violated) / F.count("*")).alias("percentage"),
            F.min(F.when(is_violated, F.col(ROW_NUMBER))).alias("first_row_number"),
        )
        for name, is_violated in validation_rules().items()
    ]
    arrival_month = month_start(to_utc_date("arrived_at")).alias("arrival_month")
    monthly_stats = typed_lines.groupBy(arrival_month).agg(
        F.array(*rule_stats).alias("rules")
    )
    return monthly_stats.select("arrival_month", F.inline("rules")).filter(
        F.col("rejected_rows") > 0
    )
