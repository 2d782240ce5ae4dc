"""Flags for unusually large quantities and prices. Outliers may be legitimate, so flagged lines are kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import format_period
from tallyhouse.functions.sales import abs_quantity
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import cumulative_counts, lower_percentile
from tallyhouse.sources.scratch import stage

OUTLIER_PERCENTILE = 0.99

_SEASONAL_KEY = ("stock_code", "quarter")
_PRICE_SCALE_FACTOR = 10_000
_SKETCH_GROUPS = 256


def flag_outliers(
    lines_df: DataFrame, percentile: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Add ``quantity_outlier`` and ``price_outlier`` flags for values strictly above the exact global percentile.

    Eagerly scans two columns to compute the thresholds, so ``lines_df`` should be materialised.
    """
    thresholds = _compute_outlier_limits(
        _build_histogram(lines_df, []), [], percentile
    ).first()
    return lines_df.withColumns(
        _outlier_flag_columns(
            F.lit(thresholds.quantity_limit), F.lit(thresholds.price_limit)
        )
    )


def flag_seasonal_outliers(
    lines_df: DataFrame,
    percentile: float = OUTLIER_PERCENTILE,
    min_group_size: int = 100,
) -> DataFrame:
    """Flag outliers against the most specific peer group with at least ``min_group_size`` lines.

    ``basis`` identifies the group: the product in the same quarter of any year (``SEASON``), the product
    (``PRODUCT``) or all lines (``GLOBAL``). Expects materialised input.
    """
    stock_code = F.col("stock_code")
    quarter = F.col("quarter")
    lines_df = lines_df.select(
        "source_row_number",
        stock_code,
        "quantity",
        "unit_price",
        F.quarter("invoice_ts").alias("quarter"),
    )
    thresholds_df = _compute_peer_thresholds(lines_df, percentile)
    eligible_df = stage(
        thresholds_df.filter(
            stock_code.isNull() | (F.col("peers.peer_lines") >= min_group_size)
        ),
        "limits",
    )

    quarters = F.when(quarter.isNull(), F.lit([1, 2, 3, 4])).otherwise(F.array(quarter))
    candidates_df = eligible_df.filter(stock_code.isNotNull()).select(
        stock_code, F.explode(quarters).alias("quarter"), "peers"
    )
    most_specific_df = candidates_df.groupBy(*_SEASONAL_KEY).agg(
        F.max_by("peers", F.col("peers.basis") == "SEASON").alias("peers")
    )
    global_thresholds = eligible_df.filter(stock_code.isNull()).select("peers").scalar()
    joined_df = lookup(lines_df, most_specific_df, _SEASONAL_KEY).withColumn(
        "peers", F.coalesce("peers", global_thresholds)
    )
    flags = _outlier_flag_columns(
        F.col("peers.quantity_limit"), F.col("peers.price_limit")
    )
    return joined_df.withColumns(flags).select(
        "source_row_number", stock_code, "peers.*", *flags
    )


def estimate_outlier_thresholds(
    lines_df: DataFrame,
    percentile: float = OUTLIER_PERCENTILE,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate outlier thresholds per month and overall (``ALL``), in one pass with bounded memory.

    Each threshold is an observed value, within about 3 / ``sketch_size`` of the target rank. Prices are
    scaled losslessly to integer ten-thousandths. Per-task KLL sketches are merged hierarchically (by
    partition bucket, then by month, then overall) to limit the number merged by any one task.
    """

    def merge_sketches(grouped: GroupedData) -> DataFrame:
        sketches = (
            F.kll_merge_agg_bigint(name, sketch_size).alias(name) for name in measures
        )
        return grouped.agg(F.sum("lines").alias("lines"), *sketches)

    measures = {
        "quantities": abs_quantity(),
        "prices": (F.col("unit_price") * _PRICE_SCALE_FACTOR).cast("bigint"),
    }
    keys = {
        "period": format_period("invoice_ts", "yyyy-MM"),
        "team": F.spark_partition_id() % _SKETCH_GROUPS,
    }
    sketches = (
        F.kll_sketch_agg_bigint(measure, sketch_size).alias(name)
        for name, measure in measures.items()
    )
    buckets_df = (
        lines_df.withColumns(keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("lines"), *sketches)
    )
    monthly_df = merge_sketches(buckets_df.groupBy("period"))
    periods_df = merge_sketches(
        monthly_df.withColumn(
            "period", F.explode(F.array("period", F.lit("ALL")))
        ).groupBy("period")
    )
    quantity, price = (
        F.kll_sketch_get_quantile_bigint(name, F.lit(percentile)) for name in measures
    )
    price = (price.cast("decimal(18,0)") / _PRICE_SCALE_FACTOR).cast("decimal(18,4)")
    return periods_df.select(
        "period",
        "lines",
        quantity.alias("quantity_threshold"),
        price.alias("price_threshold"),
    )


def _compute_peer_thresholds(lines_df: DataFrame, percentile: float) -> DataFrame:
    """Compute season, product and global thresholds from one histogram. Rolled-up key columns are null."""
    bin_cols = ["measure", "value"]
    grouping_sets = [[*_SEASONAL_KEY, *bin_cols], ["stock_code", *bin_cols], bin_cols]
    histogram_df = (
        _build_histogram(lines_df, _SEASONAL_KEY)
        .groupingSets(grouping_sets, *_SEASONAL_KEY, *bin_cols)
        .agg(F.sum("count").alias("count"))
    )
    basis = (
        F.when(F.isnull("stock_code"), "GLOBAL")
        .when(F.isnull("quarter"), "PRODUCT")
        .otherwise("SEASON")
    )
    peer_stats = F.struct(
        basis.alias("basis"), "peer_lines", "quantity_limit", "price_limit"
    )
    return _compute_outlier_limits(
        stage(histogram_df, "histogram"), _SEASONAL_KEY, percentile
    ).select(*_SEASONAL_KEY, peer_stats.alias("peers"))


def _build_histogram(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    measures_df = lines_df.select(
        *group_cols,
        abs_quantity().cast("decimal(18,4)").alias("quantity"),
        "unit_price",
    )
    unpivoted_df = measures_df.unpivot(
        list(group_cols), ["quantity", "unit_price"], "measure", "value"
    )
    return unpivoted_df.groupBy(*group_cols, "measure", "value").count()


def _compute_outlier_limits(
    histogram_df: DataFrame, group_cols: Sequence[str], percentile: float
) -> DataFrame:
    measure_keys = [*group_cols, "measure"]
    per_measure = cumulative_counts(histogram_df, measure_keys).groupBy(*measure_keys)
    thresholds_df = per_measure.agg(
        lower_percentile(percentile).alias("limit"), F.sum("count").alias("lines")
    )

    def get_threshold(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("limit")))

    return thresholds_df.groupBy(*group_cols).agg(
        F.max("lines").alias("peer_lines"),
        get_threshold("quantity").cast("bigint").alias("quantity_limit"),
        get_threshold("unit_price").alias("price_limit"),
    )


def _outlier_flag_columns(
    quantity_limit: Column, price_limit: Column
) -> dict[str, Column]:
    return {
        "quantity_outlier": abs_quantity() > quantity_limit,
        "price_outlier": F.col("unit_price") > price_limit,
    }
