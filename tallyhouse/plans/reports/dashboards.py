"""Dashboard datasets built from clean invoice lines. Each line is attributed to its customer's home country."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import cast_to_date, month_start, format_period
from tallyhouse.functions.parsing import UNKNOWN_COUNTRY
from tallyhouse.functions.sales import round_to_cents, is_sale, value_if_else_zero
from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.star.dimensions import (
    resolve_product_descriptions,
    resolve_customer_countries,
)
from tallyhouse.sources.scratch import stage

ALL = "ALL"
SKETCH_SCHEMA = "full_date date, lines bigint, invoices binary, customers binary"


def assign_most_frequent_country(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Replace ``country`` with each customer's most frequent country. ``df`` should be materialized."""
    home_countries = resolve_customer_countries(df, weight).withColumnRenamed(
        "country", "home"
    )
    joined = lookup(df, home_countries, "customer_id")
    return joined.withColumn(
        "country", F.coalesce("home", F.lit(UNKNOWN_COUNTRY))
    ).drop("home")


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up revenue and exact distinct counts by month, year and all time, per country and overall.

    Lines are pre-aggregated to invoice grain before being exploded into the six grouping sets.
    """
    sums = {
        "lines": F.lit(1),
        "gross_sales": value_if_else_zero(is_sale()),
        "net_sales": F.col("line_amount"),
    }
    by_invoice = lines.groupBy(
        month_start("invoice_ts").alias("month"), "invoice_no", "customer_id", "country"
    )
    invoice_totals = assign_most_frequent_country(
        stage(totals(by_invoice, **sums), "invoices"), "lines"
    )
    group_cols = ["period", "country"]

    def group_by_rollup_levels(df: DataFrame) -> GroupedData:
        periods = F.array(
            format_period("month", "yyyy-MM"),
            format_period("month", "yyyy"),
            F.lit(ALL),
        )
        countries = F.array("country", F.lit(None))
        return (
            df.withColumn("period", F.explode(periods))
            .withColumn("country", F.explode(countries))
            .groupBy(*group_cols)
        )

    def count_distinct(column: str, alias: str) -> DataFrame:
        return group_by_rollup_levels(
            invoice_totals.select("month", "country", column)
        ).agg(F.count_distinct(column).alias(alias))

    amounts = totals(
        group_by_rollup_levels(
            totals(invoice_totals.groupBy("month", "country"), *sums)
        ),
        *sums,
    )
    metrics = union_all(
        amounts,
        count_distinct("invoice_no", "invoices"),
        count_distinct("customer_id", "customers"),
    )
    metric_cols = ["lines", "invoices", "customers", "gross_sales", "net_sales"]
    return totals(metrics.groupBy(*group_cols), *metric_cols).select(
        "period",
        F.col("country").isNull().alias("all_countries"),
        F.coalesce("country", F.lit(ALL)).alias("country"),
        *metric_cols,
    )


def rolling_daily_sales(lines: DataFrame) -> DataFrame:
    """Return daily net sales per country with rolling, year-to-date and prior-year metrics.

    Gaps between a country's first and last date are filled with zero. The windows run over one row per date,
    so their size is bounded by the date range regardless of skew between countries.
    """
    full_date = F.col("full_date")
    net_sales = F.col("net_sales")
    by_customer_day = lines.groupBy(
        "customer_id", "country", cast_to_date("invoice_ts").alias("traded_on")
    )
    customer_totals = assign_most_frequent_country(
        stage(
            totals(by_customer_day, lines=F.lit(1), net_sales="line_amount"), "visits"
        ),
        "lines",
    )
    daily_totals = totals(customer_totals.groupBy("country", "traded_on"), "net_sales")

    next_date = F.lead("traded_on").over(
        Window.partitionBy("country").orderBy("traded_on")
    )
    with_gap_lengths = daily_totals.withColumn(
        "quiet_days", F.coalesce(F.datediff(next_date, "traded_on") - 1, F.lit(0))
    )
    daily_series = with_gap_lengths.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "quiet_days"))
    ).select(
        "country",
        F.date_add("traded_on", "offset").alias("full_date"),
        value_if_else_zero(F.col("offset") == 0, net_sales).alias("net_sales"),
    )
    country_window = Window.partitionBy("country").orderBy(full_date)
    return daily_series.select(
        "*",
        F.sum(net_sales).over(country_window.rowsBetween(-6, 0)).alias("net_7_days"),
        F.sum(net_sales).over(country_window.rowsBetween(-27, 0)).alias("net_28_days"),
        F.sum(net_sales)
        .over(Window.partitionBy("country", F.year(full_date)).orderBy(full_date))
        .alias("net_year_to_date"),
        F.lag(net_sales, 364).over(country_window).alias("net_year_ago"),
    )


def top_products_by_country_month(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by gross sales per country and month. ``lines`` should be materialized.

    Spark limits each task to its top ``count`` rows per group before the ranking window's shuffle.
    """
    group_cols = ["country", "year", "month"]
    sales = assign_most_frequent_country(lines.drop("description")).filter(is_sale())
    with_month = sales.withColumns(
        {"year": F.year("invoice_ts"), "month": F.month("invoice_ts")}
    )
    product_sales = with_month.groupBy(*group_cols, "stock_code").agg(
        round_to_cents(F.sum("line_amount")).alias("gross_sales")
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("gross_sales"), "stock_code")
    )
    top_products = product_sales.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= count
    )
    with_descriptions = top_products.join(
        resolve_product_descriptions(lines), "stock_code"
    )
    return with_descriptions.select(
        *group_cols, "sales_rank", "stock_code", "description", "gross_sales"
    )


def daily_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build mergeable HyperLogLog sketches of invoices and customers for each date.

    At the default ``precision`` a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return lines.groupBy(cast_to_date("invoice_ts").alias("full_date")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("invoice_no", precision).alias("invoices"),
        F.hll_sketch_agg("customer_id", precision).alias("customers"),
    )


def distinct_counts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct invoices and customers per day, month, year and all time."""
    period_labels = (
        format_period("full_date", pattern)
        for pattern in ("yyyy-MM-dd", "yyyy-MM", "yyyy")
    )
    by_period = sketches.withColumn(
        "period", F.explode(F.array(*period_labels, F.lit(ALL)))
    ).groupBy("period")
    return by_period.agg(
        F.sum("lines").alias("lines"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("invoices", "customers")
        ),
    )
