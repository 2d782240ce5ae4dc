"""Tests comparing sketch-based estimates with exact results."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.cleaning.lines import parse_lines
from tallyhouse.plans.cleaning.outliers import estimate_outlier_thresholds
from tallyhouse.plans.cleaning.queries import approx_outlier_thresholds
from tallyhouse.plans.insights.products import estimate_frequent_products
from tallyhouse.plans.insights.queries import approx_frequent_products
from tallyhouse.plans.reports.queries import approx_distinct_rollup
from tallyhouse.sql_specs import load_sql
from tests.comparison import run_sql, to_tuples
from tests.support import feed


@pytest.fixture(params=["sample", "odd as if large"])
def data(request, data_root, odd_data):
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    request.getfixturevalue("as_if_large")
    return odd_data


def group_lines_by_period(data_dir: str, *formats: str) -> dict[str, pd.DataFrame]:
    lines = run_sql(data_dir, load_sql("valid_sales")).to_pandas()
    labels = (lines.invoice_ts.dt.strftime(pattern) for pattern in formats)
    return {period: rows for label in labels for period, rows in lines.groupby(label)}


def test_thresholds_are_observed_values_within_rank_tolerance(spark, data):
    periods = group_lines_by_period(data, "%Y-%m", "ALL")
    for period, count, quantity, price in to_tuples(
        approx_outlier_thresholds(spark, data)
    ):
        lines = periods.pop(period)
        assert count == len(lines)
        for values, threshold in (
            (lines.quantity.astype("int64").abs(), quantity),
            (lines.unit_price, price),
        ):
            assert (
                (values == threshold).any()
                and (values <= threshold).mean() >= 0.989
                and (values < threshold).mean() <= 0.991
            )
    assert not periods


@pytest.mark.parametrize("price", ["12345678901234.5678", "99999999999999.9999"])
def test_thresholds_preserve_full_decimal_precision(spark, price):
    thresholds = estimate_outlier_thresholds(
        parse_lines(feed(spark, {"unit_price": price, "quantity": "-2147483648"}))
    )
    assert sorted(to_tuples(thresholds)) == [
        (period, 1, 2147483648, Decimal(price)) for period in ("2011-03", "ALL")
    ]


def test_thresholds_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    lines = spark.range(2_000_000, numPartitions=300).selectExpr(
        "timestamp_ntz'2011-03-04' AS invoice_ts",
        "int(id) AS quantity",
        "(id / 100)::decimal(18,4) AS unit_price",
    )
    for _, count, quantity, price in to_tuples(estimate_outlier_thresholds(lines)):
        assert (
            count == 2_000_000
            and abs(quantity - 1_980_000) < 1000
            and abs(price - 19_800) < 10
        )


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(spark, data):
    periods = group_lines_by_period(data, "%Y-%m-%d", "%Y-%m", "%Y", "ALL")
    for period, count, invoices, customers in to_tuples(
        approx_distinct_rollup(spark, data)
    ):
        lines = periods.pop(period)
        assert count == len(lines)
        assert invoices == pytest.approx(lines.invoice_no.nunique(), rel=0.05, abs=2)
        assert customers == pytest.approx(lines.customer_id.nunique(), rel=0.05, abs=2)
    assert not periods


def test_all_frequent_products_are_found(spark, data):
    codes = run_sql(data, load_sql("typed_sales")).to_pandas().stock_code
    counts = codes[codes != ""].value_counts()
    shares = counts / counts.sum()
    actual = (
        approx_frequent_products(spark, data)
        .toArrow()
        .to_pandas()
        .set_index("stock_code", verify_integrity=True)
    )
    assert (
        set(shares[shares >= 0.004].index)
        <= set(actual.index)
        <= set(shares[shares >= 0.003].index)
    )
    assert (
        actual.estimated_lines - counts[actual.index]
    ).abs().max() <= 0.001 * counts.sum()
    assert set(actual.total_lines) == {counts.sum()}


def test_error_bounds_hold_when_catalogue_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    code = (
        F.when(bucket < 40, "just enough")
        .when(bucket < 69, "just too few")
        .otherwise(F.col("id").cast("string"))
    )
    ((stock_code, estimated_lines, total_lines),) = to_tuples(
        estimate_frequent_products(
            spark.range(1_000_000).select(code.alias("stock_code"))
        )
    )
    assert (stock_code, estimated_lines, total_lines) == (
        "JUST ENOUGH",
        pytest.approx(4000, abs=1000),
        1_000_000,
    )


def test_blank_stock_codes_yield_no_frequent_products(spark):
    assert to_tuples(estimate_frequent_products(feed(spark, {"stock_code": " "}))) == []
