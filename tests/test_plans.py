"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tallyhouse.operators import joins
from tallyhouse.plans.cleaning.feed import read_clean_feed
from tallyhouse.plans.cleaning.queries import duplicate_sales
from tallyhouse.plans.insights import queries as insights
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.reports import queries as reports
from tallyhouse.plans.star.facts import derive_star
from tallyhouse.plans.star.queries import feed_star
from tallyhouse.sources.scratch import stage
from tests.support import explain_plan, extract_shuffles, written_plans


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_cleaning_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_data
):
    clean_df = read_clean_feed(spark, small_data)
    ops = [
        op
        for op in get_plan_operators(clean_df)
        if op in ("Scan", "HashAggregate", "Exchange", "Window", "Sort")
    ]
    assert ops == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert explain_plan(clean_df).count("as timestamp_ntz") == 1


@pytest.mark.parametrize(
    "report", [reports.top_products, reports.country_ranking, reports.monthly_net_sales]
)
def test_reports_scan_feed_once_without_joins_or_python_udfs(spark, small_data, report):
    ops = get_plan_operators(report(spark, small_data))
    assert ops.count("Scan") == 1
    assert not [op for op in ops if "Join" in op or "Python" in op]


def test_unused_columns_are_pruned(spark, small_data):
    assert "ReadSchema: struct<stock_code:string>" in explain_plan(
        insights.approx_frequent_products(spark, small_data)
    )
    assert "description" not in explain_plan(
        quality.rejection_breakdown(spark, small_data)
    )


def test_small_dimensions_are_broadcast(spark, small_data):
    ops = get_plan_operators(feed_star(spark, small_data).fact_sales)
    assert ops.count("BroadcastHashJoin") == 3 and not {"Exchange", "Window"} & set(ops)


def test_large_dimensions_use_salted_joins(spark, odd_data, as_if_large):
    fact_df = feed_star(spark, odd_data).fact_sales
    assert get_plan_operators(fact_df).count("SortMergeJoin") == 3
    assert len(re.findall(r"Left keys .*_salt", explain_plan(fact_df))) == 3


def test_star_schema_derives_hot_keys_from_dimensions(
    spark, odd_data, as_if_large, monkeypatch
):
    captured, key_counts = [], joins._key_counts
    monkeypatch.setattr(
        joins,
        "_key_counts",
        lambda *args: captured.append(key_counts(*args)) or captured[-1],
    )
    derive_star(stage(read_clean_feed(spark, odd_data), "lines"))
    (counts_df,) = captured
    assert "tallyhouse-lines" not in explain_plan(
        counts_df
    ) and "Exchange" not in get_plan_operators(counts_df)


def test_duplicate_detection_uses_one_parse_and_one_full_shuffle(
    spark, small_data, as_if_large
):
    with written_plans() as plans:
        duplicate_sales(spark, small_data)
    assert sum(
        plan.count("as timestamp_ntz") for plan in plans
    ) == 1 and "LeftAnti" not in "".join(plans)
    staged_plans = [plan for plan in plans if "tallyhouse-staged" in plan]
    assert (
        len(
            [
                shuffle
                for shuffle in extract_shuffles(*staged_plans)
                if re.search("invoice_no|_line", shuffle)
            ]
        )
        == 1
    )
