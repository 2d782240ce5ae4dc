import pytest
from tallyhouse.plans.cleaning.lines import BUSINESS_COLUMNS, parse_lines
from tallyhouse.plans.incremental.restatement import (
    DeduplicatedLines,
    IncrementalDailySummary,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.support import (
    crashing,
    feed,
    explain_plan,
    extract_shuffles,
    get_file_mtimes,
)


def test_only_partitions_with_new_lines_are_rewritten(spark, tmp_path):
    january = {"invoice_date": "2011-01-10 10:00:00"}
    march = {"invoice_date": "2011-03-04 10:00:00"}
    incremental = IncrementalDailySummary(spark, str(tmp_path))
    incremental.apply(
        1,
        parse_lines(
            feed(spark, january, march, {"invoice_date": "2011-03-20 10:00:00"})
        ),
    )

    def get_january_mtimes():
        return {
            name: mtime
            for name, mtime in get_file_mtimes(tmp_path).items()
            if "=201101" in name
        }

    mtimes_before = get_january_mtimes()
    restated = incremental.restate(
        2, parse_lines(feed(spark, january, {**march, "quantity": "4"}))
    )
    assert to_tuples(restated.drop("full_date")) == [(1, 1, 1, 5, 15)]
    assert mtimes_before and get_january_mtimes() == mtimes_before
    assert_same_rows(
        incremental.summary.read().select("month", "net_sales"),
        [(1, 5), (3, 15), (3, 5)],
    )


def test_replay_recovers_summary_from_crash_after_lines_commit(spark, tmp_path):
    incremental = IncrementalDailySummary(spark, str(tmp_path))
    incremental.apply(
        1, parse_lines(feed(spark, {"invoice_date": "2011-03-31 10:00:00"}))
    )
    with crashing("after", commit=2):
        incremental.apply(2, parse_lines(feed(spark, {"quantity": "4"})))
    assert_same_rows(
        incremental.summary.read().selectExpr("day(full_date)", "net_sales"), [(31, 5)]
    )
    incremental.apply(2, parse_lines(feed(spark, {"quantity": "4"})))
    assert_same_rows(
        incremental.summary.read().selectExpr("day(full_date)", "net_sales"),
        [(4, 10), (31, 5)],
    )


def test_late_lines_are_compared_only_with_matching_stored_lines(
    spark, tmp_path, as_if_large
):
    store = DeduplicatedLines(spark, str(tmp_path))
    store.add(
        1,
        parse_lines(
            feed(spark, *({"quantity": str(quantity)} for quantity in range(1, 2000)))
        ),
    )
    late_lines = parse_lines(feed(spark, {"quantity": "7"}, {"quantity": "5000"}))
    matches = store.like(late_lines, BUSINESS_COLUMNS)
    assert to_tuples(matches.select("quantity")) == [(7,)]
    assert not [
        shuffle
        for shuffle in extract_shuffles(explain_plan(matches))
        if "invoice_no" in shuffle
    ]
    store.add(2, late_lines)
    assert store.read().count() == 2000
