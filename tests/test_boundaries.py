"""Boundary tests for reports, insights, monitors and audits, with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.sources.inputs import SOURCE_HEADER
from tests.comparison import assert_same_rows, to_tuples
from tests.support import make_feed_rows, parse_utc, write_input

START = parse_utc("2011-03-01")


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *lines, **tables):
        for table, rows in {"invoice_feed": make_feed_rows(*lines), **tables}.items():
            write_input(tmp_path, table, rows)
        return discover_jobs()[name](spark, str(tmp_path))

    return run_job


def sale(price=1, day="2011-03-04", time="09:00:00", quantity=1, **overrides):
    raw_fields = {
        name: None if value is None else str(value) for name, value in overrides.items()
    }
    return {
        "quantity": str(quantity),
        "unit_price": str(price),
        "invoice_date": f"{day} {time}",
        **raw_fields,
    }


def make_run_events(*runs):
    """Build run events for one source from (start offset, duration, status, row count) tuples. Times are in seconds."""
    events = []
    for i, (start_offset, duration, status, row_count) in enumerate(runs):
        base_event = {
            "run_id": f"run-{i}",
            "event_at": START + timedelta(seconds=start_offset),
        }
        events.append({**base_event, "status": "RUNNING", "source_path": "shop.csv"})
        if status:
            ended_at = base_event["event_at"] + timedelta(seconds=duration)
            events.append(
                {
                    **base_event,
                    "event_at": ended_at,
                    "status": status,
                    "raw_rows": row_count,
                }
            )
    return [{"event_id": i, **event} for i, event in enumerate(events)]


def check(run_id, name, severity, passed, hour=0):
    checked_at = START + timedelta(hours=hour)
    return {
        "run_id": run_id,
        "check_name": name,
        "severity": severity,
        "passed": passed,
        "checked_at": checked_at,
    }


def make_file_delivery(file_id, *records):
    content = "\n".join(
        [",".join(SOURCE_HEADER), *(f"{record},,,,,," for record in records)]
    ).encode()
    return {
        "file_id": file_id,
        "source_path": "shop.csv",
        "delivered_at": START,
        "file_content": content,
    }


CHECKS = [
    *[check("run-0", "b", "CRITICAL", False, 1)] * 2,
    check("run-0", "Z", "CRITICAL", False, 1),
    check("run-1", "b", "CRITICAL", True, 2),
    check("run-1", "c", "critical", False, 2),
    check("unknown", "b", "CRITICAL", False, 3),
]


def test_rollup_counts_invoice_once_per_period_and_handles_country_named_all(run):
    rollup_df = run(
        "sales_rollup",
        sale(5, "2011-01-31", country="ALL"),
        sale(2, "2011-02-01", quantity=-1),
    )
    metrics = {
        "2011-01": (1, 1, 1, 5, 5),
        "2011-02": (1, 1, 1, 0, -2),
        "2011": (2, 1, 1, 5, 3),
        "ALL": (2, 1, 1, 5, 3),
    }
    expected = [
        (period, is_total, "ALL", *values)
        for period, values in metrics.items()
        for is_total in (False, True)
    ]
    assert_same_rows(rollup_df, expected)


def test_rolling_sales_use_7_and_28_day_windows_and_364_day_lag(run):
    daily_df = run(
        "rolling_daily_sales", sale(5, "2010-01-05"), sale(3, "2011-01-05")
    ).drop("country")
    by_offset = {
        (day - date(2010, 1, 5)).days: tuple(metrics)
        for day, *metrics in to_tuples(daily_df)
    }
    assert len(by_offset) == 366
    assert [by_offset[offset][1:3] for offset in (6, 7, 27, 28)] == [
        (5, 5),
        (0, 5),
        (0, 5),
        (0, 0),
    ]
    assert [by_offset[offset][3] for offset in (360, 361, 365)] == [5, 0, 3]
    assert [by_offset[offset][4] for offset in (363, 364, 365)] == [None, 5, 0]


def test_top_products_breaks_ties_by_stock_code_after_rounding(run):
    top_sales = (sale(20 - rank, stock_code=f"L{rank}") for rank in range(9))
    top_df = run(
        "top_products_by_country_month",
        *top_sales,
        sale("1.005", stock_code="A"),
        sale("1.014", stock_code="B"),
    )
    assert to_tuples(
        top_df.filter("sales_rank >= 10").select("stock_code", "gross_sales")
    ) == [("A", Decimal("1.01"))]


def test_outlier_peer_group_requires_at_least_100_lines(run):
    def make_product_sales(code, count, day="2011-03-31"):
        return [
            sale(day=day, quantity=quantity, stock_code=code)
            for quantity in range(1, count + 1)
        ]

    lines = (
        make_product_sales("S", 100)
        + make_product_sales("P", 99)
        + make_product_sales("P", 1, "2011-04-01")
        + make_product_sales("G", 99)
    )
    flagged_df = run("seasonal_product_outliers", *lines).selectExpr(
        "*", "int(quantity_outlier) AS flagged"
    )
    result_df = flagged_df.groupBy(
        "stock_code", "basis", "peer_lines", "quantity_limit"
    ).sum("flagged")
    assert_same_rows(
        result_df,
        [
            ("S", "SEASON", 100, 99, 1),
            ("P", "PRODUCT", 100, 98, 1),
            ("G", "GLOBAL", 299, 99, 0),
        ],
    )


def test_tied_customers_get_equal_rfm_scores(run):
    spend_by_customer = {1: 10, 2: 10, 3: 20, 4: 30, 5: 40}
    lines = [
        sale(amount, time="23:59:59", customer_id=customer)
        for customer, amount in spend_by_customer.items()
    ]
    scores_df = run(
        "customer_rfm",
        *lines,
        sale(0, "2011-03-05", "00:00:00", customer_id=5, invoice_no=2),
    )
    expected = [
        (1, 1, 1, 10, 1, 1, 1),
        (2, 1, 1, 10, 1, 1, 1),
        (3, 1, 1, 20, 1, 1, 3),
        (4, 1, 1, 30, 1, 1, 4),
    ]
    assert_same_rows(scores_df, [*expected, (5, 0, 2, 40, 5, 5, 5)])


def test_retention_counts_calendar_months_across_year_boundary(run):
    december_lines = (
        sale(2, "2010-12-31", "23:59:59", customer_id=customer)
        for customer in (1, 2, None)
    )
    january_lines = sale(3, "2011-01-01", "00:00:00", customer_id=1), sale(
        9, "2011-01-02", quantity=-1, customer_id=2
    )
    cohorts_df = run("cohort_retention", *december_lines, *january_lines)
    assert_same_rows(
        cohorts_df,
        [(date(2010, 12, 1), 0, 2, 2, 1.0, 4), (date(2010, 12, 1), 1, 2, 1, 0.5, 3)],
    )


def test_abc_class_drops_after_exactly_80_and_95_percent(run):
    classes_df = run(
        "product_abc",
        *(sale(price, stock_code=code) for code, price in zip("WXYZ", (40, 40, 15, 5))),
    )
    expected = [
        ("W", 40, 1, 40, "A"),
        ("X", 40, 2, 80, "A"),
        ("Y", 15, 3, 95, "B"),
        ("Z", 5, 4, 100, "C"),
    ]
    assert_same_rows(classes_df, expected)


def test_return_rates_use_absolute_quantities(run):
    lines = sale(quantity=2), sale(quantity=-1), sale(quantity=3, invoice_no="C1")
    rates_df = run(
        "product_return_rates", *lines, sale(0, quantity=-(2**31), stock_code="B")
    )
    assert_same_rows(rates_df, [("A1", 2, 4, 2, 2, 2.0), ("B", 0, 2**31, 0, 0, None)])


def test_return_matches_latest_sale_at_or_before_its_timestamp(run):
    sales = (
        sale(quantity=2, invoice_no=1),
        sale(quantity=2, invoice_no=2),
        sale(time="09:00:01", invoice_no=3),
    )
    returns = (
        sale(quantity=-2),
        sale(time="08:59:59", quantity=-1),
        sale(day="2011-03-05", time="0:0:0", quantity=-2),
    )
    matches_df = run("match_returns_to_sales", *sales, *returns)
    assert_same_rows(
        matches_df,
        [(4, 2, "2", 0, False), (5, None, None, None, None), (6, 3, "3", 1, True)],
    )


def test_unfinished_run_extends_failure_streak_and_duration_percentiles_are_interpolated(
    run,
):
    outcomes = [
        (10, "SUCCESS"),
        (99, "FAILED"),
        (0, None),
        (99, "FAILED"),
        (30, "SUCCESS"),
        (99, "FAILED"),
    ]
    events = make_run_events(
        *(
            (1000 * i, duration, status, 1)
            for i, (duration, status) in enumerate(outcomes)
        )
    )
    assert_same_rows(
        run("run_service_levels", run_events=events),
        [("shop.csv", 2, 3, 1, 20.0, 29.0, 3)],
    )


def test_freshness_alert_fires_only_when_gap_exceeds_26_hours(run):
    limit = 26 * 3600
    events = make_run_events(
        (0, limit, "SUCCESS", 1),
        (limit, 1, "FAILED", 1),
        (limit + 1, limit, "SUCCESS", 1),
    )
    gap = START + timedelta(seconds=limit), START + timedelta(seconds=2 * limit + 1)
    assert_same_rows(
        run("freshness_alerts", run_events=events), [("shop.csv", *gap, 26 + 1 / 3600)]
    )

    alerts_df = run(
        "alert_feed",
        run_events=events,
        check_history=CHECKS[:2],
        source_files=[make_file_delivery(1, "too short")],
    )
    expected = [
        ("SOURCE_STALE", None),
        ("RUN_FAILED", None),
        ("CHECK_FAILED", "b"),
        ("FILE_REFUSED", "MALFORMED"),
    ]
    assert_same_rows(alerts_df.select("kind", "detail"), expected)


def test_no_volume_alert_at_exactly_half_or_twice_baseline(run):
    volumes = enumerate([100, 1, 100, 200, 50, 201, 49])
    alerts_df = run(
        "volume_change_alerts",
        run_events=make_run_events(
            *((i, 1, "SUCCESS", row_count) for i, row_count in volumes)
        ),
    )
    expected = [(None, "NONE")] * 3 + [
        (100, "NONE"),
        (100, "NONE"),
        (100, "SPIKE"),
        (100, "DROP"),
    ]
    assert (
        to_tuples(alerts_df.orderBy("run_id").select("baseline_rows", "alert"))
        == expected
    )


def test_version_diff_matches_duplicates_one_to_one_and_ignores_quoting(run):
    files = [
        make_file_delivery(1, "a,", "a,", "a,", "b,", ",c"),
        make_file_delivery(2, '"a",""', "a,", "B,", "c,"),
    ]
    diff_df = run("version_diff", source_files=files).drop("source_path")
    assert_same_rows(diff_df, [(1, None, 5, 0, 0), (2, 1, 2, 3, 2)])


def test_quality_gate_fails_only_on_exact_critical_severity(run):
    expected = [
        ("run-0", 2, "Z;b", 0, "FAIL"),
        ("run-1", 2, "", 1, "PASS"),
        ("unknown", 1, "b", 0, "FAIL"),
    ]
    assert_same_rows(run("quality_gate", check_history=CHECKS), expected)
    first, last = (START + timedelta(hours=hour) for hour in (1, 3))
    failures_df = run("critical_failure_history", check_history=CHECKS)
    assert_same_rows(failures_df, [("b", 3, 2, first, last), ("Z", 1, 1, first, first)])


def test_quality_trend_lists_known_runs_newest_first(run):
    trend_df = run(
        "quality_trend",
        check_history=CHECKS,
        run_events=make_run_events((0, 1, "FAILED", 1), (5, 0, None, 1)),
    )
    expected = [("run-1", "b"), ("run-1", "c"), ("run-0", "Z"), ("run-0", "b")]
    assert to_tuples(trend_df.select("run_id", "check_name")) == expected


def test_reconciliation_detects_mismatch_at_fourth_decimal_place(run):
    declared = [(" a", "9"), ("a ", "5"), ("B", "5.0001"), ("D", "5"), (" ", "5")]
    totals = [
        dict(
            total_id=i,
            invoice_no=invoice,
            declared_lines=1,
            declared_amount=Decimal(amount),
            sent_at=START,
        )
        for i, (invoice, amount) in enumerate(declared)
    ]
    result_df = run(
        "control_total_reconciliation",
        *(sale(5, invoice_no=invoice) for invoice in "AABE"),
        control_totals=totals,
    )
    expected = [("A", 0, "MATCH"), ("B", Decimal("-0.0001"), "MISMATCH")]
    expected += [("D", None, "NO_LINES"), ("E", None, "NO_TOTAL")]
    assert_same_rows(result_df.select("invoice_no", "amount_gap", "finding"), expected)


def test_master_data_audit_ignores_case_and_treats_null_description_as_mismatch(run):
    changes = [
        dict(
            change_id=i,
            stock_code=code,
            description=text,
            effective_at=datetime(2011, 1, 1),
            recorded_at=START,
        )
        for i, (code, text) in enumerate(
            [(" a", "old"), ("a", " red MUG "), ("b", None), ("d", "x")]
        )
    ]
    result_df = run(
        "master_data_audit",
        *(sale(stock_code=code) for code in "ABE"),
        product_master=changes,
    )
    expected = [
        ("A", "MATCH", 1),
        ("B", "DIFFERS", 1),
        ("D", "NEVER_SOLD", 0),
        ("E", "NOT_IN_MASTER", 1),
    ]
    assert_same_rows(result_df.select("stock_code", "finding", "lines"), expected)
