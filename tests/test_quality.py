import json

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.cleaning.lines import (
    deduplicate_with_counts,
    count_outcomes,
    parse_lines,
)
from tallyhouse.plans.quality import checks, queries
from tallyhouse.plans.quality.history import QualityLog
from tests.comparison import assert_same_rows, to_tuples
from tests.support import feed, read_rows, get_file_mtimes, write_input


def test_percentage_equal_to_threshold_passes(spark):
    lines = [{"quantity": str(quantity)} for quantity in range(98)] + [
        {"quantity": "1"}
    ] * 2
    names = ["rejected_row_percentage", "duplicate_row_percentage"]
    df = checks.evaluate_checks(
        count_outcomes(deduplicate_with_counts(parse_lines(feed(spark, *lines)))),
        names=names,
    )
    assert to_tuples(df.select("observed_value", "threshold", "passed")) == [
        (1, "<=1.0", True),
        (2, "<=1.0", False),
    ]


def test_alerts_are_appended_once_per_run_and_never_rewritten(
    spark, odd_data, tmp_path
):
    earlier_checks = [
        check
        for check in read_rows(odd_data, "check_history")
        if check["run_id"] < "run-110"
    ]
    output_dir = tmp_path / "out"
    queries.quality_alerts(
        spark, write_input(tmp_path, "check_history", earlier_checks), str(output_dir)
    )
    mtimes_before = {
        name: mtime
        for name, mtime in get_file_mtimes(output_dir).items()
        if name.endswith(".json")
    }

    assert_same_rows(
        queries.quality_alerts(spark, odd_data, str(output_dir)),
        queries.quality_alerts(spark, odd_data),
    )
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()
    records = [
        json.loads(line)
        for file in output_dir.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert {tuple(record) for record in records} == {("run_id", "alerts", "at")}
    assert {tuple(record["alerts"][0]) for record in records} == {
        ("name", "severity", "value", "threshold", "passed")
    }


def test_open_report_by_run_id_reads_single_partition(spark, odd_data, tmp_path):
    reports_df = queries.quality_report(spark, odd_data, str(tmp_path))
    log = QualityLog(spark, f"{tmp_path}/quality")
    assert_same_rows(
        log.open_report("run-100"), reports_df.filter("run_id = 'run-100'")
    )
    assert (
        len(log.open_report("run-100").inputFiles()) == 1 < len(reports_df.inputFiles())
    )
    assert log.open_report("../no such run").isEmpty()


@pytest.mark.parametrize(
    "name", ["quality_report", "data_lineage", "upsert_dataset_versions", "alert_feed"]
)
def test_history_jobs_are_idempotent(spark, odd_data, tmp_path, name):
    job = discover_jobs()[name]
    first_result = job(spark, odd_data, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_data, str(tmp_path)), first_result)
