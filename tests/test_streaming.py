"""Streaming tests using shuffled micro-batches, with a crash between writing a batch and committing it."""

import hashlib
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sql_specs import load_sql
from tallyhouse.streaming import queries
from tallyhouse.streaming.files import FileIngestStream
from tallyhouse.streaming.lines import CleanLineStream
from tallyhouse.streaming.monitoring import RejectionAlertStream
from tests import by_hand
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.support import make_feed_rows, read_rows, parse_utc, write_input


@pytest.fixture
def run_in_batches(spark, odd_data, tmp_path, monkeypatch):
    """Provide a runner that feeds a job three batches and returns its stream.

    The job crashes after writing the second batch but before committing it.
    """

    def run(job, stream_cls, *input_names):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "out")
        original_apply = stream_cls.apply

        def apply_and_crash(stream, batch, batch_df):
            original_apply(stream, batch, batch_df)
            raise RuntimeError("crashed before the commit")

        for batch_index in range(3):
            for name in input_names:
                rows = read_rows(odd_data, name)
                Random(5).shuffle(rows)
                offsets = [0, len(rows) // 2, len(rows) - 4, len(rows)]
                write_input(
                    data_dir,
                    name,
                    rows[offsets[batch_index] : offsets[batch_index + 1]],
                    batch_index,
                )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="before the commit"
                ):
                    patch.setattr(stream_cls, "apply", apply_and_crash)
                    job(spark, str(data_dir), output_dir)
            else:
                job(spark, str(data_dir), output_dir)
        return stream_cls(spark, output_dir)

    return run


def test_clean_and_invalid_lines_are_each_stored_once(run_in_batches, odd_data):
    stream = run_in_batches(queries.stream_clean_lines, CleanLineStream, "invoice_feed")
    assert_same_rows(stream.read(), run_sql(odd_data, load_sql("stream_clean_lines")))
    assert_same_rows(
        stream.quarantine.read(), run_sql(odd_data, load_sql("invalid_sales"))
    )


def test_file_ingest_deduplicates_by_content(run_in_batches, odd_data):
    stream = run_in_batches(
        queries.stream_file_ingest, FileIngestStream, "source_files"
    )
    content_counts = Counter(
        file["file_content"] for file in read_rows(odd_data, "source_files")
    )
    expected = [
        (
            hashlib.sha256(content).hexdigest(),
            delivery_count,
            *by_hand.compute_expected_metrics(records),
        )
        for content, delivery_count in content_counts.items()
        if (records := by_hand.read_file(content)[1]) is not None
    ]
    assert_same_rows(stream.read(), expected)
    assert stream.lines["clean_rows"].read().count() == sum(row[3] for row in expected)
    assert stream.refused.read().count() == content_counts.total() - sum(
        row[1] for row in expected
    )


def test_late_line_merges_two_sessions_across_midnight(spark, tmp_path):
    def ingest_and_get_sessions(batch_index, *timestamps):
        data_dir = write_input(
            tmp_path,
            "invoice_feed",
            make_feed_rows(*({"invoice_date": ts} for ts in timestamps)),
            batch_index,
        )
        return to_tuples(
            queries.stream_invoice_sessions(
                spark, data_dir, str(tmp_path / "out")
            ).select("lines")
        )

    assert ingest_and_get_sessions(0, "2011-01-31 23:30:00", "2011-02-01 00:30:00") == [
        (1,),
        (1,),
    ]
    assert ingest_and_get_sessions(1, "2011-02-01 00:00:00") == [(3,)]


def test_alert_is_cleared_when_daily_rejection_rate_recovers(spark, tmp_path):
    def ingest_and_get_alerts(batch_index, *lines):
        output_dir = str(tmp_path / "out")
        queries.stream_rejection_alerts(
            spark,
            write_input(tmp_path, "invoice_feed", make_feed_rows(*lines), batch_index),
            output_dir,
        )
        return to_tuples(
            RejectionAlertStream(spark, output_dir).alerts.read().select("arrival_date")
        )

    assert ingest_and_get_alerts(0, {"quantity": "0"}) == [(date(2011, 3, 4),)]
    assert ingest_and_get_alerts(1, *[{}] * 99) == []


def test_next_day_line_completes_earlier_control_total(spark, tmp_path):
    control_total = dict(
        total_id=1,
        invoice_no="1001",
        declared_lines=2,
        declared_amount=10,
        sent_at=parse_utc("2011-03-31 12:00"),
    )
    write_input(tmp_path, "control_totals", [control_total], 0)

    def ingest_and_reconcile(batch_index, *arrival_times):
        data_dir = write_input(
            tmp_path,
            "invoice_feed",
            make_feed_rows(*({"arrived_at": parse_utc(ts)} for ts in arrival_times)),
            batch_index,
        )
        reconciliation_df = queries.stream_control_totals(
            spark, data_dir, str(tmp_path / "out")
        )
        return to_tuples(reconciliation_df.select("received_lines", "complete"))

    assert ingest_and_reconcile(0, "2011-03-30 11:59:59", "2011-03-30 12:00") == [
        (1, False)
    ]
    assert ingest_and_reconcile(1, "2011-04-01 12:00", "2011-04-01 12:00:01") == [
        (2, True)
    ]
