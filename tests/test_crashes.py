"""Crash recovery tests that fail upsert jobs at each stage of a commit and restart them."""

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.sql_specs import load_sql
from tests.comparison import assert_same_rows, run_sql
from tests.support import (
    CRASH_POINTS,
    crashing,
    read_rows,
    get_file_mtimes,
    write_input,
)


def get_live_file_mtimes(store):
    return {
        name: mtime
        for path in store.current().live_paths()
        for name, mtime in get_file_mtimes(path).items()
    }


def test_run_ledger_stream_recovers_from_commit_crashes_and_is_stateless(
    spark, odd_data, tmp_path
):
    job = discover_jobs()["stream_run_ledger"]
    events = read_rows(odd_data, "run_events")
    output_dir = tmp_path / "out"
    job(spark, write_input(tmp_path, "run_events", events[::2], 0), str(output_dir))
    data_dir = write_input(tmp_path, "run_events", events[1::2], 1)
    for point in CRASH_POINTS:
        with crashing(point, commit=2):
            job(spark, data_dir, str(output_dir))
    assert_same_rows(
        job(spark, data_dir, str(output_dir)),
        run_sql(odd_data, load_sql("stream_run_ledger")),
    )
    assert not list(output_dir.glob("checkpoints/*/state"))
