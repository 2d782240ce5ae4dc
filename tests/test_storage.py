import shutil
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import latest_per_key
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import folders, scratch
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.dated_tables import DatedLog
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.store import COMPACTION_THRESHOLD
from tests.comparison import assert_same_rows
from tests.support import CRASH_POINTS, crashing, get_file_mtimes


def test_staged_tables_use_checkpoint_folder_and_are_removed_on_scope_exit(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.released_afterwards():
        (scoped_df,) = run_in_parallel(spark, lambda: scratch.stage(spark.range(3)))
        file = scoped_df.inputFiles()[0]
        assert scratch.get_checkpoint_folder(spark).removeprefix(
            "file:"
        ) in file and folders.exists(spark, file)
    assert not folders.exists(spark, file)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///shared"


def test_only_owned_folders_can_be_removed(spark, tmp_path):
    owned_path = scratch.create_temp_folder(spark, "test")
    for unowned_path in (
        str(tmp_path),
        f"{owned_path}/../another",
        f"{owned_path}-sibling",
    ):
        with pytest.raises(PermissionError):
            scratch.remove(spark, unowned_path)
    scratch.remove(spark, owned_path)
    assert tmp_path.exists() and not folders.exists(spark, owned_path)


def test_ensure_folder_does_not_take_ownership_of_existing_folder(spark, tmp_path):
    assert not scratch.is_owned_path(scratch.ensure_folder(spark, str(tmp_path)))
    assert scratch.is_owned_path(scratch.ensure_folder(spark, str(tmp_path / "new")))


def data_files(folder):
    return {
        name: mtime
        for name, mtime in get_file_mtimes(folder).items()
        if name.endswith(".parquet")
    }


def test_commit_log_returns_latest_commit_and_rejects_overwrite(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(1, 10):
        log.add(version, {"text": "é" * version})
        assert log.latest() == (version, {"text": "é" * version})
    with pytest.raises(FileExistsError):
        log.add(9, {})


def test_small_upserts_preserve_existing_files_and_keep_file_count_bounded(
    spark, tmp_path
):
    keep_latest = partial(latest_per_key, keys=["id"], order=["revision"])
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", keep_latest)
    assert table.read().isEmpty()
    table.upsert(spark.range(20_000).selectExpr("id", "id AS value"))
    files_before = data_files(tmp_path)
    for i in range(1, 15):
        table.upsert(spark.range(100).selectExpr("id", f"-{i}L AS value"))
    assert files_before.items() <= data_files(tmp_path).items()
    assert len(data_files(tmp_path)) < len(files_before) + COMPACTION_THRESHOLD
    assert_same_rows(
        table.read(), [(key, -14 if key < 100 else key) for key in range(20_000)]
    )


def test_compaction_bounds_file_count_and_is_idempotent(spark, tmp_path, monkeypatch):
    def make_batch(index):
        return spark.range(index * 100, index * 100 + 100).selectExpr(
            "id", "make_date(2011, 1 + id % 2, 1) AS day"
        )

    log = DatedLog(spark, str(tmp_path), "id bigint, day date", F.col("day"))
    for batch_id in range(14):
        log.write(batch_id, make_batch(batch_id))
        assert max(log.file_counts().values()) <= COMPACTION_THRESHOLD
    log.write(14, spark.sql("SELECT -1L AS id, DATE'2011-05-01' AS day"))
    expected = log.read().toArrow()
    may_files = {f: mtime for f, mtime in data_files(tmp_path).items() if "201105" in f}

    for crash_point in CRASH_POINTS:
        with crashing(crash_point, commit=16):
            log.compact()
        assert_same_rows(log.read(), expected)
    assert log.file_counts() == {201101: 1, 201102: 1, 201105: 1}

    monkeypatch.setattr(scratch, "_own_folders", set())
    previous_run_mtimes = get_file_mtimes(tmp_path)
    log.compact()
    assert (
        get_file_mtimes(tmp_path) == previous_run_mtimes and log.store.unused_folders()
    )
    log.compact(remove=shutil.rmtree)
    assert (
        len(data_files(tmp_path)) == 3
        and may_files.items() < data_files(tmp_path).items()
    )

    log.write(13, make_batch(13))
    assert_same_rows(log.read(), expected)


def test_compaction_respects_target_file_size(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "noise bigint")
    table.write(
        0, spark.range(60_000, numPartitions=24).selectExpr("xxhash64(id) AS noise")
    )
    for _ in range(2):
        table.compact(target_bytes=200_000)
        assert (
            table.file_counts(),
            table.store.current().number,
            table.read().count(),
        ) == ({0: 3}, 2, 60_000)
