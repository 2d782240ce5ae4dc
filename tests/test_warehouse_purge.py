import re
import shutil

import pyarrow.parquet as pq
import pytest

from tallyhouse import TableSource, Warehouse, health, purge_warehouse, refresh
from tallyhouse.plans.layers import RAW_TABLE
from tallyhouse.sources import scratch
from tests.comparison import assert_same_rows, to_tuples
from tests.support import (
    crashing,
    feed,
    make_input_df,
    extract_shuffles,
    get_file_mtimes,
    parse_utc,
    written_plans,
)

# Customer 7 is deleted. Their surrogate key is 1 in the first version and 2 after customer 5 is added.
SALES = [
    ("06-30", "7"),
    ("07-01", " 7.0"),
    ("07-01", "8"),
    ("08-01", "8"),
    ("13-45", "7"),
    ("09-01", "5"),
]


def test_purge_covers_all_copies_and_is_resumable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    lines = (
        {
            "invoice_no": day,
            "invoice_date": f"2010-{day} 00:00:00",
            "customer_id": customer_id,
        }
        for day, customer_id in SALES
    )
    raw_df = feed(spark, *lines)
    deletion = {
        "change_id": 1,
        "customer_id": "7",
        "change_type": "DELETE",
        "recorded_at": parse_utc("2011-01-01"),
    }
    changes_df = make_input_df(
        spark,
        "customer_master",
        [{**deletion, "effective_at": parse_utc("2011-01-01").replace(tzinfo=None)}],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    old_version, new_version = (
        refresh(warehouse, TableSource(df, "feed")).source_version
        for df in (raw_df.limit(5), raw_df)
    )

    def get_protected_file_mtimes():
        file_mtimes = get_file_mtimes(tmp_path).items()
        return {
            path: mtime
            for path, mtime in file_mtimes
            if re.search("/(archive|metadata|quality|exports/.*month=8)/", path)
        }

    protected_mtimes = get_protected_file_mtimes()
    initial_mtimes = get_file_mtimes(tmp_path)
    monkeypatch.setattr(scratch, "_own_folders", set())
    with pytest.raises(PermissionError):
        purge_warehouse(warehouse, "2010-07-01", changes_df)
    assert get_file_mtimes(tmp_path) == initial_mtimes

    def remove_and_crash(path):
        shutil.rmtree(path)
        if path.endswith("month=7"):
            raise OSError("died in mid-swap")

    with pytest.raises(OSError, match="mid-swap"):
        purge_warehouse(warehouse, "2010-07-01", changes_df, remove_and_crash)
    with crashing("before", commit=6):
        purge_warehouse(warehouse, "2010-07-01", changes_df, shutil.rmtree)
    assert warehouse.tables().read("fact_sales").count() == 5
    purge_warehouse(warehouse, "2010-07-01", changes_df, shutil.rmtree)

    tables = warehouse.tables()
    assert_same_rows(
        tables.read(RAW_TABLE).select("customer_id"),
        [(None,), ("8",), ("8",), (None,), ("5",)],
    )
    assert_same_rows(
        tables.read("dim_customer").drop("country"), [(0, None), (1, 5), (3, 8)]
    )
    exported_df = warehouse.export.read().select(
        "version", "partition_month", "customer_key"
    )
    expected = [
        (old_version, 7, 0),
        (old_version, 7, 2),
        (old_version, 8, 2),
        (new_version, 7, 0),
        (new_version, 7, 3),
        (new_version, 8, 3),
        (new_version, 9, 1),
    ]
    assert_same_rows(exported_df, expected)
    assert (
        set(to_tuples(health(tables).select("status"))) == {("PASS",)}
        and get_protected_file_mtimes() == protected_mtimes
    )
    for file in (
        *tmp_path.glob("builds/**/*.parquet"),
        *tmp_path.glob("exports/**/*.parquet"),
    ):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert row.get("customer_id") not in (
                7,
                "7",
                " 7.0",
            ) and "2010-06" not in str(row.get("invoice_ts"))

    mtimes_after_purge = get_file_mtimes(tmp_path)
    purge_warehouse(warehouse, "2010-07-01", changes_df, shutil.rmtree)
    assert get_file_mtimes(tmp_path) == mtimes_after_purge


def test_purge_rewrites_stored_facts_without_shuffling_them(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    refresh(
        warehouse,
        TableSource(feed(spark, {}, {"invoice_date": "2011-03-01 00:00:00"}), "feed"),
    )
    with written_plans() as plans:
        purge_warehouse(
            warehouse, "2011-03-02", make_input_df(spark, "customer_master", [])
        )
    assert not [
        shuffle for shuffle in extract_shuffles(*plans) if "sales_key" in shuffle
    ]
    for facts_df in (warehouse.tables().read("fact_sales"), warehouse.export.read()):
        assert to_tuples(facts_df.select("date_key")) == [(20110304,)]
