"""Test the full refresh on a small source with manually calculated expected values."""

import hashlib
import json
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import (
    ArchivedVersion,
    CsvSource,
    DataQualityError,
    DeliveredFiles,
    TableSource,
    Thresholds,
    Warehouse,
    health,
    refresh,
)
from tallyhouse.cli import main
from tallyhouse.plans.ingest.versioning import fingerprint_records
from tallyhouse.plans.layers import RAW_TABLE, TABLE_LAYOUTS, Layers
from tallyhouse.plans.quality import audits
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.quality.checks import CHECK_NAMES
from tallyhouse.plans.refresh import queries
from tallyhouse.plans.reports.published import TABLE_REPORTS, WAREHOUSE_REPORTS, report
from tallyhouse.plans.reports.standard import net_sales_for_year
from tallyhouse.plans.star import dimensions
from tallyhouse.plans.star.export import SalesExport
from tallyhouse.sources.csv_files import read_csv_source
from tallyhouse.sources.inputs import SOURCE_HEADER
from tallyhouse.sources.scratch import stage
from tallyhouse.sql_specs import load_sql
from tests import by_hand
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples, to_tuples
from tests.support import (
    feed,
    make_input_df,
    explain_plan,
    read_rows,
    get_file_mtimes,
    parse_utc,
    write_input,
    written_plans,
)

# Synthetic test data: eight clean lines, two duplicates (rows 2 and 5) and nine invalid lines.
RECORDS = """\
1001,A1,Red mug,6,2010-12-04 08:26:00,2.55,501.0,France
" 1001 ",a1," RED MUG ",6,2010-12-04 08:26:00,2.5500,501," France "
1001,B2,"Frame 7"", oak",2,2010-12-04 08:27:00,10.00,501.0,France
1002,A1,Blue mug,1,2010-12-05 10:00:00,2.55,,Spain
1002,A1,Blue mug,1,2010-12-05 10:00:00,2.55,,Spain
c1003,B2,,-1,2011-01-03 09:00:00,10.00,501.0,Belgium
C1004,B2,,1,2011-01-03 09:30:00,4.00,501.0,Belgium
1005,C3,Sample,100,2011-01-04 23:59:00,0,502.0,
1005,D4,Lamp,-2,2011-01-05 00:01:00,50.00,503.0,Italy
1006,D4,Lamp,1,2011-02-01 12:00:00,20.00005,abc,italy
,A1,Red mug,1,2011-02-01 12:00:00,1.00,501.0,France
1007," ",Red mug,1,2011-02-01 12:00:00,1.00,501.0,France
1008,A1,Red mug,many,2011-02-01 12:00:00,1.00,501.0,France
1009,A1,Red mug,0,2011-02-01 12:00:00,1.00,501.0,France
1009,A1,Red mug,0,2011-02-01 12:00:00,1.00,501.0,France
1010,A1,Red mug,1,12/1/2010 8:26,1.00,501.0,France
1011,A1,Red mug,1,2011-02-01 12:00:00,free,501.0,France
1012,A1,Red mug,1,2011-02-01 12:00:00,-1.00,501.0,France
,,,0,2011-02-30 00:00:00,-5,,
""".splitlines()


def make_csv_source(
    folder: Path, records: list[str], header: tuple[str, ...] = SOURCE_HEADER
) -> CsvSource:
    file = folder / "invoices.csv"
    file.write_text("\n".join([",".join(header), *records, ""]))
    return CsvSource(str(file))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loaded")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    source = make_csv_source(folder, RECORDS)
    return warehouse, source, refresh(warehouse, source)


@pytest.fixture(scope="module")
def warehouse(loaded):
    return loaded[0]


@pytest.fixture(scope="module")
def tables(warehouse):
    return warehouse.tables()


def test_refresh_records_run_summary_and_source_lineage(loaded):
    warehouse, source, summary = loaded
    digest = (
        fingerprint_records(read_csv_source(warehouse.spark, source.path))
        .first()
        .source_hash
    )
    assert (summary.status, summary.source_version) == ("SUCCESS", digest[:12])
    assert (
        summary.raw_rows,
        summary.clean_rows,
        summary.rejected_rows,
        summary.duplicate_rows,
    ) == (19, 8, 9, 2)
    assert to_tuples(
        warehouse.runs().select("run_id", "source_hash", "clean_rows")
    ) == [(summary.run_id, digest, 8)]
    assert to_tuples(warehouse.lineage.read().select("source_hash")) == [(digest,)] * 3
    manifests_df = warehouse.snapshots.manifests.read().select(
        "hash_kind", "file_bytes"
    )
    assert to_tuples(manifests_df) == [
        ("sha256-of-xxh64-record-hashes", Path(source.path).stat().st_size)
    ]
    assert to_tuples(
        warehouse.quality.open_report(summary.run_id).select(F.size("checks"))
    ) == [(7,)]
    assert to_tuples(warehouse.quality.alerts.read().select("alerts.name")) == [
        (["rejected_row_percentage", "duplicate_row_percentage"],)
    ]


def test_source_version_is_independent_of_delivery_method(spark, loaded, tmp_path):
    header = ",".join(SOURCE_HEADER)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    parts = [
        "\r\n".join([header, *records]).encode()
        for records in (RECORDS[:7], RECORDS[7:])
    ]
    for i, content in enumerate(parts):
        (tmp_path / f"{i}.csv").write_bytes(content)
    files = [
        dict(file_id=i, source_path=f"{i}.csv", file_content=content)
        for i, content in enumerate(parts)
    ]
    with written_plans() as plans:
        from_files = DeliveredFiles(
            stage(make_input_df(spark, "source_files", files)), "files"
        ).open(warehouse, "run")
    assert sum("(?s:.++)" in plan for plan in plans) == 1
    from_storage = CsvSource(f"{tmp_path}/*.csv").open(warehouse, "run")
    assert (
        from_files.source_hash[:12]
        == from_storage.source_hash[:12]
        == loaded[2].source_version
    )


def test_dimensions_resolve_ties_and_missing_values(tables):
    assert to_sorted_tuples(tables.read("dim_product")) == [
        (1, "A1", "BLUE MUG"),
        (2, "B2", "UNKNOWN PRODUCT"),
        (3, "C3", "SAMPLE"),
        (4, "D4", "LAMP"),
    ]
    customers = [
        (0, None, "Unknown"),
        (1, 501, "Belgium"),
        (2, 502, "Unknown"),
        (3, 503, "Italy"),
    ]
    assert to_sorted_tuples(tables.read("dim_customer")) == customers
    mixed_invoice = (3, "1005", datetime(2011, 1, 4, 23, 59), "SALE", 503, "Unknown")
    assert to_sorted_tuples(tables.read("dim_invoice"))[2] == mixed_invoice
    sunday = (
        20101205,
        date(2010, 12, 5),
        2010,
        4,
        12,
        "December",
        5,
        0,
        "Sunday",
        True,
    )
    assert to_sorted_tuples(tables.read("dim_date"))[1] == sunday
    first_fact = tables.read("fact_sales").orderBy("invoice_ts").first()
    assert (
        first_fact.sales_key
        == hashlib.sha256(b"1|1001|A1|2010-12-04 08:26:00").hexdigest()
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "monthly_net_sales",
            [(2010, 12, Decimal("37.85")), (2011, 1, -106), (2011, 2, 20)],
        ),
        (
            "country_ranking",
            [
                ("Belgium", Decimal("29.3")),
                ("Unknown", Decimal("22.55")),
                ("Italy", -100),
            ],
        ),
        ("sales_and_returns", [("RETURN", 3, -106), ("SALE", 5, Decimal("57.85"))]),
        (
            "inspection",
            [
                (
                    datetime(2010, 12, 4, 8, 26),
                    datetime(2011, 2, 1, 12),
                    4,
                    4,
                    6,
                    6,
                    2,
                    1,
                    1,
                )
            ],
        ),
        ("acceptance", [(8, 8, 8, 0, True)]),
        ("orphan_facts", []),
    ],
)
def test_warehouse_reports_return_expected_rows(warehouse, name, expected):
    assert to_tuples(report(warehouse, name)) == expected


def test_products_are_ranked_after_rounding(warehouse):
    actual = to_tuples(report(warehouse, "top_products").drop("description"))
    assert actual == [("B2", 20), ("D4", 20), ("A1", Decimal("17.85")), ("C3", 0)]


def test_net_sales_for_year_prunes_partitions(tables):
    monthly_sales_df = net_sales_for_year(tables, 2011)
    assert (
        "= 2011)]"
        in explain_plan(monthly_sales_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert "ReadSchema: struct<line_amount:decimal(29,4)>" in explain_plan(
        monthly_sales_df
    )
    assert to_tuples(monthly_sales_df) == [
        (2011, 1, -106),
        (2011, 2, Decimal("20.0001")),
    ]


@pytest.mark.parametrize(
    "name, statement",
    {
        "monthly_net_sales": "SELECT year, month, round(sum(net_sales), 2) FROM cache.daily_sales_summary GROUP BY ALL",
        "top_products": """SELECT stock_code, description, round(sum(line_amount), 2) FROM warehouse.fact_sales
            JOIN warehouse.dim_product USING (product_key) WHERE transaction_type = 'SALE' GROUP BY ALL""",
        "country_ranking": """SELECT country, round(sum(line_amount), 2) FROM warehouse.fact_sales
            JOIN warehouse.dim_customer USING (customer_key) GROUP BY ALL""",
        "quality_trend": """SELECT run_id, started_at, check_name, observed_value, threshold, passed
            FROM quality.check_results JOIN metadata.etl_runs USING (run_id)""",
    }.items(),
    ids=lambda text: text.split()[0],
)
def test_reports_match_sql_on_registered_tables_in_new_session(
    spark, warehouse, name, statement
):
    session = spark.newSession()
    assert len(Warehouse(session, warehouse.root).register()) == 15
    assert_same_rows(session.sql(statement), to_tuples(report(warehouse, name)))


def test_export_is_zstd_parquet_partitioned_by_version_year_and_month(loaded):
    warehouse, _, summary = loaded
    folder = Path(warehouse.root, "exports/sales", f"version={summary.source_version}")
    files = sorted(folder.glob("partition_year=*/partition_month=*/*.parquet"))
    assert [pq.read_metadata(file).num_rows for file in files] == [3, 4, 1]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    with pytest.raises(ValueError, match="cannot name"):
        warehouse.export.publish(warehouse.export.read(), "x/../..")


def test_export_is_preserved_on_failure_and_fully_overwritten_on_success(
    spark, tables, tmp_path
):
    export = SalesExport(spark, str(tmp_path))
    fact_df = tables.read("fact_sales")
    export.publish(fact_df, "1")
    mtimes_before = get_file_mtimes(tmp_path)
    for df in (fact_df, fact_df.filter("partition_month = 1")):
        with pytest.raises(Exception, match="disk full"):
            export.publish(
                df.withColumn(
                    "quantity",
                    F.expr("if(quantity = 100, raise_error('disk full'), 1)"),
                ),
                "1",
            )
        assert get_file_mtimes(tmp_path) == mtimes_before
    export.publish(fact_df.filter("partition_month = 1"), "1")
    assert export.read().count() == 4


def test_refresh_rejects_duplicate_run_id(loaded):
    warehouse, source, summary = loaded
    with pytest.raises(ValueError, match="taken"):
        refresh(warehouse, source, run_id=summary.run_id)


def test_health_check_is_read_only_and_accepts_thresholds(warehouse, tables):
    mtimes_before = get_file_mtimes(warehouse.root)
    assert set(to_tuples(health(tables).select("status"))) == {("PASS",)}
    failed_checks_df = health(tables, Thresholds(50, 50, minimum_valid_rows=9)).filter(
        ~F.col("passed")
    )
    assert to_tuples(failed_checks_df) == [
        ("valid_rows_exist", "CRITICAL", 8.0, ">=9", False, "FAIL")
    ]
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_audits_detect_missing_dimension_rows_and_duplicate_facts(
    spark, warehouse, tables, tmp_path
):
    star = tables.read_star()
    corrupted = Layers(spark, str(tmp_path))
    star = star._replace(
        fact_sales=star.fact_sales.union(star.fact_sales.filter("date_key = 20110201")),
        dim_product=star.dim_product.filter("stock_code != 'D4'"),
        dim_customer=star.dim_customer.filter("customer_key != 2").union(
            star.dim_customer.filter("customer_key = 3")
        ),
        dim_date=star.dim_date.filter("date_key != 20110105"),
    )
    corrupted.write_all(
        **{**{name: tables.read(name) for name in TABLE_LAYOUTS}, **star._asdict()}
    )
    failed_checks_df = health(corrupted).filter(
        "severity = 'CRITICAL' AND NOT passed AND status = 'FAIL'"
    )
    assert dict(to_tuples(failed_checks_df.select("check_name", "observed_value"))) == {
        "product_referential_integrity": 3,
        "date_referential_integrity": 1,
        "fact_row_reconciliation": 1,
    }
    assert to_tuples(TABLE_REPORTS["acceptance"](corrupted)) == [(8, 9, 8, 4, False)]
    assert to_sorted_tuples(
        TABLE_REPORTS["orphan_facts"](corrupted).drop("sales_key")
    ) == [
        (False, True, False, False, 1, 0),
        (True, False, False, False, 2, Decimal("20.0001")),
        (True, False, True, False, 1, -100),
    ]
    reconciliation_df = audits.reconcile_layers(corrupted, warehouse.exported()).select(
        "month", "agrees"
    )
    assert dict(to_tuples(reconciliation_df)) == {12: True, 1: True, 2: False}
    assert (
        audits.find_orphan_rows(
            corrupted.read("fact_sales"), corrupted.read("dim_product"), "product_key"
        ).count()
        == 3
    )


def test_individual_checks_fail_on_corrupted_warehouse(spark, warehouse, tmp_path):
    shutil.copytree(warehouse.root, copy_dir := str(tmp_path / "copy"))
    star = warehouse.tables().read_star()
    Warehouse(spark, copy_dir).tables().write_all(
        fact_sales=star.fact_sales.union(star.fact_sales.filter("date_key = 20101205")),
        dim_product=star.dim_product.filter("stock_code != 'D4'"),
        dim_date=star.dim_date.filter("month != 1"),
    )
    for name, expected in zip(CHECK_NAMES[-3:], (2, 4, 1)):
        result_df = getattr(quality, name)(spark, "unused", warehouse_dir=copy_dir)
        assert to_tuples(
            result_df.select("check_name", "observed_value", "passed")
        ) == [(name, expected, False)]
    assert to_tuples(
        quality.key_uniqueness(spark, "unused", warehouse_dir=copy_dir)
    ) == [(9, 8)]
    assert (
        quality.check_results(spark, "unused", warehouse_dir=copy_dir)
        .filter("NOT passed")
        .count()
        == 5
    )


def test_missing_invoice_fails_quality_gate(spark, tmp_path, monkeypatch):
    original_dim_invoice = dimensions.dim_invoice

    def build_incomplete_dim_invoice(lines, **sums):
        return original_dim_invoice(lines, **sums).filter("invoice_no != '1002'")

    monkeypatch.setattr(dimensions, "dim_invoice", build_incomplete_dim_invoice)
    with pytest.raises(DataQualityError, match="fact_row_reconciliation"):
        refresh(
            Warehouse(spark, str(tmp_path / "warehouse")),
            make_csv_source(tmp_path, RECORDS),
        )


def test_history_tracks_rerun_new_version_rejected_delivery_and_restore(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert sum(spark.table(name).count() for name in warehouse.register()) == 0
    first_run = refresh(warehouse, make_csv_source(tmp_path, RECORDS))
    original_row = warehouse.versions.read().first()
    archive_mtimes = get_file_mtimes(tmp_path / "warehouse/archive")
    refresh(warehouse, make_csv_source(tmp_path, RECORDS))
    (updated_row,) = warehouse.versions.read().collect()
    assert (
        updated_row[:-1] == original_row[:-1]
        and updated_row.last_processed_at > original_row.last_processed_at
    )
    assert get_file_mtimes(tmp_path / "warehouse/archive") == archive_mtimes
    assert warehouse.export.read().count() == 8

    export_mtimes = get_file_mtimes(warehouse.export.folder)
    second_run = refresh(warehouse, make_csv_source(tmp_path, RECORDS[2:4]))
    assert export_mtimes.items() < get_file_mtimes(warehouse.export.folder).items()

    with pytest.raises(DataQualityError, match="valid_rows_exist"):
        refresh(warehouse, make_csv_source(tmp_path, RECORDS[10:]), run_id="refused")
    failed = warehouse.runs().filter("run_id = 'refused'").first()
    assert (failed.status, failed.raw_rows) == (
        "FAILED",
        None,
    ) and "valid_rows_exist" in failed.error_message
    assert warehouse.tables("refused").read("invalid_sales").count() == 9
    assert [
        warehouse.tables().read(name).count() for name in (RAW_TABLE, "fact_sales")
    ] == [2, 2]
    version_counts_df = warehouse.export.read().groupBy("version").count()
    assert dict(to_tuples(version_counts_df)) == {
        first_run.source_version: 8,
        second_run.source_version: 2,
    }
    logs = (
        warehouse.quality.results,
        warehouse.quality.reports,
        warehouse.quality.alerts,
        warehouse.lineage,
    )
    assert [log.read().count() for log in logs] == [28, 4, 3, 9]

    assert spark.table("warehouse.fact_sales").count() == 2
    assert (
        refresh(warehouse, ArchivedVersion(first_run.source_version)).source_version
        == first_run.source_version
    )
    names = "warehouse.fact_sales", "metadata.etl_runs", "metadata.dataset_versions"
    assert [spark.table(name).count() for name in names] == [
        8,
        5,
        3,
    ] and warehouse.export.read().count() == 10
    assert len(list(tmp_path.glob("warehouse/builds/*/warehouse/fact_sales"))) == 2
    with pytest.raises(FileNotFoundError):
        warehouse.tables("refused")

    snapshot = warehouse.snapshots.records(second_run.source_version)
    snapshot.append(snapshot.read().limit(1))
    for version, expected_error in (
        (second_run.source_version, "does not match"),
        ("0" * 12, "no snapshot"),
    ):
        with pytest.raises(DataQualityError, match=expected_error):
            refresh(warehouse, ArchivedVersion(version))
    assert spark.table("raw.invoice_feed").count() == 19


def test_restore_reproduces_facts_from_earlier_feed(spark, odd_data, tmp_path):
    earlier_rows = [
        row
        for row in read_rows(odd_data, "invoice_feed")
        if row["arrived_at"] < parse_utc("2011-10-01")
    ]
    expected = run_sql(
        write_input(tmp_path, "invoice_feed", earlier_rows), load_sql("fact_sales")
    )
    assert_same_rows(queries.restore_from_archive(spark, odd_data), expected)


def test_interrupted_refresh_can_be_retried(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    source = make_csv_source(tmp_path, RECORDS)
    original_publish = SalesExport.publish

    def publish_partial_then_fail(export, fact, version, clustered):
        original_publish(
            export, fact.limit(3).withColumn("partition_year", F.lit(1999)), version
        )
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SalesExport, "publish", publish_partial_then_fail)
        refresh(warehouse, source)
    with pytest.raises(FileNotFoundError):
        warehouse.tables()
    refresh(warehouse, source)
    assert_same_rows(
        warehouse.export.read().drop("version"), warehouse.tables().read("fact_sales")
    )
    assert_same_rows(
        warehouse.runs().select("status", "error_message"),
        [("FAILED", "disk full"), ("SUCCESS", None)],
    )


def test_invalid_sources_are_recorded_as_failed_runs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError):
        refresh(warehouse, CsvSource(str(tmp_path / "absent.csv")))
    with pytest.raises(DataQualityError, match="header"):
        refresh(
            warehouse, make_csv_source(tmp_path, RECORDS, header=SOURCE_HEADER[::-1])
        )
    with pytest.raises(DataQualityError, match="country"):
        refresh(warehouse, TableSource(feed(spark, {}).drop("country"), "a table"))
    with pytest.raises(DataQualityError, match="source_has_rows, valid_rows_exist"):
        refresh(warehouse, make_csv_source(tmp_path, []))
    assert to_tuples(warehouse.runs().select("status")) == [("FAILED",)] * 4
    percentage_checks_df = warehouse.quality.results.read().filter(
        "severity = 'WARNING'"
    )
    assert to_tuples(percentage_checks_df.select("observed_value")) == [(100,)] * 2
    assert warehouse.export.read().isEmpty() and warehouse.lineage.read().isEmpty()


def test_loads_latest_valid_file_per_path(spark, odd_data, as_if_large, tmp_path):
    files = sorted(
        read_rows(odd_data, "source_files"),
        key=lambda file: (file["delivered_at"], file["file_id"]),
    )
    latest_by_path = {
        file["source_path"]: file["file_content"]
        for file in files
        if by_hand.read_file(file["file_content"])[0] == "OK"
    }
    records = [
        record
        for path in sorted(latest_by_path)
        for record in by_hand.read_file(latest_by_path[path])[1]
    ]

    summary_df = queries.refresh_from_files(spark, odd_data, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        warehouse.tables().read(RAW_TABLE),
        [(i, *record) for i, record in enumerate(records, start=1)],
    )
    assert to_tuples(summary_df.select(F.sum("net_sales"))) == [
        by_hand.compute_expected_metrics(records)[-1:]
    ]
    hashes = {
        (hashlib.sha256(content).hexdigest(),) for content in latest_by_path.values()
    }
    assert set(to_tuples(warehouse.files.manifests.read().select("sha256"))) == hashes
    assert set(to_tuples(warehouse.versions.read().select("source_hash"))) > hashes


def test_cli_reports_status_via_exit_code(spark, warehouse, tmp_path, capsys):
    assert main(["check", warehouse.root], spark) == 0
    assert len(json.loads(capsys.readouterr().out)["checks"]) == 7
    assert main(["check", warehouse.root, "--minimum-valid-rows", "9"], spark) == 1
    assert main(["refresh", str(tmp_path), str(tmp_path / "absent.csv")], spark) == 1
    assert main(["year", warehouse.root, "2011", "--explain"], spark) == 0
    assert "20.0001" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                warehouse.root,
                "SELECT max(stock_code) FROM warehouse.dim_product",
            ],
            spark,
        )
        == 0
    )
    assert "D4" in capsys.readouterr().out
    assert main(["quality", warehouse.root, warehouse.find_run().run_id], spark) == 0
    assert len(json.loads(capsys.readouterr().out)["checks"]) == 7
    assert (
        main(["quality", warehouse.root, "unknown"], spark)
        == main(["restore", str(tmp_path), "0" * 12], spark)
        == 1
    )
    assert {
        main(["report", warehouse.root, name], spark) for name in WAREHOUSE_REPORTS
    } == {0}
