"""Tests for shuffle behavior and storage efficiency when loading large inputs."""

import gzip
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import TableSource, Warehouse, health, refresh
from tallyhouse.functions.hashing import pack_digest, unpack_digest
from tallyhouse.operators import joins
from tallyhouse.operators.itemsets import mine_frequent_itemsets
from tallyhouse.operators.joins import (
    Lookup,
    lookup_in_blocks,
    split_possible_duplicates,
)
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.cleaning.lines import deduplicate, parse_lines
from tallyhouse.plans.incremental.quarantine_replay import VALID, CorrectableSalesStore
from tallyhouse.plans.ingest.archive import SnapshotStore
from tallyhouse.plans.layers import Layers
from tallyhouse.plans.quality.audits import orphan_facts
from tallyhouse.plans.refresh.job import rebuild_tables
from tallyhouse.plans.star import dimensions, facts
from tallyhouse.plans.star.export import SalesExport
from tallyhouse.plans.star.facts import build_star, star_join
from tallyhouse.sources.csv_files import read_csv_source
from tallyhouse.sources.inputs import SOURCE_HEADER
from tallyhouse.sources.scratch import remove, stage
from tallyhouse.sources.store import Store, StoredTable
from tallyhouse.sources.table import ZSTD, Table, create_local_dataframe
from tallyhouse.streaming.lines import CleanLineStream
from tests.comparison import assert_same_rows, to_sorted_tuples, to_tuples
from tests.support import (
    LARGE_DATA_CONF,
    configured,
    feed,
    explain_plan,
    extract_shuffles,
    written_plans,
)


def get_shuffle_columns(*plans: str) -> list[set[str]]:
    """Return the column names in each shuffle of the given plans."""
    return [
        set(re.findall(r"(\w+)#", shuffle.partition("\n")[0]))
        for shuffle in extract_shuffles(*plans)
    ]


def get_table_size_bytes(table: Table) -> int:
    return sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))


def make_sample_feed(spark):
    return feed(
        spark,
        {},
        {},
        {"stock_code": "B2"},
        {"invoice_no": "1002", "customer_id": None},
        {"quantity": "0"},
    )


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    tables = Layers(spark, str(tmp_path_factory.mktemp("tables")))
    with configured(spark, LARGE_DATA_CONF), written_plans() as plans:
        rebuild_tables(make_sample_feed(spark), tables)
    return tables, plans


def test_refresh_detects_duplicates_by_hash(rebuilt):
    tables, plans = rebuilt
    assert {"_key", "count"} in get_shuffle_columns(*plans)
    assert to_sorted_tuples(tables.read("valid_sales").select("source_row_number")) == [
        (1,),
        (3,),
        (4,),
    ]
    assert to_sorted_tuples(
        tables.read("duplicate_sales").select("source_row_number")
    ) == [(2,)]


def test_split_finds_all_duplicates_with_few_false_positives(spark, as_if_large):
    df = spark.range(10_000).selectExpr(
        "id", "nullif(IF(id < 100, id div 2, id), 0) AS key"
    )
    unique_ids, candidate_ids = (
        [row_id for row_id, _ in to_sorted_tuples(part)]
        for part in split_possible_duplicates(df, ["key"])
    )
    assert (
        sorted(unique_ids + candidate_ids) == [*range(10_000)]
        and set(range(100)) <= set(candidate_ids)
        and len(candidate_ids) < 110
    )


def test_fact_shuffle_excludes_derived_columns(rebuilt):
    fact_shuffles = [
        columns
        for columns in get_shuffle_columns(*rebuilt[1])
        if "price_outlier" in columns
    ]
    assert len(fact_shuffles) == 1 and not set.union(*fact_shuffles) & {
        "sales_key",
        "line_amount",
        "transaction_type",
    }


def test_pack_digest_halves_digest_size_and_round_trips_any_string(spark):
    texts = ["0f" * 32, "0F" * 32, "abc", "", "\0", "no digest é", None]
    df = create_local_dataframe(spark, [{"key": text} for text in texts], "key string")
    packed = df.select(pack_digest("key").alias("key"))
    assert len(packed.first().key) == 33
    assert to_tuples(packed.select(unpack_digest("key"))) == [(text,) for text in texts]


def test_candidate_itemsets_are_shuffled_only_for_counting(spark, as_if_large):
    with written_plans() as plans:
        levels = mine_frequent_itemsets(
            spark.range(12).selectExpr("id div 4 AS basket", "id % 4 AS item"), 3, 3
        )
    assert [level.count() for level in levels] == [4, 6, 4]
    candidate_shuffles = get_shuffle_columns(
        *(plan for plan in plans if "explode(lefts" in plan)
    )
    assert candidate_shuffles and not [
        columns for columns in candidate_shuffles if {"basket", "item_2"} <= columns
    ]


def test_star_join_shuffles_keys_as_binary(rebuilt, as_if_large):
    star = rebuilt[0].read_star()
    joined = star_join(star)
    assert "sales_key" not in set.union(*get_shuffle_columns(explain_plan(joined)))
    assert to_sorted_tuples(joined.select("sales_key")) == to_sorted_tuples(
        star.fact_sales.select("sales_key")
    )


def test_correctable_store_deduplicates_by_hash_and_uses_zstd(
    spark, tmp_path, as_if_large
):
    store = CorrectableSalesStore(spark, str(tmp_path))
    with written_plans() as plans:
        store.load(make_sample_feed(spark))
    assert {"_key", "count"} in get_shuffle_columns(*plans) and store.read(
        VALID
    ).count() == 3
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_micro_batch_is_parsed_once(spark, tmp_path):
    stream = CleanLineStream(spark, str(tmp_path))
    raw = stage(make_sample_feed(spark))
    with written_plans() as plans:
        stream.apply(0, raw)
    assert sum("as timestamp_ntz" in plan for plan in plans) == 1
    assert (stream.read().count(), stream.quarantine.read().count()) == (3, 1)


def test_premerged_rows_are_upserted_without_shuffle(spark, tmp_path, as_if_large):
    store = Store(spark, str(tmp_path))
    table = StoredTable("rows", "id bigint", fold=lambda df: df.distinct())
    with written_plans() as plans, store.revise() as revision:
        for size in (2, 3):
            revision.append(table, stage(spark.range(size)), folded=True)
    assert not get_shuffle_columns(*plans) and to_sorted_tuples(
        store.current().read(table)
    ) == [(0,), (1,), (2,)]


def test_orphan_audit_shuffles_keys_as_binary(rebuilt, as_if_large):
    star = rebuilt[0].read_star()
    orphans = orphan_facts(star._replace(dim_product=star.dim_product.limit(0)))
    assert "sales_key" not in set.union(*get_shuffle_columns(explain_plan(orphans)))
    assert to_sorted_tuples(orphans.select("sales_key")) == to_sorted_tuples(
        star.fact_sales.select("sales_key")
    )


def test_lookup_in_blocks_matches_joins_with_one_shuffle(spark, either_plan):
    df = stage(
        spark.range(200).selectExpr(
            "id", "int(id % 7) block", "nullif(id % 5, 0) a", "nullif(id % 4, 0) b"
        )
    )
    lookup_a = create_local_dataframe(
        spark,
        [{"a": a, "x": x} for a, x in ((1, "p"), (2, None), (None, "q"))],
        "a long, x string",
    )
    lookup_b = create_local_dataframe(
        spark,
        [{"b": b, "y": y} for b, y in ((1, 10), (9, 90), (None, 0))],
        "b long, y int",
    )
    actual = lookup_in_blocks(
        df, "block", 3, Lookup(lookup_a, "a", "inner"), Lookup(lookup_b, "b")
    )
    assert (
        sum("id" in columns for columns in get_shuffle_columns(explain_plan(actual)))
        == 1
    )
    assert_same_rows(
        actual,
        df.join(lookup_a, "a").join(lookup_b, "b", "left").select(*actual.columns),
    )


def test_month_with_single_invoice_is_split_across_tasks(
    spark, rebuilt, as_if_large, monkeypatch
):
    monkeypatch.setattr(facts, "_BLOCK_LINES", 20_000)
    line = rebuilt[0].read("valid_sales").filter("source_row_number = 1")
    valid = stage(
        line.withColumn("source_row_number", F.explode(F.expr("sequence(1L, 60000L)")))
    )
    fact = build_star(valid, by_month=True).fact_sales
    partition_counts = to_tuples(
        fact.groupBy(
            F.spark_partition_id(), "invoice_key", "product_key", "customer_key"
        ).count()
    )
    assert sorted(row[:4] for row in partition_counts) == [
        (partition_id, 1, 1, 1) for partition_id in range(3)
    ]
    assert (
        sum(row[4] for row in partition_counts) == 60_000
        and max(row[4] for row in partition_counts) < 30_000
    )


def test_fact_table_and_export_are_smaller_than_plain_zstd(spark, rebuilt, tmp_path):
    invoice_exprs = {
        "invoice_key": "xxhash64(id % 4000)",
        "customer_key": "xxhash64(id % 1000)",
    }
    column_exprs = {"sales_key": "sha2(string(id), 256)", **invoice_exprs}
    replicated = (
        rebuilt[0]
        .read("fact_sales")
        .limit(1)
        .withColumn("id", F.explode(F.expr("sequence(1, 40000)")))
    )
    df = stage(
        replicated.withColumns(
            {name: F.expr(value) for name, value in column_exprs.items()}
        ).drop("id")
    )
    baseline = Table(
        spark, f"{tmp_path}/ordinary", facts.FACT_SCHEMA, options=ZSTD
    ).replace(df)
    fact = Layers(spark, str(tmp_path)).table("fact_sales").replace(df)
    export = SalesExport(spark, str(tmp_path))
    export.publish(fact.read(), "1", clustered=True)
    assert max(
        get_table_size_bytes(fact), get_table_size_bytes(export.table("1"))
    ) < 0.96 * get_table_size_bytes(baseline)
    assert (
        df.exceptAll(export.table("1").read()).isEmpty()
        and export.read().count() == 40_000
    )


def test_stored_lines_keep_dictionary_encoding_for_large_catalogue(spark, tmp_path):
    numbered = feed(spark, {}).withColumn(
        "source_row_number", F.explode(F.expr("sequence(1L, 75000L)"))
    )
    raw = stage(
        numbered.withColumn(
            "description", F.expr("sha2(string(source_row_number % 25000), 256)")
        )
    )
    snapshot = SnapshotStore(spark, str(tmp_path)).records("1")
    typed = Layers(spark, str(tmp_path)).table("typed_sales")
    for table, df in ((snapshot, raw), (typed, parse_lines(raw))):
        baseline = Table(
            spark, f"{table.path}-ordinary", table.schema, options=ZSTD
        ).replace(df)
        assert get_table_size_bytes(table.replace(df)) < 0.6 * get_table_size_bytes(
            baseline
        )
        assert baseline.read().exceptAll(table.read()).isEmpty()


def test_invoices_are_merged_and_numbered_in_one_shuffle(spark, as_if_large):
    overrides = ({"invoice_no": f"{i % 10}", "country": f"Land {i}"} for i in range(30))
    lines = stage(parse_lines(feed(spark, *overrides)))
    with written_plans() as plans:
        invoices = dimensions.dim_invoice(lines).select(
            "invoice_key", "invoice_no", "country"
        )
    assert_same_rows(invoices, [(i + 1, f"{i}", f"Land {i}") for i in range(10)])
    assert len(extract_shuffles(*plans)) == 2


def test_gzipped_source_lines_are_numbered_and_staged_with_zstd(spark, tmp_path):
    for name, records in {
        "1": '1,A,"Red\nmug",1,,,,\n2,B,Cup,1,,,,',
        "2": "3,C,Pot,1,,,,",
    }.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(
            gzip.compress(f"{','.join(SOURCE_HEADER)}\n{records}\n".encode())
        )
    raw = read_csv_source(spark, str(tmp_path))
    assert to_sorted_tuples(raw.select("source_row_number", "description")) == [
        (1, "Red\nmug"),
        (2, "Cup"),
        (3, "Pot"),
    ]
    assert {
        Path(file).suffixes[-2]
        for file in raw.inputFiles()
        if "tallyhouse-lines" in file
    } == {".zstd"}


def test_stored_star_schema_is_copied_without_shuffle(
    spark, rebuilt, tmp_path, as_if_large
):
    star = rebuilt[0].read_star()
    target = Layers(spark, str(tmp_path))
    with written_plans() as plans:
        target.write_clustered_star(star)
    assert not extract_shuffles(*plans)
    for copied, original in zip(target.read_star(), star):
        assert_same_rows(copied, original)


def test_hash_collisions_are_not_treated_as_duplicates(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "_REPEAT_HASH_BITS", 4)
    lines = stage(
        parse_lines(feed(spark, *({"quantity": f"{i % 30 + 1}"} for i in range(32))))
    )
    deduplicated, candidate_counts = deduplicate(lines)
    assert_same_rows(
        deduplicated.select("source_row_number"), [(i + 1,) for i in range(30)]
    )
    assert (
        candidate_counts.count() > 14
        and candidate_counts.filter("copies > 1").count() == 2
    )


def test_numbered_rows_are_staged_with_zstd(spark):
    numbered = number_rows(spark.range(3), [F.desc("id")], "place")
    assert to_sorted_tuples(numbered) == [(1, 2), (2, 1), (3, 0)]
    assert {Path(file).suffixes[-2] for file in numbered.inputFiles()} == {".zstd"}


def test_full_refresh_shuffles_facts_once_and_passes_health_checks(
    spark, tmp_path, as_if_large
):
    warehouse = Warehouse(spark, str(tmp_path))
    with written_plans() as plans:
        refresh(warehouse, TableSource(make_sample_feed(spark), "feed"))
    results = health(warehouse.tables())
    assert (
        sum(
            "price_outlier" in columns
            for columns in get_shuffle_columns(*plans, explain_plan(results))
        )
        == 1
    )
    assert to_tuples(results.select("status")) == [("PASS",)] * 7


def test_skewed_month_is_sorted_in_small_partitions(spark, rebuilt, as_if_large):
    line = (
        rebuilt[0]
        .read("valid_sales")
        .filter("source_row_number = 1")
        .drop("source_row_number")
    )
    valid = stage(
        spark.range(600_000).toDF("source_row_number").crossJoin(F.broadcast(line))
    )
    fact = build_star(valid, by_month=True).fact_sales
    partition_counts = [
        size for _, size in to_tuples(fact.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 600_000 and max(partition_counts) < 300_000


@pytest.mark.parametrize("amending", [False, True])
def test_clustered_export_writes_without_blocking_sort(
    spark, rebuilt, tmp_path, amending
):
    """Check that writing starts before reading ends; a sort would consume the task's entire input first."""
    mark_if_writing = F.udf(
        lambda key: f"late {key}" if any(tmp_path.rglob("*.parquet")) else key
    )
    replicated = (
        rebuilt[0]
        .read("fact_sales")
        .limit(1)
        .withColumn("quantity", F.explode(F.expr("sequence(1, 2000)")))
    )
    # Use long keys so that few rows fit in the Python worker's input and output buffers.
    column_exprs = {
        "sales_key": "repeat(sha2(string(quantity), 256), 512)",
        "partition_month": "2 - int(quantity > 1000)",
    }
    df = stage(
        replicated.withColumns(
            {name: F.expr(value) for name, value in column_exprs.items()}
        )
    )
    instrumented = df.withColumn("sales_key", mark_if_writing("sales_key"))
    export = SalesExport(spark, str(tmp_path))
    if amending:
        months = to_tuples(df.select(*facts.FACT_PARTITIONS).distinct())
        export.amend("1", months, instrumented, partial(remove, spark), clustered=True)
    else:
        export.publish(instrumented, "1", clustered=True)
    exported = export.table("1").read()
    assert exported.filter(F.col("sales_key").startswith("late")).count() > 1000
    assert_same_rows(
        exported.select("quantity", "partition_month"),
        df.select("quantity", "partition_month"),
    )


@pytest.mark.parametrize("limit", [None, "2"])
def test_export_with_more_partitions_than_writers_preserves_rows_and_conf(
    spark, rebuilt, tmp_path, limit
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    export = SalesExport(spark, str(tmp_path))
    replicated = (
        rebuilt[0]
        .read("fact_sales")
        .limit(1)
        .withColumn("quantity", F.explode(F.expr("sequence(1, 80)")))
    )
    df = stage(replicated.withColumn("partition_year", F.expr("2000 + quantity % 40")))
    with configured(spark, {conf_key: limit} if limit else {}):
        export.publish(df, "1", clustered=True)
        assert spark.conf.get(conf_key, None) == limit
    assert_same_rows(export.table("1").read(), df)
