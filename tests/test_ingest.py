"""Delivered files and CSV sources. Every corrupted file here is made up for the test."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse import DataQualityError
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.ingest import deliveries, queries
from tallyhouse.plans.ingest.archive import FileArchive
from tallyhouse.plans.ingest.versioning import fingerprint_records
from tallyhouse.sources.csv_files import read_csv_source
from tallyhouse.sources.inputs import SOURCE_HEADER
from tests import by_hand
from tests.comparison import assert_same_rows, to_tuples
from tests.support import (
    configured,
    feed,
    make_input_df,
    explain_plan,
    read_rows,
    extract_shuffles,
    get_file_mtimes,
    parse_utc,
    written_plans,
)

HEADER = ",".join(SOURCE_HEADER)
SINGLE_LINE_FIELDS = [
    "",
    "a",
    " b ",
    '7" pot',
    '7"',
    "S\\M",
    "NULL",
    "é",
    '""',
    '"x,y"',
    '"say ""hi"""',
    '",z"',
    "x\ry",
    "#",
]
MULTILINE_FIELDS = [
    '"two\nlines"',
    '"\n"',
    '"a\r\n\r\nb"',
    '"\n1,2,3,4,5,6,7,8\n"',
    '"x,\n""y"",\n"',
    '"""\n"""',
]


def generate_csv_body(rng, num_records, fields):
    endings = ["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"]
    return "".join(
        ",".join(rng.choices(fields, k=8)) + rng.choice(endings)
        for _ in range(num_records)
    )


def make_source_files_df(spark, contents, first_id=0):
    delivered_at = parse_utc("2011-01-01")
    rows = [
        {
            "file_id": file_id,
            "source_path": f"shop {file_id}.csv",
            "delivered_at": delivered_at,
            "file_content": content,
        }
        for file_id, content in enumerate(contents, first_id)
    ]
    return make_input_df(spark, "source_files", rows)


def test_triage_and_parsing_match_reference_parser(spark):
    rng, contents = Random(3), []
    for _ in range(1500):
        text = f"{HEADER}\n{generate_csv_body(rng, rng.randrange(4), SINGLE_LINE_FIELDS + MULTILINE_FIELDS)}".encode()
        offset = rng.randrange(len(HEADER) - 3, len(text) + 1)
        corruption = rng.choice([b"", b"", b'"', b",", b"\n", b"\r", b"\xff"])
        contents.append(
            text[:offset] + corruption + text[offset + rng.choice([0, 0, 1, 999]) :]
        )
    expected = list(map(by_hand.read_file, contents))
    assert {status for status, _ in expected} == {"OK", "DRIFT", "MALFORMED"}

    triaged = deliveries.triage(make_source_files_df(spark, contents))
    assert_same_rows(
        triaged.select("file_id", "file_status"),
        [(file_id, status) for file_id, (status, _) in enumerate(expected)],
    )
    records = [
        (file_id, number, *record)
        for file_id, (_, parsed) in enumerate(expected)
        for number, record in enumerate(parsed or [], 1)
    ]
    assert_same_rows(deliveries.read_records(triaged, "file_id"), records)


def test_long_values_and_large_files_are_not_truncated(spark):
    value = 'line "one",\n' * 100_000
    long_value = f'{HEADER}\n1,2,"{value.replace(chr(34), 2 * chr(34))}",4,5,6,7,8'
    many_records = HEADER + "\n1,2,3,4,5,6,7,8" * 100_000 + "\n" * 100_000
    files = make_source_files_df(spark, [long_value.encode(), many_records.encode()])
    records = deliveries.read_records(deliveries.triage(files), "file_id")
    actual = records.groupBy("file_id").agg(F.count("*"), F.max("description"))
    assert_same_rows(actual, [(0, 1, value), (1, 100_000, "3")])


def test_rejected_files_are_recorded(spark, odd_data, tmp_path):
    queries.source_file_triage(spark, odd_data, str(tmp_path))
    file_statuses = [
        (file["file_id"], by_hand.read_file(file["file_content"])[0])
        for file in read_rows(odd_data, "source_files")
    ]
    rejected = (
        deliveries.rejected_files_table(spark, str(tmp_path))
        .read()
        .select("file_id", "file_status")
    )
    assert_same_rows(rejected, [row for row in file_statuses if row[1] != "OK"])


def test_backfill_validates_each_file_independently(spark, odd_data, as_if_large):
    expected = []
    for file in read_rows(odd_data, "source_files"):
        status, records = by_hand.read_file(file["file_content"])
        raw, clean, rejected, duplicates, _ = by_hand.compute_expected_metrics(
            records or []
        )
        if clean:
            warnings = (100 * rejected > raw) + (100 * duplicates > raw)
            expected.append(
                (
                    file["file_id"],
                    "SUCCESS",
                    None,
                    raw,
                    clean,
                    rejected,
                    duplicates,
                    warnings,
                )
            )
        else:
            failure = (
                status if status != "OK" else "NO_VALID_ROWS" if raw else "NO_ROWS"
            )
            expected.append((file["file_id"], "FAILED", failure, *[None] * 5))
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(queries.backfill_runs(spark, odd_data), expected)


def test_archive_deduplicates_by_content_and_never_rewrites_files(spark, tmp_path):
    first, malformed, later = (
        f"{HEADER}\n{body}".encode()
        for body in ("1,2,3,4,5,6,7,8", "1,2", "8,7,6,5,4,3,2,1")
    )
    archive = FileArchive(spark, str(tmp_path)).add(
        make_source_files_df(spark, [first, first, malformed, b"drift", None])
    )
    mtimes_before = get_file_mtimes(tmp_path)
    archive.add(make_source_files_df(spark, [first, malformed], first_id=10))
    assert get_file_mtimes(tmp_path) == mtimes_before

    archive.add(make_source_files_df(spark, [first, later], first_id=20))
    data_files = {
        name: mtime for name, mtime in mtimes_before.items() if "part-" in name
    }
    assert data_files.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(
        archive.manifests.read().select("source_path"),
        [("shop 0.csv",), ("shop 2.csv",), ("shop 21.csv",)],
    )
    for content in (first, malformed, later):
        assert to_tuples(
            archive.retrieve(hashlib.sha256(content).hexdigest()[:12]).select(
                "file_content"
            )
        ) == [(content,)]


def test_fingerprint_depends_on_values_and_order_but_not_partitioning(spark):
    first = {"invoice_no": "AB", "stock_code": None}
    second = {"quantity": "3"}
    variants = [
        [first, second],
        [second, first],
        [first],
        [first, second, second],
        [{"invoice_no": None, "stock_code": "AB"}, second],
        [{"invoice_no": "AB", "stock_code": ""}, second],
        [{"invoice_no": "A", "stock_code": "B"}, second],
        [first, {"quantity": "3 "}],
        [],
    ]
    hashes = [
        fingerprint_records(feed(spark, *rows)).first().source_hash for rows in variants
    ]
    assert len(set(hashes)) == len(variants)
    repartitioned = feed(
        spark, first, {**second, "arrived_at": parse_utc("2020-01-01")}
    ).repartition(5)
    assert fingerprint_records(repartitioned).first().source_hash == hashes[0]


@pytest.mark.parametrize("split_bytes", ["700", "1000000"])
@pytest.mark.parametrize(
    "fields",
    [SINGLE_LINE_FIELDS, SINGLE_LINE_FIELDS + MULTILINE_FIELDS],
    ids=["whole lines", "line breaks"],
)
def test_csv_records_are_numbered_in_file_order_for_any_split_size(
    spark, tmp_path, as_if_large, fields, split_bytes
):
    rng, records = Random(4), []
    quoted_header = ",".join(f'"{name}"' for name in SOURCE_HEADER)
    files = {
        "a 1.csv": (HEADER, 20),
        "a+2.csv": (HEADER, 0),
        "b.csv": (f"\N{BOM}{HEADER}", 150),
        "c.csv": (quoted_header, 60),
    }
    for name, (header, size) in files.items():
        content = f"{header}\r\n{generate_csv_body(rng, size, fields)}".encode().rstrip(
            b"\r\n" if size == 60 else b""
        )
        (tmp_path / name).write_bytes(content)
        records += by_hand.read_file(content)[1]
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        actual = read_csv_source(spark, str(tmp_path))
    assert_same_rows(
        actual, [(number, *record) for number, record in enumerate(records, start=1)]
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("", "header"),
        (f"\n{HEADER}\n", "header"),
        (f"{HEADER.lower()}\n", "header"),
        (f"#,{HEADER}\n", "header"),
        (f"{HEADER},\n", "header"),
        (f"{HEADER}\n1,2,3,4,5,6,7\n", "Record 2"),
        (f'{HEADER}\n1,2,3,4,5,6,7,8\n1,2,3,4,5,6,7,"8\n', "Record 3"),
        (f"{HEADER}\n1,2,Café,4,5,6,7,8\n", "Record 2"),
    ],
)
def test_invalid_csv_file_raises_error_with_file_name(
    spark, tmp_path, content, complaint
):
    for name in ("a.csv", "c.csv"):
        (tmp_path / name).write_text(f'{HEADER}\n1,2,3,4,5,6,7,8"\n')
    (tmp_path / "bad.csv").write_bytes(content.encode("latin-1"))
    with pytest.raises(DataQualityError, match=complaint) as exc_info:
        read_csv_source(spark, f"{tmp_path}/*.csv")
    assert "bad.csv" in str(exc_info.value)


def test_csv_record_can_span_any_number_of_lines(spark, tmp_path, either_plan):
    value = "line,\n\n" * 50_001
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n1,2,3,4,5,6,7,8\n1,2,"{value}",4,5,6,7,8\n\n8,7,6,5,4,3,2,1\n'
    )
    actual = read_csv_source(spark, str(tmp_path)).select(
        "source_row_number", "description"
    )
    assert_same_rows(actual, [(1, "3"), (2, value), (3, "6")])


@pytest.mark.parametrize(
    "last",
    ["1,2,3,4,5,6,7,8", '1,2,3,4,5,6,7",8'],
    ids=["never closed", "closed far away"],
)
def test_stray_quote_raises_before_multiline_record_is_assembled(spark, tmp_path, last):
    lines = [
        HEADER,
        '1,2,"two\nlines",4,5,6,7,8',
        '1,"2,3,4,5,6,7,8',
        *["1,2,3,4,5,6,7,8"] * 5000,
        last,
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with written_plans() as plans, pytest.raises(DataQualityError, match="Record 2 "):
        read_csv_source(spark, str(tmp_path))
    assert "collect_list" not in "".join(plans)


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *["1,2,3,4,5,6,7,8"] * 500, '1,2,"two\nlines",4,5,6,7,8'])
    )
    with written_plans() as plans:
        records = read_csv_source(spark, str(tmp_path))
    assert not [
        shuffle
        for shuffle in extract_shuffles(*plans, explain_plan(records))
        if "value#" in shuffle
    ]
    assert len(extract_shuffles(explain_plan(records))) == 1 and records.count() == 501


@pytest.mark.parametrize(
    "name", ["version_diff", "backfill_runs", "stream_file_ingest"]
)
def test_file_content_is_parsed_once_and_never_shuffled(
    spark, odd_data, as_if_large, name
):
    with written_plans() as plans:
        plans.append(explain_plan(discover_jobs()[name](spark, odd_data)))
    assert sum("file_content" in plan for plan in plans) == 1
    assert not [
        shuffle for shuffle in extract_shuffles(*plans) if "file_content" in shuffle
    ]


def test_stored_layer_is_read_without_rebuilding(spark, odd_data, small_data, tmp_path):
    stored = queries.write_layer(spark, odd_data, str(tmp_path)).toArrow()
    assert_same_rows(queries.read_layer(spark, small_data, str(tmp_path)), stored)
