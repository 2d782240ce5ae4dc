"""Small input tables that are as awkward as their schemas allow. All content is made up for the tests.

One key holds about a third of each table, times tie and sit on boundaries, and anything that may
be null sometimes is.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tallyhouse.plans.quality.checks import CHECK_NAMES
from tallyhouse.sources.inputs import RAW_COLUMNS, SOURCE_HEADER
from tests.support import parse_utc, write_input

# Midnights, load boundaries, and a time in the Los Angeles daylight saving gap.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2010-01-05 12:00",
        "2010-06-30 23:45",
        "2010-10-04 09:00",
        "2010-12-31 23:30",
        "2011-03-13 02:30",
        "2011-07-01 00:00",
        "2011-09-30 23:30",
        "2011-11-30 23:30",
        "2011-12-30 08:00",
    )
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 900, 1800, 3601, 5401, 86400)
]
_ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 1, 24, 48, 48.001, -3, 4000)
]

_DESCRIPTIONS = [
    "Mug",
    " mug ",
    'Frame 7", oak',
    "Straße\\",
    "a\r\nb",
    "unknown product",
    "",
    None,
]
_COUNTRIES = [
    "Avermark",
    "Avermark",
    " Avermark",
    "avermark",
    "Østvarre",
    "ALL",
    "Unknown",
    "",
    None,
]
_EDGE_CASE_QUANTITIES = ["6.5", "-2.5", "0.4", "1e2", "-2147483648", "x", None]
_EDGE_CASE_PRICES = ["0", "-1", "20.00005", "5e-1", "1e15", "NaN", None]
_STATUSES = ["RUNNING", "RUNNING", "SUCCESS", "SUCCESS", "FAILED"]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    for name, rows in generate_edge_case_tables(seed).items():
        write_input(folder, name, rows)
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    feed = _generate_invoice_feed(random)
    return {
        "invoice_feed": feed,
        "source_files": _generate_source_files(random),
        "control_totals": _with_duplicates(
            random, [_generate_control_total(random, i) for i in range(150)]
        ),
        "product_master": _with_duplicates(
            random, [_generate_product_change(random, i) for i in range(400)]
        ),
        "customer_master": _with_duplicates(
            random, [_generate_customer_change(random, i) for i in range(150)]
        ),
        "run_events": _with_duplicates(
            random, [_generate_run_event(random, i) for i in range(400)]
        ),
        "check_history": _with_duplicates(random, _generate_check_results(random)),
        "version_registry": [
            _generate_source_version(random, i) for i in range(0, 30, 3)
        ],
        "lineage_edges": _with_duplicates(random, _generate_lineage_edges(random)),
        "line_corrections": _with_duplicates(
            random, _generate_line_corrections(random, feed)
        ),
    }


def _maybe_edge_case(random: Random, default: object, *edge_cases: object) -> object:
    return random.choice(edge_cases) if random.random() < 0.08 else default


def _random_skewed_key(random: Random, keys: int) -> int:
    return 0 if random.random() < 1 / 3 else random.randrange(keys)


def _random_timestamp(random: Random) -> datetime:
    return random.choice(_BASE_TIMESTAMPS) + random.choice(_TIME_OFFSETS)


def _random_utc_timestamp(random: Random) -> datetime:
    return parse_utc(str(_random_timestamp(random)))


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    return random.sample(rows, len(rows))


def _line(random: Random) -> dict:
    invoice, code, customer = (
        995 + _random_skewed_key(random, 50),
        _random_skewed_key(random, 12),
        _random_skewed_key(random, 25),
    )
    timestamp = _random_timestamp(random)
    if timestamp.month > 10 and timestamp.year == 2011:
        invoice, code, customer = (
            _maybe_edge_case(random, key, key + 90) for key in (invoice, code, customer)
        )
    return {
        "invoice_no": _maybe_edge_case(
            random, str(invoice), f" c{invoice} ", f"C{invoice}", "", None
        ),
        "stock_code": _maybe_edge_case(
            random, f"H{code}", f" h{code}", "é1", "\U0001f600", "Ａ", " ", None
        ),
        "description": random.choice(_DESCRIPTIONS),
        "quantity": _maybe_edge_case(
            random, random.choice(["1", "2", "6", "-1"]), *_EDGE_CASE_QUANTITIES
        ),
        "invoice_date": _maybe_edge_case(
            random,
            str(timestamp),
            "2011-3-4 9:5:0",
            "2011-02-30 00:00:00",
            "2011-03-04",
            None,
        ),
        "unit_price": _maybe_edge_case(
            random, f"{random.randrange(900) / 200}", *_EDGE_CASE_PRICES
        ),
        "customer_id": _maybe_edge_case(
            random,
            random.choice([f"{customer}.0"] * 4 + [None]),
            "2.5",
            "-3",
            "guest",
            "1e40",
            "",
        ),
        "country": random.choice(_COUNTRIES),
        "arrived_at": parse_utc(str(timestamp)) + random.choice(_ARRIVAL_DELAYS),
    }


def _generate_invoice_feed(random: Random) -> list[dict]:
    lines = [_line(random) for _ in range(1500)]
    valid_fields = dict(
        invoice_no="995",
        stock_code="H0",
        quantity="1",
        invoice_date=str(_BASE_TIMESTAMPS[3]),
        unit_price="3",
    )
    lines_to_duplicate = (
        random.choices(lines, k=100) + [{**lines[0], **valid_fields}] * 700
    )
    lines += [
        {**line, "arrived_at": _random_utc_timestamp(random)}
        for line in lines_to_duplicate
    ]
    row_numbers = random.sample(range(-5, 10 * len(lines)), len(lines))
    return [
        {"source_row_number": row_number, **line}
        for row_number, line in zip(row_numbers, lines)
    ]


def _generate_source_files(random: Random) -> list[dict]:
    records = [
        [line[name] for name in RAW_COLUMNS]
        for line in (_line(random) for _ in range(40))
    ]

    def make_csv(num_rows: int, header: tuple[str, ...] = SOURCE_HEADER) -> bytes:
        buffer = io.StringIO()
        line_ending = random.choice(["\n", "\r\n"])
        quoting = random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [header, *random.choices(records, k=num_rows)]
        )
        return buffer.getvalue().encode()

    valid_csv = make_csv(12)
    # A mix of valid variants and deliberately corrupted files.
    contents = [
        *(make_csv(random.randrange(1, 30)) for _ in range(14)),
        *[valid_csv] * 12,
        b"\xef\xbb\xbf" + valid_csv,
        valid_csv.rstrip(),
        valid_csv + b"\n\r\n\n",
        make_csv(0),
        make_csv(0) + b",,,,,,,\n",
        make_csv(3, SOURCE_HEADER[::-1]),
        make_csv(3, (*SOURCE_HEADER, "")),
        valid_csv + b"1,2,3\n",
        valid_csv + b'1,2,"cut off',
        valid_csv + b"1,2,Caf\xe9,4,5,6,7,8\n",
        b'"Invoice"No,StockCode\n',
        b"Factur\xe9\n",
        b"\n" + valid_csv,
        b"",
        None,
    ]
    return [
        {
            "file_id": file_id,
            "source_path": f"landing/shop {_random_skewed_key(random, 6)}/lines.csv",
            "delivered_at": parse_utc(str(random.choice(_BASE_TIMESTAMPS))),
            "file_content": content,
        }
        for file_id, content in enumerate(random.sample(contents, len(contents)))
    ]


def _generate_control_total(random: Random, total_id: int) -> dict:
    invoice = 995 + _random_skewed_key(random, 70)
    return {
        "total_id": total_id,
        "invoice_no": _maybe_edge_case(random, str(invoice), f" c{invoice}", " ", None),
        "declared_lines": random.choice([0, 0, 1, 2, None]),
        "declared_amount": random.choice([Decimal(0), Decimal(0), Decimal(3), None]),
        "sent_at": _random_utc_timestamp(random),
    }


def _generate_product_change(random: Random, change_id: int) -> dict:
    offset = timedelta(
        days=random.choice([0, random.randrange(200), random.randrange(200)])
    )
    return {
        "change_id": change_id,
        "stock_code": _maybe_edge_case(
            random, f"h{_random_skewed_key(random, 16)} ", "", None
        ),
        "description": random.choice(["Mug", " MUG", "Straße\\", "", None]),
        "category": random.choice(["Kitchen", "Garden", None]),
        "list_price": random.choice(
            [Decimal("1.5"), Decimal("99999999999999.9999"), None]
        ),
        "effective_at": _maybe_edge_case(
            random, _random_timestamp(random) + offset, None
        ),
        "recorded_at": _random_utc_timestamp(random),
    }


def _generate_customer_change(random: Random, change_id: int) -> dict:
    customer = _random_skewed_key(random, 40)
    return {
        "change_id": change_id,
        "customer_id": _maybe_edge_case(
            random, str(customer), f"{customer}.0", "junk", None
        ),
        "change_type": random.choice(["UPSERT", "UPSERT", "DELETE", "delete"]),
        "country": random.choice(["Avermark", " Avermark ", None]),
        "segment": random.choice(["trade", "trade", None]),
        "same_as": random.choice(
            [
                None,
                None,
                None,
                str(customer),
                str(customer + 1),
                f"{customer + 500}.0",
                "n/a",
            ]
        ),
        "effective_at": _maybe_edge_case(random, _random_timestamp(random), None),
        "recorded_at": _random_utc_timestamp(random),
    }


def _generate_run_event(random: Random, event_id: int) -> dict:
    count_columns = (
        "file_bytes",
        "raw_rows",
        "clean_rows",
        "rejected_rows",
        "duplicate_rows",
    )
    return {
        "event_id": event_id,
        "run_id": f"run-{random.randrange(110)}",
        "status": _maybe_edge_case(
            random, random.choice(_STATUSES), "success", "QUEUED"
        ),
        "event_at": _random_utc_timestamp(random)
        + timedelta(seconds=random.choice([0, 26 * 3600, event_id / 1e6])),
        "source_hash": _maybe_edge_case(
            random, f"{_random_skewed_key(random, 30):064x}", None
        ),
        "source_path": _maybe_edge_case(
            random,
            f"landing/branch {_random_skewed_key(random, 4)}/lines.csv",
            "bare.csv",
            "folder/",
            None,
        ),
        **{
            name: _maybe_edge_case(
                random, random.choice([0, 49, 50, 100, 100, 200, 201]), None
            )
            for name in count_columns
        },
        "error_message": random.choice(["two\nlines", "", None]),
    }


def _generate_check_results(random: Random) -> list[dict]:
    return [
        {
            "run_id": f"run-{run}",
            "check_name": name,
            "severity": random.choice(["CRITICAL", "CRITICAL", "WARNING", "critical"]),
            "observed_value": _maybe_edge_case(
                random, random.random() / 3, float("inf"), float("nan"), None
            ),
            "threshold": _maybe_edge_case(random, "<=1.0", "", None),
            "passed": random.random() < 0.8,
            "checked_at": _random_utc_timestamp(random) + timedelta(microseconds=run),
        }
        for run in range(90, 125)
        for name in random.sample(
            [*CHECK_NAMES, "Zeta", "alpha"], random.randrange(1, 10)
        )
    ]


def _generate_source_version(random: Random, hash_value: int) -> dict:
    return {
        "source_hash": f"{hash_value:064x}",
        "archived_path": random.choice(["cold/storage", None]),
        "file_bytes": random.choice([10, None]),
        "first_seen_at": _random_utc_timestamp(random),
        "last_processed_at": _random_utc_timestamp(random),
    }


def _generate_lineage_edges(random: Random) -> list[dict]:
    chain_edges = [(f"step {i}", f"step {i + 1}") for i in range(14)]
    random_edges = [
        (f"mart {_random_skewed_key(random, 20)}", f"mart {random.randrange(20)}")
        for _ in range(30)
    ]
    calendar_edges = [("calendar", f"mart {i}") for i in range(0, 20, 2)]
    special_edges = [
        (None, "step 0"),
        ("step 0", "step 0"),
        ("step 14", "mart 0"),
        ("step 9", "step 3"),
        ("x", "y"),
        ("y", "x"),
    ]
    return [
        {
            "run_id": "downstream",
            "source_object": source,
            "target_object": target,
            "recorded_at": _random_utc_timestamp(random),
        }
        for source, target in chain_edges
        + random_edges
        + calendar_edges
        + special_edges
    ]


def _generate_line_corrections(random: Random, feed: list[dict]) -> list[dict]:
    """Generate conflicting single-column corrections and full-row corrections that duplicate other lines."""
    invalid_row_numbers = [
        line["source_row_number"]
        for line in feed
        if None in (line["quantity"], line["unit_price"])
    ]
    corrections = [
        (
            _maybe_edge_case(
                random,
                random.choice(invalid_row_numbers),
                feed[0]["source_row_number"],
                10**9,
                None,
            ),
            _maybe_edge_case(
                random,
                random.choice(["quantity", "unit_price"]),
                "Quantity",
                "arrived_at",
                "country",
                None,
            ),
            _maybe_edge_case(random, "3", " 2.5", "x", None),
        )
        for _ in range(80)
    ]
    for line in (line for line in feed if line["invoice_date"] is None):
        source_line = random.choice(feed)
        corrections += [
            (line["source_row_number"], name, source_line[name]) for name in RAW_COLUMNS
        ]
    columns = (
        "correction_id",
        "source_row_number",
        "column_name",
        "new_value",
        "corrected_at",
    )
    return [
        dict(zip(columns, (i, *correction, _random_utc_timestamp(random))))
        for i, correction in enumerate(corrections)
    ]
