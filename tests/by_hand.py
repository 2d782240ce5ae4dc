"""Unoptimized pure-Python reference implementations of the parsing rules, used to test the Spark expressions."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from tallyhouse.sources.inputs import SOURCE_HEADER


class Line(NamedTuple):
    invoice_no: str | None
    stock_code: str | None
    description: str | None
    quantity: int | None
    invoice_ts: datetime | None
    unit_price: Decimal | None
    customer_id: int | None
    country: str

    @property
    def is_valid(self) -> bool:
        has_valid_price = self.unit_price is not None and self.unit_price >= 0
        return has_valid_price and all(
            (self.invoice_no, self.stock_code, self.quantity, self.invoice_ts)
        )

    @property
    def amount(self) -> Decimal:
        return self.quantity * self.unit_price


def typed(record: list[str | None]) -> Line:
    trimmed = (text and text.strip(" ") for text in record)
    (
        invoice_no,
        stock_code,
        description,
        quantity,
        timestamp,
        price,
        customer,
        country,
    ) = trimmed
    parsed_quantity = _parse_decimal(quantity, "1", 2**32)
    customer_id = (
        round(float(customer))
        if _is_number(customer) and abs(float(customer)) < 1e30
        else None
    )
    return Line(
        invoice_no and invoice_no.upper(),
        stock_code and stock_code.upper(),
        description.upper() if description else None,
        (
            int(parsed_quantity)
            if parsed_quantity is not None and -(2**31) <= parsed_quantity < 2**31
            else None
        ),
        _parse_timestamp(timestamp),
        _parse_decimal(price, "0.0001", 10**14),
        (
            customer_id
            if customer_id is not None and -(2**63) <= customer_id < 2**63
            else None
        ),
        country or "Unknown",
    )


def compute_expected_metrics(
    records: list[list[str | None]],
) -> tuple[int, int, int, int, Decimal]:
    """Return the raw, clean, rejected and duplicate row counts and the net sales for one source."""
    accepted = [line for line in map(typed, records) if line.is_valid]
    clean = set(accepted)
    rejected_count = len(records) - len(accepted)
    duplicate_count = len(accepted) - len(clean)
    return (
        len(records),
        len(clean),
        rejected_count,
        duplicate_count,
        sum(line.amount for line in clean),
    )


def read_file(content: bytes | None) -> tuple[str, list[list[str | None]] | None]:
    """Return a source file's status and, if it is loadable, its records."""
    if content is None:
        return "MISSING", None
    header, _, body = content.partition(b"\n")
    if _parse_csv(header.removeprefix(b"\xef\xbb\xbf").removesuffix(b"\r")) != [
        list(SOURCE_HEADER)
    ]:
        return "DRIFT", None
    records = _parse_csv(body)
    if records is None or any(len(record) != len(SOURCE_HEADER) for record in records):
        return "MALFORMED", None
    return "OK", [[field or None for field in record] for record in records]


def _parse_csv(content: bytes) -> list[list[str]] | None:
    """Parse CSV with a state machine, returning None for invalid UTF-8 or malformed quoting."""
    try:
        tokens = re.findall(r"\r\n|.", content.decode(), re.DOTALL)
    except UnicodeDecodeError:
        return None
    records, fields, state = [], [""], "start"
    for token in [*tokens, "\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "start"
        elif token in ("\n", "\r\n"):
            if fields != [""] or state != "start":
                records.append(fields)
            fields, state = [""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += token
            state = "plain"
    return None if state == "quoted" else records


def _is_number(text: str | None) -> bool:
    return bool(
        text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    )


def _parse_decimal(text: str | None, quantum: str, limit: int) -> Decimal | None:
    if not _is_number(text) or abs(float(text)) > 2 * limit:
        return None
    value = Decimal(text if float(text) else 0).quantize(
        Decimal(quantum), ROUND_HALF_UP
    )
    return value if abs(value) < limit else None


def _parse_timestamp(text: str | None) -> datetime | None:
    if match := re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    ):
        with suppress(ValueError):
            return datetime(*map(int, match.groups()))
    return None
