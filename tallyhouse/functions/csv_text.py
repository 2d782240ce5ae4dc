"""CSV record parsing and validation, using regular expressions that run inside Spark.

Spark's CSV reader silently repairs malformed quoting and cannot report which file contained it.
A load must reject such a file instead, so records are parsed here with these rules:

- commas separate fields, and LF, CRLF or the end of the input terminates a record;
- a field that starts with a double quote may contain commas, line breaks and doubled quotes;
- other quotes, backslashes and a lone CR are literal characters.

All quantifiers are possessive, so matching takes linear time and constant stack space for values of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_TEXT}"'
_FIELD = rf'(?:{_QUOTED}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_FIELDS = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_LINE_END = r"(?:\r?\n)"
_ENDS_INSIDE_QUOTES = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def parse_header(first_line: Column) -> Column:
    """Parse the column names from a header line; return null for invalid UTF-8 or malformed quoting."""
    line = F.regexp_replace(F.try_validate_utf8(first_line), r"\A\x{FEFF}|\r\z", "")
    names = F.transform(split_fields(line), _unquote)
    return F.when(line == "", F.array().cast("array<string>")).when(
        line.rlike(_FIELDS), names
    )


def split_records(body: Column, num_fields: int) -> Column:
    """Split CSV text into records, skipping empty lines.

    Parsing stops at the first record without exactly ``num_fields`` valid fields; the remainder yields one empty entry.
    """
    pattern = rf"\G{_LINE_END}*+(?:({_record_pattern(num_fields)})(?:{_LINE_END}++|\z)|(?s:.++))"
    return F.regexp_extract_all(body, F.lit(pattern), 1)


def is_valid_record(text: Column, num_fields: int) -> Column:
    """Check whether ``text``, given without its line terminator, is exactly one record of ``num_fields`` fields."""
    return text.rlike(rf"\A{_record_pattern(num_fields)}\z")


def count_fields(text: Column) -> Column:
    """Count the fields in ``text``, given without its line terminator; return null for malformed quoting."""
    return F.when(text.rlike(_FIELDS), F.size(split_fields(text)))


def opens_multiline_record(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf"\A{_ENDS_INSIDE_QUOTES}")


def closes_multiline_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field terminates its record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_QUOTED}|[^,]*+),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def extract_field_values(fields: Column, names: Sequence[str]) -> list[Column]:
    """Return one string column per name from :func:`split_fields` output. Empty fields, quoted or not, become null."""
    return [
        F.when(~fields[i].isin("", '""'), _unquote(fields[i])).alias(name)
        for i, name in enumerate(names)
    ]


def _record_pattern(num_fields: int) -> str:
    return f"{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}+"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
