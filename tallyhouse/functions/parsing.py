"""Parse raw strings into typed values. Unparseable input becomes null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Unknown"

# Spark's casts also accept tabs, "NaN", "12d" and partial dates, so validate the format first.
_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_SHORT_INTEGER = r"\A-?[0-9]{1,9}\z"
_PLAIN_NUMBER = rf"\A{_MANTISSA}\z"
_NUMBER = rf"\A{_MANTISSA}(?:{_EXPONENT})?\z"
_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)


def with_optimizer_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters reuse their values. Use at most once per ``select``.

    Spark inlines a regular column's expression into every predicate that references it, but does
    not inline the output of a generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def normalize_identifier(text: Column | str) -> Column:
    """Trim spaces and uppercase. Blank input stays an empty string so that validation rules can report it."""
    return F.upper(F.trim(text))


def is_present(identifier: Column | str) -> Column:
    """Check whether a normalized identifier is neither null nor blank. Never returns null."""
    return F.coalesce(identifier, F.lit("")) != ""


def normalize_description(text: Column | str) -> Column:
    """Trim spaces and uppercase; blank becomes null."""
    return F.when(F.trim(text) != "", normalize_identifier(text))


def default_country(text: Column | str) -> Column:
    """Trim spaces and preserve case; blank or null becomes ``Unknown``."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(UNKNOWN_COUNTRY)


def parse_quantity(text: Column | str) -> Column:
    """Parse a 32-bit integer, rounding fractional values half away from zero."""
    trimmed = F.trim(text)
    rounded = _parse_decimal(trimmed, "decimal(10,0)").try_cast("int")
    return F.when(trimmed.rlike(_SHORT_INTEGER), trimmed.try_cast("int")).otherwise(
        rounded
    )


def parse_unit_price(text: Column | str) -> Column:
    """Parse a ``decimal(18,4)``, rounding half away from zero."""
    return _parse_decimal(F.trim(text), "decimal(18,4)")


def parse_customer_id(text: Column | str) -> Column:
    """Parse a 64-bit id. Spreadsheets export ids as floats (``17850.0``), so it is parsed as a double and rounded."""
    trimmed = F.trim(text)
    rounded = F.rint(trimmed.try_cast("double"))
    return F.when(
        trimmed.rlike(_NUMBER) & (rounded < 2.0**63), rounded.try_cast("bigint")
    )


def parse_invoice_ts(text: Column | str) -> Column:
    """Parse ``year-month-day hour:minute:second``, with optional zero padding, as ``timestamp_ntz``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIMESTAMP), trimmed.try_cast("timestamp_ntz"))


def _parse_decimal(trimmed: Column, decimal_type: str) -> Column:
    # Rounding 1e-999999999 as a decimal would expand all its digits, so handle extreme exponents as doubles.
    magnitude = F.abs(trimmed.try_cast("double"))
    decimal_value = trimmed.try_cast(decimal_type)
    scientific_value = F.when(magnitude < 1e-20, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e20, decimal_value
    )
    return F.when(trimmed.rlike(_PLAIN_NUMBER), decimal_value).when(
        trimmed.rlike(_NUMBER), scientific_value
    )
