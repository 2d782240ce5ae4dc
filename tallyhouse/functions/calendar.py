"""Calendar expressions whose results do not depend on the session's time zone or locale.

Spark's ``date_format`` and ``date_trunc`` are avoided because they convert through the session
time zone, in which some wall-clock times do not exist.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_MONTH_NAMES = "January February March April May June July August September October November December".split()
_DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal (store-local time) from an ISO date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def utc_timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO date or datetime string in UTC."""
    return F.concat(timestamp_ntz_literal(text).cast("string"), F.lit("Z")).cast(
        "timestamp"
    )


def to_utc_timestamp_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), timestamp_ntz_literal("1970-01-01")
    )


def to_utc_date(ts: Column | str) -> Column:
    return to_utc_timestamp_ntz(ts).cast("date")


def cast_to_date(ts: Column | str) -> Column:
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def hour_start(ts: Column | str) -> Column:
    return F.timestamp_add("HOUR", F.hour(ts), cast_to_date(ts).cast("timestamp_ntz"))


def month_start(ts: Column | str) -> Column:
    return F.trunc(cast_to_date(ts), "month")


def month_index(ts: Column | str) -> Column:
    """Return the number of months since year 0, for counting calendar months between two dates."""
    return F.year(ts) * 12 + F.month(ts) - 1


def year_month(ts: Column | str) -> Column:
    """Return the ``yyyymm`` integer used as the partition key of incrementally maintained tables."""
    return F.year(ts) * 100 + F.month(ts)


def year_month_of(day: date) -> int:
    return day.year * 100 + day.month


def date_key(ts: Column | str) -> Column:
    """Return the date as a ``yyyymmdd`` integer."""
    return year_month(ts) * 100 + F.dayofmonth(ts)


def date_partition_keys(ts: Column | str) -> dict[str, Column]:
    """Return the date key and partition columns for a fact table."""
    return {
        "date_key": date_key(ts),
        "partition_year": F.year(ts),
        "partition_month": F.month(ts),
    }


def format_period(ts: Column | str, pattern: str) -> Column:
    """Format the date as ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``."""
    return F.substring(cast_to_date(ts).cast("string"), 1, len(pattern))


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes of a date. Weekdays are numbered from 0 (Sunday)."""
    weekday = F.dayofweek(day) - 1
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": F.lit(_MONTH_NAMES)[F.month(day) - 1],
        "day": F.dayofmonth(day),
        "day_of_week": weekday,
        "day_name": F.lit(_DAY_NAMES)[weekday],
        "is_weekend": weekday.isin(0, 6),
    }
