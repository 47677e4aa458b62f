"""Date and timestamp expressions. Results are independent of the session time zone and the current date."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as they appear in sheet headers.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def to_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_month(text: Column, last_year: int = 2036) -> Column:
    """Parse a case-insensitive label like ``Sep16`` to the first day of that month, or null if it is invalid.

    The two-digit year resolves to the 100-year window ending in ``last_year``.
    """
    # Avoid lower(): its first call in each JVM spends many seconds building Unicode case tables.
    month_name = F.translate(
        F.substring(text, 1, 3), string.ascii_uppercase, string.ascii_lowercase
    )
    month = F.find_in_set(month_name, F.lit(",".join(MONTHS)))
    year = last_year - F.pmod(
        last_year - F.substring(text, 4, 2).try_cast("int"), F.lit(100)
    )
    return F.when(
        text.rlike(rf"(?i)\A(?:{'|'.join(MONTHS)})\d\d\z"),
        F.make_date(year, month, F.lit(1)),
    )


def month_index(date: Column) -> Column:
    """Return the months since January of year 0. Consecutive months differ by one, and December is 11 modulo 12."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to whole Unix epoch seconds."""
    seconds_of_day = (
        F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    return F.unix_date(timestamp.cast("date")).cast("long") * 86400 + seconds_of_day


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def format_epoch_seconds(seconds: Column) -> Column:
    """Format whole Unix epoch seconds as an ISO 8601 string in UTC, such as ``2016-03-01T04:05:06``."""
    return F.translate(from_epoch_seconds(seconds).cast("string"), " ", "T")
