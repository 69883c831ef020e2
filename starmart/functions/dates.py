"""Date and time rules for the text dates of accident records.

Accident dates arrive as text meant as ``dd/MM/yyyy``; some rows use other
layouts or impossible dates. These rules recognise the strict layout, parse
it to a calendar date and take calendar days in UTC, independently of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.codes import col_of

STRICT_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
LOOSE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _real(parsed: Column) -> Column:
    # The parser rejects impossible days and months; year 0 is not a calendar year either.
    return F.when(F.year(parsed) >= 1, parsed)


def strict_date(c: str | Column = "Date") -> Column:
    """The calendar date of a ``dd/MM/yyyy`` text with two-digit day and month; NULL otherwise."""
    c = col_of(c)
    shaped = c.rlike(STRICT_DATE_PATTERN)
    parsed = F.try_to_date(c, "dd/MM/yyyy")
    return F.when(shaped, _real(parsed))


def loose_date(c: str | Column = "Date") -> Column:
    """The calendar date of a ``d/M/yyyy`` text (one or two digit day and month); NULL otherwise."""
    c = col_of(c)
    shaped = c.rlike(LOOSE_DATE_PATTERN)
    parsed = F.try_to_date(c, "d/M/yyyy")
    return F.when(shaped, _real(parsed))


def iso_date(c: str | Column = "Date") -> Column:
    """The calendar date of a ``yyyy-MM-dd`` text; NULL otherwise."""
    c = col_of(c)
    shaped = c.rlike(ISO_DATE_PATTERN)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(shaped, _real(parsed))


def date_format_class(c: str | Column = "Date") -> Column:
    """'null', 'dd/MM/yyyy', 'd/M/yyyy', 'yyyy-MM-dd' or 'invalid' for a date text."""
    c = col_of(c)
    return (
        F.when(c.isNull(), "null")
        .when(strict_date(c).isNotNull(), "dd/MM/yyyy")
        .when(loose_date(c).isNotNull(), "d/M/yyyy")
        .when(iso_date(c).isNotNull(), "yyyy-MM-dd")
        .otherwise("invalid")
    )


def slice_year(c: str | Column = "Date") -> Column:
    """Characters 7 to 10 of the text, as text: the year of a ``dd/MM/yyyy`` date."""
    return F.substring(col_of(c), 7, 4)


def slice_month(c: str | Column = "Date") -> Column:
    """Characters 4 and 5 of the text, as text: the month of a ``dd/MM/yyyy`` date."""
    return F.substring(col_of(c), 4, 2)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))


def clock_hour(c: str | Column = "Time") -> Column:
    """Hour of an exact ``HH:MM`` text (00-23, 00-59); NULL for anything else."""
    c = col_of(c)
    return F.when(c.rlike(CLOCK_PATTERN), F.substring(c, 1, 2).cast("int"))


def clock_minute(c: str | Column = "Time") -> Column:
    """Minute of the day of an exact ``HH:MM`` text; NULL for anything else."""
    c = col_of(c)
    return clock_hour(c) * 60 + F.when(c.rlike(CLOCK_PATTERN), F.substring(c, 4, 2).cast("int"))
