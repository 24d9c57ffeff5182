"""Calendar attributes and period labels, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PART_FUNCTIONS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "week": F.weekofyear,
}


def calendar_parts(date_col: Column | str, *parts: str) -> list[Column]:
    """Extract the named date parts. `week` is the ISO week; the others use the calendar year."""
    return [_DATE_PART_FUNCTIONS[part](date_col).alias(part) for part in parts]


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.trunc(date_col, "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour, even within a daylight-saving gap."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def interval_seconds(seconds: int) -> Column:
    """Return an interval of exactly the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def month_label(year: Column, month: Column) -> Column:
    """Format a month label, e.g. '2024-03'."""
    return F.format_string("%d-%02d", year, month)


def week_label(year: Column, week: Column) -> Column:
    """Format a week label, e.g. '2024-W05'."""
    return F.format_string("%d-W%02d", year, week)


def iso_week_label(monday: Column) -> Column:
    """Label the week starting on `monday` using its ISO year (the year of its Thursday)."""
    return week_label(F.year(F.date_add(monday, 3)), F.weekofyear(monday))


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a quarter label, e.g. '2024 Q3'."""
    return F.format_string("%d Q%d", year, quarter)
