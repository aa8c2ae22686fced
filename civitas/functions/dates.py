"""Dates stored as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The two layouts the sources use for dates: a plain date and a date with a time.
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def parse_date_text(col: Column | str) -> Column:
    """Text in 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' as a timestamp without time zone; other text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.try_to_timestamp(c, F.lit(DATE_TIME_FORMAT)),
        F.try_to_timestamp(c, F.lit(DATE_FORMAT)),
    ).cast("timestamp_ntz")


def calendar_date(col: Column | str) -> Column:
    """The calendar date of a date text (see :func:`parse_date_text`)."""
    return F.to_date(parse_date_text(col))


def local_timestamp(value) -> Column:
    """A date or datetime as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00").cast("timestamp_ntz")
