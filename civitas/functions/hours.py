"""Opening hours written as 'H:MM-H:MM'."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HOURS_PATTERN = r"^(\d{1,2}):(\d{2})-(\d{1,2}):(\d{2})$"
MINUTES_PER_DAY = 24 * 60


def _part(c: Column, idx: int) -> Column:
    return F.regexp_extract(c, HOURS_PATTERN, idx)


def open_close_minutes(col: Column | str) -> Column:
    """struct(open, close) in minutes after midnight; NULL for NULL or unparseable text."""
    c = F.col(col) if isinstance(col, str) else col
    oh, om, ch, cm = (_part(c, i).try_cast("int") for i in (1, 2, 3, 4))
    valid = c.rlike(HOURS_PATTERN) & (oh < 24) & (ch < 24) & (om < 60) & (cm < 60)
    return F.when(valid, F.struct((oh * 60 + om).alias("open"), (ch * 60 + cm).alias("close")))


def span_minutes(span: Column) -> Column:
    """Length of an open-close span; a close at or before the open time runs past midnight."""
    o, c = span.getField("open"), span.getField("close")
    return F.when(c > o, c - o).otherwise(c - o + MINUTES_PER_DAY)


def is_open_at(span: Column, minute: int) -> Column:
    """Whether the span holds the time of day ``minute``; spans carried over from the previous day are not considered."""
    o, c = span.getField("open"), span.getField("close")
    t = F.lit(minute)
    return (
        F.when(span.isNull(), F.lit(False))
        .when(c > o, (o <= t) & (t < c))
        .when(c < o, (t >= o) | (t < c))
        .otherwise(F.lit(True))
    )
