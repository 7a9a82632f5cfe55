"""Date spine and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.keys import surrogate_key

DEFAULT_CALENDAR_START = "2016-01-01"
DEFAULT_CALENDAR_END = "2019-01-01"


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day in ``[start, end)`` as column ``date_day``.

    The range is generated inside one row's array, so its size is bounded by
    the calendar, not by the data.
    """
    if dt.date.fromisoformat(end) <= dt.date.fromisoformat(start):
        return spark.createDataFrame([], "date_day date")
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias("date_day")
    )


def date_key(d: Column, start: str = DEFAULT_CALENDAR_START, end: str = DEFAULT_CALENDAR_END) -> Column:
    """The calendar dimension's key of a date, NULL outside ``[start, end)``.

    Equal to joining ``dim_date`` on the date, without the join.
    """
    inside = (d >= F.to_date(F.lit(start))) & (d < F.to_date(F.lit(end)))
    return F.when(inside, surrogate_key(F.date_format(d, "yyyy-MM-dd")))


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")
