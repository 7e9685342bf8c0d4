"""Epoch conversion and calendar parts.

Log times are epoch milliseconds in UTC.  They are turned into wall-clock UTC
``timestamp_ntz`` values by arithmetic on the epoch, so results never depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp cut to whole seconds."""
    return F.timestamp_add("SECOND", F.floor(ms / F.lit(1000)), _epoch())


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_ntz(ms))


def minute_key(ts: Column) -> Column:
    """yyyyMMddHHmm of a wall-clock timestamp as a number: increases with time."""
    return (F.year(ts).cast("bigint") * 100_000_000 + F.month(ts) * 1_000_000 + F.dayofmonth(ts) * 10_000
            + F.hour(ts) * 100 + F.minute(ts))


def weekday_sunday_zero(ts: Column) -> Column:
    """Weekday 0-6 with Sunday = 0."""
    return F.dayofweek(ts) - 1


def weekday_sunday_one(ts: Column) -> Column:
    """Weekday 1-7 with Sunday = 1."""
    return F.dayofweek(ts)


def calendar_parts(ts: Column, weekday: Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and the given weekday, as ints."""
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday.cast("int").alias("weekday"),
    ]


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a wall-clock timestamp, built from its fields (no time zone involved)."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def second_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a wall-clock timestamp, built from its fields."""
    text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.second(ts))
    return F.when(ts.isNotNull(), text)


def millisecond_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' of a wall-clock timestamp, built from its fields."""
    millis = (F.floor(F.date_part(F.lit("SECOND"), ts) * 1000) % 1000).cast("int")
    return F.when(ts.isNotNull(), F.format_string("%s.%03d", second_text(ts), millis))


def second_floor(ts: Column) -> Column:
    """A wall-clock timestamp cut to whole seconds, staying ``timestamp_ntz``.

    Built from its calendar fields, so no time zone takes part."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                                F.second(ts))
