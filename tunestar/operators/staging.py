"""Staging rules applied to already-typed log and catalogue rows.

Two rule sets exist.  Warehouse rules clean text and type the user id.  Hourly
rules do the same and also store length, duration and coordinates as
``decimal(18,0)``, rounding half away from zero, which decides what the hourly
fact's three-key join matches.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.text import blank_to_null, truncate_utf8
from tunestar.functions.timeparts import epoch_ms_to_ntz
from tunestar.schemas import LOG_TEXT_COLUMNS, SONG_TEXT_COLUMNS

WHOLE = "decimal(18,0)"


@functools.lru_cache(maxsize=32)
def _staging_columns(columns: tuple[str, ...], text: tuple[str, ...], whole: tuple[str, ...]):
    """Two projections that stage a table with these columns: blanks to NULL first, then
    widths, types and whole numbers.  Built once per column layout and reused."""
    blanks = [blank_to_null(F.col(n)).alias(n) if n in text else F.col(n) for n in columns]
    final = []
    for name in columns:
        c = F.col(name)
        if name in text:
            c = truncate_utf8(c)
            if name == "userId":
                c = c.cast("int")
        elif name == "ts":
            c = epoch_ms_to_ntz(c)
        elif name in whole:
            c = c.cast(WHOLE)
        final.append(c.alias(name))
    return blanks, final


def _stage(df: DataFrame, text: list[str], whole: tuple[str, ...]) -> DataFrame:
    blanks, final = _staging_columns(tuple(df.columns), tuple(n for n in df.columns if n in text), whole)
    return df.select(*blanks).select(*final)


def stage_events(log: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Stage activity-log rows: clean text, type the user id, convert the epoch time.

    Output keeps the log's column names; ``ts`` becomes a UTC wall-clock
    timestamp and ``userId`` an int ('' gives NULL).  With ``whole_numbers``,
    ``length`` becomes ``decimal(18,0)``.
    """
    return _stage(log, LOG_TEXT_COLUMNS + ["userId"], ("length",) if whole_numbers else ())


def stage_songs(catalog: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Stage catalogue records: clean text; with ``whole_numbers`` round numbers to decimal(18,0)."""
    whole = ("duration", "artist_latitude", "artist_longitude") if whole_numbers else ()
    return _stage(catalog, SONG_TEXT_COLUMNS, whole)
