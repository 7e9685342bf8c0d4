"""Declared schemas of the staging tables and column groups used by the builders."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

# Staged events: the 18 log fields in file order, with declared types.
EVENT_COLUMNS = [
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", IntegerType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", LongType()),
    ("sessionId", IntegerType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", TimestampNTZType()), ("userAgent", StringType()), ("userId", IntegerType()),
]
STAGED_EVENTS = StructType([StructField(n, t) for n, t in EVENT_COLUMNS])

# Staged songs: the 10 catalogue fields with declared types.
SONG_COLUMNS = [
    ("song_id", StringType()), ("num_songs", IntegerType()), ("title", StringType()),
    ("artist_name", StringType()), ("artist_latitude", DoubleType()), ("year", IntegerType()),
    ("duration", DoubleType()), ("artist_id", StringType()), ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
]
STAGED_SONGS = StructType([StructField(n, t) for n, t in SONG_COLUMNS])

# The activity log as stored (types as JSON inference gives them) plus the file it came in.
PLAY_LOG = StructType([
    StructField("artist", StringType()), StructField("auth", StringType()),
    StructField("firstName", StringType()), StructField("gender", StringType()),
    StructField("itemInSession", IntegerType()), StructField("lastName", StringType()),
    StructField("length", DoubleType()), StructField("level", StringType()),
    StructField("location", StringType()), StructField("method", StringType()),
    StructField("page", StringType()), StructField("registration", DoubleType()),
    StructField("sessionId", IntegerType()), StructField("song", StringType()),
    StructField("status", IntegerType()), StructField("ts", LongType()),
    StructField("userAgent", StringType()), StructField("userId", StringType()),
    StructField("source_file", StringType()),
])

LOG_TEXT_COLUMNS = ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
                    "method", "page", "song", "userAgent"]
SONG_TEXT_COLUMNS = ["song_id", "title", "artist_name", "artist_id", "artist_location"]

# Landing lines that could not be staged.
REJECTS = StructType([StructField("path", StringType()), StructField("line_no", IntegerType()),
                      StructField("reason", StringType())])

# Songs folder read back: data columns first, then the partition columns.
SONGS_PARTITIONED = StructType([
    StructField("song_id", StringType()), StructField("title", StringType()),
    StructField("duration", DoubleType()), StructField("year", IntegerType()),
    StructField("artist_id", StringType()),
])
