"""Golden rows that separate the warehouse, lake and hourly builders (made-up songs and plays)."""

from __future__ import annotations

import pytest

from tunestar.operators import star
from tunestar.operators.staging import stage_events, stage_songs
from tunestar.schemas import PLAY_LOG

SONGS = [
    ("S1", 1, "Alpha", "Ann", 59.91, 2001, 200.4, "A1", 10.75, "Oslo"),
    ("S1", 1, "Alpha", "Ann", 59.91, 2001, 200.4, "A1", 10.75, "Oslo"),
    ("S2", 1, "Alpha", "Bo", None, 0, 180.5, "A2", None, None),
    ("S3", 1, "Beta", "Ann", 60.39, 2003, 240.0, "A1", 5.32, "Bergen"),
]
SONG_SCHEMA = ("song_id string, num_songs int, title string, artist_name string, artist_latitude double, "
               "year int, duration double, artist_id string, artist_longitude double, artist_location string")


def _event(page, user, level, session, ts, song, artist, length):
    return (artist, "Logged In", None if user is None else f"F{user}", "F", 0, "L", length, level, "City",
            "PUT", page, 1.5e12, session, song, 200, ts, "agent", "" if user is None else str(user), "f.json")


EVENTS = [
    _event("NextSong", 1, "free", 10, 1541289600123, "Alpha", "Ann", 200.1),
    _event("NextSong", 1, "free", 10, 1541289600123, "Alpha", "Ann", 200.1),
    _event("NextSong", 1, "paid", 11, 1546214400000, "Beta", "Ann", 250.0),
    _event("NextSong", 2, "free", 20, 1541894399999, "Unknown", "Cy", 99.0),
    _event("Home", None, "free", 30, 1541419200000, None, None, None),
    _event("Home", 3, "free", 40, 1541505600000, "Alpha", "Bo", 180.5),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(EVENTS, PLAY_LOG), spark.createDataFrame(SONGS, SONG_SCHEMA)


def test_warehouse_counts(inputs):
    log, songs = inputs
    ev, so = stage_events(log), stage_songs(songs)
    counts = [star.songplays_warehouse(ev, so).count(), star.users_warehouse(ev).count(),
              star.songs_warehouse(so).count(), star.artists_warehouse(so).count(), star.time_warehouse(ev).count()]
    assert counts == [3, 4, 3, 3, 5]


def test_lake_counts(inputs):
    log, songs = inputs
    lake_songs = star.songs_lake(songs)
    counts = [star.songplays_lake(log, lake_songs).count(), star.users_lake(log).count(), lake_songs.count(),
              star.artists_lake(songs).count(), star.time_lake(log).count()]
    assert counts == [7, 3, 4, 4, 3]
    weekdays = {str(r.start_time): r.weekday for r in star.time_lake(log).collect()}
    assert weekdays["2018-11-04 00:00:00.123000"] == 1 and weekdays["2018-11-10 23:59:59.999000"] == 7


def test_hourly_counts_and_play_ids(inputs):
    log, songs = inputs
    ev, so = stage_events(log, whole_numbers=True), stage_songs(songs, whole_numbers=True)
    fact = star.songplays_hourly(ev, so)
    assert fact.count() == 6
    assert fact.where("songid is null").count() == 2
    assert [star.users_hourly(ev).count(), star.songs_hourly(so).count(), star.artists_hourly(so).count(),
            star.time_hourly(fact).count()] == [3, 3, 3, 6]
    ids = {r.sessionid: r.playid for r in fact.collect()}
    assert ids[10] == "561547e2cb33e82c6a10b4aff3a41896"
    assert ids[11] == "fc77356fa8dd521d923aa3ea80665ba8"
    assert ids[20] == "219ba80700ceff9e65ec72f737362b2d"
    parts = {str(r.start_time): r for r in star.time_hourly(fact).collect()}
    r = parts["2018-12-31 00:00:00"]
    assert (r.week, r.year, r.weekday, r.month) == (1, 2018, "1", "12")


def test_warehouse_ids_unique(inputs):
    log, songs = inputs
    fact = star.songplays_warehouse(stage_events(log), stage_songs(songs))
    ids = [r.songplay_id for r in fact.collect()]
    assert len(set(ids)) == len(ids) and None not in ids
