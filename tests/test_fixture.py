"""A small hand-made catalog and event log with answers worked out by hand.

All rows are made up for the test. The session runs in a non-UTC time zone to
show that no conversion depends on it.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.plans import answers, star
from encore.schemas import LOGDATA, SONGS

CATALOG = [
    dict(song_id="S1", title="Alpha", artist_id="A1", artist_name="Ann", duration=200.5, year=2001),
    dict(song_id="S1", title="Alpha", artist_id="A1", artist_name="Ann", duration=200.5, year=2001),
    dict(song_id="S2", title="Alpha", artist_id="A2", artist_name="Bob", duration=180.25, year=0),
    dict(song_id="S3", title="Beta", artist_id="A1", artist_name="Ann feat. Bob", duration=218.93179, year=1999),
    dict(song_id="S4", title="Gamma", artist_id="A3", artist_name="Cy", duration=99.0, year=1999),
    dict(song_id="S5", title="Gamma", artist_id="A3", artist_name="Cy", duration=99.0, year=1999),
]
EVENTS = [
    dict(ts=1541105830796, page="NextSong", userId="1", level="free", sessionId=10, song="Alpha", artist="Ann", length=200.5),
    dict(ts=1541105830999, page="NextSong", userId="1", level="free", sessionId=10, song="Alpha", artist="Ann", length=200.5),
    dict(ts=1541289600000, page="NextSong", userId="1", level="paid", sessionId=11, song="Alpha", artist="Bob", length=180.25),
    dict(ts=1541289601000, page="NextSong", userId="2", level="free", sessionId=20, song="Beta", artist="Ann feat. Bob", length=218.93179),
    dict(ts=1546232400000, page="NextSong", userId="2", level="free", sessionId=21, song="Gamma", artist="Cy", length=99.0),
    dict(ts=1541105900000, page="NextSong", userId="2", level="free", sessionId=22, song="Alpha", artist="Ann", length=200.51),
    dict(ts=1541106000000, page="NextSong", userId="10", level="paid", sessionId=30, song=None, artist=None, length=None),
    dict(ts=1541105950000, page="NextSong", userId="010", level="paid", sessionId=30, song="Alpha ", artist="Ann", length=200.5),
    dict(ts=1541106060000, page="Home", userId="", level="free", sessionId=40),
    dict(ts=1541106120000, page="Login", userId=" ", level="free", sessionId=40),
    dict(ts=1541106180000, page="Home", userId="3", level="free", sessionId=50),
]
NAMES = {"1": ("Ann", "Lee", "F"), "2": ("Bo", "Kim", "M"), "10": ("Cy", "Day", "M"), "010": ("Cy", "Day", "M"), "3": ("Di", "Orr", "F")}


def _ddl(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


@pytest.fixture()
def tables(spark):
    events = []
    for e in EVENTS:
        first, last, gender = NAMES.get(e["userId"], (None, None, None))
        row = dict.fromkeys([f.name for f in LOGDATA.fields])
        row.update(auth="Logged In", method="PUT", status=200, itemInSession=0, firstName=first, lastName=last, gender=gender)
        row.update(e)
        events.append(tuple(row[f.name] for f in LOGDATA.fields))
    songs = []
    for c in CATALOG:
        row = dict.fromkeys([f.name for f in SONGS.fields])
        row.update(num_songs=1, **c)
        songs.append(tuple(row[f.name] for f in SONGS.fields))
    return spark.createDataFrame(events, _ddl(LOGDATA)), spark.createDataFrame(songs, _ddl(SONGS))


def test_star_tables(spark, tables):
    events, catalog = tables
    facts = star.songplays(events, catalog)
    assert facts.count() == 8
    assert facts.where(F.col("sp_song_id").isNotNull()).count() == 6
    assert sorted(r.sp_songplay_id for r in facts.collect()) == list(range(1, 9))
    assert facts.where((F.col("sp_user_id") == "10") & F.col("sp_song_id").isNotNull()).count() == 1
    assert star.users(events).count() == 5
    assert star.song(catalog).count() == 5
    assert star.artist(catalog).count() == 4
    time = {r.start_time: tuple(r)[1:] for r in star.time(events).collect()}
    assert len(time) == 10
    assert time[dt.datetime(2018, 11, 1, 20, 57, 10)] == (20, 1, 44, 11, 2018, 4)
    assert time[dt.datetime(2018, 11, 4, 0, 0, 0)] == (0, 4, 44, 11, 2018, 0)
    assert time[dt.datetime(2018, 12, 31, 5, 0, 0)] == (5, 31, 1, 12, 2018, 1)


def test_questions(spark, tables):
    events, catalog = tables
    facts = star.songplay_rows(events, catalog)
    assert [tuple(r) for r in answers.most_played_song(facts, star.song(catalog)).collect()] == [("Alpha", 3)]
    assert [tuple(r) for r in answers.most_popular_artist(facts, star.artist(catalog)).collect()] == [("Ann", 3)]
    hours = [tuple(r) for r in answers.busiest_hours(facts, star.time(events)).collect()]
    assert hours == [(1, 20, 3), (2, 0, 2), (3, 5, 2)]
    assert [tuple(r) for r in answers.most_played_year(facts, star.song(catalog)).collect()] == [(1999, 3)]


def test_play_with_blank_user_fails(spark, tables):
    events, catalog = tables
    blank_play = events.where(F.col("sessionId") == 40).withColumn("page", F.lit("NextSong"))
    with pytest.raises(Exception, match="not an integer"):
        star.songplay_rows(blank_play, catalog).collect()
    with pytest.raises(Exception, match="not an integer"):
        star.users(events.withColumn("userId", F.lit("abc"))).collect()
