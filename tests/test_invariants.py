"""Invariants of the star schema and a property test of the dense numbering."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators.keys import with_surrogate_key
from encore.plans import star
from encore.sources.tables import staged_events, staged_songs


def test_ids_do_not_depend_on_partitioning(spark, sf0001):
    events, songs = staged_events(spark, sf0001), staged_songs(spark, sf0001)
    a = star.songplays(events, songs)
    b = star.songplays(events.repartition(7, "sessionId"), songs.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_times_and_songs_are_in_their_dimensions(spark, sf0001):
    events, songs = staged_events(spark, sf0001), staged_songs(spark, sf0001)
    facts, time, song = star.songplay_rows(events, songs), star.time(events), star.song(songs)
    assert time.groupBy("start_time").count().where("count > 1").count() == 0
    assert facts.join(time, facts["sp_start_time"] == time["start_time"], "left_anti").count() == 0
    matched = facts.where(F.col("sp_song_id").isNotNull())
    assert matched.join(song, matched["sp_song_id"] == song["song_id"], "left_anti").count() == 0


def test_repeated_input_rows_change_no_star_table(spark, sf0001):
    events, songs = staged_events(spark, sf0001), staged_songs(spark, sf0001)
    once = star.build_all(events, songs)
    twice = star.build_all(events.unionAll(events), songs.unionAll(songs))
    for name in once:
        a, b = once[name], twice[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=3 * 86400 - 1),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=40)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "", "é", "a "])),
    ),
    min_size=0, max_size=60, unique=True,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, start=st.integers(min_value=0, max_value=1000))
def test_dense_ids_follow_the_values(spark, rows, start):
    base = dt.datetime(2025, 12, 1)
    data = [(base + dt.timedelta(seconds=s), k, v) for s, k, v in rows]
    df = spark.createDataFrame(data, "t timestamp_ntz, k int, v string")
    got = sorted((r.sp_id, r.t, r.k, r.v) for r in with_surrogate_key(df, "sp_id", ["t", "k", "v"], start).collect())
    # plain-Python statement of the order: the values with NULLs first
    def key(r):
        t, k, v = r
        return (t, (k is not None, k if k is not None else 0), (v is not None, (v or "").encode()))
    want = [(start + i + 1, *r) for i, r in enumerate(sorted(data, key=key))]
    assert got == want


def test_repeated_rows_are_numbered_once(spark):
    rows = [(2, None), (1, "b"), (2, None), (1, "a"), (1, "b")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(3)
    numbered = with_surrogate_key(df, "id", ["k", F.length("v"), "v"], 5, distinct=True)
    assert sorted((r.id, r.k, r.v) for r in numbered.collect()) == [(6, 1, "a"), (7, 1, "b"), (8, 2, None)]
