"""Physical-plan checks: no Cartesian or nested-loop joins, Python only where a step needs it,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re

import pytest

from encore.plans import answers, catalog, listening, sessions, users

PLANS = {
    "fact_songplays": answers.run_fact_songplays,
    "busiest_hours": answers.run_busiest_hours,
    "plays_per_hour": listening.run_plays_per_hour,
    "heavy_listeners": listening.run_heavy_listeners,
    "user_level_history": users.run_user_level_history,
    "sessionize_by_gap": sessions.run_sessionize_by_gap,
    "next_song_transitions": sessions.run_next_song_transitions,
    "similar_artists": sessions.run_similar_artists,
    "catalog_match_report": catalog.run_catalog_match_report,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_cartesian_and_no_python(spark, sf0001, name):
    plan = _plan(PLANS[name](spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_page_filter_and_pruning_reach_scan(spark, sf0001):
    plan = _plan(listening.run_plays_per_weekday(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    user_stats = _plan(users.run_listening_streaks(spark, sf0001))
    assert "ReadSchema: struct<page:string,ts:bigint,userId:string>" in user_stats


def _above(df, operator: str) -> str:
    """The plan's steps after ``operator``."""
    return _plan(df).split(operator)[0]


def test_pair_counts_leave_their_tasks_final(spark):
    from encore.operators.pairs import pair_counts_with_sizes

    rows = spark.createDataFrame([(g, x) for g in range(4) for x in ("é", "b", "a")] + [(9, "a"), (9, "a"), (9, "c")], "g int, x string")
    found = pair_counts_with_sizes(rows, "g", "x", 3)
    assert sorted(map(tuple, found.collect())) == [("a", "b", 4, 5, 4), ("a", "é", 4, 5, 4), ("b", "é", 4, 4, 4)]
    assert "Exchange" not in _above(found, "FlatMapGroupsInArrow")


def test_sampled_events_are_not_dealt_out_by_page(spark, sf0001):
    from encore.plans import delivery

    assert "SortMergeJoin" not in _static_plan(spark, delivery.run_sample_events_by_page, sf0001)


def test_events_are_not_dealt_out_by_user_to_find_cancellations(spark, sf0001):
    events_join = _static_plan(spark, users.run_churned_users, sf0001).split("cancel_ts")
    assert any("BroadcastHashJoin" in x for x in events_join)


def _static_plan(spark, run, root) -> str:
    """The plan chosen for tables too large to broadcast by themselves."""
    from encore.session import session_setting

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return _plan(run(spark, root))


def test_repeated_plays_are_found_without_carrying_whole_events(spark):
    from encore.plans.events import unique_plays
    from encore.schemas import EVENT_COLUMNS, LOGDATA
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in LOGDATA.fields])
    event = dict.fromkeys(EVENT_COLUMNS) | {"page": "NextSong", "ts": 5, "length": 0.0, "song": "a"}
    others = [{}, {"length": -0.0}, {"length": None}, {"song": None, "artist": "a"}, {"song": None}, {"song": "null"}, {"page": "Home"}]
    rows = spark.createDataFrame([tuple((event | x)[c] for c in schema.names) for x in others], schema)
    short = unique_plays(rows, ["ts"])
    assert short.count() == unique_plays(rows).count() == 5
    assert "userAgent" not in _above(short, "Exchange")


@pytest.mark.parametrize("run", [listening.run_plays_per_hour, listening.run_listening_time_by_region_hour, listening.run_advert_impressions, sessions.run_next_song_transitions])
def test_reports_remove_repeats_by_short_rows(spark, sf0001, run):
    assert not re.search(r"Exchange hashpartitioning\([^\n]*userAgent", _plan(run(spark, sf0001)))


def test_pairs_of_songs_leave_their_tasks_final(spark, sf0001):
    assert "Exchange" not in _above(sessions.run_co_listened_songs(spark, sf0001), "HashAggregate")
