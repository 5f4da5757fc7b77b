"""Bounded-error jobs checked against exact brute-force answers; sampling checked for its bounds."""

from __future__ import annotations

import math

from conftest import assert_same, duck_rows
from encore.plans import catalog, delivery, estimates


def test_approx_distinct_listeners_within_bound(spark, sf001):
    got = {r.song_id: (r.listeners, r.plays) for r in estimates.run_approx_distinct_listeners_per_song(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sf001, catalog.DISTINCT_LISTENERS_PER_SONG_SQL)}
    assert got.keys() == exact.keys()
    for k, (est, plays) in got.items():
        assert plays == exact[k][1]
        assert abs(est - exact[k][0]) <= 0.05 * exact[k][0]


def test_approx_daily_active_users_within_bound(spark, sf001):
    got = {r.day: (r.events, r.active_users) for r in estimates.run_approx_daily_active_users(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sf001, """
        SELECT CAST(make_timestamp(ts // 1000 * 1000000) AS DATE), count(*), count(DISTINCT CAST(trim(userId) AS INTEGER))
        FROM listen_log WHERE trim(userId) <> '' GROUP BY 1""")}
    assert got.keys() == exact.keys()
    for d, (ev, est) in got.items():
        assert ev == exact[d][0]
        assert abs(est - exact[d][1]) <= 0.03 * exact[d][1]


def test_session_length_quantiles_rank_error(spark, sf001):
    from encore.plans.sessions import SESSION_SUMMARY_SQL

    durations = sorted(r[4] for r in duck_rows(sf001, SESSION_SUMMARY_SQL))
    n = len(durations)
    rows = estimates.run_approx_session_length_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.sessions == n
        assert r.duration_ms in set(durations)
        below = sum(d < r.duration_ms for d in durations) / n
        at_most = sum(d <= r.duration_ms for d in durations) / n
        assert below <= r.q + 0.01 and at_most >= r.q - 0.01


def test_heavy_hitters_bounds(spark, sf001):
    from encore.plans.listening import TOP_SONGS_SQL

    counts = duck_rows(sf001, TOP_SONGS_SQL.split("SELECT CAST(row_number()")[0]
                       + "SELECT song, artist, plays FROM c")
    total = sum(c[2] for c in counts)
    rows = estimates.run_approx_top_songs(spark, sf001).collect()
    got = {(r.song, r.artist): r.est_plays for r in rows}
    exact = {(c[0], c[1]): c[2] for c in counts}
    assert all(r.total_plays == total for r in rows)
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    sample = delivery.run_sample_events_by_page(spark, sf001)
    rows = sample.collect()
    again = delivery.run_sample_events_by_page(spark, sf001).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    per_page = {p: n for p, n in duck_rows(sf001, "SELECT page, count(*) FROM listen_log GROUP BY 1")}
    kept = {}
    for r in rows:
        kept[r.page] = kept.get(r.page, 0) + 1
    f = 0.01
    for page, n in per_page.items():
        if n < 1 / f:
            assert kept.get(page, 0) == n
        else:
            sd = math.sqrt(n * f * (1 - f))
            assert abs(kept.get(page, 0) - n * f) <= 4 * sd


def test_normalized_match_matches_sql(spark, sf001):
    assert_same(catalog.run_normalized_catalog_match(spark, sf001), sf001, catalog.NORMALIZED_CATALOG_MATCH_SQL)


def test_listeners_of_a_song_are_estimated_from_sketches_that_grow(spark):
    plays = spark.createDataFrame([("s", "1"), ("s", "2"), ("s", "2"), ("t", "3"), (None, "4")], "sp_song_id string, sp_user_id string")
    found = estimates.approx_distinct_listeners_per_song(plays)
    assert sorted(map(tuple, found.collect())) == [("s", 2, 3), ("t", 1, 1)]
    # Sketches of full size, even for a song with one listener, would have hundreds of columns of registers here.
    assert "approx_count_distinct" not in found._jdf.queryExecution().optimizedPlan().toString()
