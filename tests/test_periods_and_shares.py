"""Overlaps, quantiles, cubes, shares and links agree with DuckDB statements of their definitions."""

from __future__ import annotations

import random

import pytest

from conftest import assert_same
from encore.operators.components import components
from encore.operators.intervals import with_overlaps
from encore.operators.quantiles import exact_quantiles
from encore.plans import catalog, clients, listening, sessions, users

CASES = {
    "concurrent_sessions": sessions, "plan_periods": users, "free_plan_survival": users, "canonical_songs": catalog, "star_link_check": catalog,
    "listening_time_by_region_hour": listening, "play_cube": listening, "artist_payout_shares": listening,
    "session_length_by_agent": clients, "release_health": clients,
}


@pytest.mark.parametrize(("name", "folder"), [(x, "sf0.01") for x in CASES] + [(x, "odd") for x in CASES if CASES[x] is clients])
def test_matches_sql(spark, data_root, name, folder):
    root = str(data_root / folder)
    assert_same(getattr(CASES[name], f"run_{name}")(spark, root), root, getattr(CASES[name], f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_periods_overlap_matches_sql(spark, data_root, folder):
    root = str(data_root / folder)
    assert_same(users.plan_periods_overlap(users.run_plan_periods(spark, root)), root, users.PLAN_PERIODS_OVERLAP_SQL)


def test_overlaps_equal_every_two_intervals(spark):
    """Made-up intervals within a few hours: many touch, some are empty, some equal."""
    draw = random.Random(4)
    rows = []
    for k in range(400):
        a = draw.randrange(0, 40_000_000, 100_000)
        rows.append((draw.choice("ab"), k, a, a + draw.choice([0, 100_000, 300_000, 9_000_000])))
    found = {r.i: r for r in with_overlaps(spark.createDataFrame(rows, "u string, i int, a bigint, b bigint"), ["u"], "i", "a", "b").collect()}
    for u, i, a, b in rows:
        others = [x for x in rows if x[0] == u and x[1] != i and x[2] <= b and x[3] >= a]
        assert found[i].others == len(others)
    for u in "ab":
        own = [x for x in rows if x[0] == u]
        ticks = range(0, 50_000_000, 100_000)
        assert max(found[x[1]].running for x in own) == max(sum(a <= t <= b for _, _, a, b in own) for t in ticks)
        assert sum(found[x[1]].doubled for x in own) == 100_000 * sum(sum(a <= t and b >= t + 100_000 for _, _, a, b in own) > 1 for t in ticks)


def test_quantiles_are_values_that_occur(spark):
    rows = [("a", k) for k in range(1, 11)] + [(None, 5), (None, 5), (None, 900_000)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(df, ["g"], "v", {"low": 10, "mid": 50, "high": 90}, df["v"] / 100_000).collect()}
    assert got == {"a": (10, 1, 5, 9), None: (3, 5, 5, 900_000)}


def test_components_of_text_chains(spark):
    names = [f"s{k:03d}" for k in range(150)]
    links = list(zip(names[1:], names)) + [("z", "y"), ("y", "z"), ("x", "x")]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert all(got[x] == "s000" for x in names[1:]) and got["z"] == "y" and "x" not in got
