"""Listening reports agree with independent DuckDB statements of their definitions."""

from __future__ import annotations

import pytest

from conftest import assert_same
from encore.plans import listening as L

NAMES = [
    "top_songs", "top_artists", "plays_per_hour", "plays_per_weekday", "daily_plays", "daily_active_users",
    "weekly_active_users", "plays_by_level", "listening_time_per_user", "plays_by_state", "plays_by_user_agent",
    "status_by_page", "advert_impressions", "top_songs_per_day", "artist_weekly_rank", "heavy_listeners",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    run = getattr(L, f"run_{name}")
    sql = getattr(L, f"{name.upper()}_SQL")
    assert_same(run(spark, sf001), sf001, sql)
