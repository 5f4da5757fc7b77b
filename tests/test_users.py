"""User-level jobs agree with independent DuckDB statements of their definitions."""

from __future__ import annotations

import pytest

from conftest import assert_same
from encore.plans import users as U

NAMES = [
    "user_play_stats", "feedback_by_user", "user_profile_conflicts", "user_level_history", "level_changes_per_day",
    "churned_users", "registration_cohort_retention", "listening_streaks", "songplays_with_user",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(U, f"run_{name}")(spark, sf001), sf001, getattr(U, f"{name.upper()}_SQL"))
