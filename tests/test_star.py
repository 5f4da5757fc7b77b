"""The star schema and the four questions agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same
from encore.plans import answers, star

CASES = [
    ("fact_songplays", answers.run_fact_songplays, star.SONGPLAYS_SQL),
    ("dim_users", answers.run_dim_users, star.USERS_SQL),
    ("dim_song", answers.run_dim_song, star.SONG_SQL),
    ("dim_artist", answers.run_dim_artist, star.ARTIST_SQL),
    ("dim_time", answers.run_dim_time, star.TIME_SQL),
    ("most_played_song", answers.run_most_played_song, answers.MOST_PLAYED_SONG_SQL),
    ("most_popular_artist", answers.run_most_popular_artist, answers.MOST_POPULAR_ARTIST_SQL),
    ("busiest_hours", answers.run_busiest_hours, answers.BUSIEST_HOURS_SQL),
    ("most_played_year", answers.run_most_played_year, answers.MOST_PLAYED_YEAR_SQL),
    ("table_counts", answers.run_table_counts, answers.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, run, sql):
    assert_same(run(spark, sf001), sf001, sql)
