"""Every report with a DuckDB statement also agrees with it on the odd tables:
nulls in every nullable column, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_same
from encore.plans import answers, catalog, delivery, listening, sessions, staging, star, steps, users

STAR = {
    "fact_songplays": (answers.run_fact_songplays, star.SONGPLAYS_SQL),
    "dim_users": (answers.run_dim_users, star.USERS_SQL),
    "dim_song": (answers.run_dim_song, star.SONG_SQL),
    "dim_artist": (answers.run_dim_artist, star.ARTIST_SQL),
    "dim_time": (answers.run_dim_time, star.TIME_SQL),
}


def _cases():
    cases = dict(STAR)
    for mod in (answers, catalog, delivery, listening, sessions, staging, steps, users):
        for attr in dir(mod):
            if attr.startswith("run_") and hasattr(mod, attr[4:].upper() + "_SQL"):
                cases[attr[4:]] = (getattr(mod, attr), getattr(mod, attr[4:].upper() + "_SQL"))
    return cases


CASES = _cases()


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    run, sql = CASES[name]
    assert_same(run(spark, odd), odd, sql)
