"""Session, catalog and delivery reports agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same
from encore import warehouse
from encore.plans import catalog as C
from encore.plans import delivery as D
from encore.plans import sessions as S

CASES = [
    (S, "session_summary"), (S, "sessionize_by_gap"), (S, "next_song_transitions"), (S, "page_funnel_upgrade"),
    (S, "co_listened_songs"), (S, "similar_artists"),
    (C, "catalog_match_report"), (C, "unmatched_plays"), (C, "ambiguous_catalog_keys"), (C, "conflicting_song_records"),
    (C, "artist_name_variants"), (C, "catalog_year_stats"), (C, "distinct_listeners_per_song"),
    (D, "deduplicate_events"), (D, "late_events"),
]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, mod, name):
    assert_same(getattr(mod, f"run_{name}")(spark, sf001), sf001, getattr(mod, f"{name.upper()}_SQL"))


def test_constraint_violations_match_sql(spark, sf001):
    from encore.plans import staging

    assert_same(staging.run_constraint_violations(spark, sf001), sf001, staging.CONSTRAINT_VIOLATIONS_SQL)


def test_enforce_schema_refuses_delivered_log(spark, sf001):
    from encore.plans import staging

    with pytest.raises(Exception, match="logdata[.]"):
        warehouse.run_enforce_schema(spark, sf001).count()


def test_pair_counts_across_many_blocks(spark, sf001):
    from pyspark.sql import functions as F

    from encore.functions.text import rtrim_spaces, user_id_int
    from encore.operators.pairs import pair_counts
    from encore.sources.tables import listen_log

    la = listen_log(spark, sf001).where((F.col("page") == "NextSong") & F.col("artist").isNotNull()).select(
        user_id_int("userId").alias("user_id"), rtrim_spaces("artist").alias("artist")).where(F.col("user_id").isNotNull())
    got = pair_counts(la, "user_id", "artist", 3, item_block=16, group_block=8)
    sql = """WITH l AS (SELECT DISTINCT CAST(trim(userId) AS INTEGER) AS uid, rtrim(artist, ' ') AS artist FROM listen_log
               WHERE page = 'NextSong' AND artist IS NOT NULL AND trim(userId) <> '')
             SELECT a.artist, b.artist, count(*) FROM l a JOIN l b ON a.uid = b.uid AND a.artist < b.artist
             GROUP BY 1, 2 HAVING count(*) >= 3"""
    assert_same(got, sf001, sql)
