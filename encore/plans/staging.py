"""Constraint checks of rows bound for the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.constraints import violations
from encore.schemas import LOGDATA, SONGS
from encore.sources.tables import staged_events, staged_songs


def run_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violating rows per (table, column, rule) of both staging tables."""
    return violations(staged_events(spark, root), LOGDATA, "logdata").unionByName(
        violations(staged_songs(spark, root), SONGS, "songs"))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'logdata' AS table_name, c AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_bytes, n AS violations
  FROM (SELECT unnest(['level', 'method', 'page', 'sessionId', 'status', 'ts', 'userId']) AS c,
               unnest([count(*) FILTER (WHERE level IS NULL), count(*) FILTER (WHERE method IS NULL),
                       count(*) FILTER (WHERE page IS NULL), count(*) FILTER (WHERE sessionId IS NULL),
                       count(*) FILTER (WHERE status IS NULL), count(*) FILTER (WHERE ts IS NULL),
                       count(*) FILTER (WHERE userId IS NULL)]) AS n FROM listen_log)
  UNION ALL
  SELECT 'logdata', c, 'max_bytes', w, n
  FROM (SELECT unnest(['artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location', 'method', 'page', 'song', 'userAgent', 'userId']) AS c,
               unnest([255, 20, 20, 4, 10, 5, 50, 5, 30, 255, 255, 20]) AS w,
               unnest([count(*) FILTER (WHERE octet_length(encode(artist)) > 255), count(*) FILTER (WHERE octet_length(encode(auth)) > 20),
                       count(*) FILTER (WHERE octet_length(encode(firstName)) > 20), count(*) FILTER (WHERE octet_length(encode(gender)) > 4),
                       count(*) FILTER (WHERE octet_length(encode(lastName)) > 10), count(*) FILTER (WHERE octet_length(encode(level)) > 5),
                       count(*) FILTER (WHERE octet_length(encode(location)) > 50), count(*) FILTER (WHERE octet_length(encode(method)) > 5),
                       count(*) FILTER (WHERE octet_length(encode(page)) > 30), count(*) FILTER (WHERE octet_length(encode(song)) > 255),
                       count(*) FILTER (WHERE octet_length(encode(userAgent)) > 255), count(*) FILTER (WHERE octet_length(encode(userId)) > 20)]) AS n
        FROM listen_log)
  UNION ALL
  SELECT 'songs', c, 'not_null', CAST(NULL AS INTEGER), n
  FROM (SELECT unnest(['num_songs', 'title']) AS c,
               unnest([count(*) FILTER (WHERE num_songs IS NULL), count(*) FILTER (WHERE title IS NULL)]) AS n FROM song_records)
  UNION ALL
  SELECT 'songs', c, 'max_bytes', w, n
  FROM (SELECT unnest(['artist_id', 'artist_location', 'artist_name', 'song_id', 'title']) AS c, unnest([20, 255, 255, 20, 255]) AS w,
               unnest([count(*) FILTER (WHERE octet_length(encode(artist_id)) > 20), count(*) FILTER (WHERE octet_length(encode(artist_location)) > 255),
                       count(*) FILTER (WHERE octet_length(encode(artist_name)) > 255), count(*) FILTER (WHERE octet_length(encode(song_id)) > 20),
                       count(*) FILTER (WHERE octet_length(encode(title)) > 255)]) AS n FROM song_records)
) WHERE violations > 0
"""
