"""The four standard listening questions and the table row counts.

Each question joins the fact table to one dimension. The fact rows are first
counted per join key (a partial aggregation before any shuffle), so the join
sees one row per song id, artist id or second rather than one per play. The
result is the same as joining every play: each dimension row that matches a
key contributes that key's full count.

Rankings group by the label (title, name, hour, year), not by id. Equal titles
are pooled, and an artist id credited under two names counts each play under
both names; this follows the definitions of the questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ranking import top_rows
from encore.plans import star
from encore.sources.tables import staged_events, staged_songs


def _plays_by_label(fact_counts: DataFrame, dim: DataFrame, fk: str, pk: str, label: str) -> DataFrame:
    joined = fact_counts.join(dim.select(pk, label), fact_counts[fk] == dim[pk], "left")
    return joined.groupBy(label).agg(F.sum("_n").cast("bigint").alias("plays"))


def most_played_song(songplays: DataFrame, song: DataFrame) -> DataFrame:
    """Title with the most matched plays: (title, plays), at most one row."""
    counts = songplays.where(F.col("sp_song_id").isNotNull()).groupBy("sp_song_id").agg(F.count(F.lit(1)).alias("_n"))
    return top_rows(_plays_by_label(counts, song, "sp_song_id", "song_id", "title"), ["title"], "plays", 1)


def most_popular_artist(songplays: DataFrame, artist: DataFrame) -> DataFrame:
    """Artist name with the most matched plays: (name, plays), at most one row."""
    counts = songplays.where(F.col("sp_artist_id").isNotNull()).groupBy("sp_artist_id").agg(F.count(F.lit(1)).alias("_n"))
    return top_rows(_plays_by_label(counts, artist, "sp_artist_id", "artist_id", "name"), ["name"], "plays", 1)


def busiest_hours(songplays: DataFrame, time: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` hours of the day with most plays, matched or not: (rank, hour, plays)."""
    counts = songplays.groupBy("sp_start_time").agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(time.select("start_time", "hour"), counts["sp_start_time"] == time["start_time"], "inner")
    per_hour = joined.groupBy("hour").agg(F.sum("_n").cast("bigint").alias("plays"))
    return top_rows(per_hour, ["hour"], "plays", n, rank="rank").select("rank", "hour", "plays")


def most_played_year(songplays: DataFrame, song: DataFrame) -> DataFrame:
    """Known release year with most matched plays: (year, plays); year 0 and NULL are left out."""
    counts = songplays.where(F.col("sp_song_id").isNotNull()).groupBy("sp_song_id").agg(F.count(F.lit(1)).alias("_n"))
    known = song.where(F.col("year") != 0)
    joined = counts.join(known.select("song_id", "year"), counts["sp_song_id"] == known["song_id"], "inner")
    per_year = joined.groupBy("year").agg(F.sum("_n").cast("bigint").alias("plays"))
    return top_rows(per_year, ["year"], "plays", 1)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table as (table_name, row_count), one aggregation per table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answers(songplays: DataFrame, song: DataFrame, artist: DataFrame, time: DataFrame) -> DataFrame:
    """All four answers as text rows (question, position, answer)."""
    q1 = most_played_song(songplays, song).select(F.lit(1).alias("question"), F.lit(1).alias("position"), F.col("title").alias("answer"))
    q2 = most_popular_artist(songplays, artist).select(F.lit(2).alias("question"), F.lit(1).alias("position"), F.col("name").alias("answer"))
    q3 = busiest_hours(songplays, time).select(F.lit(3).alias("question"), F.col("rank").alias("position"), F.col("hour").cast("string").alias("answer"))
    q4 = most_played_year(songplays, song).select(F.lit(4).alias("question"), F.lit(1).alias("position"), F.col("year").cast("string").alias("answer"))
    out = q1.unionByName(q2).unionByName(q3).unionByName(q4)
    return out.select(F.col("question").cast("int"), F.col("position").cast("int"), "answer")


# Runners over a data folder: staging is the delivered event log and catalog records.

def run_fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    return star.songplays(staged_events(spark, root), staged_songs(spark, root))


def run_dim_users(spark: SparkSession, root: str) -> DataFrame:
    return star.users(staged_events(spark, root))


def run_dim_song(spark: SparkSession, root: str) -> DataFrame:
    return star.song(staged_songs(spark, root))


def run_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    return star.artist(staged_songs(spark, root))


def run_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return star.time(staged_events(spark, root))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    # The questions need no ids, so they read the distinct fact rows without numbering them.
    return star.songplay_rows(staged_events(spark, root), staged_songs(spark, root))


def run_most_played_song(spark: SparkSession, root: str) -> DataFrame:
    return most_played_song(_fact(spark, root), star.song(staged_songs(spark, root)))


def run_most_popular_artist(spark: SparkSession, root: str) -> DataFrame:
    return most_popular_artist(_fact(spark, root), star.artist(staged_songs(spark, root)))


def run_busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    return busiest_hours(_fact(spark, root), star.time(staged_events(spark, root)))


def run_most_played_year(spark: SparkSession, root: str) -> DataFrame:
    return most_played_year(_fact(spark, root), star.song(staged_songs(spark, root)))


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    events, songs = staged_events(spark, root), staged_songs(spark, root)
    tables = {"logdata": events, "songs": songs}
    tables.update({
        "songplays": star.songplay_rows(events, songs),
        "users": star.users(events),
        "song": star.song(songs),
        "artist": star.artist(songs),
        "time": star.time(events),
    })
    return table_counts(tables)


# DuckDB statements of the questions over views listen_log and song_records (see star.py).

_DIMS_SQL = star.FACT_ROWS_SQL + """,
song AS (""" + star.SONG_SQL + """),
artist AS (""" + star.ARTIST_SQL + """),
time AS (""" + star.TIME_SQL + """)
"""

MOST_PLAYED_SONG_SQL = "WITH " + _DIMS_SQL + """
SELECT s.title, CAST(count(*) AS BIGINT) AS plays
FROM fact_rows f LEFT JOIN song s ON f.sp_song_id = s.song_id
WHERE f.sp_song_id IS NOT NULL
GROUP BY s.title ORDER BY plays DESC, s.title ASC NULLS LAST LIMIT 1
"""

MOST_POPULAR_ARTIST_SQL = "WITH " + _DIMS_SQL + """
SELECT a.name, CAST(count(*) AS BIGINT) AS plays
FROM fact_rows f LEFT JOIN artist a ON f.sp_artist_id = a.artist_id
WHERE f.sp_artist_id IS NOT NULL
GROUP BY a.name ORDER BY plays DESC, a.name ASC NULLS LAST LIMIT 1
"""

BUSIEST_HOURS_SQL = "WITH " + _DIMS_SQL + """,
per_hour AS (
  SELECT t.hour, CAST(count(*) AS BIGINT) AS plays
  FROM fact_rows f JOIN time t ON f.sp_start_time = t.start_time GROUP BY t.hour
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, hour) AS INTEGER) AS rank, hour, plays
FROM per_hour ORDER BY plays DESC, hour LIMIT 3
"""

MOST_PLAYED_YEAR_SQL = "WITH " + _DIMS_SQL + """
SELECT s.year, CAST(count(*) AS BIGINT) AS plays
FROM fact_rows f LEFT JOIN song s ON f.sp_song_id = s.song_id
WHERE f.sp_song_id IS NOT NULL AND s.year <> 0
GROUP BY s.year ORDER BY plays DESC, s.year ASC LIMIT 1
"""

TABLE_COUNTS_SQL = "WITH " + _DIMS_SQL + """,
users AS (""" + star.USERS_SQL + """)
SELECT 'logdata' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM listen_log
UNION ALL SELECT 'songs', count(*) FROM song_records
UNION ALL SELECT 'songplays', count(*) FROM fact_rows
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'song', count(*) FROM song
UNION ALL SELECT 'artist', count(*) FROM artist
UNION ALL SELECT 'time', count(*) FROM time
"""
