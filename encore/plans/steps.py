"""The single steps the star schema is made of, each runnable on its own over a data folder.

Every function here applies one building block (a filter, a join, an
aggregation, an ordering, a column function, a table write) to the delivered
event log and catalog, so each step can be inspected, timed and checked in
isolation. The star builds in :mod:`encore.plans.star` compose the same
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import non_blank, strict_user_id_int
from encore.functions.time import calendar_parts, from_epoch_millis, millis_to_seconds, seconds_to_timestamp
from encore.operators.keys import with_surrogate_key
from encore.operators.ranking import top_by_count
from encore.plans import star
from encore.plans.events import PLAY_PAGE
from encore.schemas import SONG
from encore.sources.tables import listen_log, staged_events, staged_songs
from encore.warehouse import Warehouse


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return star.songplay_rows(staged_events(spark, root), staged_songs(spark, root))


# Projections and filters.

def run_project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Staging columns selected and renamed as the user dimension names them."""
    return staged_events(spark, root).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")


def run_derived_table(spark: SparkSession, root: str) -> DataFrame:
    """A renaming subquery read with ``*``, then made distinct: the shape of the song build."""
    inner = staged_songs(spark, root).select("song_id", "title", F.col("artist_id").alias("artists_id"), "year", "duration")
    return inner.select("*").distinct()


def run_filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Song-play events: page exactly ``NextSong`` (case-sensitive)."""
    return staged_events(spark, root).where(F.col("page") == PLAY_PAGE)


def run_filter_non_blank(spark: SparkSession, root: str) -> DataFrame:
    """Events of identified users: userId not empty after trimming spaces."""
    return staged_events(spark, root).where(non_blank("userId"))


def run_filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows matched to a catalog song."""
    return _fact(spark, root).where(F.col("sp_song_id").isNotNull())


def run_filter_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Song rows with a known release year: year 0 (unknown) and NULL both dropped."""
    return star.song(staged_songs(spark, root)).where(F.col("year") != 0)


# Joins.

def run_join_left_composite(spark: SparkSession, root: str) -> DataFrame:
    """Plays left-joined to the catalog on title, artist name and duration."""
    plays = staged_events(spark, root).where(F.col("page") == PLAY_PAGE)
    joined = star.match_catalog(plays, staged_songs(spark, root), ["song_id", "artist_id"])
    return joined.select("ts", "userId", "sessionId", "itemInSession", "song", "artist", "length",
                         F.col("_c_song_id").alias("song_id"), F.col("_c_artist_id").alias("artist_id"))


def run_join_left_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Matched fact rows left-joined to every song row of their song id."""
    fact = _fact(spark, root).where(F.col("sp_song_id").isNotNull())
    song = star.song(staged_songs(spark, root))
    return fact.join(song, fact["sp_song_id"] == song["song_id"], "left").select(*star.FACT_KEY, "title", "year")


def run_join_inner_time(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows joined to the time row of their second."""
    fact = _fact(spark, root)
    time = star.time(staged_events(spark, root))
    return fact.join(time, fact["sp_start_time"] == time["start_time"], "inner").select(*star.FACT_KEY, "hour", "weekday")


# Aggregations and orderings.

def run_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staging events; NULLs compare equal."""
    return staged_events(spark, root).distinct()


def run_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the events staging table."""
    return staged_events(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def run_count_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Events per page."""
    return staged_events(spark, root).groupBy("page").agg(F.count(F.lit(1)).alias("events"))


def run_sort_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """User rows in numeric id order (2 before 10), with their position in that order.

    The rows are sorted over all tasks and numbered from per-partition counts,
    so no single task holds all users.
    """
    users = star.users(staged_events(spark, root))
    return with_surrogate_key(users, "position", ["user_id", "first_name", "last_name", "gender", "level"])


def run_top_one_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The page with the most events, without its count."""
    return top_by_count(staged_events(spark, root), "page", 1, "events").select("page")


def run_top_k_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The three pages with the most events, ranked."""
    return top_by_count(staged_events(spark, root), "page", 3, "events", rank="rank").select("rank", "page", "events")


# Column functions, over the distinct event times.

def _times(spark: SparkSession, root: str) -> DataFrame:
    return listen_log(spark, root).select("ts").distinct()


def run_cast_string_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank user ids read as integers; non-integer text fails the job."""
    ev = staged_events(spark, root).where(non_blank("userId")).select("userId").distinct()
    return ev.select("userId", strict_user_id_int("userId", "users").alias("user_id"))


def run_cast_int_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank user ids normalised to integer text (``'010'`` becomes ``'10'``)."""
    ev = staged_events(spark, root).where(non_blank("userId")).select("userId").distinct()
    return ev.select("userId", strict_user_id_int("userId", "users").cast("string").alias("user_id"))


def run_millis_to_seconds(spark: SparkSession, root: str) -> DataFrame:
    return _times(spark, root).select("ts", millis_to_seconds("ts").alias("seconds"))


def run_epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _times(spark, root).select("ts", seconds_to_timestamp(millis_to_seconds("ts")).alias("start_time"))


def _part(spark: SparkSession, root: str, part: str) -> DataFrame:
    t = from_epoch_millis("ts")
    return _times(spark, root).select("ts", calendar_parts(t)[part].alias(part))


def run_extract_hour(spark: SparkSession, root: str) -> DataFrame:
    return _part(spark, root, "hour")


def run_extract_day(spark: SparkSession, root: str) -> DataFrame:
    return _part(spark, root, "day")


def run_extract_week(spark: SparkSession, root: str) -> DataFrame:
    return _part(spark, root, "week")


def run_extract_month(spark: SparkSession, root: str) -> DataFrame:
    return _part(spark, root, "month")


def run_extract_year(spark: SparkSession, root: str) -> DataFrame:
    return _part(spark, root, "year")


def run_extract_weekday(spark: SparkSession, root: str) -> DataFrame:
    return _part(spark, root, "weekday")


# Table writes and scans.

def run_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows numbered 1..n by the distributed dense numbering."""
    return star.songplays(staged_events(spark, root), staged_songs(spark, root)).select("sp_songplay_id", *star.FACT_KEY)


def run_insert_select(spark: SparkSession, root: str) -> DataFrame:
    """Song rows appended into a new song table by position, then read back."""
    wh = Warehouse.scratch(spark)
    wh.create({"song": SONG})
    wh.append("song", star.song(staged_songs(spark, root)))
    return wh.table("song")


def run_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staging events stored as a table and read back by name."""
    wh = Warehouse.scratch(spark)
    wh.create()
    wh.append("logdata", staged_events(spark, root))
    return wh.table("logdata").alias("l")


_EVENTS = "(SELECT * EXCLUDE (source_file) FROM listen_log)"
_USERS_INT = "CAST(trim(userId) AS INTEGER)"
_TS = "make_timestamp(((ts - ts % 1000) // 1000) * 1000000)"

PROJECT_RENAME_SQL = "SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM listen_log"
DERIVED_TABLE_SQL = star.SONG_SQL
FILTER_EQUALS_SQL = f"SELECT * FROM {_EVENTS} WHERE page = 'NextSong'"
FILTER_NON_BLANK_SQL = f"SELECT * FROM {_EVENTS} WHERE trim(userId) <> ''"
FILTER_NOT_NULL_SQL = "WITH " + star.FACT_ROWS_SQL + " SELECT * FROM fact_rows WHERE sp_song_id IS NOT NULL"
FILTER_SENTINEL_SQL = f"SELECT * FROM ({star.SONG_SQL}) WHERE year <> 0"
JOIN_LEFT_COMPOSITE_SQL = """SELECT l.ts, l.userId, l.sessionId, l.itemInSession, l.song, l.artist, l.length, s.song_id, s.artist_id
FROM listen_log l LEFT JOIN song_records s ON rtrim(l.song, ' ') = rtrim(s.title, ' ')
  AND rtrim(l.artist, ' ') = rtrim(s.artist_name, ' ') AND l.length = s.duration
WHERE l.page = 'NextSong'"""
JOIN_LEFT_DIMENSION_SQL = "WITH " + star.FACT_ROWS_SQL + f""", song AS ({star.SONG_SQL})
SELECT f.*, s.title, s.year FROM fact_rows f LEFT JOIN song s ON f.sp_song_id = s.song_id WHERE f.sp_song_id IS NOT NULL"""
JOIN_INNER_TIME_SQL = "WITH " + star.FACT_ROWS_SQL + f""", t AS ({star.TIME_SQL})
SELECT f.*, t.hour, t.weekday FROM fact_rows f JOIN t ON f.sp_start_time = t.start_time"""
DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM {_EVENTS}"
COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM listen_log"
COUNT_BY_GROUP_SQL = "SELECT page, count(*) AS events FROM listen_log GROUP BY page"
SORT_BY_EXPRESSION_SQL = f"""SELECT *, CAST(row_number() OVER (ORDER BY user_id, first_name NULLS FIRST, last_name NULLS FIRST,
  gender NULLS FIRST, level NULLS FIRST) AS BIGINT) AS position FROM ({star.USERS_SQL})"""
TOP_ONE_BY_COUNT_SQL = "SELECT page FROM listen_log GROUP BY page ORDER BY count(*) DESC, page LIMIT 1"
TOP_K_BY_COUNT_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page) AS INTEGER) AS rank, page, count(*) AS events
FROM listen_log GROUP BY page ORDER BY events DESC, page LIMIT 3"""
CAST_STRING_TO_INT_SQL = f"SELECT DISTINCT userId, {_USERS_INT} AS user_id FROM listen_log WHERE trim(userId) <> ''"
CAST_INT_TO_STRING_SQL = f"SELECT DISTINCT userId, CAST({_USERS_INT} AS VARCHAR) AS user_id FROM listen_log WHERE trim(userId) <> ''"
MILLIS_TO_SECONDS_SQL = "SELECT DISTINCT ts, (ts - ts % 1000) // 1000 AS seconds FROM listen_log"
EPOCH_TO_TIMESTAMP_SQL = f"SELECT DISTINCT ts, {_TS} AS start_time FROM listen_log"
EXTRACT_HOUR_SQL = f"SELECT DISTINCT ts, CAST(hour({_TS}) AS INTEGER) AS hour FROM listen_log"
EXTRACT_DAY_SQL = f"SELECT DISTINCT ts, CAST(day({_TS}) AS INTEGER) AS day FROM listen_log"
EXTRACT_WEEK_SQL = f"SELECT DISTINCT ts, CAST(weekofyear({_TS}) AS INTEGER) AS week FROM listen_log"
EXTRACT_MONTH_SQL = f"SELECT DISTINCT ts, CAST(month({_TS}) AS INTEGER) AS month FROM listen_log"
EXTRACT_YEAR_SQL = f"SELECT DISTINCT ts, CAST(year({_TS}) AS INTEGER) AS year FROM listen_log"
EXTRACT_WEEKDAY_SQL = f"SELECT DISTINCT ts, CAST(dayofweek({_TS}) AS INTEGER) AS weekday FROM listen_log"
SURROGATE_KEY_SQL = star.SONGPLAYS_SQL
INSERT_SELECT_SQL = star.SONG_SQL
TABLE_SCAN_SQL = f"SELECT * FROM {_EVENTS}"
