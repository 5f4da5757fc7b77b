"""Star-schema builds: the song-play fact table and four dimensions.

Each build reads only the staging tables, so they can run in any order. All
are plain DataFrame plans: filters reach the Parquet scan, DISTINCT runs as a
partial then final aggregation, and the catalog join is an equi-join that AQE
plans as broadcast or sort-merge from runtime sizes (the catalog grows with
the data, so no broadcast is forced).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import non_blank, rtrim_spaces, strict_user_id_int
from encore.functions.time import calendar_parts, from_epoch_millis
from encore.operators.keys import with_surrogate_key
from encore.plans.events import PLAY_PAGE

FACT_KEY = [
    "sp_start_time", "sp_user_id", "sp_level", "sp_song_id",
    "sp_artist_id", "sp_session_id", "sp_location", "sp_user_agent",
]


def match_catalog(plays: DataFrame, catalog: DataFrame, catalog_cols: list[str]) -> DataFrame:
    """Left-join plays to every catalog record with the same title, artist name and duration.

    Strings compare after removing trailing spaces and are otherwise exact;
    durations compare exactly; NULL keys never match. A play matching several
    records yields one row per record.
    """
    p = plays.withColumn("_k_song", rtrim_spaces("song")).withColumn("_k_artist", rtrim_spaces("artist"))
    c = catalog.select(
        *[F.col(x).alias("_c_" + x) for x in catalog_cols],
        rtrim_spaces("title").alias("_k_title"),
        rtrim_spaces("artist_name").alias("_k_artist_name"),
        F.col("duration").alias("_k_duration"),
    ).where(F.col("_k_title").isNotNull() & F.col("_k_artist_name").isNotNull() & F.col("_k_duration").isNotNull())
    cond = (
        (p["_k_song"] == c["_k_title"])
        & (p["_k_artist"] == c["_k_artist_name"])
        & (p["length"] == c["_k_duration"])
    )
    joined = p.join(c, cond, "left")
    return joined.drop("_k_song", "_k_artist", "_k_title", "_k_artist_name", "_k_duration")


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct fact rows without ids: plays matched to the catalog, seconds, normalised user ids."""
    return matched_plays(events, catalog).distinct()


def matched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`songplay_rows` with repeats."""
    plays = events.where(F.col("page") == PLAY_PAGE).select(
        "ts", "userId", "level", "song", "artist", "length", "sessionId", "location", "userAgent"
    )
    matched = match_catalog(plays, catalog, ["song_id", "artist_id"])
    return matched.select(
        from_epoch_millis("ts").alias("sp_start_time"),
        _fact_user_id(F.col("userId")).alias("sp_user_id"),
        F.col("level").alias("sp_level"),
        F.col("_c_song_id").alias("sp_song_id"),
        F.col("_c_artist_id").alias("sp_artist_id"),
        F.col("sessionId").alias("sp_session_id"),
        F.col("location").alias("sp_location"),
        F.col("userAgent").alias("sp_user_agent"),
    )


def fact_order() -> list[Column | str]:
    """The order in which fact rows are numbered."""
    return ["sp_start_time", F.pmod(F.coalesce("sp_session_id", F.lit(0)), F.lit(16)), *FACT_KEY]


def _fact_user_id(user_id: Column) -> Column:
    # Every play needs an integer id; a blank one is refused like any other non-integer.
    parsed = strict_user_id_int(user_id, "songplays")
    blank_fails = F.when(parsed.isNull(), F.raise_error(
        F.concat(F.lit("songplays: userId is not an integer: '"), user_id, F.lit("'"))
    ).cast("int")).otherwise(parsed)
    return blank_fails.cast("string")


def songplays(events: DataFrame, catalog: DataFrame, start: int | Column = 0) -> DataFrame:
    """The fact table: distinct plays numbered ``start + 1 ..`` by :func:`with_surrogate_key`.

    Ids follow time, then the last digits of the session id, then the eight
    fact columns, so a rerun on the same rows gives the same ids.
    """
    numbered = with_surrogate_key(matched_plays(events, catalog), "sp_songplay_id", fact_order(), start, distinct=True)
    return numbered.select("sp_songplay_id", *FACT_KEY)


def users(events: DataFrame) -> DataFrame:
    """User dimension: distinct (id, names, gender, plan) over all identified events.

    A user who held both plans keeps one row per plan; user ids are integers,
    so ``'0123'`` and ``'123'`` are one user. Non-integer ids fail the build.
    """
    return events.where(non_blank("userId")).select(
        strict_user_id_int("userId", "users").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ).distinct()


def song(catalog: DataFrame) -> DataFrame:
    """Song dimension: distinct song attributes; the artist column is named ``artists_id``."""
    return catalog.select(
        "song_id", "title", F.col("artist_id").alias("artists_id"), "year", "duration"
    ).distinct()


def artist(catalog: DataFrame) -> DataFrame:
    """Artist dimension: distinct artist attributes, one row per name an id is credited under."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time(events: DataFrame) -> DataFrame:
    """Time dimension: each distinct second of any event, with its calendar parts.

    Uses the same conversion as the fact table, so every fact time is present.
    The seconds are made distinct first; calendar parts are computed once per second.
    """
    seconds = events.select(from_epoch_millis("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return seconds.select("start_time", *[c.alias(n) for n, c in parts.items()])


def build_all(events: DataFrame, catalog: DataFrame, start: int | Column = 0) -> dict[str, DataFrame]:
    """The five star tables from the two staging tables, keyed by table name."""
    return {
        "songplays": songplays(events, catalog, start=start),
        "users": users(events),
        "song": song(catalog),
        "artist": artist(catalog),
        "time": time(events),
    }


# DuckDB statements of what each build returns, over views listen_log and song_records.
# They are used by the tests as an independent statement of the same definitions.

FACT_ROWS_SQL = """
fact_rows AS (
  SELECT DISTINCT
    make_timestamp(((l.ts - l.ts % 1000) // 1000) * 1000000) AS sp_start_time,
    CAST(CAST(trim(l.userId) AS INTEGER) AS VARCHAR) AS sp_user_id,
    l.level AS sp_level, s.song_id AS sp_song_id, s.artist_id AS sp_artist_id,
    l.sessionId AS sp_session_id, l.location AS sp_location, l.userAgent AS sp_user_agent
  FROM listen_log l
  LEFT JOIN song_records s
    ON rtrim(l.song, ' ') = rtrim(s.title, ' ')
   AND rtrim(l.artist, ' ') = rtrim(s.artist_name, ' ')
   AND l.length = s.duration
  WHERE l.page = 'NextSong'
)"""

SONGPLAYS_SQL = "WITH " + FACT_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sp_start_time, ((coalesce(sp_session_id, 0) % 16) + 16) % 16,
         sp_user_id NULLS FIRST, sp_level NULLS FIRST, sp_song_id NULLS FIRST, sp_artist_id NULLS FIRST,
         sp_session_id NULLS FIRST, sp_location NULLS FIRST, sp_user_agent NULLS FIRST) AS BIGINT) AS sp_songplay_id,
       *
FROM fact_rows
"""

USERS_SQL = """
SELECT DISTINCT CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_log WHERE trim(userId) <> ''
"""

SONG_SQL = """
SELECT DISTINCT song_id, title, artist_id AS artists_id, year, duration FROM song_records
"""

ARTIST_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""

TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS start_time FROM listen_log)
"""
