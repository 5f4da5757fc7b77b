"""Session-level jobs: summaries, gap-based visits, track transitions, funnels and co-listening.

Sequence steps (the previous play in a session, the previous event of a user)
use the chunked operators of :mod:`encore.operators.ordered`, so a very long
session or a very active user is split into (key, minute) slices. Pair jobs
count co-occurrences as a blocked sparse matrix product where groups are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import rtrim_spaces, user_id_int
from encore.operators.intervals import with_overlaps
from encore.operators.ordered import hour_chunk, with_previous, with_running_sum
from encore.operators.pairs import pair_counts, pair_counts_with_sizes
from encore.operators.totals import share
from encore.plans import star
from encore.plans.events import known_user_events, unique_events, unique_plays
from encore.sources.tables import listen_log, staged_events, staged_songs


def session_summary(log: DataFrame) -> DataFrame:
    """One row per session id: user, span, events, plays, listening seconds and whether any event was paid."""
    return summarize_sessions(unique_events(log))


def summarize_sessions(events: DataFrame) -> DataFrame:
    """:func:`session_summary` of events without repeats."""
    is_play = F.col("page") == "NextSong"
    agg = events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(user_id_int("userId")).alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
        F.bool_or(F.col("level") == "paid").alias("paid"),
    )
    return agg.select("session_id", "user_id", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
                      "events", "plays", "listening_seconds", "paid")


def sessionize_by_gap(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Split each user's events into visits separated by more than ``gap_ms`` of inactivity.

    Events are first counted per (user, ts): visit boundaries depend only on
    the distinct times. The previous time and the running visit number come
    from chunked per-user windows.
    """
    ev = known_user_events(log, distinct=True).where(F.col("user_id").isNotNull())
    per_ts = ev.groupBy("user_id", "ts").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"))
    prev = with_previous(per_ts, ["user_id"], ["ts"], ["ts"], hour_chunk("ts"))
    flagged = prev.withColumn(
        "_new", F.when(~F.col("has_prev") | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms)), 1).otherwise(0))
    numbered = with_running_sum(flagged, ["user_id"], ["ts"], "_new", hour_chunk("ts"), "visit_no")
    return numbered.groupBy("user_id", F.col("visit_no").cast("int").alias("visit_no")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays"))


def next_song_transitions(log: DataFrame) -> DataFrame:
    """How often one track directly follows another among the plays of a session."""
    plays = unique_plays(log, ["sessionId", "ts", "itemInSession", "song", "artist"]).select(
        "sessionId", "ts", "itemInSession", rtrim_spaces("song").alias("t_song"), rtrim_spaces("artist").alias("t_artist"))
    order = ["ts", "itemInSession", "t_song", "t_artist"]
    prev = with_previous(plays, ["sessionId"], order, ["t_song", "t_artist"], hour_chunk("ts"))
    return prev.where(F.col("has_prev")).groupBy(
        F.col("prev_t_song").alias("from_song"), F.col("prev_t_artist").alias("from_artist"),
        F.col("t_song").alias("to_song"), F.col("t_artist").alias("to_artist"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def page_funnel_upgrade(log: DataFrame) -> DataFrame:
    """Sessions that show the upgrade page, and those that later submit an upgrade."""
    pos = F.struct("ts", "itemInSession")
    per_session = log.where(F.col("page").isin("Upgrade", "Submit Upgrade")).groupBy("sessionId").agg(
        F.min(F.when(F.col("page") == "Upgrade", pos)).alias("_up"),
        F.max(F.when(F.col("page") == "Submit Upgrade", pos)).alias("_sub"),
    )
    totals = per_session.agg(
        F.count(F.when(F.col("_up").isNotNull(), 1)).alias("s1"),
        F.count(F.when(F.col("_sub") > F.col("_up"), 1)).alias("s2"),
    )
    steps = totals.select(F.explode(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("Upgrade").alias("page"), F.col("s1").alias("sessions"), F.col("s1").alias("_base")),
        F.struct(F.lit(2).alias("step"), F.lit("Submit Upgrade").alias("page"), F.col("s2").alias("sessions"), F.col("s1").alias("_base")),
    )).alias("s")).select("s.*")
    return steps.select("step", "page", "sessions", share("sessions", "_base").alias("rate"))


def co_listened_songs(songplays: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Pairs of catalog songs played together in at least ``min_sessions`` sessions.

    Sessions have few songs on average, so their pairs are counted one by one;
    :func:`encore.operators.pairs.pair_counts` counts in blocks where they have many.
    """
    ss = songplays.where(F.col("sp_song_id").isNotNull()).select(
        F.col("sp_session_id").alias("session"), F.col("sp_song_id").alias("song"))
    return pair_counts(ss, "session", "song", min_sessions).select(
        F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b"), F.col("together").alias("sessions"))


def similar_artists(log: DataFrame, min_shared: int = 3) -> DataFrame:
    """Artist pairs sharing at least ``min_shared`` listeners, with the cosine of their listener sets.

    Shared listeners come from a blocked sparse product
    (:func:`encore.operators.pairs.pair_counts_with_sizes`): a listener of thousands of
    artists adds matrix work, not one row per pair of their artists.
    """
    la = log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull()).select(
        user_id_int("userId").alias("user_id"), rtrim_spaces("artist").alias("artist")
    ).where(F.col("user_id").isNotNull())
    return pair_counts_with_sizes(la, "user_id", "artist", min_shared).select(
        F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"), F.col("together").alias("shared"),
        (F.col("together") / F.sqrt(F.col("groups_a").cast("double") * F.col("groups_b"))).alias("similarity"))


def concurrent_sessions(log: DataFrame) -> DataFrame:
    """Users who are active in several sessions at once: how many sessions, how many at a time, and for how long."""
    known = session_summary(log).where(F.col("user_id").isNotNull()).select("user_id", "session_id", "start_ts", "end_ts")
    return with_overlaps(known, ["user_id"], "session_id", "start_ts", "end_ts").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("others") > 0).alias("overlapping"),
        F.max("running").alias("max_concurrent"), F.sum("doubled").alias("overlap_ms")).where(F.col("overlapping") > 0)


# Runners over a data folder.

def run_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(listen_log(spark, root))


def run_sessionize_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return sessionize_by_gap(listen_log(spark, root))


def run_next_song_transitions(spark: SparkSession, root: str) -> DataFrame:
    return next_song_transitions(listen_log(spark, root))


def run_page_funnel_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return page_funnel_upgrade(listen_log(spark, root))


def run_co_listened_songs(spark: SparkSession, root: str) -> DataFrame:
    return co_listened_songs(star.songplay_rows(staged_events(spark, root), staged_songs(spark, root)))


def run_similar_artists(spark: SparkSession, root: str) -> DataFrame:
    return similar_artists(listen_log(spark, root))


def run_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return concurrent_sessions(listen_log(spark, root))


# DuckDB statements over the view listen_log (UTC session).

_EV = """ev AS (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
  method, page, registration, sessionId, song, status, ts, userAgent, userId,
  CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId) AS INTEGER) END AS uid FROM listen_log)"""

SESSION_SUMMARY_SQL = "WITH " + _EV + """
SELECT sessionId AS session_id, min(uid) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listening_seconds, bool_or(level = 'paid') AS paid
FROM ev GROUP BY 1"""

SESSIONIZE_BY_GAP_SQL = "WITH " + _EV + """, k AS (SELECT uid, ts, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM ev WHERE trim(userId) <> '' AND uid IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY uid ORDER BY ts) IS NULL
  OR ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS nv FROM k),
v AS (SELECT *, sum(nv) OVER (PARTITION BY uid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM f)
SELECT uid AS user_id, CAST(visit_no AS INTEGER) AS visit_no, min(ts) AS start_ts, max(ts) AS end_ts,
  CAST(sum(events) AS BIGINT) AS events, CAST(sum(plays) AS BIGINT) AS plays FROM v GROUP BY 1, 2"""

NEXT_SONG_TRANSITIONS_SQL = "WITH " + _EV + """, p AS (SELECT sessionId, ts, itemInSession, rtrim(song, ' ') AS t_song,
  rtrim(artist, ' ') AS t_artist FROM ev WHERE page = 'NextSong'),
o AS (SELECT *, lag(t_song) OVER w AS from_song, lag(t_artist) OVER w AS from_artist, row_number() OVER w AS rn FROM p
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession NULLS FIRST, t_song NULLS FIRST, t_artist NULLS FIRST))
SELECT from_song, from_artist, t_song AS to_song, t_artist AS to_artist, count(*) AS transitions FROM o WHERE rn > 1
GROUP BY 1, 2, 3, 4"""

PAGE_FUNNEL_UPGRADE_SQL = """WITH s AS (SELECT sessionId,
  min({'ts': ts, 'i': itemInSession}) FILTER (WHERE page = 'Upgrade') AS up,
  max({'ts': ts, 'i': itemInSession}) FILTER (WHERE page = 'Submit Upgrade') AS sub
  FROM listen_log WHERE page IN ('Upgrade', 'Submit Upgrade') GROUP BY 1),
t AS (SELECT count(*) FILTER (WHERE up IS NOT NULL) AS s1, count(*) FILTER (WHERE sub > up) AS s2 FROM s)
SELECT 1 AS step, 'Upgrade' AS page, s1 AS sessions, s1 / nullif(s1, 0) AS rate FROM t
UNION ALL SELECT 2, 'Submit Upgrade', s2, s2 / nullif(s1, 0) FROM t"""

CO_LISTENED_SONGS_SQL = "WITH " + star.FACT_ROWS_SQL + """, ss AS (SELECT DISTINCT sp_session_id AS session, sp_song_id AS song
  FROM fact_rows WHERE sp_song_id IS NOT NULL)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions FROM ss a JOIN ss b ON a.session = b.session AND a.song < b.song
GROUP BY 1, 2 HAVING count(*) >= 3"""

SIMILAR_ARTISTS_SQL = """WITH la AS (SELECT DISTINCT CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId) AS INTEGER) END AS uid,
  rtrim(artist, ' ') AS artist FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL),
l AS (SELECT * FROM la WHERE uid IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared FROM l a JOIN l b ON a.uid = b.uid AND a.artist < b.artist
  GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.artist_a, p.artist_b, p.shared, p.shared / sqrt(na.n * nb.n) AS similarity
FROM p JOIN n na ON na.artist = p.artist_a JOIN n nb ON nb.artist = p.artist_b"""

CONCURRENT_SESSIONS_SQL = "WITH " + _EV + """, s AS (SELECT sessionId AS id, min(uid) AS u, min(ts) AS a, max(ts) AS b FROM ev GROUP BY 1 HAVING min(uid) IS NOT NULL),
o AS (SELECT s.u, s.id, s.a, count(x.id) FILTER (WHERE x.id <> s.id) AS others, count(x.id) FILTER (WHERE x.a <= s.a) AS running
  FROM s JOIN s x ON x.u = s.u AND x.a <= s.b AND x.b >= s.a GROUP BY 1, 2, 3),
t AS (SELECT DISTINCT u, unnest([a, b]) AS t FROM s), g AS (SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS n FROM t),
d AS (SELECT g.u, g.t, g.n - g.t AS ms FROM g JOIN s ON s.u = g.u AND s.a <= g.t AND s.b >= g.n GROUP BY ALL HAVING count(*) > 1),
m AS (SELECT u, sum(ms) AS ms FROM d GROUP BY 1)
SELECT o.u AS user_id, count(*) AS sessions, count(*) FILTER (WHERE others > 0) AS overlapping, max(running) AS max_concurrent,
  CAST(coalesce(any_value(m.ms), 0) AS BIGINT) AS overlap_ms FROM o LEFT JOIN m ON m.u = o.u GROUP BY 1 HAVING max(others) > 0"""
