"""User-level jobs: profiles, plan history, churn, cohorts and streaks.

Per-user sequences (plan periods, visits) use the chunked ordered operators of
:mod:`encore.operators.ordered`, so one very active user is spread over many
(user, minute) slices instead of one task. Per-user totals are grouped
aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import rtrim_spaces, user_id_int
from encore.functions.time import from_epoch_millis, iso_week, iso_year, utc_date
from encore.operators.intervals import with_overlaps
from encore.operators.ordered import hour_chunk, with_next, with_previous, with_running_sum
from encore.operators.totals import share
from encore.plans import star
from encore.plans.delivery import file_date
from encore.plans.events import known_user_events, unique_events
from encore.sources.tables import listen_log, staged_events, staged_songs

_EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def user_play_stats(log: DataFrame) -> DataFrame:
    """Per user: events, plays, distinct tracks, sessions, first and last event, paid share of plays."""
    ev = known_user_events(log, distinct=True)
    is_play = F.col("page") == "NextSong"
    track = F.struct(rtrim_spaces("song").alias("s"), rtrim_spaces("artist").alias("a"))
    agg = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, 1)).alias("plays"),
        F.countDistinct(F.when(is_play, track)).alias("tracks"),
        F.countDistinct("sessionId").alias("sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(is_play & (F.col("level") == "paid"), 1)).alias("_paid"),
    )
    return agg.select("user_id", "events", "plays", "tracks", "sessions", "first_ts", "last_ts",
                      share("_paid", "plays").alias("paid_share"))


def feedback_by_user(log: DataFrame) -> DataFrame:
    """Per user: plays, likes, dislikes, playlist and friend additions, and the like share."""
    ev = known_user_events(log, distinct=True)

    def n(page: str):
        return F.count(F.when(F.col("page") == page, 1))

    agg = ev.groupBy("user_id").agg(
        n("NextSong").alias("plays"), n("Like").alias("likes"), n("Dislike").alias("dislikes"),
        n("Add to Playlist").alias("playlist_adds"), n("Add Friend").alias("friend_adds"),
    )
    return agg.withColumn("_votes", F.col("likes") + F.col("dislikes")).withColumn(
        "like_share", share("likes", "_votes")).drop("_votes")


def user_profile_conflicts(log: DataFrame) -> DataFrame:
    """Users whose events carry more than one (first name, last name, gender)."""
    ev = known_user_events(log)
    agg = ev.groupBy("user_id").agg(
        F.countDistinct(F.struct("firstName", "lastName", "gender")).alias("profiles"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.where(F.col("profiles") >= 2)


def _level_starts(log: DataFrame) -> DataFrame:
    """Events that start a plan period: each user's first event and every change of level."""
    ev = known_user_events(log).where(F.col("user_id").isNotNull()).select(
        "user_id", *_EVENT_ORDER, "level").distinct()
    order = [*_EVENT_ORDER, "level"]
    prev = with_previous(ev, ["user_id"], order, ["level"], hour_chunk("ts"))
    return prev.where(~F.col("has_prev") | ~F.col("level").eqNullSafe(F.col("prev_level")))


def user_level_history(log: DataFrame) -> DataFrame:
    """Each user's plan periods: (user_id, level, valid_from, valid_to), open periods end NULL."""
    starts = _level_starts(log).select("user_id", *_EVENT_ORDER, "level")
    order = [*_EVENT_ORDER, "level"]
    periods = with_next(starts, ["user_id"], order, ["ts"], F.floor(F.col("ts") / F.lit(86400000)).cast("bigint"))
    return periods.select("user_id", "level", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"))


def level_changes_per_day(log: DataFrame) -> DataFrame:
    """Plan upgrades, downgrades and other changes per UTC day of the change."""
    changes = _level_starts(log).where(F.col("has_prev"))
    up = (F.col("prev_level") == "free") & (F.col("level") == "paid")
    down = (F.col("prev_level") == "paid") & (F.col("level") == "free")
    return changes.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.when(up, 1)).alias("upgrades"),
        F.count(F.when(down, 1)).alias("downgrades"),
        F.count(F.when(~up & ~down, 1)).alias("other_changes"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, on which plan, plays before and events after."""
    cancels = known_user_events(log.where(F.col("page") == "Cancel Confirmed")).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("ts", "level")).alias("_c"))
    cancels = cancels.select("user_id", F.col("_c.ts").alias("cancel_ts"), F.col("_c.level").alias("level"))
    # Few users cancel, so their events are picked before repeats are removed. The cancellations, two numbers each, go to
    # the events: dealt out by user, all events of a very active user would meet in one task.
    theirs = known_user_events(log).join(F.broadcast(cancels.select("user_id", "cancel_ts")), "user_id")
    j = unique_events(theirs, ["user_id", "cancel_ts", "page", "ts"])
    counts = j.groupBy("user_id").agg(
        F.count(F.when((F.col("page") == "NextSong") & (F.col("ts") < F.col("cancel_ts")), 1)).alias("plays_before"),
        F.count(F.when(F.col("ts") > F.col("cancel_ts"), 1)).alias("events_after"),
    )
    return cancels.join(counts, "user_id").select("user_id", "cancel_ts", "level", "plays_before", "events_after")


def registration_cohort_retention(log: DataFrame) -> DataFrame:
    """Active users per ISO week for each registration-month cohort, with the cohort's size."""
    ev = known_user_events(log).where(F.col("user_id").isNotNull())
    reg = ev.groupBy("user_id").agg(F.min("registration").alias("_reg")).where(F.col("_reg").isNotNull())
    cohorts = reg.select("user_id", F.date_format(from_epoch_millis(F.floor(F.col("_reg")).cast("bigint")), "yyyy-MM").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    d = utc_date("ts")
    weeks = ev.select("user_id", iso_year(d).alias("iso_year"), iso_week(d).alias("week")).distinct()
    active = weeks.join(cohorts, "user_id").groupBy("cohort", "iso_year", "week").agg(
        F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort").select("cohort", "iso_year", "week", "active_users", "cohort_users")


def listening_streaks(log: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive play days, its start, play days and current run.

    Windows here run over one row per (user, play day), so a user's partition
    holds at most the number of days in the data.
    """
    days = log.where(F.col("page") == "NextSong").select(user_id_int("userId").alias("user_id"), utc_date("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    runs = days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("user_id", "_grp").agg(F.min("day").alias("start"), F.max("day").alias("end"),
                                                  F.count(F.lit(1)).alias("len"))
    return streaks.groupBy("user_id").agg(
        F.max(F.struct(F.col("len"), F.negative(F.datediff(F.col("start"), F.lit("1970-01-01"))).alias("neg"),
                       F.col("start"))).alias("_best"),
        F.sum("len").cast("int").alias("play_days"),
        F.max_by(F.col("len"), F.col("end")).cast("int").alias("current_streak"),
    ).select("user_id", F.col("_best.len").cast("int").alias("longest_streak"), F.col("_best.start").alias("streak_start"),
             "play_days", "current_streak")


def songplays_with_user(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows with the names and gender of the users rows of the same id and plan."""
    u = users.select(F.col("user_id").alias("_uid"), F.col("level").alias("_lvl"), "first_name", "last_name", "gender")
    j = songplays.join(u, (songplays["sp_user_id"].cast("int") == u["_uid"]) & (songplays["sp_level"] == u["_lvl"]), "inner")
    return j.select("sp_songplay_id", "sp_start_time", "sp_user_id", "sp_level", "sp_song_id", "sp_artist_id",
                    "sp_session_id", "first_name", "last_name", "gender")


def current_users(log: DataFrame) -> DataFrame:
    """One row per user: profile from the latest event (ts, sessionId, itemInSession), first and last ts."""
    ev = known_user_events(log).where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in _EVENT_ORDER], "firstName", "lastName", "gender", "level")
    agg = ev.groupBy("user_id").agg(
        F.max(order).alias("_latest"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.select("user_id", F.col("_latest.firstName").alias("first_name"), F.col("_latest.lastName").alias("last_name"),
                      F.col("_latest.gender").alias("gender"), F.col("_latest.level").alias("level"), "first_ts", "last_ts")


def plan_periods(log: DataFrame) -> DataFrame:
    """Each user's plan periods within every delivery day: (delivery_day, user_id, period, level, first_ts, last_ts).

    A period is a run of events with one plan, in the order of the delivered
    day. Periods of different days are not merged, so late and resent events
    show up as periods that overlap.
    """
    ev = known_user_events(log.withColumn("delivery_day", file_date())).where(F.col("user_id").isNotNull())
    ev = ev.select("delivery_day", "user_id", *_EVENT_ORDER, "level").distinct()
    keys, order = ["delivery_day", "user_id"], [*_EVENT_ORDER, "level"]
    prev = with_previous(ev, keys, order, ["level"], hour_chunk("ts"))
    starts = prev.withColumn("_new", (~F.col("has_prev") | ~F.col("level").eqNullSafe(F.col("prev_level"))).cast("int"))
    runs = with_running_sum(starts, keys, order, "_new", hour_chunk("ts"), "_run")
    return runs.groupBy(*keys, F.col("_run").cast("int").alias("period"), "level").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def plan_periods_overlap(periods: DataFrame) -> DataFrame:
    """Users with overlapping plan periods; no rows mean that the stored history is sound.

    Periods that overlap one of another plan are those that share a moment with
    more periods in all than of their own plan, so no two periods are compared.
    """
    named = periods.withColumn("_id", F.concat_ws("/", F.col("delivery_day").cast("string"), F.col("period").cast("string"))).select("user_id", "level", "_id", "first_ts", "last_ts")
    every = with_overlaps(named, ["user_id"], "_id", "first_ts", "last_ts")
    same = with_overlaps(named, ["user_id", "level"], "_id", "first_ts", "last_ts").select("user_id", "_id", F.col("others").alias("_same"))
    return every.join(same, ["user_id", "_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("others") > 0).alias("overlapping"),
        F.count_if(F.col("others") > F.col("_same")).alias("conflicting"), F.min("shared_from").alias("first_overlap_ts"),
    ).where(F.col("overlapping") > 0)


def free_plan_survival(log: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long users stay on the free plan before they pay.

    Users who left or are still free count as long as they were followed. The
    running product goes over one row per number of days, so it is as long as
    the log lasts, not as the number of users.
    """
    starts = with_next(_level_starts(log), ["user_id"], [*_EVENT_ORDER, "level"], ["ts", "level"], F.floor(F.col("ts") / F.lit(86400000)).cast("bigint"))
    last = known_user_events(log).groupBy("user_id").agg(F.max("ts").alias("_last"))
    free = starts.where(~F.col("has_prev") & (F.col("level") == "free")).join(last, "user_id")
    days = F.floor((F.coalesce("next_ts", "_last") - F.col("ts")) / F.lit(86_400_000)).cast("int")
    ends = free.groupBy(days.alias("days")).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.coalesce(F.col("next_level") == "paid", F.lit(False))).alias("upgrades"))
    ends = ends.withColumn("at_risk", F.sum("_all").over(Window.orderBy(F.desc("days"))))
    stay = F.product(1 - F.col("upgrades") / F.col("at_risk")).over(Window.orderBy("days"))
    return ends.select("days", "at_risk", "upgrades", (F.col("_all") - F.col("upgrades")).alias("departures"), stay.alias("still_free"))


# Runners over a data folder.

def run_user_play_stats(spark: SparkSession, root: str) -> DataFrame:
    return user_play_stats(listen_log(spark, root))


def run_feedback_by_user(spark: SparkSession, root: str) -> DataFrame:
    return feedback_by_user(listen_log(spark, root))


def run_user_profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return user_profile_conflicts(listen_log(spark, root))


def run_user_level_history(spark: SparkSession, root: str) -> DataFrame:
    return user_level_history(listen_log(spark, root))


def run_level_changes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return level_changes_per_day(listen_log(spark, root))


def run_churned_users(spark: SparkSession, root: str) -> DataFrame:
    return churned_users(listen_log(spark, root))


def run_registration_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return registration_cohort_retention(listen_log(spark, root))


def run_listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    return listening_streaks(listen_log(spark, root))


def run_songplays_with_user(spark: SparkSession, root: str) -> DataFrame:
    events = staged_events(spark, root)
    return songplays_with_user(star.songplays(events, staged_songs(spark, root)), star.users(events))


def run_plan_periods(spark: SparkSession, root: str) -> DataFrame:
    return plan_periods(listen_log(spark, root))


def run_free_plan_survival(spark: SparkSession, root: str) -> DataFrame:
    return free_plan_survival(listen_log(spark, root))


# DuckDB statements over the view listen_log (UTC session).

_KNOWN = """known AS (SELECT *, CAST(trim(userId) AS INTEGER) AS uid FROM listen_log WHERE trim(userId) <> ''),
kd AS (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
  registration, sessionId, song, status, ts, userAgent, userId, uid FROM known)"""

USER_PLAY_STATS_SQL = "WITH " + _KNOWN + """
SELECT uid AS user_id, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT {'s': rtrim(song, ' '), 'a': rtrim(artist, ' ')}) FILTER (WHERE page = 'NextSong') AS tracks,
  count(DISTINCT sessionId) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts,
  (count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid')) / nullif(count(*) FILTER (WHERE page = 'NextSong'), 0) AS paid_share
FROM kd GROUP BY 1"""

FEEDBACK_BY_USER_SQL = "WITH " + _KNOWN + """
SELECT uid AS user_id, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Like') AS likes,
  count(*) FILTER (WHERE page = 'Dislike') AS dislikes, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds,
  count(*) FILTER (WHERE page = 'Add Friend') AS friend_adds,
  (count(*) FILTER (WHERE page = 'Like')) / nullif(count(*) FILTER (WHERE page IN ('Like', 'Dislike')), 0) AS like_share
FROM kd GROUP BY 1"""

USER_PROFILE_CONFLICTS_SQL = "WITH " + _KNOWN + """
SELECT uid AS user_id, count(DISTINCT {'f': firstName, 'l': lastName, 'g': gender}) AS profiles, count(*) AS events
FROM known GROUP BY 1 HAVING count(DISTINCT {'f': firstName, 'l': lastName, 'g': gender}) >= 2"""

_HISTORY = _KNOWN + """, u AS (SELECT DISTINCT uid, ts, sessionId, itemInSession, level FROM known),
o AS (SELECT *, lag(level) OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession, level) AS prev_level,
  row_number() OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession, level) AS rn FROM u),
starts AS (SELECT * FROM o WHERE rn = 1 OR level IS DISTINCT FROM prev_level)"""

USER_LEVEL_HISTORY_SQL = "WITH " + _HISTORY + """
SELECT uid AS user_id, level, ts AS valid_from,
  lead(ts) OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession, level) AS valid_to FROM starts"""

LEVEL_CHANGES_PER_DAY_SQL = "WITH " + _HISTORY + """
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day,
  count(*) FILTER (WHERE prev_level = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev_level = 'paid' AND level = 'free') AS downgrades,
  count(*) FILTER (WHERE NOT (prev_level = 'free' AND level = 'paid') AND NOT (prev_level = 'paid' AND level = 'free')) AS other_changes
FROM starts WHERE rn > 1 GROUP BY 1"""

CHURNED_USERS_SQL = "WITH " + _KNOWN + """, c AS (SELECT uid, min(ts) AS cancel_ts FROM kd WHERE page = 'Cancel Confirmed' GROUP BY 1),
cl AS (SELECT c.uid, c.cancel_ts, min(k.level) AS level FROM c JOIN kd k ON k.uid = c.uid AND k.ts = c.cancel_ts
  AND k.page = 'Cancel Confirmed' GROUP BY 1, 2)
SELECT cl.uid AS user_id, cl.cancel_ts, cl.level,
  count(*) FILTER (WHERE k.page = 'NextSong' AND k.ts < cl.cancel_ts) AS plays_before,
  count(*) FILTER (WHERE k.ts > cl.cancel_ts) AS events_after
FROM cl JOIN kd k ON k.uid = cl.uid GROUP BY 1, 2, 3"""

REGISTRATION_COHORT_RETENTION_SQL = "WITH " + _KNOWN + """, r AS (SELECT uid, min(registration) AS reg FROM known GROUP BY 1),
c AS (SELECT uid, strftime(make_timestamp(CAST(floor(reg) AS BIGINT) // 1000 * 1000000), '%Y-%m') AS cohort FROM r WHERE reg IS NOT NULL),
s AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY 1),
w AS (SELECT DISTINCT uid, CAST(isoyear(make_timestamp(ts // 1000 * 1000000)) AS INTEGER) AS iso_year,
  CAST(weekofyear(make_timestamp(ts // 1000 * 1000000)) AS INTEGER) AS week FROM known)
SELECT c.cohort, w.iso_year, w.week, count(*) AS active_users, s.cohort_users
FROM w JOIN c ON c.uid = w.uid JOIN s ON s.cohort = c.cohort GROUP BY 1, 2, 3, 5"""

LISTENING_STREAKS_SQL = """WITH d AS (SELECT DISTINCT CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId) AS INTEGER) END AS uid,
  CAST(make_timestamp(ts // 1000 * 1000000) AS DATE) AS day FROM listen_log WHERE page = 'NextSong'),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY uid ORDER BY day) AS INTEGER) AS grp FROM d),
s AS (SELECT uid, grp, min(day) AS st, max(day) AS en, count(*) AS len FROM g GROUP BY 1, 2)
SELECT uid AS user_id, CAST(arg_max(len, len * 100000 - (st - DATE '1970-01-01')) AS INTEGER) AS longest_streak,
  arg_max(st, len * 100000 - (st - DATE '1970-01-01')) AS streak_start, CAST(sum(len) AS INTEGER) AS play_days,
  CAST(arg_max(len, en) AS INTEGER) AS current_streak
FROM s GROUP BY 1"""

SONGPLAYS_WITH_USER_SQL = "WITH " + star.FACT_ROWS_SQL.replace("fact_rows AS", "f0 AS") + """,
fact_rows AS (SELECT CAST(row_number() OVER (ORDER BY sp_start_time, ((coalesce(sp_session_id, 0) % 16) + 16) % 16,
         sp_user_id NULLS FIRST, sp_level NULLS FIRST, sp_song_id NULLS FIRST, sp_artist_id NULLS FIRST,
         sp_session_id NULLS FIRST, sp_location NULLS FIRST, sp_user_agent NULLS FIRST) AS BIGINT) AS sp_songplay_id, * FROM f0),
users AS (""" + star.USERS_SQL + """)
SELECT f.sp_songplay_id, f.sp_start_time, f.sp_user_id, f.sp_level, f.sp_song_id, f.sp_artist_id, f.sp_session_id,
  u.first_name, u.last_name, u.gender
FROM fact_rows f JOIN users u ON CAST(f.sp_user_id AS INTEGER) = u.user_id AND f.sp_level = u.level"""

_PERIODS = """k AS (SELECT DISTINCT CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE) AS day,
  CAST(trim(userId) AS INTEGER) AS u, ts, sessionId, itemInSession, level FROM listen_log WHERE trim(userId) <> ''),
f AS (SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS n FROM k
  WINDOW w AS (PARTITION BY day, u ORDER BY ts, sessionId, itemInSession NULLS FIRST, level)),
r AS (SELECT *, sum(n) OVER (PARTITION BY day, u ORDER BY ts, sessionId, itemInSession NULLS FIRST, level) AS run FROM f),
p AS (SELECT day, u, run, level, min(ts) AS a, max(ts) AS b FROM r GROUP BY ALL)"""

PLAN_PERIODS_SQL = "WITH " + _PERIODS + " SELECT day AS delivery_day, u AS user_id, CAST(run AS INTEGER) AS period, level, a AS first_ts, b AS last_ts FROM p"

PLAN_PERIODS_OVERLAP_SQL = "WITH " + _PERIODS + """, q AS (SELECT *, row_number() OVER () AS id FROM p),
o AS (SELECT q.u, q.id, count(x.id) AS others, count(x.id) FILTER (WHERE x.level <> q.level) AS differ, min(greatest(q.a, x.a)) FILTER (WHERE x.id IS NOT NULL) AS t
  FROM q LEFT JOIN q x ON x.u = q.u AND x.id <> q.id AND x.a <= q.b AND x.b >= q.a GROUP BY 1, 2)
SELECT u AS user_id, count(*) AS periods, count(*) FILTER (WHERE others > 0) AS overlapping, count(*) FILTER (WHERE differ > 0) AS conflicting,
  min(t) AS first_overlap_ts FROM o GROUP BY 1 HAVING max(others) > 0"""

FREE_PLAN_SURVIVAL_SQL = "WITH " + _HISTORY + """, n AS (SELECT *, lead(ts) OVER w AS nts, lead(level) OVER w AS nl FROM starts
  WINDOW w AS (PARTITION BY uid ORDER BY ts, sessionId, itemInSession, level)),
l AS (SELECT uid, max(ts) AS last FROM known GROUP BY 1),
d AS (SELECT CAST((coalesce(nts, last) - ts) // 86400000 AS INTEGER) AS days, count(*) AS n, count(*) FILTER (WHERE nl = 'paid') AS up
  FROM n JOIN l USING (uid) WHERE rn = 1 AND level = 'free' GROUP BY 1),
r AS (SELECT *, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT days, at_risk, up AS upgrades, n - up AS departures, product(1 - up / at_risk) OVER (ORDER BY days) AS still_free FROM r"""
