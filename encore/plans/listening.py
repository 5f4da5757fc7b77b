"""Listening reports over the delivered event log.

Unless a report says otherwise, plays are events on the ``NextSong`` page with
exact repeats counted once (see :mod:`encore.plans.events`), users are userId
read as an integer, and days, hours and weeks are taken in UTC from ``ts``.

Every report is a grouped aggregation: Spark aggregates each task's rows
before the shuffle, so a heavy user or a popular song adds work to many tasks
rather than one. Shares divide by a single-row total attached by
:func:`encore.operators.totals.with_total`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import region_code, rtrim_spaces, unquote, user_id_int
from encore.functions.time import from_epoch_millis, iso_week, iso_year, utc_date, utc_hour, week_start, weekday_sunday0
from encore.operators.ranking import competition_rank, top_per_group, top_rows
from encore.operators.totals import share, with_total
from encore.plans.events import known_user_events, unique_events, unique_plays
from encore.sources.tables import listen_log


def _user():
    return user_id_int("userId")


def _plays_with_track(log: DataFrame) -> DataFrame:
    return unique_plays(log).select("*", rtrim_spaces("song").alias("t_song"), rtrim_spaces("artist").alias("t_artist"))


def top_songs(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks (song, artist), names trimmed of trailing spaces."""
    counted = _plays_with_track(log).groupBy(F.col("t_song").alias("song"), F.col("t_artist").alias("artist")).agg(
        F.count(F.lit(1)).alias("plays"))
    return top_rows(counted, ["song", "artist"], "plays", k, rank="rank").select("rank", "song", "artist", "plays")


def top_artists(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artist names with their distinct listeners."""
    plays = _plays_with_track(log).where(F.col("t_artist").isNotNull())
    counted = plays.groupBy(F.col("t_artist").alias("artist")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(_user()).alias("listeners"))
    return top_rows(counted, ["artist"], "plays", k, rank="rank").select("rank", "artist", "plays", "listeners")


def plays_per_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day with each hour's share of all plays."""
    counted = unique_plays(log, ["ts"]).groupBy(utc_hour("ts").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    return with_total(counted, "plays", "_all").select("hour", "plays", share("plays", "_all").alias("share"))


def plays_per_weekday(log: DataFrame) -> DataFrame:
    """Plays and listeners per UTC weekday, Sunday 0 to Saturday 6."""
    return unique_plays(log).groupBy(weekday_sunday0(from_epoch_millis("ts")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(_user()).alias("listeners"))


def daily_plays(log: DataFrame) -> DataFrame:
    """Plays, listeners, paid plays and listening seconds per UTC day."""
    return daily_totals(unique_plays(log, ["ts", "userId", "level", "length"]))


def daily_totals(plays: DataFrame) -> DataFrame:
    """:func:`daily_plays` of plays without repeats."""
    return plays.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_user()).alias("listeners"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
        F.sum("length").alias("listening_seconds"),
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct identified users per UTC day, and those seen on each plan."""
    # One row per user and day first, so that no event is copied for each of the distinct counts.
    seen = known_user_events(log).groupBy(utc_date("ts").alias("day"), "user_id").agg(
        F.bool_or(F.col("level") == "paid").alias("paid"), F.bool_or(F.col("level") == "free").alias("free"))
    return seen.groupBy("day").agg(
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("paid") & F.col("user_id").isNotNull()).alias("paid_users"),
        F.count_if(F.col("free") & F.col("user_id").isNotNull()).alias("free_users"),
    )


def weekly_active_users(log: DataFrame) -> DataFrame:
    """Distinct active and listening users per ISO week (with its ISO year)."""
    ev = known_user_events(log).withColumn("_d", utc_date("ts"))
    seen = ev.groupBy(iso_year(F.col("_d")).alias("iso_year"), iso_week(F.col("_d")).alias("week"), "user_id").agg(
        F.bool_or(F.col("page") == "NextSong").alias("listened"))
    return seen.groupBy("iso_year", "week").agg(
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("listened") & F.col("user_id").isNotNull()).alias("listening_users"),
    )


def plays_by_level(log: DataFrame) -> DataFrame:
    """Plays, listeners and listening time per plan; users on both plans count under both."""
    agg = unique_plays(log).groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_user()).alias("listeners"),
        F.sum("length").alias("listening_seconds"),
    )
    return agg.select("level", "plays", "listeners", share("plays", "listeners").alias("plays_per_listener"),
                      "listening_seconds")


def listening_time_per_user(log: DataFrame) -> DataFrame:
    """Plays and summed track length per user and UTC day."""
    return unique_plays(log).groupBy(_user().alias("user_id"), utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listening_seconds"),
    )


def plays_by_state(log: DataFrame) -> DataFrame:
    """Plays and listeners per region code (text after the last ', ' of the location)."""
    return unique_plays(log).groupBy(region_code("location").alias("region")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(_user()).alias("listeners"))


def plays_by_user_agent(log: DataFrame) -> DataFrame:
    """Plays and listeners per client agent, one pair of enclosing quotes removed."""
    return unique_plays(log).groupBy(unquote("userAgent").alias("agent")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(_user()).alias("listeners"))


def status_by_page(log: DataFrame) -> DataFrame:
    """Events per (page, method, status) and their share of the page's events."""
    counted = unique_events(log).groupBy("page", "method", "status").agg(F.count(F.lit(1)).alias("events"))
    # The window runs over aggregated rows: one per method and status of a page.
    page_total = F.sum("events").over(Window.partitionBy("page"))
    return counted.select("page", "method", "status", "events", (F.col("events") / page_total).alias("share"))


def advert_impressions(log: DataFrame) -> DataFrame:
    """Advert impressions, distinct viewers and plays per (UTC day, plan) with impressions."""
    ev = unique_events(log.where(F.col("page").isin("Advert", "NextSong")), ["page", "ts", "level", "userId"])
    is_ad = F.col("page") == "Advert"
    agg = ev.groupBy(utc_date("ts").alias("day"), "level").agg(
        F.count(F.when(is_ad, 1)).alias("impressions"),
        F.countDistinct(F.when(is_ad, _user())).alias("viewers"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
    )
    return agg.where(F.col("impressions") > 0)


def top_songs_per_day(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played tracks of each UTC day, ranked 1..k."""
    counted = _plays_with_track(log).groupBy(
        utc_date("ts").alias("day"), F.col("t_song").alias("song"), F.col("t_artist").alias("artist")
    ).agg(F.count(F.lit(1)).alias("plays"))
    return top_per_group(counted, ["day"], ["song", "artist"], "plays", k).select("day", "rank", "song", "artist", "plays")


def artist_weekly_rank(log: DataFrame) -> DataFrame:
    """Artist ranks by plays in each ISO week, with the rank in the previous week.

    Tied artists share a rank. Ranks come from a per-week histogram of play
    counts, so no task holds all of a week's artists.
    """
    plays = _plays_with_track(log).where(F.col("t_artist").isNotNull()).withColumn("_d", utc_date("ts"))
    counted = plays.groupBy(
        week_start(F.col("_d")).alias("week_start"), F.col("t_artist").alias("artist")
    ).agg(F.count(F.lit(1)).alias("plays"))
    ranked = competition_rank(counted, ["week_start"], "plays")
    prev = ranked.select(F.date_add("week_start", 7).alias("week_start"), "artist", F.col("rank").alias("prev_rank"))
    out = ranked.join(prev, ["week_start", "artist"], "left")
    return out.select(iso_year(F.col("week_start")).alias("iso_year"), iso_week(F.col("week_start")).alias("week"),
                      "artist", "plays", "rank", "prev_rank")


def heavy_listeners(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users whose plays are at least ``min_share`` of all plays, with their busiest clock hour."""
    plays = unique_plays(log).withColumn("user_id", _user()).withColumn("_hour", F.floor(F.col("ts") / F.lit(3600000)))
    per_hour = plays.groupBy("user_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_hour.groupBy("user_id").agg(F.sum("_n").alias("plays"), F.max("_n").alias("max_hour_plays"))
    sessions = plays.groupBy("user_id").agg(F.countDistinct("sessionId").alias("sessions"))
    totals = with_total(per_user, "plays", "_all").withColumn("share", share("plays", "_all"))
    heavy = totals.where(F.col("share") >= F.lit(min_share))
    return heavy.join(sessions, "user_id").select(
        "user_id", F.col("plays").cast("bigint"), "share", F.col("max_hour_plays").cast("bigint"), "sessions")


def listening_time_by_region_hour(log: DataFrame) -> DataFrame:
    """Plays and listening seconds per region code and UTC hour of the day; plays without a region are a group of their own."""
    return unique_plays(log, ["location", "ts", "length"]).groupBy(region_code("location").alias("region"), utc_hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("listening_seconds"))


def _month():
    return F.date_format(from_epoch_millis("ts"), "yyyy-MM").alias("month")


def play_cube(log: DataFrame) -> DataFrame:
    """Plays, listeners and tracks for every combination of month, region and plan, with all subtotals.

    ``by_month``, ``by_region`` and ``by_level`` tell a subtotal from plays
    whose own region is null. Plays are counted, and users and tracks made
    distinct, per full combination first; only those few rows are copied for
    the eight levels of totals.
    """
    axes = ["month", "region", "level"]
    track = F.struct(rtrim_spaces("song").alias("s"), rtrim_spaces("artist").alias("a"))
    plays = unique_plays(log).select(_month(), region_code("location").alias("region"), "level", _user().alias("user_id"), track.alias("track"))

    def totals(rows: DataFrame, name: str, measure) -> DataFrame:
        seen = [(F.grouping(x) == 0).alias(f"by_{x}") for x in axes]
        zeros = [F.lit(0).cast("bigint").alias(x) for x in ("plays", "listeners", "tracks")]
        found = rows.cube(*axes).agg(*seen, measure.alias("_n"))
        return found.select(*[f"by_{x}" for x in axes], *axes, *[F.col("_n").alias(name) if x == name else z for x, z in zip(("plays", "listeners", "tracks"), zeros)])

    counted = totals(plays.groupBy(*axes).agg(F.count(F.lit(1)).alias("n")), "plays", F.sum("n"))
    listeners = totals(plays.select(*axes, "user_id").distinct(), "listeners", F.countDistinct("user_id"))
    tracks = totals(plays.select(*axes, "track").distinct(), "tracks", F.countDistinct("track"))
    # An empty input would still give a grand total of 0.
    return counted.unionByName(listeners).unionByName(tracks).groupBy(*[f"by_{x}" for x in axes], *axes).agg(
        *[F.sum(x).alias(x) for x in ("plays", "listeners", "tracks")]).where(F.col("plays") > 0)


def artist_payout_shares(log: DataFrame) -> DataFrame:
    """Each artist's share of a month's payout: by all plays, and with an equal part for every listener."""
    plays = known_user_events(log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull()), distinct=True)
    heard = plays.where(F.col("user_id").isNotNull()).groupBy(_month(), "user_id", rtrim_spaces("artist").alias("artist")).agg(F.count(F.lit(1)).alias("n"))
    per_listener = heard.groupBy("month", "user_id").agg(F.sum("n").alias("_own"))
    per_month = per_listener.groupBy("month").agg(F.sum("_own").alias("_all"), F.count(F.lit(1)).alias("_listeners"))
    artists = heard.join(per_listener, ["month", "user_id"]).groupBy("month", "artist").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum(F.col("n") / F.col("_own")).alias("_parts"))
    return artists.join(per_month, "month").select("month", "artist", "plays", "listeners", share("plays", "_all").alias("play_share"),
                                                   share("_parts", "_listeners").alias("listener_share"))


# Runners over a data folder.

def run_top_songs(spark: SparkSession, root: str) -> DataFrame:
    return top_songs(listen_log(spark, root))


def run_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return top_artists(listen_log(spark, root))


def run_plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return plays_per_hour(listen_log(spark, root))


def run_plays_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return plays_per_weekday(listen_log(spark, root))


def run_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    return daily_plays(listen_log(spark, root))


def run_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(listen_log(spark, root))


def run_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return weekly_active_users(listen_log(spark, root))


def run_plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_level(listen_log(spark, root))


def run_listening_time_per_user(spark: SparkSession, root: str) -> DataFrame:
    return listening_time_per_user(listen_log(spark, root))


def run_plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_state(listen_log(spark, root))


def run_plays_by_user_agent(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_user_agent(listen_log(spark, root))


def run_status_by_page(spark: SparkSession, root: str) -> DataFrame:
    return status_by_page(listen_log(spark, root))


def run_advert_impressions(spark: SparkSession, root: str) -> DataFrame:
    return advert_impressions(listen_log(spark, root))


def run_top_songs_per_day(spark: SparkSession, root: str) -> DataFrame:
    return top_songs_per_day(listen_log(spark, root))


def run_artist_weekly_rank(spark: SparkSession, root: str) -> DataFrame:
    return artist_weekly_rank(listen_log(spark, root))


def run_heavy_listeners(spark: SparkSession, root: str) -> DataFrame:
    return heavy_listeners(listen_log(spark, root))


def run_listening_time_by_region_hour(spark: SparkSession, root: str) -> DataFrame:
    return listening_time_by_region_hour(listen_log(spark, root))


def run_play_cube(spark: SparkSession, root: str) -> DataFrame:
    return play_cube(listen_log(spark, root))


def run_artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    return artist_payout_shares(listen_log(spark, root))


# DuckDB statements of the same reports over the view listen_log (UTC session).

_EV = """ev AS (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
  method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_log)"""
_PLAYS = _EV + """, plays AS (SELECT *, rtrim(song, ' ') AS t_song, rtrim(artist, ' ') AS t_artist,
  CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId) AS INTEGER) END AS uid,
  make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS t
  FROM ev WHERE page = 'NextSong')"""
_KNOWN = """known AS (SELECT *, CAST(trim(userId) AS INTEGER) AS uid,
  make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS t FROM listen_log WHERE trim(userId) <> '')"""

TOP_SONGS_SQL = "WITH " + _PLAYS + """, c AS (SELECT t_song AS song, t_artist AS artist, count(*) AS plays FROM plays GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST) AS INTEGER) AS rank,
  song, artist, plays FROM c ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST LIMIT 10"""

TOP_ARTISTS_SQL = "WITH " + _PLAYS + """, c AS (SELECT t_artist AS artist, count(*) AS plays, count(DISTINCT uid) AS listeners
  FROM plays WHERE t_artist IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, listeners
FROM c ORDER BY plays DESC, artist LIMIT 10"""

PLAYS_PER_HOUR_SQL = "WITH " + _PLAYS + """, c AS (SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays FROM plays GROUP BY 1)
SELECT hour, plays, plays / sum(plays) OVER () AS share FROM c"""

PLAYS_PER_WEEKDAY_SQL = "WITH " + _PLAYS + """
SELECT CAST(dayofweek(t) AS INTEGER) AS weekday, count(*) AS plays, count(DISTINCT uid) AS listeners FROM plays GROUP BY 1"""

DAILY_PLAYS_SQL = "WITH " + _PLAYS + """
SELECT CAST(t AS DATE) AS day, count(*) AS plays, count(DISTINCT uid) AS listeners,
  count(*) FILTER (WHERE level = 'paid') AS paid_plays, sum(length) AS listening_seconds FROM plays GROUP BY 1"""

DAILY_ACTIVE_USERS_SQL = "WITH " + _KNOWN + """
SELECT CAST(t AS DATE) AS day, count(DISTINCT uid) AS active_users,
  count(DISTINCT uid) FILTER (WHERE level = 'paid') AS paid_users,
  count(DISTINCT uid) FILTER (WHERE level = 'free') AS free_users FROM known GROUP BY 1"""

WEEKLY_ACTIVE_USERS_SQL = "WITH " + _KNOWN + """
SELECT CAST(isoyear(t) AS INTEGER) AS iso_year, CAST(weekofyear(t) AS INTEGER) AS week, count(DISTINCT uid) AS active_users,
  count(DISTINCT uid) FILTER (WHERE page = 'NextSong') AS listening_users FROM known GROUP BY 1, 2"""

PLAYS_BY_LEVEL_SQL = "WITH " + _PLAYS + """
SELECT level, count(*) AS plays, count(DISTINCT uid) AS listeners,
  count(*) / nullif(count(DISTINCT uid), 0) AS plays_per_listener, sum(length) AS listening_seconds FROM plays GROUP BY 1"""

LISTENING_TIME_PER_USER_SQL = "WITH " + _PLAYS + """
SELECT uid AS user_id, CAST(t AS DATE) AS day, count(*) AS plays, coalesce(sum(length), 0.0) AS listening_seconds
FROM plays GROUP BY 1, 2"""

PLAYS_BY_STATE_SQL = "WITH " + _PLAYS + """
SELECT CASE WHEN contains(location, ', ') THEN regexp_extract(location, '.*, (.*)$', 1) END AS region,
  count(*) AS plays, count(DISTINCT uid) AS listeners FROM plays GROUP BY 1"""

PLAYS_BY_USER_AGENT_SQL = "WITH " + _PLAYS + """
SELECT CASE WHEN length(userAgent) >= 2 AND starts_with(userAgent, '"') AND ends_with(userAgent, '"')
  THEN substring(userAgent, 2, length(userAgent) - 2) ELSE userAgent END AS agent,
  count(*) AS plays, count(DISTINCT uid) AS listeners FROM plays GROUP BY 1"""

STATUS_BY_PAGE_SQL = "WITH " + _EV + """, c AS (SELECT page, method, status, count(*) AS events FROM ev GROUP BY 1, 2, 3)
SELECT page, method, status, events, events / sum(events) OVER (PARTITION BY page) AS share FROM c"""

ADVERT_IMPRESSIONS_SQL = "WITH " + _PLAYS.replace("WHERE page = 'NextSong'", "WHERE page IN ('Advert', 'NextSong')") + """
SELECT CAST(t AS DATE) AS day, level, count(*) FILTER (WHERE page = 'Advert') AS impressions,
  count(DISTINCT uid) FILTER (WHERE page = 'Advert') AS viewers, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM plays GROUP BY 1, 2 HAVING count(*) FILTER (WHERE page = 'Advert') > 0"""

TOP_SONGS_PER_DAY_SQL = "WITH " + _PLAYS + """, c AS (SELECT CAST(t AS DATE) AS day, t_song AS song, t_artist AS artist,
  count(*) AS plays FROM plays GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT day, rank, song, artist, plays FROM r WHERE rank <= 3"""

ARTIST_WEEKLY_RANK_SQL = "WITH " + _PLAYS + """, c AS (SELECT CAST(date_trunc('week', t) AS DATE) AS ws, t_artist AS artist,
  count(*) AS plays FROM plays WHERE t_artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY ws ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT CAST(isoyear(r.ws) AS INTEGER) AS iso_year, CAST(weekofyear(r.ws) AS INTEGER) AS week, r.artist, r.plays, r.rank,
  p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.artist = r.artist AND p.ws = r.ws - INTERVAL 7 DAY"""

HEAVY_LISTENERS_SQL = "WITH " + _PLAYS + """, u AS (SELECT uid, count(*) AS plays, count(DISTINCT sessionId) AS sessions FROM plays GROUP BY 1),
h AS (SELECT uid, max(n) AS max_hour_plays FROM (SELECT uid, ts // 3600000 AS hr, count(*) AS n FROM plays GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT u.*, u.plays / sum(u.plays) OVER () AS share FROM u)
SELECT s.uid AS user_id, s.plays, s.share, h.max_hour_plays, s.sessions
FROM s JOIN h ON h.uid IS NOT DISTINCT FROM s.uid WHERE s.share >= 0.01"""

_REGION = "CASE WHEN contains(location, ', ') THEN regexp_extract(location, '.*, (.*)$', 1) END"

LISTENING_TIME_BY_REGION_HOUR_SQL = "WITH " + _PLAYS + f"""
SELECT {_REGION} AS region, CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays, coalesce(sum(length), 0.0) AS listening_seconds
FROM plays GROUP BY 1, 2"""

PLAY_CUBE_SQL = "WITH " + _PLAYS + f""", p AS (SELECT strftime(t, '%Y-%m') AS month, {_REGION} AS region, level, uid,
  {{'s': t_song, 'a': t_artist}} AS track FROM plays)
SELECT grouping(month) = 0 AS by_month, grouping(region) = 0 AS by_region, grouping(level) = 0 AS by_level, month, region, level,
  count(*) AS plays, count(DISTINCT uid) AS listeners, count(DISTINCT track) AS tracks FROM p GROUP BY CUBE (month, region, level)"""

ARTIST_PAYOUT_SHARES_SQL = "WITH " + _PLAYS + """, p AS (SELECT strftime(t, '%Y-%m') AS month, uid, t_artist AS artist FROM plays
  WHERE trim(userId) <> '' AND artist IS NOT NULL),
c AS (SELECT month, uid, artist, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY month, uid) AS part FROM c),
l AS (SELECT month, count(DISTINCT uid) AS listeners, sum(n) AS plays FROM c GROUP BY 1)
SELECT s.month, s.artist, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(n) / any_value(l.plays) AS play_share,
  sum(part) / any_value(l.listeners) AS listener_share FROM s JOIN l ON l.month = s.month GROUP BY 1, 2"""
