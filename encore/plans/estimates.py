"""Bounded-error estimates with mergeable sketches.

Distinct counts per day use HyperLogLog++ (``approx_count_distinct``), those per
song HyperLogLog sketches that grow with their users (``hll_sketch_agg``), and
quantiles Spark's Greenwald-Khanna summary (``percentile_approx``). All are
computed as partial sketches per task and merged after the shuffle, so memory
per group is bounded whatever the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import rtrim_spaces
from encore.functions.time import utc_date
from encore.operators.totals import with_total
from encore.plans import star
from encore.plans.events import known_user_events, unique_plays
from encore.plans.sessions import session_summary
from encore.sources.tables import listen_log, staged_events, staged_songs


def approx_distinct_listeners_per_song(songplays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact fact rows and estimated distinct listeners per played song id (relative sd ``rsd``).

    Most songs have few listeners, and a sketch of few users is small. Sketches
    of full size for every song would not fit a task's memory.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # the error of 2^k registers is 1.04 / sqrt(2^k)
    return songplays.where(F.col("sp_song_id").isNotNull()).groupBy(F.col("sp_song_id").alias("song_id")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sp_user_id", lg_k)), F.lit(0)).alias("listeners"), F.count(F.lit(1)).alias("plays"))


def approx_daily_active_users(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact identified events and estimated distinct users per UTC day."""
    ev = known_user_events(log)
    return ev.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("active_users"))


def approx_session_length_quantiles(log: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Session duration quantiles with rank error about ``1/accuracy``, and the exact session count."""
    durations = session_summary(log).select("duration_ms")
    agg = durations.agg(F.percentile_approx("duration_ms", list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("sessions"))
    return agg.select(F.posexplode("_v").alias("_i", "duration_ms"), "sessions").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("duration_ms").cast("bigint"), "sessions")


def approx_top_songs(log: DataFrame, support: float = 0.01) -> DataFrame:
    """Tracks with at least ``support`` of all plays, with their play counts and the total.

    Counts per track are aggregated per task before the shuffle (the map side
    holds one counter per distinct track it sees), which gives exact counts,
    well inside the allowed error, at the cost of one aggregation.
    """
    plays = unique_plays(log).select(rtrim_spaces("song").alias("song"), rtrim_spaces("artist").alias("artist"))
    counted = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("est_plays"))
    j = with_total(counted, "est_plays", "total_plays")
    return j.where(F.col("est_plays") >= F.lit(support) * F.col("total_plays")).select(
        "song", "artist", "est_plays", F.col("total_plays").cast("bigint"))


def run_approx_distinct_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_listeners_per_song(star.songplay_rows(staged_events(spark, root), staged_songs(spark, root)))


def run_approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_users(listen_log(spark, root))


def run_approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_session_length_quantiles(listen_log(spark, root))


def run_approx_top_songs(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_songs(listen_log(spark, root))
