"""Listening data for analysts outside the company: pseudonyms for users, and no rare traits."""

from __future__ import annotations

import hmac
import secrets
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import non_blank, region_code, rtrim_spaces, user_id_int
from encore.functions.time import utc_date
from encore.plans.events import unique_plays
from encore.session import materialize, scratch_location
from encore.sources.tables import listen_log

# The pseudonym helper runs on Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pseudonym(user: Column | str, secret: bytes) -> Column:
    """A keyed hash of each user id. The secret stays out of query plans and event logs."""

    @F.arrow_udf("string")
    def keyed(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else hmac.digest(secret, str(x).encode(), "sha256").hex() for x in ids.to_pylist()], pa.string())

    return keyed(user)


def common_traits(listeners: DataFrame, k: int) -> DataFrame:
    """Blank the region, then the gender, of listeners whose (gender, region) fewer than ``k`` share; drop those left over."""

    def with_share(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy(F.col("gender").alias("_g"), F.col("region").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
        return rows.join(sizes, F.col("gender").eqNullSafe(F.col("_g")) & F.col("region").eqNullSafe(F.col("_r"))).drop("_g", "_r")

    for trait in ("region", "gender"):
        listeners = with_share(listeners).withColumn(trait, F.when(F.col("_n") >= k, F.col(trait))).drop("_n")
    return with_share(listeners).where(F.col("_n") >= k).drop("_n")


def shareable_plays(log: DataFrame, k: int = 5, secret: bytes | None = None) -> DataFrame:
    """Plays per listener, day, song and artist, without user ids and without traits that fewer than ``k`` listeners share.

    A listener's gender and region are the smallest of their plays. The same
    ``secret`` gives the same pseudonyms in every export; without one they are
    new each time, and nobody can trace them back.
    """
    plays = unique_plays(log).where(non_blank("userId")).withColumn("_user", user_id_int("userId")).where(F.col("_user").isNotNull())
    # Plays are counted before they meet their listener's traits, which are one row per listener.
    counted = materialize(plays.groupBy("_user", utc_date("ts").alias("day"), rtrim_spaces("song").alias("song"), rtrim_spaces("artist").alias("artist")).agg(
        F.count(F.lit(1)).alias("plays"), F.min("gender").alias("_gender"), F.min(region_code("location")).alias("_region")))
    traits = materialize(counted.groupBy("_user").agg(F.min("_gender").alias("gender"), F.min("_region").alias("region")))
    named = common_traits(traits, k).withColumn("listener", pseudonym("_user", secret or secrets.token_bytes(32)))
    return counted.join(named, "_user").select("listener", "day", "song", "artist", "plays", "gender", "region")


def run_shareable_plays(spark: SparkSession, root: str) -> DataFrame:
    """Write the export to a new folder and read it back."""
    path = scratch_location(spark, "shareable-plays")
    # Rows come out in no order that follows the user ids.
    shareable_plays(listen_log(spark, root)).repartitionByRange("listener").sortWithinPartitions("listener", "day").write.parquet(path)
    return spark.read.parquet(path)


#: The same rows with user ids in the place of pseudonyms.
SHAREABLE_PLAYS_SQL = """WITH p AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_log WHERE page = 'NextSong' AND trim(userId, ' ') <> ''),
u AS (SELECT CAST(trim(userId) AS INTEGER) AS listener, CAST(make_timestamp(ts // 1000 * 1000000) AS DATE) AS day, rtrim(song, ' ') AS song,
  rtrim(artist, ' ') AS artist, gender, CASE WHEN contains(location, ', ') THEN regexp_extract(location, '.*, (.*)$', 1) END AS region FROM p),
a AS (SELECT listener, min(gender) AS gender, min(region) AS region FROM u GROUP BY 1),
b AS (SELECT listener, gender, CASE WHEN count(*) OVER (PARTITION BY gender, region) >= 5 THEN region END AS region FROM a),
c AS (SELECT listener, CASE WHEN count(*) OVER (PARTITION BY gender, region) >= 5 THEN gender END AS gender, region FROM b),
d AS (SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY gender, region) >= 5)
SELECT listener, day, song, artist, count(*) AS plays, any_value(d.gender) AS gender, any_value(d.region) AS region
FROM (SELECT listener, day, song, artist FROM u) JOIN d USING (listener) GROUP BY 1, 2, 3, 4"""
