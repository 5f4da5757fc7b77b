"""Models learned from listening behaviour with Spark MLlib.

* :func:`churn_prediction` scores each user's likelihood of confirming a
  cancellation with a logistic regression on per-user activity features.
* :func:`listener_segments` groups users by k-means on the same features.
* :func:`song_recommendations` learns user and song factors from implicit play
  counts (alternating least squares) and recommends catalog songs the user has
  not played.

Features are computed with grouped aggregations (one row per user); training
and scoring are distributed MLlib jobs. The cancellation pages themselves are
not features, so the label does not leak into the model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import non_blank, user_id_int
from encore.functions.time import utc_date
from encore.operators.keys import with_surrogate_key
from encore.operators.products import greatest_products
from encore.plans import star
from encore.plans.events import known_user_events, unique_events
from encore.session import materialize
from encore.sources.tables import listen_log, staged_events, staged_songs

CHURN_PAGE = "Cancel Confirmed"
SEGMENT_PARTITIONS = 64
FEATURES = [
    "events", "plays", "sessions", "active_days", "likes", "dislikes", "playlist_adds", "friend_adds",
    "adverts", "errors", "downgrade_visits", "upgrade_visits", "help_visits", "paid_share",
    "listening_hours", "span_days", "plays_per_session",
]
#: A user seen all the time has a span as long as the log, so up to its end longer than in any example to learn from.
CHURN_FEATURES = [x for x in FEATURES if x != "span_days"]


def user_features(log: DataFrame) -> DataFrame:
    """One row per identified user: activity features and ``churned`` (1.0 if a cancellation was confirmed).

    Events are first summed up for each session's days, so that a user's
    sessions and days are counted over few rows. Users who did nothing but cancel
    have no row.
    """
    ev = unique_events(log.where(non_blank("userId")), ["userId", "sessionId", "ts", "page", "level", "length"])
    ev = ev.withColumn("user_id", user_id_int("userId")).where(F.col("user_id").isNotNull())
    act = ~F.col("page").isin("Cancel", CHURN_PAGE)

    def n(*pages: str):
        return F.count(F.when(F.col("page").isin(*pages), 1))

    pages = {
        "plays": "NextSong", "likes": "Like", "dislikes": "Dislike", "playlist_adds": "Add to Playlist", "friend_adds": "Add Friend", "adverts": "Advert",
        "errors": "Error", "downgrade_visits": "Downgrade", "upgrade_visits": "Upgrade", "help_visits": "Help",
    }
    days = ev.groupBy("user_id", "sessionId", utc_date("ts").alias("day")).agg(
        F.count(F.when(act, 1)).alias("events"), *[n(page).alias(name) for name, page in pages.items()],
        F.count(F.when(act & (F.col("level") == "paid"), 1)).alias("paid"),
        F.sum(F.when(F.col("page") == "NextSong", F.col("length"))).alias("seconds"),
        F.min(F.when(act, F.col("ts"))).alias("first_ts"), F.max(F.when(act, F.col("ts"))).alias("last_ts"), n(CHURN_PAGE).alias("cancelled"))
    active = F.col("events") > 0
    users = days.groupBy("user_id").agg(
        F.sum("events").cast("double").alias("events"), *[F.sum(name).cast("double").alias(name) for name in pages],
        F.countDistinct(F.when(active, F.col("sessionId"))).cast("double").alias("sessions"),
        F.countDistinct(F.when(active, F.col("day"))).cast("double").alias("active_days"),
        F.try_divide(F.sum("paid"), F.sum("events")).alias("paid_share"),
        (F.coalesce(F.sum("seconds"), F.lit(0.0)) / 3600).alias("listening_hours"),
        ((F.max("last_ts") - F.min("first_ts")) / F.lit(86400000.0)).alias("span_days"),
        F.when(F.sum("cancelled") > 0, 1.0).otherwise(0.0).alias("churned"))
    return users.where(active).withColumn("plays_per_session", F.col("plays") / F.col("sessions")).select("user_id", *FEATURES, "churned")


def _holdout(user_id: str = "user_id", share: int = 2):
    """A fixed 20 % of users, chosen by a hash of the id, kept out of training."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(10)) < share


def churn_examples(log: DataFrame, label_days: int = 21) -> DataFrame:
    """Features of each user before the log's last ``label_days``, and whether a cancellation followed in them.

    Of a log shorter than twice that, the second half takes their place. Users
    who had cancelled before are left out. Nothing that happens in the label
    period enters the features.
    """
    first, last = log.agg(F.min("ts"), F.max("ts")).first()
    cut = max((last or 0) - label_days * 86_400_000, ((first or 0) + (last or 0)) // 2)
    before = user_features(log.where(F.col("ts") < cut)).where("churned = 0").drop("churned")
    gone = known_user_events(log.where((F.col("ts") >= cut) & (F.col("page") == CHURN_PAGE))).select("user_id").distinct()
    return before.join(gone.withColumn("churned", F.lit(1.0)), "user_id", "left").fillna(0.0, ["churned"])


def churn_scorer(examples: DataFrame, reg: float = 0.01, max_iter: int = 50) -> Callable[[DataFrame], DataFrame]:
    """Learn from the users of :func:`churn_examples` that are not held out; the result adds ``churn_probability`` to rows of features.

    Churned users are rare, so training rows are weighted by the inverse share
    of their class. Where all or none churned, everyone gets that share.
    """
    # One row per user, read once for each step of the training.
    train = materialize(examples.where(~_holdout()))
    rate = train.agg(F.avg("churned")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return lambda users: users.withColumn("churn_probability", F.lit(rate))
    weight = F.when(F.col("churned") == 1.0, 0.5 / rate).otherwise(0.5 / (1.0 - rate))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", weightCol="w", regParam=reg, maxIter=max_iter),
    ])
    model = pipe.fit(train.withColumn("w", weight))
    return lambda users: model.transform(users).withColumn("churn_probability", F.element_at(vector_to_array(F.col("probability")), 2))


def churn_prediction(log: DataFrame, reg: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Per user of the log: whether they cancelled in it, whether they were held out of training, and the predicted churn probability.

    The model learns from :func:`churn_examples`; every user is then scored by
    what they did up to the end of the log.
    """
    score = churn_scorer(churn_examples(log), reg, max_iter)
    return score(user_features(log)).select("user_id", F.col("churned").cast("int").alias("churned"), _holdout().alias("held_out"), "churn_probability")


def listener_segments(log: DataFrame, k: int = 4, max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Per user: a listening segment from k-means on scaled, log-damped activity features.

    Segments are numbered by their users' mean plays, fewest first.
    """
    data = materialize(user_features(log))  # one row per user, read in every round
    damped = data.select("user_id", *[F.log1p(F.col(c)).alias(c) for c in FEATURES])
    # k-means chooses its first centres partition by partition; the same layout everywhere keeps the segments repeatable.
    damped = damped.repartition(SEGMENT_PARTITIONS, "user_id").sortWithinPartitions("user_id")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, maxIter=max_iter, seed=seed),
    ])
    model = pipe.fit(damped)
    seg = model.transform(damped).select("user_id", "segment")
    seg = seg.join(data.select("user_id", "plays", "sessions", "active_days", "paid_share"), "user_id")
    # k rows
    order = seg.groupBy("segment").agg(F.avg("plays").alias("mean")).select("segment", (F.row_number().over(Window.orderBy("mean", "segment")) - 1).alias("number"))
    return seg.join(F.broadcast(order), "segment").select("user_id", F.col("number").alias("segment"), "plays", "sessions", "active_days", "paid_share")


def song_recommendations(songplays: DataFrame, song: DataFrame, k: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """Per user: the ``k`` highest-scored catalog songs the user has not played, ranked 1..k.

    Song ids get dense integer indices from a distributed sort. Every user is
    scored against every song that anyone played, and the songs they played
    themselves are left out before the best are chosen, so the cut is exact.
    """
    plays = songplays.where(F.col("sp_song_id").isNotNull()).select(
        F.col("sp_user_id").cast("int").alias("user_id"), F.col("sp_song_id").alias("song_id"))
    counts = plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))
    catalog = song.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    index = with_surrogate_key(catalog, "item", ["song_id"], -1).select("song_id", F.col("item").cast("int").alias("item"))
    ratings = materialize(counts.join(index, "song_id").select("user_id", "item", "plays"))
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(ratings)
    users, items = (x.select("id", F.col("features").alias("vector")) for x in (model.userFactors, model.itemFactors))
    recs = greatest_products(users, items, ratings.select(F.col("user_id").alias("left"), F.col("item").alias("right")), k)
    w = Window.partitionBy("left").orderBy(F.col("product").desc(), F.col("right"))
    top = recs.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(index, F.col("right") == F.col("item")).select(F.col("left").alias("user_id"), "rank", "song_id", F.col("product").alias("score"))


def run_churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    return churn_prediction(listen_log(spark, root))


def run_listener_segments(spark: SparkSession, root: str) -> DataFrame:
    return listener_segments(listen_log(spark, root))


def run_song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    events, songs = staged_events(spark, root), staged_songs(spark, root)
    return song_recommendations(star.songplay_rows(events, songs), star.song(songs))
