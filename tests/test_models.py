"""Model jobs: held-out ranking quality for churn, stable segments, and recommendations that respect play history."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from encore.plans import models, star
from encore.schemas import LOGDATA
from encore.sources.tables import listen_log, staged_events, staged_songs


def _auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_churn_scores_every_user(spark, sf001):
    log = listen_log(spark, sf001)
    last = log.agg(F.max("ts")).first()[0]
    for part in (log, log.where(F.col("ts") > last - 10 * 86_400_000)):  # the second is shorter than the label period
        rows = models.churn_prediction(part).collect()
        assert {r.user_id for r in rows} == {r.user_id for r in models.user_features(part).select("user_id").collect()}
        assert len(rows) == len({r.user_id for r in rows})
        assert all(0.0 <= r.churn_probability <= 1.0 for r in rows) and any(r.churned for r in rows)


def test_churn_of_held_out_users_is_learned(spark):
    """A log made up here, in which those who cancel in the last days disliked many songs before."""
    day, rows = 86_400_000, []
    for user in range(1, 301):
        leaves = user % 3 == 0
        pages = ["NextSong"] * (10 + user % 7) + ["Dislike"] * (4 * leaves + user % 4)
        rows += [(str(user), "free", page, user, k, k * day) for k, page in enumerate(pages)]
        rows += [(str(user), "free", "Cancel Confirmed" if leaves else "Home", user, 99, 60 * day + user)]
    log = spark.createDataFrame(rows, "userId string, level string, page string, sessionId bigint, itemInSession bigint, ts bigint")
    for field in LOGDATA.fields:
        if field.name not in log.columns:
            log = log.withColumn(field.name, F.lit(None).cast(field.dataType))
    held = [(r.churned, r.churn_probability) for r in models.churn_prediction(log).collect() if r.held_out]
    assert len(held) > 30 and _auc(held) > 0.8


def test_features_are_computed_from_short_rows(spark, sf0001):
    """Repeated events are left out without dealing out whole ones."""
    plan = models.user_features(listen_log(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^\n]*userAgent", plan)


def test_segments_cover_users_and_repeat(spark, sf001):
    a = models.run_listener_segments(spark, sf001)
    b = models.run_listener_segments(spark, sf001)
    assert a.count() == models.user_features(listen_log(spark, sf001)).count()
    assert {r.segment for r in a.collect()} <= set(range(4))
    assert a.select("user_id", "segment").exceptAll(b.select("user_id", "segment")).count() == 0


def test_recommendations_are_unplayed_catalog_songs(spark, sf001):
    recs = models.run_song_recommendations(spark, sf001)
    facts = star.songplay_rows(staged_events(spark, sf001), staged_songs(spark, sf001))
    played = facts.where(F.col("sp_song_id").isNotNull()).select(
        F.col("sp_user_id").cast("int").alias("user_id"), F.col("sp_song_id").alias("song_id")).distinct()
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    catalog = staged_songs(spark, sf001).select("song_id").distinct()
    assert recs.join(catalog, "song_id", "left_anti").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per_user.where((F.col("n") != 10) | (F.col("r") != 10)).count() == 0


def test_greatest_products_of_many_blocks(spark, monkeypatch):
    """Blocks of a few vectors each, made up here, give the same as all products at once."""
    import numpy as np

    from encore.operators import products

    for name, size in {"LEFT_BLOCK": 20, "RIGHT_BLOCK": 60, "LEFT_ROWS": 7, "RIGHT_ROWS": 11}.items():
        monkeypatch.setattr(products, name, size)
    random = np.random.default_rng(3)
    x, y = random.random((50, 4), np.float32), (random.random((200, 4)) * random.random((200, 1)) ** 3).astype(np.float32)
    skip = sorted({(int(a), int(b)) for a, b in zip(random.integers(0, 50, 900), random.integers(0, 200, 900))} | {(0, b) for b in range(197)})
    left, right = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id int, vector array<float>") for m in (x, y))
    found = products.greatest_products(left, right, spark.createDataFrame(skip, "left int, right int"), 5).collect()
    scores = x @ y.T
    scores[tuple(np.array(skip).T)] = -1
    want = {(a, int(b)) for a in range(50) for b in np.argsort(-scores[a])[:5] if scores[a, b] >= 0}
    assert {(r.left, r.right) for r in found} == want and len(found) == len(want) == 248


def test_ratings_are_computed_once(spark, sf0001, monkeypatch):
    """The matching of plays to songs is not repeated for each step of the training."""
    seen = []
    monkeypatch.setattr(models.ALS, "fit", lambda self, ratings, fit=models.ALS.fit: seen.append(ratings) or fit(self, ratings))
    models.run_song_recommendations(spark, sf0001)
    assert "FileScan" not in seen[0]._jdf.queryExecution().executedPlan().toString()
