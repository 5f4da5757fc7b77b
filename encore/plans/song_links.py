"""Suggestions for repairing the links between played tracks and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normal_form
from encore.operators.edits import near_pairs
from encore.plans.catalog import unmatched_plays
from encore.session import materialize
from encore.sources.tables import listen_log, staged_songs


def suggest_song_links(log: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """The catalog songs with the fewest edits to each track that no catalog record matches.

    Edits are counted in title and artist name together, after case, accents'
    composition and white space are levelled. A track further than ``max_edits``
    from every record gives no row; records equally near are all suggested.
    Durations don't count: another recording of the song is a fair suggestion.
    """
    tracks = materialize(unmatched_plays(log, catalog).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        "song", "artist", "plays", normal_form("song").alias("_song"), normal_form("artist").alias("_artist")))
    records = catalog.where(F.col("song_id").isNotNull() & F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    named = materialize(records.select("song_id", "title", "artist_name").distinct().select(
        "song_id", normal_form("title").alias("_title"), normal_form("artist_name").alias("_name")).distinct())
    pairs = materialize(near_pairs(tracks, named, [("_song", "_title"), ("_artist", "_name")], max_edits))
    nearest = pairs.groupBy("_song", "_artist").agg(F.min("edits").alias("edits"))
    best = pairs.join(nearest, ["_song", "_artist", "edits"]).join(named, ["_title", "_name"])
    songs = best.select("_song", "_artist", "song_id", "edits").distinct()
    return tracks.join(songs, ["_song", "_artist"]).select("song", "artist", "song_id", "edits", "plays")


def run_suggest_song_links(spark: SparkSession, root: str) -> DataFrame:
    return suggest_song_links(listen_log(spark, root), staged_songs(spark, root))
