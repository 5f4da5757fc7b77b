"""Shared views of the delivered event log.

The log is delivered with repeats: the same event can arrive twice in one file
or again in a later resend file. Two rows are the same event when they agree
on all 18 event columns; ``source_file`` only records the delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import non_blank, user_id_int
from encore.schemas import EVENT_COLUMNS

PLAY_PAGE = "NextSong"


def _compared() -> list[Column]:
    # Zero has two forms as a double, which count as equal.
    return [F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)).alias(c) if c in ("length", "registration") else F.col(c) for c in EVENT_COLUMNS]


def event_hashes() -> dict[str, Column]:
    """Two numbers that together tell events apart as :func:`event_digest` does, at a fraction of its cost: ``event_1`` and ``event_2``."""
    # A hash passes over NULLs, so where they are is hashed as well.
    values = [x for c in _compared() for x in (c, c.isNull())]
    return {"event_1": F.xxhash64(*values), "event_2": F.xxhash64(F.lit("second"), *values)}


def event_digest() -> Column:
    """16 bytes that tell events apart: the start of the SHA-256 of all 18 event columns, NULLs included."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*_compared())), 256)), 1, 16)


def unique_events(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct event over the 18 event columns (NULLs equal).

    With ``columns``, only those are kept: a digest stands for the others while
    repeats are removed, so that a task holds short rows.
    """
    if columns is None:
        return log.select(*EVENT_COLUMNS).distinct()
    return log.select(*columns, event_digest().alias("_event")).distinct().select(*columns)


def unique_plays(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct song-play events; the page filter runs before the shuffle and reaches the scan."""
    return unique_events(log.where(F.col("page") == PLAY_PAGE), columns)


def known_user_events(log: DataFrame, distinct: bool = False) -> DataFrame:
    """Events of identified users with ``user_id``: userId read as an integer."""
    rows = unique_events(log) if distinct else log
    return rows.where(non_blank("userId")).withColumn("user_id", user_id_int("userId"))
