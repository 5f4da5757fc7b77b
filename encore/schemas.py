"""Table schemas of the music warehouse.

Two staging tables hold the records as they arrive (``logdata`` for app events,
``songs`` for catalog records); the star schema holds one fact table
(``songplays``) and four dimensions (``users``, ``song``, ``artist``, ``time``).

Declared string widths are kept as field metadata (``max_bytes``) and checked by
:mod:`encore.operators.constraints`; Spark itself does not enforce NOT NULL or
widths on Parquet tables, so the ``nullable`` flags here are documentation that
the constraint checker reads.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, not_null: bool = False, max_bytes: int | None = None) -> T.StructField:
    meta = {"max_bytes": max_bytes} if max_bytes is not None else {}
    return T.StructField(name, dtype, nullable=not not_null, metadata=meta)


S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS = T.TimestampNTZType()

# Staging table for app events, columns in load order (position 1 to 18).
LOGDATA = T.StructType([
    _field("artist", S, max_bytes=255),
    _field("auth", S, max_bytes=20),
    _field("firstName", S, max_bytes=20),
    _field("gender", S, max_bytes=4),
    _field("itemInSession", L),
    _field("lastName", S, max_bytes=10),
    _field("length", D),
    _field("level", S, not_null=True, max_bytes=5),
    _field("location", S, max_bytes=50),
    _field("method", S, not_null=True, max_bytes=5),
    _field("page", S, not_null=True, max_bytes=30),
    _field("registration", D),
    _field("sessionId", L, not_null=True),
    _field("song", S, max_bytes=255),
    _field("status", L, not_null=True),
    _field("ts", L, not_null=True),
    _field("userAgent", S, max_bytes=255),
    _field("userId", S, not_null=True, max_bytes=20),
])

# Staging table for song catalog records.
SONGS = T.StructType([
    _field("num_songs", I, not_null=True),
    _field("artist_id", S, max_bytes=20),
    _field("artist_latitude", D),
    _field("artist_longitude", D),
    _field("artist_location", S, max_bytes=255),
    _field("artist_name", S, max_bytes=255),
    _field("song_id", S, max_bytes=20),
    _field("title", S, not_null=True, max_bytes=255),
    _field("duration", D),
    _field("year", I),
])

SONGPLAYS = T.StructType([
    _field("sp_songplay_id", L, not_null=True),
    _field("sp_start_time", TS),
    _field("sp_user_id", S, not_null=True, max_bytes=20),
    _field("sp_level", S, max_bytes=5),
    _field("sp_song_id", S, max_bytes=20),
    _field("sp_artist_id", S, max_bytes=20),
    _field("sp_session_id", L),
    _field("sp_location", S, max_bytes=50),
    _field("sp_user_agent", S, max_bytes=255),
])

USERS = T.StructType([
    _field("user_id", I, not_null=True),
    _field("first_name", S, max_bytes=20),
    _field("last_name", S, max_bytes=20),
    _field("gender", S, max_bytes=4),
    _field("level", S, not_null=True, max_bytes=5),
])

SONG = T.StructType([
    _field("song_id", S, max_bytes=20),
    _field("title", S, not_null=True, max_bytes=255),
    _field("artists_id", S, max_bytes=20),
    _field("year", I),
    _field("duration", D),
])

ARTIST = T.StructType([
    _field("artist_id", S, max_bytes=20),
    _field("name", S, max_bytes=255),
    _field("location", S, max_bytes=255),
    _field("latitude", D),
    _field("longitude", D),
])

TIME = T.StructType([
    _field("start_time", TS, not_null=True),
    _field("hour", I, not_null=True),
    _field("day", I, not_null=True),
    _field("week", I, not_null=True),
    _field("month", I, not_null=True),
    _field("year", I, not_null=True),
    _field("weekday", I, not_null=True),
])

# The seven warehouse tables in creation order.
TABLES: dict[str, T.StructType] = {
    "logdata": LOGDATA,
    "songs": SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "song": SONG,
    "artist": ARTIST,
    "time": TIME,
}

STAGING_TABLES = ("logdata", "songs")
STAR_TABLES = ("songplays", "users", "song", "artist", "time")

# Event columns without the delivery metadata: two rows equal on these are the same event.
EVENT_COLUMNS = tuple(f.name for f in LOGDATA.fields)
SONG_COLUMNS = tuple(f.name for f in SONGS.fields)


def not_null_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def width_limits(schema: T.StructType) -> dict[str, int]:
    return {f.name: f.metadata["max_bytes"] for f in schema.fields if "max_bytes" in f.metadata}


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``; NOT NULL and widths stay in the checker."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
