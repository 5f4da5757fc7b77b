"""Reading the delivered tables from a data folder.

A data folder holds one Parquet dataset per table, ``<root>/<name>.parquet``:
``listen_log`` (app events with their ``source_file``), ``song_records``
(catalog records with their ``source_file``), and the raw forms ``log_lines``,
``song_files`` and ``log_jsonpaths``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import EVENT_COLUMNS, SONG_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def listen_log(spark: SparkSession, root: str) -> DataFrame:
    """The delivered event log, ``source_file`` included."""
    return read_table(spark, root, "listen_log")


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    """The event log as the events staging table: the 18 event columns."""
    return listen_log(spark, root).select(*EVENT_COLUMNS)


def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    """The catalog records as the songs staging table: the 10 catalog columns."""
    return read_table(spark, root, "song_records").select(*SONG_COLUMNS)
