"""Loading raw event-log lines and song files into typed staging rows.

Event lines are mapped to the 18 event columns by a positional list of JSON
paths; song files are matched to the catalog columns by key name. Refused
records are kept with their location and reason so they can be inspected and
replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import LOGDATA, SONGS
from encore.sources import files
from encore.sources.json_records import accepted, check_paths, parse_records, refused

LINE_KEYS = ["file_path", "line_no"]


def jsonpaths_from_table(paths: DataFrame) -> list[str]:
    """The path list of a (position, json_path) table, ordered by position and checked against the event columns.

    The list is as long as the column list (18 entries), so it is collected.
    """
    rows = paths.orderBy("position").select("json_path").limit(len(LOGDATA.fields) + 1).collect()
    return check_paths([r[0] for r in rows], LOGDATA)


def jsonpaths_from_file(spark: SparkSession, path: str) -> list[str]:
    """The path list of a ``{"jsonpaths": [...]}`` file."""
    doc = spark.read.option("multiLine", "true").json(path).select("jsonpaths").limit(1).collect()
    return check_paths(list(doc[0][0]), LOGDATA)


def parse_event_lines(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Parsed non-empty lines: the event columns, ``reason`` and the raw line, with the other columns of ``lines``."""
    if paths is not None:
        check_paths(paths, LOGDATA)
    non_empty = lines.where(F.length("line") > 0)
    return parse_records(non_empty, "line", LOGDATA, paths, keep=[x for x in lines.columns if x != "line"])


def quarantine_lines(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Every refused non-empty line: (file_path, line_no, reason, raw_line)."""
    return refused(parse_event_lines(lines, paths), LINE_KEYS).withColumnRenamed("raw_text", "raw_line")


def parse_song_files(song_files: DataFrame) -> DataFrame:
    """Parsed song files: the catalog columns, ``reason`` and the raw content, keyed by file."""
    return parse_records(song_files, "content", SONGS, None, keep=["file_path"])


def load_event_json(spark: SparkSession, root: str, paths: list[str], prefix: str = "log_data") -> DataFrame:
    """Accepted event rows of every file under ``root/prefix*``; the path list is checked before reading."""
    check_paths(paths, LOGDATA)
    return accepted(parse_event_lines(files.read_raw_lines(spark, root, prefix), paths), LOGDATA)


def load_song_json(spark: SparkSession, root: str, prefix: str = "song_data") -> DataFrame:
    """Accepted catalog rows of every song file under ``root/prefix*``."""
    return accepted(parse_song_files(files.read_whole_files(spark, root, prefix)), SONGS)


def run_quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Refused lines of the delivered raw event log (``log_lines``), mapped by ``log_jsonpaths``."""
    from encore.sources.tables import read_table

    paths = jsonpaths_from_table(read_table(spark, root, "log_jsonpaths"))
    return quarantine_lines(read_table(spark, root, "log_lines"), paths)
