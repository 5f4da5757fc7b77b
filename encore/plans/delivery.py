"""Delivery-level jobs: repeats, lateness and sampling of the delivered event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.schemas import EVENT_COLUMNS
from encore.sources.tables import listen_log


def deduplicate_events(log: DataFrame) -> DataFrame:
    """One row per distinct event with its first delivering file (byte order) and its number of copies."""
    return log.groupBy(*EVENT_COLUMNS).agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies"))


def file_date(source_file: str = "source_file"):
    """The ``YYYY-MM-DD`` date in a delivered file's name."""
    name = F.substring_index(F.col(source_file), "/", -1)
    return F.to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_events(log: DataFrame) -> DataFrame:
    """Per delivered file: its date, rows, rows whose event day is earlier, and the largest delay in days."""
    d = log.select("source_file", file_date().alias("file_date"), utc_date("ts").alias("_ev"))
    late = F.col("_ev") < F.col("file_date")
    return d.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("file_date", "_ev"))), F.lit(0)).cast("int").alias("max_days_late"),
    )


def sample_events_by_page(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample per page; pages with fewer than ``1/fraction`` rows are kept whole.

    The draw for each row is a hash of its values and the seed, so the same
    seed gives the same sample however the input is partitioned. The per-page
    counts are one row for each of the app's pages and are broadcast: dealt out
    by page, most events would go to the task of the commonest one.
    """
    cols = [F.col(c) for c in log.columns]
    u = (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    counts = log.groupBy("page").agg(F.count(F.lit(1)).alias("_page_rows"))
    j = log.join(F.broadcast(counts), "page")
    kept = j.where((F.col("_page_rows") < F.lit(1.0 / fraction)) | (u < F.lit(fraction)))
    return kept.select(*log.columns)


def run_deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return deduplicate_events(listen_log(spark, root))


def run_late_events(spark: SparkSession, root: str) -> DataFrame:
    return late_events(listen_log(spark, root))


def run_sample_events_by_page(spark: SparkSession, root: str) -> DataFrame:
    return sample_events_by_page(listen_log(spark, root))


DEDUPLICATE_EVENTS_SQL = """SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
  registration, sessionId, song, status, ts, userAgent, userId, min(source_file) AS source_file, count(*) AS copies
FROM listen_log GROUP BY ALL"""

LATE_EVENTS_SQL = """WITH d AS (SELECT source_file,
  CAST(strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d') AS DATE) AS file_date,
  CAST(make_timestamp(ts // 1000 * 1000000) AS DATE) AS ev FROM listen_log)
SELECT source_file, file_date, count(*) AS rows, count(*) FILTER (WHERE ev < file_date) AS late_rows,
  CAST(coalesce(max(file_date - ev) FILTER (WHERE ev < file_date), 0) AS INTEGER) AS max_days_late
FROM d GROUP BY 1, 2"""
