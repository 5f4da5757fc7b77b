"""Reading raw files under a storage prefix.

A prefix is plain text matched against paths relative to a root: prefix
``log_data`` selects ``log_data/2025/...`` at any depth and also siblings such
as ``log_data_backup/``. The read uses the glob ``<root>/<prefix>*`` with
recursive file lookup, so listing starts at the prefix, and the exact
plain-text test is applied to the relative path afterwards.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(path: str) -> str:
    return re.sub(_SCHEME, "", path).rstrip("/")


def _escaped(path: str) -> str:
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _glob(root: str, prefix: str) -> str:
    return f"{root.rstrip('/')}/{_escaped(prefix)}*"


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a file URI after ``root`` (scheme and authority ignored, URI escapes decoded)."""
    root_part = _path_part(root)
    no_scheme = F.regexp_replace(F.url_decode(file_path), _SCHEME, "")
    return F.when(no_scheme.startswith(root_part + "/"), F.substring(no_scheme, len(root_part) + 2, 1 << 30))


def list_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Every file under the prefix, empty files included, as ``file_path`` relative to the root.

    The names come from the file index Spark builds for the read (scans skip
    zero-length files, the index does not); file contents are not read.
    """
    names = spark.read.option("recursiveFileLookup", "true").text(_glob(root, prefix)).inputFiles()
    df = spark.createDataFrame([(n,) for n in names], "uri string")
    return df.select(relative_path(F.col("uri"), root).alias("file_path")).where(F.col("file_path").startswith(prefix))


def open_text(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """The text files under the prefix as they are now. They are listed once, however often :func:`read_raw_lines` reads some of them."""
    return spark.read.option("recursiveFileLookup", "true").text(_glob(root, prefix))


def read_raw_lines(spark: SparkSession, root: str, prefix: str, only: list[str] | None = None, named: str = "",
                   opened: DataFrame | None = None) -> DataFrame:
    """Every line of every file under the prefix: (file_path, split_start, line_id, line), in one pass without a shuffle.

    ``line_id`` rises by one from line to line within a file split, so lines can
    be numbered later (:func:`line_numbers`), when only few of them are left.
    ``only`` lists relative paths of files, and ``named`` is a part of their names; no other file is read.
    ``opened`` are the files by :func:`open_text`, if they are listed already.
    """
    if opened is None:
        opened = open_text(spark, root, prefix) if only is None else spark.read.option("recursiveFileLookup", "true").text(
            [f"{root.rstrip('/')}/{_escaped(x)}" for x in only])
    # Spark leaves out files by this condition before it reads any.
    lines = opened.where(F.col("_metadata.file_name").contains(named)).select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"), F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    return lines.where(F.col("file_path").startswith(prefix))


def line_numbers(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to ``some`` of the ``lines`` of :func:`read_raw_lines`.

    A split's first number follows from the lines in the file's earlier splits.
    That table has one row per split, so it is small next to the lines.
    """
    splits = lines.groupBy("file_path", "split_start").agg(F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "split_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = some.join(offsets, ["file_path", "split_start"])
    return numbered.withColumn("line_no", (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("bigint")).drop("_before", "_first")


def read_lines(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Every line of every file under the prefix with its number: (file_path, line_no from 1, line)."""
    lines = read_raw_lines(spark, root, prefix)
    return line_numbers(lines, lines).select("file_path", "line_no", "line")


def read_whole_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """One row per file under the prefix: (file_path, content)."""
    df = (spark.read.option("recursiveFileLookup", "true").text(_glob(root, prefix), wholetext=True)
          .select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), F.col("value").alias("content")))
    return df.where(F.col("file_path").startswith(prefix))


def count_lines_per_file(spark: SparkSession, root: str, prefix: str = "log_data") -> DataFrame:
    """Each file under the prefix with its number of non-empty lines; empty files count 0."""
    counts = read_raw_lines(spark, root, prefix).where(F.length("line") > 0).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"))
    files = list_files(spark, root, prefix)
    return files.join(counts, "file_path", "left").select("file_path", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
