"""Dense, deterministic surrogate keys without a single-task window.

A global ``row_number()`` sends every row to one task. Instead the rows are
sorted once over all tasks; a row's id is the number of rows in earlier
partitions of that order plus its place in its own. Ids follow the rows'
values, so they don't depend on how the input happens to be partitioned, and a
rerun gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import write_down


def with_surrogate_key(df: DataFrame, name: str, order: list[Column | str], start: int | Column = 0, distinct: bool = False) -> DataFrame:
    """Add ``name`` holding ids ``start + 1 .. start + n``, unique and dense, in ``order`` (nulls first).

    ``start`` is usually the largest id already stored. Rows equal in all of
    ``order`` are numbered in any order. With ``distinct``, repeated rows are left
    out first; sorting brings them together, so that they aren't dealt out twice.
    ``order`` must then name every column. The sorted rows are written to the
    checkpoint folder once, so the counts and the rows are read from the same
    partitions; the table of counts has one row per partition and is broadcast.
    """
    keys = [F.col(x).asc_nulls_first() if isinstance(x, str) else x for x in order]
    if distinct:
        # Spark sees that equal rows are together if the order consists of columns.
        named = {f"_key_{i}": x for i, x in enumerate(order) if not isinstance(x, str)}
        keys = [F.col(x if isinstance(x, str) else f"_key_{i}").asc_nulls_first() for i, x in enumerate(order)]
        placed = df.withColumns(named).repartitionByRange(*keys).distinct().sortWithinPartitions(*keys).drop(*named)
    else:
        placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = write_down(placed.select("*", F.spark_partition_id().alias("_key_part"), F.monotonically_increasing_id().alias("_key_place")))
    parts = placed.groupBy("_key_part").agg(F.count("*").alias("_key_rows"), F.min("_key_place").alias("_key_first"))
    earlier = F.sum("_key_rows").over(Window.orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_key_part", "_key_first", F.coalesce(earlier, F.lit(0)).alias("_key_earlier"))
    first = start if isinstance(start, Column) else F.lit(start)
    number = first.cast("bigint") + F.col("_key_earlier") + F.col("_key_place") - F.col("_key_first") + 1
    numbered = placed.join(F.broadcast(offsets), "_key_part").withColumn(name, number.cast("bigint"))
    return numbered.drop("_key_part", "_key_place", "_key_first", "_key_earlier")
