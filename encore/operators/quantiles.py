"""Exact quantiles per group from running counts, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ordered import with_running_sum


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int], chunk: Column) -> DataFrame:
    """Per group its number of rows ``n`` and, for each ``name: percent``, the smallest value that so many rows don't exceed.

    Nothing is interpolated. Equal values are counted before they are put in
    order, and the order is split by ``chunk``, a coarse part of the value that
    rises with it. Null keys are a group of their own.
    """
    key = F.to_json(F.struct(*keys))  # leaves out nulls, so every group has a text of its own
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_key", key)
    upto = with_running_sum(counts, ["_key"], [value], "_rows", chunk, "_upto")
    sizes = counts.groupBy("_key").agg(F.sum("_rows").alias("n"))
    reached = {name: F.min(F.when(F.col("_upto") * 100 >= F.col("n") * percent, F.col(value))) for name, percent in percents.items()}
    return upto.join(sizes, "_key").groupBy(*keys, "n").agg(*[c.alias(name) for name, c in reached.items()])
