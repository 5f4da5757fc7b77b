"""Ordered operations per key that stay parallel when one key is huge.

A window partitioned by user alone puts a heavy user's whole history in one
task. These operators partition by (key, chunk) instead, where ``chunk`` is a
coarse time bucket that rises with the sort order (for example the hour of
the event). Each slice is bounded by the key's event rate times the chunk
width. Work that crosses a chunk boundary goes through a per-chunk summary
table, which has one row per (key, chunk) and is therefore bounded by the time
span rather than the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value: that value on the previous row of the same key.

    Rows are ordered by ``order`` within each key; ``chunk`` must not decrease
    along that order. A boolean ``has_prev`` column tells the first row of each
    key (no previous row) apart from a previous row whose value is NULL.
    """
    d = df.withColumn("_ch", chunk)
    w = Window.partitionBy(*keys, "_ch").orderBy(*order)
    d = d.select(
        "*",
        F.lag(F.struct(*[F.col(v) for v in values])).over(w).alias("_prev_in"),
    ).withColumn("_first_in", F.col("_prev_in").isNull())  # a struct of values is never NULL itself
    last = d.groupBy(*keys, "_ch").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("_last")
    )
    carried = last.select(
        *keys,
        "_ch",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_ch")).alias("_prev_chunk"),
    )
    j = d.join(carried, [*keys, "_ch"], "left")
    prev = F.when(F.col("_first_in"), F.col("_prev_chunk")).otherwise(F.col("_prev_in"))
    out = j.withColumn("_prev", prev).withColumn("has_prev", F.col("_prev").isNotNull())
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_prev.{v}"))
    return out.drop("_ch", "_prev_in", "_first_in", "_prev_chunk", "_prev")


def with_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    return with_running_sums(df, keys, order, {name: value}, chunk)


def with_running_sums(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str], chunk: Column) -> DataFrame:
    """Add a running sum for each ``name: value`` of ``sums``, all in the same order."""
    d = df.withColumn("_ch", chunk)
    w = Window.partitionBy(*keys, "_ch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"_run_{n}": F.sum(v).over(w) for n, v in sums.items()})
    totals = d.groupBy(*keys, "_ch").agg(*[F.sum(v).alias(f"_tot_{n}") for n, v in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy("_ch").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_ch", *[F.coalesce(F.sum(f"_tot_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    out = d.join(before, [*keys, "_ch"], "left").withColumns({n: F.col(f"_before_{n}") + F.col(f"_run_{n}") for n in sums})
    return out.drop("_ch", *[f"_run_{n}" for n in sums], *[f"_before_{n}" for n in sums])


def hour_chunk(ts_millis: str = "ts") -> Column:
    """Default chunk: the event's hour since the epoch."""
    return F.floor(F.col(ts_millis) / F.lit(3_600_000)).cast("bigint")


def with_next(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    chunk: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<v>``: the value on the following row of the same key (mirror of :func:`with_previous`)."""
    d = df.withColumn("_ch", chunk)
    w = Window.partitionBy(*keys, "_ch").orderBy(*order)
    d = d.select(
        "*",
        F.lead(F.struct(*[F.col(v) for v in values])).over(w).alias("_next_in"),
    ).withColumn("_last_in", F.col("_next_in").isNull())  # a struct of values is never NULL itself
    first = d.groupBy(*keys, "_ch").agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("_first")
    )
    carried = first.select(
        *keys,
        "_ch",
        F.lead("_first").over(Window.partitionBy(*keys).orderBy("_ch")).alias("_next_chunk"),
    )
    j = d.join(carried, [*keys, "_ch"], "left")
    nxt = F.when(F.col("_last_in"), F.col("_next_chunk")).otherwise(F.col("_next_in"))
    out = j.withColumn("_next", nxt).withColumn("has_next", F.col("_next").isNotNull())
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_next.{v}"))
    return out.drop("_ch", "_next_in", "_last_in", "_next_chunk", "_next")
