"""Counting and ranking operators.

Rankings order by count descending and break ties by the key ascending with
NULLs last, so results are repeatable. ``orderBy(...).limit(n)`` plans as
``TakeOrderedAndProject``: each task keeps its own top n, no full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str] | str, name: str = "plays") -> DataFrame:
    """Rows per distinct key value (partial aggregation before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_by_count(df: DataFrame, keys: list[str] | str, n: int, name: str = "plays", rank: str | None = None) -> DataFrame:
    """The ``n`` key values with the most rows, with their counts.

    With ``rank`` set, a 1-based rank column is added in that order.
    """
    keys = [keys] if isinstance(keys, str) else keys
    counted = count_by(df, keys, name)
    return top_rows(counted, keys, name, n, rank)


def top_rows(counted: DataFrame, keys: list[str], count_col: str, n: int, rank: str | None = None) -> DataFrame:
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    top = counted.orderBy(*order).limit(n)
    if rank is None:
        return top
    # At most n rows remain, so a global window here is bounded by n.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(counted: DataFrame, group: list[str], keys: list[str], count_col: str, n: int, rank: str = "rank",
                  salts: int = 16) -> DataFrame:
    """The ``n`` most counted keys within each group, ranked 1..n.

    Exact two-phase top-n: keys are first split by a hash into ``salts``
    buckets per group and each bucket keeps its own top ``n``; the final
    ranking then sees at most ``salts * n`` candidates per group. A group's
    overall top ``n`` is always among its buckets' top ``n``, because the order
    (count descending, keys ascending, NULLs last) is the same in both phases.
    """
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    salted = counted.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    candidates = first.where(F.col("_r") <= n).drop("_r", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def competition_rank(counted: DataFrame, group: list[str], count_col: str, rank: str = "rank") -> DataFrame:
    """``rank``: 1 plus the number of rows of the same group with a larger count (ties share a rank).

    Computed from a histogram of counts per group, so the window runs over
    distinct count values, not over every key of a group.
    """
    hist = counted.groupBy(*group, count_col).agg(F.count(F.lit(1)).alias("_k"))
    above = F.sum("_k").over(Window.partitionBy(*group).orderBy(F.col(count_col).desc())
                             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(*group, count_col, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias(rank))
    return counted.join(ranks, [*group, count_col])
