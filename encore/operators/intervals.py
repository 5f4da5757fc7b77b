"""Overlaps of intervals per key, by a sweep over their ends instead of a join of every two.

Each interval gives two rows, one where it starts and one where it ends, both
included. Running counts of starts and ends along the key then say how many
intervals hold at any moment, and how many touch a given one. The counts run in
slices of an hour (:mod:`encore.operators.ordered`), so one key with very many
intervals is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ordered import hour_chunk, with_running_sums


def with_overlaps(intervals: DataFrame, keys: list[str], name: str, start: str, end: str) -> DataFrame:
    """One row per interval with what it shares with the other intervals of its key.

    ``name`` identifies an interval within its key; ``start`` and ``end`` are
    epoch milliseconds. The result has ``keys``, ``name`` and:

    * ``others``: how many other intervals share a moment with it;
    * ``running``: how many run when it starts, itself included. The largest of
      a key is the most that ever run at once;
    * ``shared_from``: its start if others run then, else null. The smallest of
      a key is the first moment that two intervals share;
    * ``doubled``: a part of the time in which two or more run. Only the sum
      over a key has a meaning: the length of that time, counted once.
    """
    ends = F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(0).alias("side")),
        F.struct(F.col(end).alias("at"), F.lit(1).alias("side"))))
    rows = intervals.select(*keys, name, ends.alias("_e")).select(
        *keys, name, F.col("_e.at").alias("at"), F.col("_e.side").alias("side"), (1 - F.col("_e.side")).alias("opens"))
    # At one moment all starts come before all ends, so intervals that only touch overlap.
    swept = with_running_sums(rows, keys, ["at", "side", name], {"started": "opens", "ended": "side"}, hour_chunk("at"))
    running = F.col("started") - F.col("ended")
    begins = F.col("side") == 0
    doubled = F.when(begins & (running == 2), -F.col("at")).when(~begins & (running == 1), F.col("at")).otherwise(F.lit(0))
    return swept.groupBy(*keys, name).agg(
        (F.max(F.when(~begins, F.col("started"))) - F.max(F.when(begins, F.col("ended"))) - 1).alias("others"),
        F.max(F.when(begins, running)).alias("running"),
        F.min(F.when(begins & (running > 1), F.col("at"))).alias("shared_from"),
        F.sum(doubled).alias("doubled"))
