"""Attaching a grand total to grouped rows.

The total is a scalar subquery (``DataFrame.scalar()``): Spark computes the one
value with a partial and a final aggregation and substitutes it into the
outer query, so there is no join of any kind, no Cartesian product and no
window over all groups in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, value: str, name: str) -> DataFrame:
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, total)


def share(part: str, whole: str):
    """``part / whole`` as a double, NULL when the whole is 0."""
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole))
