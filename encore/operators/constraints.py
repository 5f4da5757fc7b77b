"""NOT NULL and width constraints of the warehouse tables.

Parquet tables accept any value, so the declared constraints are checked here.
Widths count UTF-8 bytes (six 'é' are 12 bytes); NULL never breaks a width.

:func:`enforce` checks inside the writing query itself: every constrained
column is tested in a filter that fails on the first violation, so a bad row
fails the write's tasks and the commit never happens, leaving the target
unchanged. A filter is evaluated whatever is read of its rows, even by a count. :func:`violations` counts offending rows per rule in a
single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import not_null_columns, width_limits


def _limits(schema: T.StructType, overrides: dict[str, int] | None) -> dict[str, int]:
    limits = width_limits(schema)
    limits.update(overrides or {})
    return limits


def enforce(df: DataFrame, schema: T.StructType, table: str, widths: dict[str, int] | None = None,
            check_widths: bool = True) -> DataFrame:
    """The rows unchanged, in table column order; evaluating them fails on the first violation.

    With ``check_widths`` off only NOT NULL is checked.
    """
    limits = _limits(schema, widths) if check_widths else {}
    required = set(not_null_columns(schema))
    messages = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in required:
            messages.append(F.when(c.isNull(), F.lit(f"{table}.{f.name} is NULL but declared NOT NULL")))
        if f.name in limits:
            messages.append(F.when(F.octet_length(c) > F.lit(limits[f.name]), F.lit(f"{table}.{f.name} exceeds {limits[f.name]} bytes")))
    rows = df.select(*schema.names)
    if not messages:
        return rows
    broken = F.coalesce(*messages)
    # The row number, never negative, keeps Spark from testing rows that filters below this one remove.
    kept = F.when(F.monotonically_increasing_id() < 0, F.lit(False))
    return rows.where(kept.when(broken.isNotNull(), F.raise_error(broken).cast("boolean")).otherwise(F.lit(True)))


def violations(df: DataFrame, schema: T.StructType, table: str, widths: dict[str, int] | None = None) -> DataFrame:
    """(table_name, column_name, rule, max_bytes, violations) for every rule with a violating row."""
    limits = _limits(schema, widths)
    rules = [(c, "not_null", None, F.col(c).isNull()) for c in not_null_columns(schema)]
    rules += [(c, "max_bytes", n, F.octet_length(F.col(c)) > F.lit(n)) for c, n in limits.items()]
    agg = df.agg(*[F.count(F.when(cond, 1)).alias(f"r{i}") for i, (_, _, _, cond) in enumerate(rules)])
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 F.lit(n).cast("int").alias("max_bytes"), F.col(f"r{i}").alias("violations"))
        for i, (c, rule, n, _) in enumerate(rules)
    ])
    return agg.select(F.explode(rows).alias("v")).select("v.*").where(F.col("violations") > 0)
