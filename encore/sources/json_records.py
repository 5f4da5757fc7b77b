"""Typed records from JSON text, with a reason for every refused record.

Each text is parsed once into a VARIANT. The parser accepts a leading JSON
value and ignores what follows it, so the text is wrapped as
``[<text>, <sentinel>]``: the record is one complete object only when the
wrapped text parses, its second element is the sentinel and there is no third.

Fields are taken by JSON path (``$['key']``; keys match case-sensitively) and
typed with explicit checks, since a VARIANT cast would turn ``"12"`` into 12
and 1.5 into 1:

* string columns take JSON strings as they are and JSON numbers as their
  decimal text;
* integer columns take JSON integers, and decimals without a fraction;
* double columns take any JSON number;
* text or a boolean in a numeric column, or a fraction in an integer column,
  refuses the record with reason ``type``;
* a NOT NULL column that ends NULL refuses it with reason ``not_null``;
* text that is not exactly one JSON object is refused as ``malformed``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SENTINEL = "\u0000end-of-record"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def default_paths(schema: T.StructType) -> list[str]:
    """Top-level keys named like the columns, in column order."""
    return [f"$['{f.name}']" for f in schema.fields]


def check_paths(paths: list[str], schema: T.StructType) -> list[str]:
    """Validate a positional path list against the target columns before any data is read."""
    if len(paths) != len(schema.fields):
        raise ValueError(f"JSON path list has {len(paths)} entries for {len(schema.fields)} columns")
    for p in paths:
        if not re.match(r"^\$(\[('[^']*'|\d+)\]|\.[A-Za-z_][A-Za-z0-9_]*)*$", p):
            raise ValueError(f"unsupported JSON path: {p!r}")
    return list(paths)


def _typed(e: Column, kind: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, type error) for one extracted field ``e`` whose VARIANT type name is ``kind``."""
    present = e.isNotNull() & ~F.is_variant_null(e)
    if isinstance(dtype, T.StringType):
        return F.try_variant_get(e, "$", "string"), F.lit(False)
    numeric = kind.rlike(_NUMERIC)
    if isinstance(dtype, T.DoubleType):
        return F.try_variant_get(e, "$", "double"), present & ~numeric
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        target = "bigint" if isinstance(dtype, T.LongType) else "int"
        # Decimals are kept exactly, so their text shows any fraction; a double is tested as it is.
        number = F.try_variant_get(e, "$", "double")
        whole = F.when(kind.startswith("DECIMAL"), ~F.try_variant_get(e, "$", "string").rlike(r"\.0*[1-9]")).otherwise(number == F.floor(number))
        integral = kind.rlike(_INTEGRAL) | (numeric & whole)
        value = F.when(integral, F.try_variant_get(e, "$", target))
        return value, present & (~integral | value.isNull())
    raise TypeError(f"unsupported column type {dtype.simpleString()}")


def parse_records(df: DataFrame, text_col: str, schema: T.StructType, paths: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Typed columns of ``schema`` plus ``reason``: NULL for accepted records, else why refused.

    ``keep`` lists input columns to carry along (for example the file path).
    The work is split into projections (parse, extract each field once, name
    its type, then type it) so no sub-expression is evaluated twice.
    """
    paths = check_paths(paths, schema) if paths is not None else default_paths(schema)
    keep = keep or []
    text = F.col(text_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "' + _SENTINEL.replace("\u0000", "\\u0000") + '"]')))
    d = df.select(*keep, text.alias("_text"), wrapped.alias("_w"))
    whole = F.coalesce(
        F.col("_w").isNotNull()
        & (F.try_variant_get("_w", "$[1]", "string") == F.lit(_SENTINEL))
        & F.try_variant_get("_w", "$[2]", "variant").isNull()
        & F.col("_text").rlike(r"^\s*\{"),
        F.lit(False),
    )
    d = d.select(*keep, "_text", whole.alias("_ok"), F.try_variant_get("_w", "$[0]", "variant").alias("_v"))
    n = len(schema.fields)
    d = d.select(*keep, "_text", "_ok", *[
        F.when(F.col("_ok"), F.try_variant_get("_v", p, "variant")).alias(f"_e{i}") for i, p in enumerate(paths)])
    numeric = [i for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)]
    # Type names are needed only where a column has a type to check.
    d = d.select("*", *[F.schema_of_variant(F.col(f"_e{i}")).alias(f"_k{i}") for i in numeric])
    values, errors = [], []
    for i, f in enumerate(schema.fields):
        kind = F.col(f"_k{i}") if i in numeric else F.lit(None).cast("string")
        val, err = _typed(F.col(f"_e{i}"), kind, f.dataType)
        values.append(val.cast(f.dataType).alias(f.name))
        if i in numeric:
            errors.append(err)
    any_error = F.lit(False)
    for err in errors:
        any_error = any_error | err
    typed = d.select(*keep, "_text", "_ok", *values, any_error.alias("_type_error"))
    type_error = F.col("_type_error")
    null_error = F.lit(False)
    for f in schema.fields:
        if not f.nullable:
            null_error = null_error | F.col(f.name).isNull()
    reason = (F.when(~F.col("_ok"), F.lit("malformed"))
              .when(type_error, F.lit("type"))
              .when(null_error, F.lit("not_null")))
    # ``reason`` comes out of a generator so filters on it stay above the typing projections:
    # pushed below them, a filter would inline (and evaluate again) every field's typing.
    out = typed.select("*", F.explode(F.array(reason)).alias("reason"))
    return out.drop("_type_error", "_ok").withColumnRenamed("_text", "raw_text")


def accepted(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])


def refused(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason", "raw_text")
