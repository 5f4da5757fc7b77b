"""Refused event lines, read again by relaxed rules.

A line may hold several JSON objects; each is a record. A mapped key that is
missing takes the value of the one key that differs from it only in case, and
text in a numeric column counts as a number if it is exactly one. A small Python
helper writes every record out that way; the ordinary loader then types or
refuses it. Only refused lines come here, a small part of a log.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import LOGDATA
from encore.sources.json_records import check_paths, parse_records

NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
KEY = re.compile(r"\$(?:\['([^']*)'\]|\.([A-Za-z_][A-Za-z0-9_]*))")
BLANKS = re.compile(r"[ \t\r\n]*")

# The helper runs on Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Number(str):
    """A JSON number as it is written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def json_text(value: object) -> str:
    """JSON text of a parsed value, its numbers as they were written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(json_text, value)) + "]"
    return json.dumps(value)


def repaired_records(line: str, keys: dict[str, bool]) -> list[str] | None:
    """JSON text of each object of a line, repaired; None if the line holds anything else.

    ``keys`` are the mapped keys, and whether their column is numeric.
    """
    decoder = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_refuse)
    out, at = [], 0
    while (at := BLANKS.match(line, at).end()) < len(line):
        try:
            record, at = decoder.raw_decode(line, at)
        except (ValueError, RecursionError):
            return None
        if not isinstance(record, dict):
            return None
        for key, numeric in keys.items():
            if key not in record:
                alike = [x for x in record if x.lower() == key.lower()]
                if len(alike) == 1:
                    record[key] = record[alike[0]]
            value = record.get(key)
            if numeric and isinstance(value, str) and NUMBER.fullmatch(value):
                record[key] = Number(value)
        out.append(json_text(record))
    return out or None


def replayed(quarantine: DataFrame, paths: list[str]) -> DataFrame:
    """Every record of the quarantined lines (file_path, line_no, reason, raw_line), typed or refused with a ``reason``.

    ``record_no`` counts a line's records from 1. A line that can't be split into
    objects stays one record, with its old reason. ``raw_text`` is a record's text.
    """
    keys = {}
    for path, field in zip(check_paths(paths, LOGDATA), LOGDATA.fields, strict=True):
        if found := KEY.fullmatch(path):  # keys of nested objects stay as they are
            keys[found[1] or found[2]] = not isinstance(field.dataType, T.StringType)

    @F.arrow_udf("array<string>")
    def split(lines: pa.Array) -> pa.Array:
        return pa.array([repaired_records(x, keys) if x is not None else None for x in lines.to_pylist()], pa.list_(pa.string()))

    lines = quarantine.withColumn("records", split("raw_line"))
    records = lines.select("file_path", "line_no", F.col("reason").alias("old_reason"), F.posexplode(F.coalesce("records", F.array("raw_line"))).alias("at", "text"), F.col("records").isNull().alias("whole"))
    typed = parse_records(records.withColumn("record_no", F.col("at") + 1), "text", LOGDATA, paths, keep=["file_path", "line_no", "record_no", "old_reason", "whole"])
    return typed.withColumn("reason", F.when(F.col("whole"), F.col("old_reason")).otherwise(F.col("reason"))).drop("old_reason", "whole")
