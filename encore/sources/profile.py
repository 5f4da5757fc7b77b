"""What raw JSON records hold: their keys, the types of the values, and how wide the texts are.

Shows which columns, types and widths a staging table needs, before it is
declared or when deliveries change. Records are counted where they are read;
only one row per key and task is shuffled.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import read_table

KINDS = ("nulls", "texts", "integers", "decimals", "others")
#: Keys counted in one task before they are passed on, so that records with ever new keys don't fill its memory.
KEYS_AT_ONCE = 100_000

# The counting helper runs on Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def kind_of(value: object) -> int:
    """The place in ``KINDS`` of a parsed value."""
    if value is None:
        return 0
    return {str: 1, int: 2, float: 3}.get(type(value), 4)


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per key how many values of each kind there are, and the bytes of the longest text.

    A row without a key counts the records, in ``nulls``.
    """
    # How a number is written decides its kind; its value is not needed, however long it is.
    decoder = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)
    counts: dict[str | None, list] = {}

    def passed_on() -> pa.RecordBatch:
        columns = zip(*counts.values(), strict=True) if counts else [()] * (len(KINDS) + 1)
        # A lone half of a surrogate pair has no UTF-8 form.
        names = [x if x is None else x.encode("utf-8", "replace").decode() for x in counts]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array(x, pa.int64()) for x in columns]], ["field", *KINDS, "max_bytes"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            try:
                record = decoder.decode(text) if text is not None else None
            except (ValueError, RecursionError):
                continue
            if not isinstance(record, dict):
                continue
            counts.setdefault(None, [0] * len(KINDS) + [None])[0] += 1
            for key, value in record.items():
                seen = counts.get(key)
                if seen is None:
                    seen = counts[key] = [0] * len(KINDS) + [None]
                kind = kind_of(value)
                seen[kind] += 1
                if kind == 1:
                    seen[-1] = max(seen[-1] or 0, len(value.encode("utf-8", "surrogatepass")))
        if len(counts) > KEYS_AT_ONCE:
            yield passed_on()
            counts.clear()
    yield passed_on()


def profile_fields(records: DataFrame, text: str) -> DataFrame:
    """Each top-level key of the JSON objects in column ``text``, with how many records lack it or hold which type.

    Texts that are not exactly one object are left out; so are objects nested
    too deeply to be read. ``integers`` are numbers without fraction or
    exponent, ``decimals`` all others; ``others`` are booleans, lists and
    objects. ``max_bytes`` is the UTF-8 length of the longest text value. Without
    any object there is no row.
    """
    schema = "field string, " + ", ".join(f"{x} bigint" for x in (*KINDS, "max_bytes"))
    counted = records.select(text).mapInArrow(count_fields, schema).groupBy("field").agg(
        *[F.sum(x).alias(x) for x in KINDS], F.max("max_bytes").alias("max_bytes"))
    # One row: the number of records.
    total = counted.where(F.col("field").isNull()).agg(F.sum("nulls").alias("_records"))
    present = sum((F.col(x) for x in KINDS[1:]), F.col(KINDS[0]))
    return counted.where(F.col("field").isNotNull()).join(F.broadcast(total)).select(
        "field", (F.col("_records") - present).alias("missing"), *KINDS, "max_bytes")


def run_profile_raw_fields(spark: SparkSession, root: str) -> DataFrame:
    """Profile the raw event lines and song files, under the names of their staging tables."""
    events = profile_fields(read_table(spark, root, "log_lines"), "line")
    songs = profile_fields(read_table(spark, root, "song_files"), "content")
    return events.select(F.lit("logdata").alias("table_name"), "*").unionByName(songs.select(F.lit("songs").alias("table_name"), "*"))


PROFILE_RAW_FIELDS_SQL = """WITH r AS (SELECT 'logdata' AS table_name, line AS j FROM log_lines UNION ALL SELECT 'songs', content FROM song_files),
o AS (SELECT table_name, j::JSON AS j FROM r WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'),
f AS (SELECT table_name, e.key AS field, e.type AS kind, e.atom AS atom FROM o, json_each(o.j) e),
n AS (SELECT table_name, count(*) AS n FROM o GROUP BY 1)
SELECT table_name, field, any_value(n) - count(*) AS missing, count(*) FILTER (WHERE kind = 'NULL') AS nulls,
  count(*) FILTER (WHERE kind = 'VARCHAR') AS texts, count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'HUGEINT')) AS integers,
  count(*) FILTER (WHERE kind = 'DOUBLE') AS decimals, count(*) FILTER (WHERE kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others,
  max(strlen(json_extract_string(atom, '$'))) FILTER (WHERE kind = 'VARCHAR') AS max_bytes
FROM f JOIN n USING (table_name) GROUP BY 1, 2"""
