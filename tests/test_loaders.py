"""Raw JSON loading: refused-record reasons against a plain-Python statement of the rules,
and hand-built files for folder layout, key matching and typing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from encore.operators.constraints import enforce, violations
from encore.schemas import LOGDATA, SONGS
from encore.sources import files, loaders
from encore.sources.json_records import check_paths
from conftest import duck_rows


def _strict(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def bad_constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=bad_constant)


def python_reason(line: str, schema, keys):
    try:
        obj = _strict(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    values = {}
    for f, k in zip(schema.fields, keys):
        v = obj.get(k)
        t = f.dataType.simpleString()
        if t in ("bigint", "int"):
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float)) or (isinstance(v, float) and not v.is_integer())):
                return "type"
        elif t == "double":
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                return "type"
        values[f.name] = v
    if any(values[f.name] is None for f in schema.fields if not f.nullable):
        return "not_null"
    return None


def test_quarantine_matches_python_rules(spark, sf001):
    got = {(r.file_path, r.line_no): r.reason for r in loaders.run_quarantine_bad_records(spark, sf001).collect()}
    paths = [r[0] for r in duck_rows(sf001, "SELECT json_path FROM log_jsonpaths ORDER BY position")]
    keys = [p[3:-2] for p in paths]
    want = {}
    for fp, no, line in duck_rows(sf001, "SELECT file_path, line_no, line FROM log_lines"):
        if line == "":
            continue
        r = python_reason(line, LOGDATA, keys)
        if r is not None:
            want[(fp, no)] = r
    assert got == want
    assert len(got) > 0


def test_song_reasons_match_python_rules(spark, sf001):
    parsed = loaders.parse_song_files(spark.read.parquet(f"{sf001}/song_files.parquet"))
    got = {r.file_path: r.reason for r in parsed.where("reason IS NOT NULL").collect()}
    want = {}
    for fp, content in duck_rows(sf001, "SELECT file_path, content FROM song_files"):
        r = python_reason(content, SONGS, [f.name for f in SONGS.fields])
        if r is not None:
            want[fp] = r
    assert got == want


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


EVENT = {"artist": None, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0, "lastName": "Lee",
         "length": None, "level": "free", "location": "Town, XX", "method": "GET", "page": "Home", "registration": 1.0,
         "sessionId": 7, "song": None, "status": 200, "ts": 1764556000501, "userAgent": "agent", "userId": "12"}


def test_event_files_layout_and_typing(spark):
    root = tempfile.mkdtemp(prefix="encore-load-")
    good = dict(EVENT)
    as_number = dict(EVENT, userId=39)
    extra = dict(EVENT, extra_key=1)
    missing = {k: v for k, v in EVENT.items() if k != "artist"}
    text_ts = dict(EVENT, ts="1764556000501")
    fraction = dict(EVENT, sessionId=7.5)
    _write(root, "log_data/2025/12/01/a.json", "\n".join(json.dumps(x) for x in [good, as_number, extra]) + "\n\n")
    _write(root, "log_data_backup/b.json", json.dumps(missing) + "\n" + json.dumps(good) + json.dumps(good) + "\n")
    _write(root, "log_data/2025/12/02/c.json", json.dumps(text_ts) + "\n" + json.dumps(fraction) + "\n{\"truncated\": \n")
    _write(root, "other/d.json", json.dumps(good) + "\n")
    _write(root, "log_data/empty.json", "")
    paths = [f"$['{f.name}']" for f in LOGDATA.fields]

    rows = loaders.load_event_json(spark, root, paths).collect()
    assert len(rows) == 4
    assert sorted(r.userId for r in rows) == ["12", "12", "12", "39"]
    assert sum(r.artist is None for r in rows) == 4

    lines = files.read_lines(spark, root, "log_data")
    reasons = {(r.file_path, r.line_no): r.reason for r in loaders.quarantine_lines(lines, paths).collect()}
    assert reasons == {
        ("log_data_backup/b.json", 2): "malformed",
        ("log_data/2025/12/02/c.json", 1): "type",
        ("log_data/2025/12/02/c.json", 2): "type",
        ("log_data/2025/12/02/c.json", 3): "malformed",
    }
    counts = {r.file_path: r.lines for r in files.count_lines_per_file(spark, root, "log_data").collect()}
    assert counts == {"log_data/2025/12/01/a.json": 3, "log_data_backup/b.json": 2,
                      "log_data/2025/12/02/c.json": 3, "log_data/empty.json": 0}
    assert {r.file_path for r in files.count_lines_per_file(spark, root, "log_data/").collect()} == {
        "log_data/2025/12/01/a.json", "log_data/2025/12/02/c.json", "log_data/empty.json"}


def test_song_files_keys_and_layout(spark):
    root = tempfile.mkdtemp(prefix="encore-songs-")
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None, "artist_location": "",
            "artist_name": "Ann", "song_id": "SO1", "title": "Alpha", "duration": 200.5, "year": 2001}
    _write(root, "song_data/A/B/C/TR1.json", json.dumps(song, indent=2))
    _write(root, "song_data_copy/A/TR1.json", json.dumps(song))
    _write(root, "song_data/A/B/D/TR2.json", json.dumps(dict({k: v for k, v in song.items() if k != "title"}, Title="Alpha")))
    _write(root, "song_data/A/B/D/TR3.json", json.dumps(dict(song, year="2001")))
    _write(root, "song_data/A/B/D/TR4.json", json.dumps(dict(song, track_id="TRX")))
    rows = loaders.load_song_json(spark, root).collect()
    assert len(rows) == 3
    assert all(r.title == "Alpha" and r.year == 2001 for r in rows)
    reasons = {r.file_path: r.reason for r in loaders.parse_song_files(files.read_whole_files(spark, root, "song_data")).where("reason IS NOT NULL").collect()}
    assert reasons == {"song_data/A/B/D/TR2.json": "not_null", "song_data/A/B/D/TR3.json": "type"}


def test_path_list_length_fails_before_reading(spark):
    with pytest.raises(ValueError):
        check_paths(["$['a']"] * 17, LOGDATA)


def test_enforce_passes_clean_rows_and_names_the_column(spark):
    from pyspark.sql import types as T

    open_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in LOGDATA.fields])
    clean = spark.createDataFrame([tuple(EVENT[f.name] for f in LOGDATA.fields)] * 2, open_schema)
    assert enforce(clean, LOGDATA, "logdata").count() == 2
    # six composed e-acute characters: 6 characters but 12 bytes, over the 10-byte limit
    wide = spark.createDataFrame([tuple(("é" * 6) if f.name == "lastName" else EVENT[f.name] for f in LOGDATA.fields)], open_schema)
    with pytest.raises(Exception, match="lastName"):
        enforce(wide, LOGDATA, "logdata").count()
    no_level = spark.createDataFrame([tuple(None if f.name == "level" else EVENT[f.name] for f in LOGDATA.fields)], open_schema)
    with pytest.raises(Exception, match="level"):
        enforce(no_level, LOGDATA, "logdata").select("ts").collect()
    v = {(r.column_name, r.rule): r.violations for r in violations(wide.unionByName(no_level), LOGDATA, "logdata").collect()}
    assert v == {("lastName", "max_bytes"): 1, ("level", "not_null"): 1}
