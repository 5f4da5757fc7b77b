"""Warehouse jobs: appends, id continuation, failure naming, incremental loads, merges and exports."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, normalize
from encore.plans import listening, star, users
from encore.schemas import LOGDATA
from encore.sources.tables import listen_log, staged_events, staged_songs
from encore.warehouse import BuildError, Warehouse


@pytest.fixture()
def wh(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-ckpt-"))
    return Warehouse.scratch(spark, location=tempfile.mkdtemp(prefix="encore-wh-"))


def test_build_twice_appends_and_continues_ids(spark, sf0001, wh):
    wh.create()
    wh.append_staging(staged_events(spark, sf0001), staged_songs(spark, sf0001))
    first = {r.table_name: r.rows_written for r in wh.build_star().collect()}
    wh.build_star()
    counts = {r.table_name: r.row_count for r in wh.counts().collect()}
    for t, n in first.items():
        assert counts[t] == 2 * n
    ids = wh.table("songplays").select("sp_songplay_id")
    assert ids.distinct().count() == ids.count() == 2 * first["songplays"]
    assert ids.agg(F.min("sp_songplay_id"), F.max("sp_songplay_id")).first() == (1, 2 * first["songplays"])


def test_failed_build_names_table_and_keeps_written_tables(spark, wh):
    wh.create()
    # a made-up play whose user id is not an integer
    bad = {f.name: None for f in LOGDATA.fields}
    bad.update(level="free", method="PUT", page="NextSong", sessionId=1, status=200, ts=1764556000501, userId="abc")
    events = spark.createDataFrame([tuple(bad[f.name] for f in LOGDATA.fields)], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOGDATA.fields))
    wh.append("logdata", events)
    with pytest.raises(BuildError, match="songplays"):
        wh.build_star()
    assert wh.table("songplays").count() == 0


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_resume_loads_every_file_once(spark, wh):
    root = tempfile.mkdtemp(prefix="encore-resume-")
    event = {"artist": None, "auth": "Logged In", "firstName": "A", "gender": "F", "itemInSession": 0, "lastName": "B",
             "length": None, "level": "free", "location": "T, XX", "method": "GET", "page": "Home", "registration": 1.0,
             "sessionId": 1, "song": None, "status": 200, "ts": 1764556000501, "userId": "1", "userAgent": "x"}
    expected = {}
    for i in range(7):
        n = i % 3
        lines = [json.dumps(dict(event, itemInSession=j)) for j in range(n)] + ["{broken"]
        rel = f"log_data/2025/12/0{i + 1}/f{i}.json"
        _write(root, rel, "\n".join(lines) + "\n")
        expected[rel] = n
    paths = [f"$['{f.name}']" for f in LOGDATA.fields]
    assert wh.load_new_event_files(root, paths, files_per_batch=2, max_batches=2) == 2
    _write(root, "log_data/2026/01/01/late.json", json.dumps(event) + "\n")
    expected["log_data/2026/01/01/late.json"] = 1
    wh.load_new_event_files(root, paths, files_per_batch=2)
    assert wh.load_new_event_files(root, paths, files_per_batch=2) == 0
    got = {r.file_path: r.loaded_rows for r in wh.rows_per_loaded_file().collect()}
    assert got == expected


def test_day_by_day_merge_equals_all_at_once(spark, sf0001, wh):
    from encore.plans.delivery import file_date

    log = listen_log(spark, sf0001)
    days = [r[0] for r in log.select(file_date().alias("d")).distinct().orderBy("d").collect()]
    for day in reversed(days):
        wh.merge_users(log.where(file_date() == F.lit(day)))
    got = normalize([tuple(r) for r in wh.current_users().collect()])
    want = normalize([tuple(r) for r in users.current_users(log).collect()])
    assert got == want


def test_incremental_daily_plays_equal_full_recompute(spark, sf0001, wh):
    log = listen_log(spark, sf0001)
    names = [r[0] for r in log.select("source_file").distinct().orderBy("source_file").collect()]
    # a first run that stops after some files, then a restart that must skip them
    assert wh.fold_files_into_daily_plays(log.where(F.col("source_file").isin(names[:20])), files_per_batch=7) == 20
    assert wh.fold_files_into_daily_plays(log, files_per_batch=7) == len(names) - 20
    assert wh.fold_files_into_daily_plays(log, files_per_batch=7) == 0
    got = wh.table("daily_plays").select("day", "plays", "listeners", "paid_plays", "listening_seconds")
    assert_same(got, sf0001, listening.DAILY_PLAYS_SQL)


def test_export_by_day_round_trip(spark, sf0001, wh):
    facts = star.songplays(staged_events(spark, sf0001), staged_songs(spark, sf0001))
    out = tempfile.mkdtemp(prefix="encore-export-") + "/songplays"
    per_day = wh.export_songplays_by_day(facts, out)
    assert per_day.agg(F.sum("rows")).first()[0] == facts.count()
    back = spark.read.parquet(out).drop("day")
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
    one_day = facts.where(F.to_date("sp_start_time") == F.lit(per_day.first()["day"]))
    wh.export_songplays_by_day(one_day, out)
    assert spark.read.parquet(out).count() == facts.count()


def test_full_refresh_is_repeatable(spark, wh):
    root = tempfile.mkdtemp(prefix="encore-refresh-")
    # made-up raw files: one catalog record and a few events, one line refused
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None, "artist_location": "",
            "artist_name": "Ann", "song_id": "SO1", "title": "Alpha", "duration": 200.5, "year": 2001}
    _write(root, "song_data/A/B/C/TR1.json", json.dumps(song, indent=2))
    base = {"artist": "Ann", "auth": "Logged In", "firstName": "A", "gender": "F", "itemInSession": 0, "lastName": "B",
            "length": 200.5, "level": "free", "location": "T, XX", "method": "PUT", "page": "NextSong", "registration": 1.0,
            "sessionId": 1, "song": "Alpha", "status": 200, "ts": 1764556000501, "userAgent": "x", "userId": "7"}
    lines = [json.dumps(dict(base, itemInSession=i, ts=base["ts"] + 60000 * i)) for i in range(5)] + ['{"broken": ']
    _write(root, "log_data/2025/12/01/a.json", "\n".join(lines) + "\n")
    paths = [f"$['{f.name}']" for f in LOGDATA.fields]

    def snapshot():
        answers_rows = sorted(tuple(r) for r in wh.full_refresh(root, paths).collect())
        tables = {t: sorted(map(repr, wh.table(t).collect())) for t in ("logdata", "songs", "songplays", "users", "song", "artist", "time")}
        return answers_rows, tables, wh.table("quarantine_events").count()

    first, second = snapshot(), snapshot()
    assert first == second
    assert first[0][0] == (1, 1, "Alpha") and first[2] == 1


def test_a_stopped_user_merge_keeps_the_stored_users(spark, sf0001, monkeypatch):
    log = listen_log(spark, sf0001)
    early, late = log.where("ts < 1767000000000"), log.where("ts >= 1767000000000")
    wh, whole = Warehouse.scratch(spark), Warehouse.scratch(spark)
    whole.merge_users(early)
    whole.merge_users(late)
    wh.merge_users(early)
    known = wh.current_users().count()
    assert known > 0

    def stop(*_):
        raise RuntimeError("stopped")

    # stopped before the new version is in the catalog, and again before the old one is dropped
    with monkeypatch.context() as m:
        m.setattr(type(early.write), "saveAsTable", stop)
        with pytest.raises(RuntimeError):
            wh.merge_users(late)
    assert wh.current_users().count() == known
    with monkeypatch.context() as m:
        m.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError):
            wh.merge_users(late)
    wh.merge_users(late)
    got, want = wh.current_users(), whole.current_users()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_daily_plays_know_repeats_without_whole_events(spark):
    from encore.schemas import EVENT_COLUMNS, LOGDATA
    from encore.warehouse import Warehouse

    values = {f.name: None for f in LOGDATA.fields} | {"page": "NextSong", "ts": 5, "userId": "1", "level": "paid", "length": 2.0}
    row = ", ".join(f"cast({'null' if v is None else repr(v)} as {LOGDATA[c].dataType.simpleString()}) {c}" for c, v in values.items())
    play, wh = spark.sql(f"select {row}"), Warehouse.scratch(spark)
    for batch in (play, play.unionAll(play.selectExpr(*[c if c != "song" else "'a' song" for c in EVENT_COLUMNS]).select(*play.columns))):
        wh.update_daily_plays(batch)
    assert [tuple(x)[:4] for x in wh.table("daily_plays").select("plays", "listeners", "paid_plays", "listening_seconds").collect()] == [(2, 1, 2, 4.0)]
    assert "userAgent" not in wh.table("daily_play_events").columns
