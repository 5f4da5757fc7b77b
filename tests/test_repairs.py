"""Quarantined event lines that can be repaired are loaded once. All lines here are made up, most of them damaged on purpose."""

from __future__ import annotations

import json

import pytest

from encore.schemas import EVENT_COLUMNS, LOGDATA
from encore.sources.json_records import default_paths
from encore.sources.repairs import repaired_records
from encore.sources.tables import read_table
from encore.warehouse import Warehouse, run_replay_quarantine

GOOD = {"level": "free", "method": "GET", "page": "Home", "sessionId": 5, "status": 200, "ts": 1765000000000, "userId": "7"}


def without(key, **more):
    return json.dumps({k: v for k, v in GOOD.items() if k != key} | more)


LINES = [
    json.dumps(GOOD),  # accepted at once
    json.dumps(GOOD) + json.dumps(GOOD | {"page": "Help"}) + " ",
    without("userId", UserId="8"),
    without("userId", UserId="8", USERID="9"),  # which of the two is open
    json.dumps(GOOD | {"ts": "1765000000001", "length": "245.3", "userId": 39}),
    json.dumps(GOOD | {"status": "200.5"}),
    json.dumps(GOOD | {"length": " 2"}),
    json.dumps(GOOD) + " " + without("level") + json.dumps(GOOD | {"page": "Fin"}),
    json.dumps(GOOD) + " x",
    json.dumps(GOOD)[:-3],
    json.dumps(GOOD) + "[1]",
    "   ",
]


def test_only_repairable_records_are_loaded_and_only_once(spark):
    wh = Warehouse.scratch(spark)
    wh.create()
    paths = default_paths(LOGDATA)
    lines = spark.createDataFrame([("f", k, x) for k, x in enumerate(LINES)], "file_path string, line_no bigint, line string")
    assert wh.load_event_lines(lines, paths) == (1, len(LINES) - 1)
    got = {(r.line_no, r.record_no): (r.page, r.userId, r.length, r.ts % 10) for r in wh.replay_quarantine(paths).collect()}
    assert got == {(1, 1): ("Home", "7", None, 0), (1, 2): ("Help", "7", None, 0), (2, 1): ("Home", "8", None, 0), (4, 1): ("Home", "39", 245.3, 1),
                   (7, 1): ("Home", "7", None, 0), (7, 3): ("Fin", "7", None, 0)}
    assert wh.table("logdata").count() == 1 + len(got)
    left = sorted((r.line_no, r.reason) for r in wh.table("quarantine_events").collect())
    assert left == [(3, "not_null"), (5, "type"), (6, "type"), (7, "not_null"), (8, "malformed"), (9, "malformed"), (10, "malformed"), (11, "malformed")]
    assert wh.replay_quarantine(paths).isEmpty() and wh.table("logdata").count() == 1 + len(got)
    assert sorted((r.line_no, r.reason) for r in wh.table("quarantine_events").collect()) == left


@pytest.mark.parametrize("appended", [False, True])
def test_a_stop_while_replaying(spark, monkeypatch, appended):
    wh = Warehouse.scratch(spark)
    wh.create()
    paths = default_paths(LOGDATA)
    wh.load_event_lines(spark.createDataFrame([("f", k, x) for k, x in enumerate(LINES)], "file_path string, line_no bigint, line string"), paths)
    append = Warehouse.append

    def stopped(self, table, *args):
        if appended:
            append(self, table, *args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stopped)
        with pytest.raises(InterruptedError):
            wh.replay_quarantine(paths)
    assert wh.replay_quarantine(paths).count() == 6 and wh.table("logdata").count() == 7


def test_numbers_keep_their_digits():
    assert repaired_records('{"a": 1.10, "B": "2e3", "c": [1.0, {"d": null}], "e": "x\\n"}', {"b": True}) == [
        '{"a": 1.10, "B": "2e3", "c": [1.0, {"d": null}], "e": "x\\n", "b": 2e3}']
    assert repaired_records('{"a": NaN}', {}) is None


def test_delivered_log(spark, data_root):
    root = str(data_root / "sf0.01")
    rows = run_replay_quarantine(spark, root)
    assert rows.columns == ["file_path", "line_no", "record_no", *EVENT_COLUMNS]
    assert not rows.isEmpty()
    lines = {(r.file_path, r.line_no): r.line for r in read_table(spark, root, "log_lines").join(rows.select("file_path", "line_no"), ["file_path", "line_no"], "left_semi").collect()}
    for r in rows.collect():
        assert f'{r.ts}' in lines[r.file_path, r.line_no]
