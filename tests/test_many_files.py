"""Loading event files that are many and small."""

from __future__ import annotations

import json

from encore import warehouse
from encore.schemas import LOGDATA
from encore.sources import files
from encore.sources.json_records import default_paths


def test_new_event_files_are_loaded_in_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_BATCHES", 3)
    # Made-up events: file i has i % 2 of them, and a line that is refused.
    n = 7
    row = {f.name: {"string": "x", "bigint": 1, "double": 1.5}[f.dataType.simpleString()] for f in LOGDATA.fields}
    (tmp_path / "log_data").mkdir()
    for i in range(n):
        (tmp_path / "log_data" / f"{i:03d}.json").write_text((json.dumps(row) + "\n") * (i % 2) + "no event\n")
    wh = warehouse.Warehouse.scratch(spark)
    paths = default_paths(LOGDATA)
    done = wh.load_new_event_files(str(tmp_path), paths, files_per_batch=1, max_batches=2)
    done += wh.load_new_event_files(str(tmp_path), paths, files_per_batch=1)
    assert done < n
    assert {r.file_path: r.loaded_rows for r in wh.rows_per_loaded_file().collect()} == {f"log_data/{i:03d}.json": i % 2 for i in range(n)}
    assert wh.load_new_event_files(str(tmp_path), paths, files_per_batch=1) == 0


def test_opened_files_are_listed_once(spark, tmp_path):
    (tmp_path / "log_data").mkdir()
    for day in ("2025-12-01", "2025-12-02"):
        (tmp_path / "log_data" / f"{day}-events.json").write_text(f"{day}\n")
    opened = files.open_text(spark, str(tmp_path), "log_data")
    (tmp_path / "log_data" / "2025-12-02-more.json").write_text("later\n")
    read = lambda **kw: {r.line for r in files.read_raw_lines(spark, str(tmp_path), "log_data", named="2025-12-02", **kw).collect()}
    assert read(opened=opened) == {"2025-12-02"}
    assert read() == {"2025-12-02", "later"}
