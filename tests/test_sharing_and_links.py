"""Exports for outsiders, suggested song links and profiles of raw files. Tracks, users and records built here are made up."""

from __future__ import annotations

import random

from conftest import assert_same, duck_rows, normalize
from encore.operators.edits import near_pairs
from encore.plans.sharing import SHAREABLE_PLAYS_SQL, common_traits, run_shareable_plays, shareable_plays
from encore.plans.song_links import suggest_song_links
from encore.schemas import LOGDATA, SONGS
from encore.sources.profile import PROFILE_RAW_FIELDS_SQL, profile_fields, run_profile_raw_fields
from encore.sources.tables import listen_log


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "a", "é", "bb"]) + text[at + rng.randint(0, 1):]
    return text


def test_near_pairs_are_those_of_comparing_all(spark):
    rng = random.Random(5)
    words = ["", "a", "ab", "aba", "song of b", "abbaabba", "blue é moon", "aaaaaaaaaa"]
    right = [(changed(rng, rng.choice(words), 1), changed(rng, rng.choice(words), 1)) for _ in range(150)]
    left = [(changed(rng, a, rng.randint(0, 2)), changed(rng, b, rng.randint(0, 2))) for a, b in right] + [(None, "a"), ("a", None)]
    for most in (0, 1, 2, 3):
        got = near_pairs(spark.createDataFrame(left, "a string, b string"), spark.createDataFrame(right + [(None, "a")], "c string, d string"), [("a", "c"), ("b", "d")], most)
        want = {(*x, *y, n) for x in left if None not in x for y in right if (n := distance(x[0], y[0]) + distance(x[1], y[1])) <= most}
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_suggested_links(spark):
    def rows(schema, some):
        return spark.createDataFrame([tuple(x.get(f.name) for f in schema.fields) for x in some], "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields) + ">")

    plays = [("Blue Moon", "The Lads", 100.0), ("Blue  moon ", "The Lads", 7.0), ("Blu Mon", "The Lads", 7.0), ("Bleu Mooon", "The Lads", 7.0), (None, "The Lads", 7.0), ("Red", "Ann", None), ("Red", "Ann", None)]
    log = rows(LOGDATA, [{"page": "NextSong", "song": s, "artist": a, "length": n, "userId": "1"} for s, a, n in plays])
    catalog = [("S1", "Blue Moon", "The Lads", 100.0), ("S2", "Blue Moon", "the lads", 90.0), ("S2", "Blue Moon", "the lads", 90.0), ("S3", "Rad", "Anne", 5.0), ("S4", "Bed", "An", 5.0), (None, "Red", "Ann", 5.0), ("S5", "Red", None, 5.0)]
    songs = rows(SONGS, [{"song_id": i, "title": t, "artist_name": a, "duration": d} for i, t, a, d in catalog])
    got = sorted(tuple(r) for r in suggest_song_links(log, songs).collect())
    assert got == [
        ("Blu Mon", "The Lads", "S1", 2, 1), ("Blu Mon", "The Lads", "S2", 2, 1), ("Blue  moon ", "The Lads", "S1", 0, 1), ("Blue  moon ", "The Lads", "S2", 0, 1),
        ("Red", "Ann", "S3", 2, 2), ("Red", "Ann", "S4", 2, 2),
    ]
    assert suggest_song_links(log.limit(0), songs).count() == suggest_song_links(log, songs.limit(0)).count() == 0


def test_field_profiles(spark, sf0001):
    assert_same(run_profile_raw_fields(spark, sf0001), sf0001, PROFILE_RAW_FIELDS_SQL)
    lines = ['{"a": 1, "A": "\\u00e9x"}', ' {"a": 1.0} ', '{"a": 1e3, "b": null}', '{"a": ' + "9" * 5000 + "}", '{"a": true}', '{"a": [1]}', '{"a": ""}', "[1]", '{"a": NaN}', '{"a": 1} 2', "", None, "{}"]
    got = {r.field: tuple(r)[1:] for r in profile_fields(spark.createDataFrame([(x,) for x in lines], "line string"), "line").collect()}
    assert got == {"a": (1, 0, 1, 2, 2, 2, 0), "A": (7, 0, 1, 0, 0, 0, 3), "b": (7, 1, 0, 0, 0, 0, None)}
    assert profile_fields(spark.createDataFrame([], "line string"), "line").count() == 0


def test_exported_plays(spark, sf001):
    rows = run_shareable_plays(spark, sf001).collect()
    want = duck_rows(sf001, SHAREABLE_PLAYS_SQL)
    assert normalize([tuple(r)[1:] for r in rows]) == normalize([r[1:] for r in want])
    assert len({r.listener for r in rows}) == len({r[0] for r in want})


def test_pseudonyms_follow_the_secret(spark, sf0001):
    log = listen_log(spark, sf0001)
    names = [{r.listener for r in shareable_plays(log, 1, secret).select("listener").distinct().collect()} for secret in (b"one", b"one", b"two", None, None)]
    assert names[0] == names[1] and all(not a & b for i, a in enumerate(names[1:], 1) for b in names[i + 1:])


def test_rare_traits_are_blanked_in_order(spark):
    people = [("F", "CA")] * 5 + [("F", "NY")] * 4 + [("F", None)] + [("M", "CA")] * 3 + [(None, "TX")] * 2 + [("M", None)] * 1
    listeners = spark.createDataFrame([(i, *x) for i, x in enumerate(people)], "_user int, gender string, region string")
    got = sorted((tuple(r)[1:] for r in common_traits(listeners, 5).select("_user", "gender", "region").collect()), key=repr)
    # Four M and two without a gender end up without any trait, and are six.
    assert got == sorted([("F", "CA")] * 5 + [("F", None)] * 5 + [(None, None)] * 6, key=repr)
