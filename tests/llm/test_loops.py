"""Periodic runs against a search of every period at every word."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from encore.llm import loops
from encore.llm.words import mix


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(24, 3 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def looping_words(draw: random.Random) -> list[int]:
    """Random words with runs, runs of runs, and periods that hold the same passages several times."""
    out: list[int] = []
    for _ in range(draw.randint(1, 5)):
        few = draw.choice([1, 2, 3, 50])
        part = [draw.randrange(few) for _ in range(draw.randint(1, 40))]
        if draw.random() < 0.4:
            passage = [draw.randrange(9) for _ in range(draw.randint(10, 40))]
            part = [x for k in draw.choice(["aabb", "aab", "abab", "abbb"]) for x in [*passage, k]]
        times = draw.choice([1, 2, 3, 4, 9])
        out += (part * times)[: len(part) * times - draw.randint(0, len(part) - 1)]
        if draw.random() < 0.2:
            out += out
    return out[:1500]


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_those_of_every_period(seed):
    draw = random.Random(seed)
    texts = [[str(x) for x in looping_words(draw)] for _ in range(25)] + [[], ["x"], ["x"] * 23, ["x"] * 24]
    names = {x: k for k, x in enumerate(sorted({x for t in texts for x in t}))}
    words = mix(np.array([names[x] for t in texts for x in t], np.uint64) + np.uint64(1))
    found = loops.find_runs(words, np.r_[0, np.cumsum([len(t) for t in texts])])
    for text, runs in zip(texts, found, strict=True):
        assert runs == plain_runs(text)


def test_texts_too_short_for_a_group():
    words = mix(np.arange(45, dtype=np.uint64))
    assert loops.find_runs(words, np.array([0, 15, 30, 45])) == [[], [], []]
    assert loops.find_runs(words[:24], np.array([0, 24])) == [[]] == loops.find_runs(words[:0], np.array([0, 0]))


def test_documents(spark):
    draw = random.Random(1)
    loop = " ".join(f"w{k % 10}" for k in range(40))
    texts = [None, "", " \n\t", "one two", f"Before.\n{loop}\vafter", "la " * 300_000, " é " * 30, " ".join(map(str, looping_words(draw)))]
    rows = [(k, x, "x") for k, x in enumerate(texts)] + [(4, texts[4], "x"), (None, texts[4], None)]
    found = loops.collapsed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[4 if row.doc_id is None else row.doc_id] or "")
        runs = [tuple(x) for x in row.runs]
        assert runs == (plain_runs(own) if len(own) < 10_000 else [(0, 300_000, 1)])
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert row.collapsed == " ".join(x for k, x in enumerate(own) if k not in gone)
    assert loops.collapsed_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_strongest_run_and_digests(spark):
    from hashlib import sha256

    text = " ".join(["a b"] * 15 + ["x"] + ["c d e"] * 15 + ["y"] + ["f g"] * 15)
    row = loops.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 30, 2, 15000)
    assert row[0].runs_sha256 == sha256(b"0,30,2\n31,45,3\n77,30,2\n").hexdigest()
    assert row[0].collapsed_sha256 == sha256(b"a b x c d e y f g").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
