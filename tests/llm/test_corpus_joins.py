"""Operators that compare documents with each other, against brute force on small corpora made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from encore.llm import near_duplicates, repeats
from encore.llm.components import components
from encore.llm.words import merge_spans

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Random texts with exact copies, edited copies, shared passages, odd rows and a word that is everywhere."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["The", "été"] * 40
    texts: list[str | None] = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 5, 30, 120, 200]))) for _ in range(30)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    for _ in range(60):
        own = draw.choice(texts[:40]).split()
        for _ in range(draw.choice([0, 0, 1, 2, 5])):
            own[draw.randrange(len(own))] = draw.choice(vocabulary)
        if draw.random() < 0.2:
            own[len(own) // 2 : len(own) // 2] = passage.split()[draw.randint(0, 10) :]
        texts.append(" ".join(own) if draw.random() < 0.8 else "\n ".join(own).upper())
    texts += [None, "", " \n", "la " * 400, "la " * 300 + "end", None, texts[3]]
    rows: list[tuple[int | None, str | None]] = [(k * 7 % 1009, x) for k, x in enumerate(texts)]
    return rows + [rows[5], (None, texts[2]), (None, None)]


def frame(spark, rows):
    """The rows with columns whose names the operators could use themselves."""
    return spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id bigint, text string, n bigint, `set` string").repartition(5)


def plain_components(rows):
    sets = {}
    for name, text in rows:
        if name is not None:
            own = words(text)
            sets[name] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {x: x for x in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {x: (len(sets[x]), find(x)) for x in names}


@pytest.mark.parametrize(("seed", "piece"), [(1, 1024), (2, 3)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, seed, piece):
    monkeypatch.setattr(near_duplicates, "PIECE_TEXTS", piece)
    rows = corpus(seed)
    want = plain_components(rows)
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert all(r.component_id is None for r in found if r.doc_id is None)
    kept = near_duplicates.keep_first_of_each(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "n", "set"]
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({x for _, x in want.values()})


def test_similar_sets_are_never_left_out():
    draw = np.random.default_rng(6)
    for n in (1, 5, 9, 40, 63, 64, 300, 3000):
        first = draw.integers(0, 1 << 64, n, np.uint64)
        sets = [first]
        for share in (0, 0.02, 0.1, 0.11, 0.2, 0.5, 1):
            gone = int(share * n)
            sets += [np.concatenate([first[gone:], draw.integers(0, 1 << 64, gone, np.uint64)]), first[gone:], np.concatenate([first, draw.integers(0, 1 << 64, gone, np.uint64)])]
        sets = [x for x in sets if len(x)]
        found = near_duplicates.may_be_similar([near_duplicates.range_counts(x) for x in sets], np.array([len(x) for x in sets]), 80)
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                shared = len(np.intersect1d(a, b))
                assert found[i, k] or 100 * shared < 80 * (len(a) + len(b) - shared)
        assert n < 300 or not found.all()


def plain_repeats(rows, least):
    own = {name: words(text) for name, text in rows if name is not None}
    where: dict[tuple, set[int]] = {}
    for name, x in own.items():
        for i in range(len(x) - least + 1):
            where.setdefault(tuple(x[i : i + least]), set()).add(name)
    out = {}
    for name, x in own.items():
        windows = [(i, where[tuple(x[i : i + least])]) for i in range(len(x) - least + 1)]
        spans = merge_spans((i, i + least) for i, docs in windows if len(docs) > 1)
        if spans:
            out[name] = spans, merge_spans((i, i + least) for i, docs in windows if min(docs) < name)
    return out


@pytest.mark.parametrize(("seed", "together"), [(1, 1 << 15), (2, 1 << 15), (3, 4), (4, 12)])
def test_repeated_passages_are_those_of_all_windows(spark, seed, together):
    rows = corpus(seed)
    want = plain_repeats(rows, 50)
    found = {r.doc_id: (r.repeated, r.redundant) for r in repeats.repeated_passages(frame(spark, rows), together=together).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}
    # what is redundant is only ever a passage that an earlier document has too
    for name, (_, redundant) in found.items():
        assert covered(redundant) <= covered(want[name][1])


def covered(flat: list[int]) -> set[int]:
    return {k for a, b in zip(flat[::2], flat[1::2]) for k in range(a, b)}


def test_removing_repeats_leaves_each_passage_once(spark):
    draw = random.Random(9)
    passage = " ".join(f"p{k}" for k in range(60))
    plain = [" ".join(draw.choices([f"w{k}" for k in range(999)], k=80)) for _ in range(6)]
    rows = [(k, f"{x}\n{passage} tail{k}" if k < 4 else x) for k, x in enumerate(plain)] + [(9, passage), (10, None), (None, passage)]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(frame(spark, rows)).collect()}
    assert got[0] == rows[0][1] and got[4] == rows[4][1] and got[5] == rows[5][1]
    assert all(got[k] == f"{plain[k]}\ntail{k}" for k in (1, 2, 3))
    assert 9 not in got and got[10] is None and got[None] == passage


def test_no_documents(spark):
    none = frame(spark, [(1, "x")]).limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 150)] + [(200, 200), (149, 99), (300, 301), (301, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(got[k] == 0 for k in range(1, 41))
    assert all(got[k] == 99 for k in range(100, 150)) and got[301] == 300 and 200 not in got
