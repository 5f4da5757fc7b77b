"""Source mixes against plain targets, and against the documents they are made of."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from encore.llm import mixing


def plain_targets(sizes: dict, most: int = 3) -> dict:
    weights = {x: k % 3 + 1 for k, x in enumerate(sorted(sizes, key=lambda x: (x is None, x or "")))}
    targets, free, rest = {}, set(sizes), sum(sizes.values())
    while free:
        each = rest / sum(weights[x] for x in free)
        above = {x for x in free if weights[x] * each >= most * sizes[x]}
        targets |= {x: most * sizes[x] if x in above else weights[x] * each for x in free}
        rest -= sum(most * sizes[x] for x in above)
        free -= above
        if not above:
            break
    return targets


def rows_of(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    sources = ["big", "b", "é", "", "Z", None, "tiny", "mid"]
    rows = [(k, draw.choice(sources[:1] * 9 + sources), " ".join(f"d{k}w{i}" for i in range(draw.choice([0, 1, 7, 90, 700])))) for k in range(300)]
    return rows + [(1000, "tiny", None), (1001, "blank", " \n"), (1002, "long", "x\t" * 9000)]


@pytest.mark.parametrize(("seed", "block", "shard"), [(1, 50, 16), (2, 512, 4096), (3, 1, 100)])
def test_mix(spark, seed, block, shard):
    rows = rows_of(seed)
    frame = spark.createDataFrame([(*x, 1, "k") for x in rows], "doc_id bigint, source string, text string, size int, `key` string").repartition(4)
    docs = mixing.counted_documents(frame)
    found, mix = mixing.mix_sources(docs, mixing.weights_in_turn(docs), block, shard)
    got = {r.doc_id: r for r in found.collect()}
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, _, text in rows}
    sizes, taken = Counter(), Counter()
    for k, source, _ in rows:
        sizes[source] += len(words[k])
        taken[source] += got[k].taken
        assert got[k].size == len(words[k]) and got[k].taken <= 3 * got[k].size
    assert len(got) == len(rows)
    targets = plain_targets(dict(sizes))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for k, source, _ in rows:
        assert got[k].target == pytest.approx(targets[source]) and got[k].source_size == sizes[source]
        assert abs(taken[source] - targets[source]) <= 0.5001
    again, _ = mixing.mix_sources(mixing.counted_documents(frame.repartition(7)), mixing.weights_in_turn(docs), block, shard)
    assert {r.doc_id: r.taken for r in again.collect()} == {k: r.taken for k, r in got.items()}

    texts = mixing.mixed_texts(mix, frame).collect()
    used = Counter(x for r in texts for x in r.text.split(" "))
    assert all(len(r.text.split(" ")) <= block for r in texts)
    by_doc = defaultdict(int)
    for k, own in words.items():
        for x in set(own):
            by_doc[k] += used[x]
    assert {k: n for k, n in by_doc.items() if n} == {k: r.taken for k, r in got.items() if r.taken}
    shards = Counter(r.shard for r in texts)
    assert len(shards) > 1 or len(texts) <= shard


def test_repeated_rows_and_no_rows(spark):
    kind = "doc_id bigint, source string, text string"
    docs = mixing.counted_documents(spark.createDataFrame([(1, "a", "x y z")] * 3 + [(None, None, "p q"), (2, None, None)], kind))
    found = mixing.mix_sources(docs, mixing.weights_in_turn(docs))[0].collect()
    assert len(found) == 5 and sum(r.taken for r in found) == 11
    none = mixing.counted_documents(spark.createDataFrame([], kind))
    assert mixing.mix_sources(none, mixing.weights_in_turn(none))[0].count() == 0
