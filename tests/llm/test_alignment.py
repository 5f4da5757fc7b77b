"""Token alignment against a plain version that uses both tokenizer libraries text by text."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from encore.llm import alignment


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first, second = Tokenizer.from_file(paths()[0]), SentencePieceProcessor(model_file=paths()[1])
    first.encode_special_tokens = True
    byte_of = {}
    for k in range(256):  # the character of each byte, by way of the vocabulary's first 256 entries
        byte_of[first.id_to_token(k)] = None
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
    assert ByteLevel().decode(["Ġa"]) == " a"

    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(byte_of[x] for x in token) for token in a.tokens]
        b_bytes = [bytes([int(x[3:5], 16)]) if second.is_byte(k) else x.replace("▁", " ").encode() for k, x in ((k, second.id_to_piece(k)) for k in b)]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            found.append(((0, 0, 0), [], ""))
            continue
        ends = [[sum(map(len, x[: k + 1])) for k in range(len(x))] for x in (a_bytes, b_bytes)]
        links = [(x, y) for x, i, s in zip(a.ids, ends[0], a_bytes) for y, k, t in zip(b, ends[1], b_bytes) if max(i - len(s), k - len(t)) < min(i, k)]
        groups, begin = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, end in zip(ids, e) if begin < end <= cut) for ids, e in zip((a.ids, b), ends)))
            begin = cut
        counts.update(links)
        found.append(((len(a.ids), len(b), len(groups)), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*sizes, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups) for sizes, links, groups in found]


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    parts = ["the", "The", "straße", "niño", "数据处理", "🙂", "don't", "  ", "\n", "\t ", "\n\n ", "x=1;", "2024", "<s>", "<|endoftext|>", "<0x0A>", "é", "ﬁ", "a b", " ", "　", "\x00", "a" * 60, " ", "", "\r\n", "--", "...."]
    texts = [draw.choice(["", " "]).join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(150)]
    return [None, "", " ", "  ", "\n", "a ", " a", "a  b ", "▁", "a▁b", *texts, texts[0]]


@pytest.mark.parametrize("links", [4_000_000, 500])
def test_equals_a_plain_alignment(spark, links):
    texts = odd_texts()
    want = plain_alignment(texts)
    rows = [(k, x, "n", 1) for k, x in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, pair string, block int").repartition(3)
    found = alignment.aligned_documents(frame, *paths(), block_links=links).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(want)) and len(found) == len(rows)
    found = alignment.aligned_documents(frame, *paths(), digest=True, block_links=links).collect()
    assert {r.doc_id: r.groups for r in found} == {k: sha256(x[-1].encode()).hexdigest() if x[-1] else "" for k, x in enumerate(want)}


def test_bitmaps_and_planes_return_every_link():
    draw = np.random.default_rng(5)
    pairs = np.minimum(draw.geometric(0.3, 200_000), 40) - 1  # the first ones are in most documents, and several times in some
    docs = draw.integers(0, 3000, len(pairs))
    want = np.bincount(docs, pairs + 7, alignment.BLOCK_DOCS).astype(np.int64)
    got, ones = np.zeros(alignment.BLOCK_DOCS, np.int64), 0
    for rows in alignment.bitmap_rows(pairs * alignment.BLOCK_DOCS + docs, 0):
        block, weight, pair = (rows[x].to_numpy() for x in ("block", "weight", "pair"))
        np.add.at(got, *alignment.posted_links(block, weight, pair + 7, rows["postings"]))
        ones += int((np.maximum(weight, 1) * rows["ones"].to_numpy()).sum())
    assert (got == want).all() and ones == len(pairs)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "some words"), (1, "some words"), (None, "some"), (2, None)]
    found = alignment.aligned_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), *paths())
    want = plain_alignment([x for _, x in rows])
    assert sorted(map(repr, found.collect())) == sorted(repr(found.sparkSession.createDataFrame([(k, *x)], found.schema).first()) for (k, _), x in zip(rows, want))
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id bigint, text string"), *paths()).count() == 0
