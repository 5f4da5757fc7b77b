"""Alignment of two tokenizers: which of their tokens stand for the same bytes, and how often in all documents.

Both tokenizers cut a text into pieces of its bytes. Places where both cut
split the tokens into groups, and two tokens whose bytes overlap are linked. How
often two ids are linked in all documents is counted with inverted bitmaps:

1. Documents are numbered in blocks. For each pair of ids, a block has a bitmap
   of the documents that link it, and multiplicity planes: bitmaps of the
   documents whose further links of the pair have a one in each binary place.
2. Bitmaps of different blocks never share a document, so merging them with OR
   is keeping all of them. Ones are counted: in the bitmaps they give a pair's
   documents, and weighted in the planes its links.
3. The same bitmaps are the pair's postings. They carry its count, and whether
   it is the highest of its second id, back to every document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import PATTERN, PieceEncoder
from encore.llm.words import gather_runs, run_hashes, text_slices
from encore.session import scratch_location
from encore.sources.tables import read_table

#: Documents and links after which a block is closed. They bound a task's memory, not the result.
BLOCK_DOCS, BLOCK_LINKS = 1 << 13, 4_000_000
#: Bytes of a bitmap that is not compressed; in others the documents' numbers are listed, two bytes each.
BITMAP_BYTES = BLOCK_DOCS // 8
#: A pair of ids is one number, with the second id in so many bits.
ID_BITS = 20
#: Distinct pieces whose ids a worker remembers.
REMEMBERED = 400_000


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> PieceEncoder:
    """Encoder of a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library, special tokens left out."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # printable bytes stand for themselves, the others for the characters from 256 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(sorted(set(range(256)) - set(printable)))}
    merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
    if [model["vocab"]["".join(x)] for x in merges] != list(range(256, 256 + len(merges))):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    ranks = {bytes(byte_of[x] for x in token): number for token, number in model["vocab"].items() if number < 256 + len(merges)}
    return PieceEncoder(tiktoken.Encoding("aligned", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))


class WordPieces:
    """Encodes texts with a ``sentencepiece`` model, each distinct word once.

    The model puts a space before each text. Its pieces never go on after a
    space that follows another character, so texts are cut there.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError(f"{path}: pieces go on over spaces")
        self.token_bytes = [bytes([int(x[3:5], 16)]) if self.model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
        self.token_sizes = np.array([len(x) for x in self.token_bytes])
        self.forget()

    def forget(self) -> None:
        self.hash, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin = self.length = np.zeros(0, np.int64)
        self.exact = np.zeros(0, bool)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Remember the ids of new words, each of which begins with a space."""
        found = self.model.encode([x[1:].decode() for x in words], num_threads=1)
        blank = self.model.piece_to_id("▁")
        found = [ids if len(word) > 1 else [blank] for ids, word in zip(found, words, strict=True)]
        length = np.array([len(x) for x in found])
        exact = [b"".join(self.token_bytes[k] for k in ids) == word for ids, word in zip(found, words, strict=True)]
        at = np.searchsorted(self.hash, hashes)
        self.begin = np.insert(self.begin, at, np.cumsum(length) - length + len(self.ids))
        self.length, self.exact = np.insert(self.length, at, length), np.insert(self.exact, at, exact)
        self.hash = np.insert(self.hash, at, hashes)
        self.ids = np.concatenate([self.ids, *(np.array(x, np.int32) for x in found)])

    def encode_slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a run of texts that begin with a space, how many each has, and whether they stand for its very bytes."""
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        begins[bounds] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))
        hashes, first, which = np.unique(run_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.hash) + len(hashes) > REMEMBERED:
            self.forget()
        new = ~np.isin(hashes, self.hash, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self.learn(hashes[new], [raw[a:z] for a, z in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
        at = np.searchsorted(self.hash, hashes)[which]
        words = np.searchsorted(start, bounds)
        total, wrong = np.r_[0, np.cumsum(self.length[at])], np.r_[0, np.cumsum(~self.exact[at])]
        return gather_runs(self.ids, self.begin[at], self.length[at]), np.diff(total[words]), np.diff(wrong[words]) == 0


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    return WordPieces(path)


@lru_cache(maxsize=4)
def id_texts(n: int) -> np.ndarray:
    """The numbers below ``n`` as text, each with a comma."""
    return np.array([f"{k}," for k in range(n)], object)


@dataclass
class Alignment:
    """Tokens and links of a run of texts. Texts without tokens have none.

    ``a`` and ``b`` are the ids of both tokenizers; ``a_end`` and ``b_end`` the
    bytes at which they end, over all texts; ``ends`` those of the texts.
    ``link_a`` and ``link_b`` are positions in ``a`` and ``b``, and ``shared`` the
    bytes at which tokens of both end.
    """

    a: np.ndarray
    b: np.ndarray
    a_end: np.ndarray
    b_end: np.ndarray
    ends: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_text: np.ndarray
    shared: np.ndarray

    def per_text(self, places: np.ndarray) -> np.ndarray:
        """How many of the byte positions, in order, lie in each text."""
        return np.diff(np.searchsorted(places, self.ends, "right"), prepend=0)

    def groups(self) -> list[str]:
        """For each text its groups, ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in order."""
        group_a, group_b = np.searchsorted(self.shared, self.a_end), np.searchsorted(self.shared, self.b_end)
        after_a, after_b = np.searchsorted(group_a, np.arange(len(self.shared)), "right"), np.searchsorted(group_b, np.arange(len(self.shared)), "right")
        parts = np.empty(len(self.a) + len(self.b), object)
        names = id_texts(1 << int(max(self.a.max(initial=0), self.b.max(initial=0))).bit_length())
        place_a = np.arange(len(self.a)) + np.r_[0, after_b][group_a]
        place_b = np.arange(len(self.b)) + after_a[group_b]
        parts[place_a], parts[place_b] = names[self.a], names[self.b]
        for place, mark in ((place_a[after_a - 1], "|"), (place_b[after_b - 1], ";")):
            parts[place] = [x[:-1] + mark for x in parts[place]]
        parts, edges = parts.tolist(), np.cumsum(self.per_text(self.a_end) + self.per_text(self.b_end)).tolist()
        return ["".join(parts[x:y])[:-1] for x, y in zip([0, *edges[:-1]], edges, strict=True)]


def align(texts: pa.Array, a_path: str, b_path: str) -> Iterator[Alignment]:
    """Alignments of runs of whole texts, each with a space put before it."""
    first, second = byte_level_encoder(a_path), word_pieces(b_path)
    texts = texts.cast(pa.large_string())
    filled = pc.if_else(pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0), pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), "")
    for _, _, data, bounds in text_slices(filled):
        b, n_b, exact = second.encode_slice(data, bounds)
        a, n_a = first.encode_slice(data, bounds)
        sizes = np.where(exact, np.diff(bounds), 0)
        a, b = a[np.repeat(exact, n_a)], b[np.repeat(exact, n_b)]
        a_end, b_end, ends = np.cumsum(first.token_bytes[a]), np.cumsum(second.token_sizes[b]), np.cumsum(sizes)
        cuts = np.union1d(a_end, b_end)  # two tokens overlap in just one stretch between cuts
        link_a, link_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
        shared = cuts[(a_end[link_a] == cuts) & (b_end[link_b] == cuts)]
        yield Alignment(a, b, a_end, b_end, ends, link_a, link_b, np.searchsorted(ends, cuts), shared)


def token_groups(text: Column | str, a_path: str, b_path: str) -> Column:
    """The groups of each whole text, ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers up to each place where both cut.

    Empty for null and empty texts, and for texts that a tokenizer can't restore to the byte.
    """

    @F.arrow_udf("string")
    def groups(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in align(texts, a_path, b_path) for x in part.groups()], pa.string())

    return groups.asNondeterministic()(text)


def bitmap_rows(keys: np.ndarray, block: int) -> Iterator[dict[str, pa.Array]]:
    """Postings of a block: for each pair its bitmap and its multiplicity planes.

    ``keys`` has one number for each link: the pair's number, then the document's in the lowest bits.
    """
    docs = BLOCK_DOCS.bit_length() - 1
    keys, times = np.unique(keys, return_counts=True)
    planes = [(0, keys)]
    for k in range(int(times.max(initial=1) - 1).bit_length()):
        planes.append((1 << k, keys[(times - 1) >> k & 1 == 1]))
    for weight, ones in planes:
        pairs, numbers = ones >> docs, (ones & BLOCK_DOCS - 1).astype(np.uint16)
        starts = np.flatnonzero(np.r_[len(pairs) > 0, pairs[1:] != pairs[:-1]])
        sizes = np.diff(np.append(starts, len(pairs)))
        dense = sizes * 2 >= BITMAP_BYTES
        listed = numbers[np.repeat(~dense, sizes)]
        offsets = np.r_[0, np.cumsum(2 * sizes[~dense])].astype(np.int32)
        bits = np.zeros((int(dense.sum()), BLOCK_DOCS), bool)
        bits[np.repeat(np.arange(len(bits)), sizes[dense]), numbers[np.repeat(dense, sizes)]] = True
        lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(listed)])
        maps = pa.array([x.tobytes() for x in np.packbits(bits, 1)], pa.binary())
        for chosen, postings in ((~dense, lists), (dense, maps)):
            n = len(postings)
            if n:
                yield {"block": pa.array(np.full(n, block)), "pair": pa.array(pairs[starts[chosen]]), "weight": pa.array(np.full(n, weight)), "ones": pa.array(sizes[chosen]), "postings": postings}


def posted_links(block: np.ndarray, weight: np.ndarray, score: np.ndarray, postings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document (block times BLOCK_DOCS, plus its number) and weighted score of each one in the postings."""
    _, offsets, data = postings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(postings) + 1, postings.offset * 4)
    sizes = np.diff(offsets)
    dense, gain = sizes == BITMAP_BYTES, np.maximum(weight, 1) * score
    raw = np.frombuffer(data, np.uint8)
    listed = gather_runs(raw, offsets[:-1][~dense].astype(np.int64), sizes[~dense].astype(np.int64)).view(np.uint16)
    bits = np.unpackbits(gather_runs(raw, offsets[:-1][dense].astype(np.int64), sizes[dense].astype(np.int64)).reshape(-1, BITMAP_BYTES), axis=1)
    row, number = np.nonzero(bits)
    ones = sizes[~dense] // 2
    docs = np.concatenate([np.repeat(block[~dense], ones) * BLOCK_DOCS + listed, block[dense][row] * BLOCK_DOCS + number])
    return docs, np.concatenate([np.repeat(gain[~dense], ones), gain[dense][row]])


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def described_blocks(docs: DataFrame, a_path: str, b_path: str, digest: bool, block_links: int) -> DataFrame:
    """Rows of two kinds: documents with their counts and groups, and the postings of their links (``pair`` not null)."""
    names = ["block", "number", "doc_id", *COUNTS, "pair", "weight", "ones"]
    schema = pa.schema([*((x, pa.int64()) for x in names), ("groups", pa.string()), ("postings", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks, number, held, links = TaskContext.get().partitionId(), 0, 0, [], 0

        def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([columns[x.name].cast(x.type) if x.name in columns else pa.nulls(n, x.type) for x in schema], schema=schema)

        for batch in batches:
            at = 0
            for part in align(batch["text"], a_path, b_path):
                done, texts = 0, len(part.ends)
                groups = part.groups()
                if digest:
                    groups = [sha256(x.encode()).hexdigest() if x else "" for x in groups]
                counts = [part.per_text(x) for x in (part.a_end, part.b_end, part.shared)]
                counts.append(np.bincount(part.link_text, minlength=texts))
                pairs = part.a[part.link_a].astype(np.int64) << ID_BITS | part.b[part.link_b]
                while done < texts:  # documents up to the end of the block
                    to = min(texts, done + BLOCK_DOCS - number)
                    block = (task << 24) + blocks
                    own = (part.link_text >= done) & (part.link_text < to)
                    held.append(pairs[own] * BLOCK_DOCS + part.link_text[own] - done + number)
                    links += len(held[-1])
                    columns = {"block": pa.array(np.full(to - done, block)), "number": pa.array(np.arange(number, number + to - done)), "doc_id": batch["doc_id"].slice(at + done, to - done)}
                    yield rows(columns | {x: pa.array(n[done:to]) for x, n in zip(COUNTS, counts, strict=True)} | {"groups": pa.array(groups[done:to], pa.string())})
                    number += to - done
                    done = to
                    if number == BLOCK_DOCS or links >= block_links:
                        yield from map(rows, bitmap_rows(np.concatenate(held), block))
                        blocks, number, held, links = blocks + 1, 0, [], 0
                at += texts
        if held:
            yield from map(rows, bitmap_rows(np.concatenate(held), (task << 24) + blocks))

    kinds = ", ".join(f"{x} bigint" for x in names) + ", groups string, postings binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(describe, kinds)


def pair_counts(postings: DataFrame) -> DataFrame:
    """Per pair of ids the documents and links that hold it, and whether no other pair of its second id has more links."""
    totals = postings.groupBy("pair").agg(F.sum(F.when(F.col("weight") == 0, F.col("ones"))).alias("documents"), F.sum(F.greatest("weight", F.lit(1)) * F.col("ones")).alias("links"))
    totals = totals.select(F.shiftright("pair", ID_BITS).cast("int").alias("a_id"), (F.col("pair") % (1 << ID_BITS)).cast("int").alias("b_id"), "pair", "documents", "links")
    highest = totals.groupBy("b_id").agg(F.max("links").alias("most"))
    return totals.join(highest, "b_id").select("pair", "a_id", "b_id", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def aligned_documents(docs: DataFrame, a_path: str, b_path: str, digest: bool = False, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Per document its tokens by both tokenizers, and how common its links are in all documents.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the groups and ``n_links``
    the links. ``n_best`` counts links whose pair of ids is the most frequent one
    of its second id, ties included, and ``count_sum`` adds up the pairs' counts.
    ``groups`` is as in :func:`token_groups`; with ``digest`` it is their SHA-256,
    since they are several times as long as the text.

    Null and empty texts, and those that the second tokenizer can't restore to
    the byte, have no tokens: all counts are 0 and ``groups`` is empty. Repeated
    rows count each time and give repeated rows. An empty table gives none.
    """
    spark = docs.sparkSession
    path = scratch_location(spark, "alignment")
    described_blocks(docs, a_path, b_path, digest, block_links).write.parquet(path)
    stored = spark.read.parquet(path)
    postings = stored.where("pair is not null").select("block", "pair", "weight", "ones", "postings")
    counts = pair_counts(postings.select("pair", "weight", "ones")).select("pair", "links", "best")

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums for each document. Rows come sorted by block."""
        block, sums = None, np.zeros((2, BLOCK_DOCS), np.int64)

        def rows() -> pa.RecordBatch:
            found = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_pydict({"block": np.full(len(found), block or 0), "number": found, "n_best": sums[0, found], "count_sum": sums[1, found]})

        for batch in batches:
            own, weight, links, best = (batch[x].to_numpy(zero_copy_only=False).astype(np.int64) for x in ("block", "weight", "links", "best"))
            edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(own) else []
            for a, z in zip(edges[:-1], edges[1:]):
                if own[a] != block:
                    yield rows()
                    block = own[a]
                    sums[:] = 0
                for k, score in enumerate((best, links)):
                    docs, gain = posted_links(np.zeros(z - a, np.int64), weight[a:z], score[a:z], batch["postings"].slice(a, z - a))
                    np.add.at(sums[k], docs, gain)
        yield rows()

    scored = postings.join(counts, "pair").select("block", "weight", "links", "best", "postings").repartition("block").sortWithinPartitions("block")
    scored = scored.mapInArrow(scores, "block bigint, number bigint, n_best bigint, count_sum bigint")
    rows = stored.where("pair is null").select("block", "number", "doc_id", *COUNTS, "groups").join(scored, ["block", "number"], "left")
    return rows.select("doc_id", *COUNTS, *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("n_best", "count_sum")), "groups")


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens by a byte-level and a word-piece vocabulary, aligned with each other."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned_documents(read_table(spark, root, "documents"), *files, digest=True).withColumnRenamed("groups", "groups_sha256")
