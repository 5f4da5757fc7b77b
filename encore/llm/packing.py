"""Fixed-length training sequences packed from tokenised documents.

Documents are split losslessly into segments of at most one sequence, and the
segments are placed by best-fit decreasing: longest first, each into the open
sequence that it fills up most. Every task packs the documents it reads, some
megabytes of text at a time, so nothing is shuffled and a lost task is simply
run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import piece_encoder, rank_file
from encore.llm.words import text_slices
from encore.sources.tables import read_table

SEQUENCE = "token_ids array<int>, cu_seqlens array<int>, position_ids array<int>, doc_ids array<bigint>, doc_starts array<int>"
#: Bytes of text packed together; more fill the sequences better and need more memory.
PACK_BYTES = 8 << 20


class OpenSequences:
    """Open sequences by free length, with a segment tree that finds the tightest fit.

    Leaf ``c`` of the tree counts the sequences with ``c`` free places, and each
    inner node sums its two children, so the smallest sufficient ``c`` is found
    in as many steps as the tree is high.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, free: int) -> None:
        self.at[free].append(sequence)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least free length of ``need`` or more, and that length."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.count[node]
        free = node - self.leaves
        self._add(free, -1)
        return self.at[free].pop(), free


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each segment, and the number of sequences."""
    found, offset, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    free_ones = OpenSequences(length)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        fit = free_ones.take(sizes[i])
        if fit is None:
            fit = n, length
            n += 1
        found[i], offset[i] = fit[0], length - fit[1]
        if fit[1] > sizes[i]:
            free_ones.put(fit[0], fit[1] - sizes[i])
    return found, offset, n


def pack(doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, length: int, pad: int) -> pa.RecordBatch:
    """Pack some documents; ``ids`` holds their token ids one after another, ``sizes`` how many each has."""
    cuts = -(-sizes // length)
    owner = np.repeat(np.arange(len(sizes)), cuts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * length
    lengths = np.minimum(sizes[owner] - start, length)
    source = (np.cumsum(sizes) - sizes)[owner] + start
    sequence, offset, n = best_fit(lengths, length)
    tokens, positions = np.full((n, length), pad, np.int32), np.zeros((n, length), np.int32)
    counter = np.arange(length, dtype=np.int32)
    for s, o, a, k in zip(sequence.tolist(), offset.tolist(), source.tolist(), lengths.tolist(), strict=True):
        tokens[s, o : o + k] = ids[a : a + k]
        positions[s, o : o + k] = counter[:k]
    order = np.lexsort((offset, sequence))
    held = np.bincount(sequence, minlength=n)
    first = np.r_[0, np.cumsum(held)]
    ends = np.insert((offset + lengths)[order], first[:-1], 0)  # each sequence's list begins with 0
    whole = pa.array(np.arange(n + 1) * length, pa.int32())
    lists = pa.array(first, pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(whole, pa.array(tokens.ravel())),
            pa.ListArray.from_arrays(pa.array(first + np.arange(n + 1), pa.int32()), pa.array(ends, pa.int32())),
            pa.ListArray.from_arrays(whole, pa.array(positions.ravel())),
            pa.ListArray.from_arrays(lists, doc_ids.take(pa.array(owner[order]))),
            pa.ListArray.from_arrays(lists, pa.array(start[order], pa.int32())),
        ],
        ["token_ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts"],
    )


def packed_sequences(docs: DataFrame, ranks: str, length: int = 2048, pad: int = 50256) -> DataFrame:
    """Documents as rows of exactly ``length`` token ids, each row holding whole documents or pieces of them.

    ``cu_seqlens`` starts with 0 and gives the end of each segment,
    ``position_ids`` restart from 0 with each segment, ``doc_ids`` names the
    segments' documents and ``doc_starts`` where in its document a segment
    begins, so every document can be put together again. Places after the last
    segment hold ``pad`` and position 0. Documents without text have no tokens
    and appear in no sequence; a repeated row is packed as often as it occurs; a
    null doc_id stays null.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks)
        for batch in batches:
            for first, last, _, _ in text_slices(batch["text"], PACK_BYTES):
                ids, sizes = encoder.encode(batch["text"][first:last])
                if len(ids):
                    yield pack(batch["doc_id"][first:last], ids, sizes, length, pad)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, SEQUENCE)


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 token ids."""
    return packed_sequences(read_table(spark, root, "documents"), rank_file())
