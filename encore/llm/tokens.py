"""Byte-level BPE encoding and decoding of text columns.

The ids are those of the ``tiktoken`` library for a local rank file. A text is
first cut at places where no match of the split pattern can cross: between a
character that is not white space and white space after it. So a text of any
length is encoded in short pieces, and pieces that occur often are encoded once.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import BLANKS, gather_runs, run_hashes, text_slices
from encore.sources.tables import read_table

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text encoded together, and distinct pieces remembered. They bound a worker's memory, not the result.
TOGETHER_BYTES = 1 << 20
REMEMBERED = 700_000


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoding(ranks: str, pattern: str = PATTERN):
    """The tiktoken encoding of a local rank file, without special tokens. Loaded once in a process."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def may_be_space(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether a character beyond ASCII may be white space, by its first two bytes. Some others share them."""
    pair = one.astype(np.int32) << 8 | two
    return (one == 0xC2) | (pair == 0xE19A) | (pair == 0xE280) | (pair == 0xE281) | (pair == 0xE380)


def after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position may be white space; exact for ASCII."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return (one == 0x20) | (one >= 0x09) & (one <= 0x0D) | (one >= 0x80) & ((two == 0xC2) | may_be_space(three, two))


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Ids of the pieces met so far are kept in arrays sorted by the pieces' hash:
    piece ``k`` has ``ids[begin[k]:begin[k] + length[k]]``.
    """

    def __init__(self, encoding):
        self.encoding = encoding
        self.token_bytes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        self.forget()

    def forget(self) -> None:
        self.hash, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin = self.length = np.zeros(0, np.int64)

    def learn(self, hashes: np.ndarray, pieces: list[bytes], blank_first: np.ndarray, apart: np.ndarray) -> None:
        """Encode new pieces in one call of the library, all joined.

        They meet only where no match of the split pattern can cross: a line
        feed, always a token of its own there, goes before pieces that don't
        begin with a blank. Pieces marked ``apart`` are encoded singly.
        """
        joined = [x if lead else b"\n" + x for x, lead, skip in zip(pieces, blank_first.tolist(), apart.tolist(), strict=True) if not skip]
        single = [np.array(self.encoding.encode_ordinary(x.decode()), np.int32) for x, skip in zip(pieces, apart.tolist(), strict=True) if skip]
        ids = np.array(self.encoding.encode_ordinary(b"".join(joined).decode()), np.int32)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(x) for x in joined])) + 1
        begin, length = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        begin[~apart] = np.r_[0, ends[:-1]][: len(ends)] + ~blank_first[~apart]
        length[~apart] = ends - begin[~apart]
        length[apart] = [len(x) for x in single]
        begin[apart] = len(ids) + np.cumsum(length[apart]) - length[apart]
        at = np.searchsorted(self.hash, hashes)
        self.begin = np.insert(self.begin, at, begin + len(self.ids))
        self.length = np.insert(self.length, at, length)
        self.hash = np.insert(self.hash, at, hashes)
        self.ids = np.concatenate([self.ids, ids, *single])

    def encode_slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        blank = np.zeros(256, bool)
        blank[list(BLANKS)] = True
        blank = blank[data]
        cuts = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        begins = np.zeros(len(data) + 1, bool)
        begins[cuts[~after_space(data, cuts)]] = begins[bounds] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))
        hashes, first, which = np.unique(run_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.hash) + len(hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hash, hashes)
        new = np.append(self.hash, np.uint64(0))[at] != hashes
        new |= at == len(self.hash)
        a, z = start[first[new]], end[first[new]]
        # white space at a piece's end, or beyond ASCII at its begin, could join with its neighbour's
        apart = after_space(data, z) | may_be_space(data[a], data[np.minimum(a + 1, len(data) - 1)])
        raw = data.tobytes()
        self.learn(hashes[new], [raw[i:j] for i, j in zip(a.tolist(), z.tolist(), strict=True)], blank[a], apart)
        at = np.searchsorted(self.hash, hashes)[which]
        total = np.r_[0, np.cumsum(self.length[at])]
        return gather_runs(self.ids, self.begin[at], self.length[at]), np.diff(total[np.searchsorted(start, bounds)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts one after another, and how many each text has; none for a null."""
        parts = [self.encode_slice(data, bounds) for _, _, data, bounds in text_slices(texts, TOGETHER_BYTES)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int32), np.zeros(0, np.int64))


@lru_cache(maxsize=2)
def piece_encoder(ranks: str, pattern: str = PATTERN) -> PieceEncoder:
    """A process keeps one encoder for each vocabulary."""
    return PieceEncoder(load_encoding(ranks, pattern))


def encode(text: Column | str, ranks: str, pattern: str = PATTERN) -> Column:
    """Token ids of each whole text as an array of integers; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, sizes = piece_encoder(ranks, pattern).encode(texts)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(ids))

    # not deterministic in name only: the optimiser then keeps a single call where the ids are used twice
    return ids_of.asNondeterministic()(text)


def decode(ids: Column | str, ranks: str, pattern: str = PATTERN) -> Column:
    """The bytes that an array of token ids stands for; a null array gives no bytes."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks, pattern)
        return pa.array([encoding.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in rows], pa.binary())

    return bytes_of(ids)


def encode_and_decode(text: Column | str, ranks: str, pattern: str = PATTERN) -> Column:
    """Struct of a text's ``token_ids`` and the bytes ``decoded`` from them, in one pass through Python.

    Two column functions in a row would keep two Python processes for each task.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids, sizes = piece_encoder(ranks, pattern).encode(texts)
        ends = np.r_[0, np.cumsum(sizes)]
        decode_bytes = load_encoding(ranks, pattern).decode_bytes
        decoded = pa.array((decode_bytes(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)), pa.binary())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), decoded], ["token_ids", "decoded"])

    return both.asNondeterministic()(text)


def encoded_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document its ``token_ids`` and the bytes decoded from them (``decoded``).

    A null text has no ids and decodes to no bytes. Repeated rows give repeated
    rows; other columns of ``docs`` are not read.
    """
    return docs.select("doc_id", encode_and_decode("text", ranks).alias("found")).select("doc_id", "found.*")


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    rows = encoded_documents(read_table(spark, root, "documents"), rank_file())
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
