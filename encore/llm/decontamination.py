"""Documents that hold passages of an evaluation benchmark.

Both sides are read as words. Each run of ten consecutive words of a benchmark
item is a window, and a window that occurs in a document marks the words it
covers. The search is Wu and Manber's for many patterns, with words as its
letters: a table tells for each block of words how far the search may skip, the
windows that end in a block form a bucket, and only those are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import merge_spans
from encore.session import materialize
from encore.sources.tables import read_table

#: A-Z in lower case; digits, a-z and all bytes beyond ASCII stay; everything else separates words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Words in a block. A longer block is rarer in the text, so the search skips more often.
BLOCK = 3
#: Characters of benchmark text that one search holds in memory; a larger benchmark is searched in several passes.
PASS_CHARS = 2_000_000

FOUND = "struct<n_words: int, n_hit: int, spans: array<int>, items: array<string>>"


def split_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Finds all windows of one length in lists of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(BLOCK, length)
        self.most = length - self.block + 1
        self.skip: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.skip[block] = min(self.skip.get(block, self.most), length - end)
            self.buckets[window[-self.block :]][window] = items

    def search(self, words: list[bytes], spans: list[tuple[int, int]], items: set[str]) -> None:
        """Add the places of all windows in ``words``, and the items they come from."""
        length, size, most, skip, n = self.length, self.block, self.most, self.skip.get, len(words)
        words = tuple(words)
        end = length
        while end <= n:
            step = skip(words[end - size : end], most)
            if not step:
                of = self.buckets[words[end - size : end]].get(words[end - length : end])
                if of is not None:
                    spans.append((end - length, end))
                    items |= of
                step = 1
            end += step


def build_searches(items: Iterable[tuple[str | None, str | None]], size: int) -> list[WindowSearch]:
    """One search for each window length: ``size``, and each shorter length that a whole item has."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(split_words(text))
        for at in range(max(1, len(words) - size + 1) if words else 0):
            window = words[at : at + size]
            windows[len(window)][window] |= {item} if item is not None else set()
    return [WindowSearch(length, found) for length, found in windows.items()]


def search_texts(items: list[tuple[str | None, str | None]], size: int):
    """Column function: adds what these items' windows hit in a text to what was found before."""
    searches: list[WindowSearch] = []  # built by each worker when first used

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not searches:
            searches.extend(build_searches(items, size))
        rows = []
        for text, old in zip(texts, before, strict=True):
            words, old = split_words(text.as_py()), old.as_py() or {"spans": [], "items": []}
            spans, names = list(zip(old["spans"][::2], old["spans"][1::2], strict=True)), set(old["items"])
            for one in searches:
                one.search(words, spans, names)
            flat = merge_spans(spans)
            rows.append({"n_words": len(words), "n_hit": sum(flat[1::2]) - sum(flat[::2]), "spans": flat, "items": sorted(names)})
        return pa.array(rows, pa.struct([("n_words", pa.int32()), ("n_hit", pa.int32()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return search.asNondeterministic()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10, column: str = "benchmark_hits") -> DataFrame:
    """``docs`` with a struct column: word count, hit words, their spans (word numbers, flat) and the items found.

    A window is ``size`` consecutive words of an item; an item with fewer words
    is one window, one without words none. Null texts have no words. Items that
    share an id count once; an item without id marks words and is not listed. A
    benchmark of more than PASS_CHARS characters is searched in several passes
    over the documents, so the memory needed stays the same.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // PASS_CHARS) or 1
    out = docs.withColumn(column, F.lit(None).cast(FOUND))
    for k in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        out = materialize(out) if k else out
        out = out.withColumn(column, search_texts([tuple(x) for x in items], size)("text", column))
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs``, all their columns kept, whose text holds no window of the benchmark."""
    hits = "benchmark_hits_of_text"
    return benchmark_hits(docs, benchmark, size, hits).where(F.col(hits).n_hit == 0).drop(hits)


def run_benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages, and a digest of the items they come from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, root, "benchmark"), column="found")
    return hits.select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        F.col("found.n_hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
