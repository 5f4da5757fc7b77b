"""Passages of fifty words or more that repeat across documents.

A sparse suffix array over all texts. Of the suffixes that start at each word,
only those at minimisers are retained: places whose next ten words have the
least hash in some window. The window is chosen so that every passage of fifty
words holds one, and equal passages hold equal ones. The suffixes are sorted,
neighbours from different documents are compared, and matches are extended to
the right and to the left, word by word.

Suffixes whose first ten words occur in one text only are left out before the
sort, and only the words around the others are sorted. A match that is longer
than those reaches the next minimiser, where it goes on.

Ten words that very many texts have would bring too many suffixes together. Those
suffixes are dealt over all tasks instead, and each names the passages around it
by their hashes, which are then grouped like any other column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import find_words, merge_spans, mix, power_tables, text_slices, window_hashes
from encore.session import materialize
from encore.sources.tables import read_table

#: Words that begin a retained suffix and have to be equal.
SEED = 10
#: Suffixes of one seed that are compared in one task. Where there are more, their passages are grouped by hash.
TOGETHER = 1 << 15
#: Words as the shingle functions of this package read them.
WORD = r"[^\x20\x09-\x0D]+"
#: Where passages begin and end that any other document has, then those that one with a smaller doc_id has.
SIDES = ("begin", "end", "later_begin", "later_end")


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that have the least hash in at least one window of so many positions."""
    least, width = hashes, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    most, width = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)]), 1
    while width < window:
        step = min(width, window - width)
        most = np.maximum(most[:-step], most[step:])
        width += step
    return np.flatnonzero(most == hashes)


def texts_with_words(texts: pa.Array, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text that has at least so many words."""
    for row, _, data, bounds in text_slices(texts):
        words = find_words(data, bounds)
        for k in np.flatnonzero(np.diff(words.first) >= least).tolist():
            yield row + k, words.hash[words.first[k] : words.first[k + 1]]


def passages_around(seed: np.ndarray, context: np.ndarray, right: int, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Passages of ``least`` words that hold the seed, longest reach to the left first.

    Each step gives how far the passages begin before the seed, the suffixes
    that have so many words around them, and a hash of each one's passage.
    """
    back = context.shape[1] - right
    words = np.concatenate([context[:, right:][:, ::-1], context[:, :right]], 1).astype(np.uint64)
    powers, inverses = power_tables(words.shape[1])
    sums, absent = np.zeros((len(words), words.shape[1] + 1), np.uint64), np.zeros((len(words), words.shape[1] + 1), np.int16)
    np.cumsum(words * powers[: words.shape[1]], 1, out=sums[:, 1:])
    np.cumsum(words == 0, 1, out=absent[:, 1:])
    for start in range(least - right + 1, back + 1):
        rows = np.flatnonzero(absent[:, start + least] == absent[:, start])  # a 0 stands for no word
        if len(rows):
            yield back - start, rows, mix((sums[rows, start + least] - sums[rows, start]) * inverses[start]) + seed[rows].view(np.uint64)


def compare_neighbours(seed: np.ndarray, doc: np.ndarray, context: np.ndarray, right: int, least: int) -> np.ndarray:
    """How far to the left and right of where each suffix begins a repeated passage reaches.

    The suffixes are extended to the left word by word. At each step they are
    sorted by their next ``least`` words, so that equal ones are neighbours.
    The first two columns are for passages that another document has, the
    others for those that one with a smaller doc_id has; 0 and 0 mean none.
    """
    out = np.zeros((len(seed), 4), np.int64)
    for before, rows, passage in passages_around(seed, context, right, least):
        order = np.lexsort((doc[rows], passage))
        rows, passage = rows[order], passage[order]
        first = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        size = np.diff(np.append(first, len(rows)))
        names = doc[rows]
        smallest, largest = np.repeat(names[first], size), np.repeat(names[first + size - 1], size)
        for column, found in ((0, smallest != largest), (2, smallest < names)):
            at = rows[found]
            out[at, column] = np.maximum(out[at, column], before)
            out[at, column + 1] = least - before  # grows with each step
    return out


def repeated_passages(docs: DataFrame, least: int = 50, together: int = TOGETHER) -> DataFrame:
    """Documents that share a passage of ``least`` words or more with another one, and where.

    ``repeated`` lists the spans of such passages, ``redundant`` those that a
    document with a smaller doc_id has as well, so cutting the latter leaves
    each passage in one place. Spans are word numbers, flat: begin, end, begin,
    end ... Words are runs of characters other than ASCII white space, A-Z in
    lower case. Repeats within one document don't count. A document whose whole
    text another one has too is repeated as a whole. Null and shorter texts
    have no such passages, and rows without doc_id are left out; rows that
    repeat a doc_id count as one document. ``together`` bounds a task's memory
    and does not change the result.
    """
    window = least - SEED + 1
    span = least + window
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, words in texts_with_words(batch["text"], least):
                hashes = window_hashes(words, SEED)
                found.append((row, np.unique(hashes[minimisers(hashes, window)])))
            if found:
                rows = pa.array(np.repeat([x for x, _ in found], [len(x) for _, x in found]))
                yield pa.RecordBatch.from_pydict(
                    {"seed": np.concatenate([x for _, x in found]).view(np.int64), "copy": batch["copy"].take(rows), "doc_id": batch["doc_id"].take(rows)}
                )

    marked = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    texts = materialize(marked.mapInArrow(seeds, "seed bigint, copy bigint, doc_id bigint").groupBy("seed", "copy").agg(F.min("doc_id").alias("doc_id")))
    found_twice = texts.groupBy("seed").agg(F.count("*").alias("texts")).where("texts > 1").select("seed", F.when(F.col("texts") > together, F.col("seed")).alias("crowded"))
    shared = texts.join(found_twice, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds"), F.collect_set("crowded").alias("crowded"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, many, at, names, sizes, places, contexts, keys, crowded = batch["seeds"], batch["crowded"], [], batch["doc_id"].to_numpy(), [], [], [], [], []
            for row, words in texts_with_words(batch["text"], least):
                hashes = window_hashes(words, SEED)
                begin = minimisers(hashes, window)
                begin = begin[np.isin(hashes[begin], wanted[row].values.to_numpy().view(np.uint64))]
                short = np.maximum((words >> np.uint64(32)).astype(np.uint32), 1)
                around = np.lib.stride_tricks.sliding_window_view(np.pad(short, (window, least)), span)[begin]
                around = np.concatenate([around[:, window:], around[:, :window][:, ::-1]], 1)
                _, first, which = np.unique(np.ascontiguousarray(around).view(f"V{4 * span}").ravel(), return_index=True, return_inverse=True)
                order = np.argsort(which, kind="stable")
                contexts.append(around[first])
                keys.append(hashes[begin[first]])
                crowded.append(np.isin(keys[-1], many[row].values.to_numpy().view(np.uint64)))
                places.append(begin[order])
                sizes.append(np.bincount(which, minlength=len(first)))
                at.append(np.full(len(first), names[row]))
            if at and sum(map(len, at)):
                n = sum(map(len, at))
                raw = np.ascontiguousarray(np.concatenate(contexts)).tobytes()
                ends = pa.array(np.arange(n + 1) * 4 * span, pa.int32())
                lists = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))], pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {
                        "seed": np.concatenate(keys).view(np.int64),
                        "context": pa.Array.from_buffers(pa.binary(), n, [None, ends.buffers()[1], pa.py_buffer(raw)]),
                        "doc_id": np.concatenate(at),
                        "places": pa.ListArray.from_arrays(lists, pa.array(np.concatenate(places), pa.int32())),
                        "crowded": np.concatenate(crowded),
                    }
                )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, full = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            crowded = table["crowded"].to_numpy() | (table["seed"].to_numpy() == full if full is not None else False)
            if crowded.any():
                yield named_passages(table.filter(pa.array(crowded)))
                table = table.filter(pa.array(~crowded))
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) < together:
                continue
            seed = held["seed"].to_numpy()
            whole = int(np.argmax(seed == seed[-1]))
            if whole:
                yield matches(held[:whole])
                held = held[whole:]
            else:  # a few texts with very many places of one seed
                yield named_passages(held)
                held, full = None, seed[-1]
        if held is not None and len(held):
            yield matches(held)

    def words_around(rows: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint32).reshape(-1, span)

    def named_passages(rows: pa.Table) -> pa.RecordBatch:
        """The passages around each suffix by their hashes; null where the text has too few words."""
        passages, there = np.zeros((len(rows), window), np.uint64), np.zeros((len(rows), window), bool)
        for before, at, passage in passages_around(rows["seed"].to_numpy(), words_around(rows), least, least):
            passages[at, before], there[at, before] = passage, True
        lists = pa.array(np.arange(len(rows) + 1) * window, pa.int32())
        hashes = pa.array(passages.view(np.int64).ravel(), mask=~there.ravel())
        none = pa.nulls(len(rows), pa.int32())
        columns = {"doc_id": rows["doc_id"].combine_chunks()} | dict.fromkeys(SIDES, none)
        return pa.RecordBatch.from_pydict(columns | {"places": rows["places"].combine_chunks(), "passages": pa.ListArray.from_arrays(lists, hashes)})

    def matches(rows: pa.Table) -> pa.RecordBatch:
        seed, doc = rows["seed"].to_numpy(), rows["doc_id"].to_numpy()
        extent = compare_neighbours(seed, doc, words_around(rows), least, least)
        places = rows["places"].combine_chunks()
        sizes = np.diff(places.offsets.to_numpy())
        at = places.flatten().to_numpy()
        extent, doc = np.repeat(extent, sizes, 0), np.repeat(doc, sizes)
        found = extent[:, 1] > 0
        at, extent, doc = at[found], extent[found], doc[found]
        sides = at - extent[:, 0], at + extent[:, 1], at - extent[:, 2], at + extent[:, 3]
        columns = {"doc_id": doc} | {k: v.astype(np.int32) for k, v in zip(SIDES, sides, strict=True)}
        return pa.RecordBatch.from_pydict(columns | {"places": pa.nulls(len(doc), pa.list_(pa.int32())), "passages": pa.nulls(len(doc), pa.list_(pa.int64()))})

    around = docs.join(shared, "doc_id").mapInArrow(suffixes, "seed bigint, context binary, doc_id bigint, places array<int>, crowded boolean")
    # suffixes of a crowded seed need not meet, so they go to all tasks
    dealt = around.repartition("seed", F.when(F.col("crowded"), F.xxhash64("context", "doc_id"))).sortWithinPartitions("seed", "context", "doc_id")
    compared = materialize(dealt.mapInArrow(extend, f"doc_id bigint, {', '.join(f'{x} int' for x in SIDES)}, places array<int>, passages array<bigint>"))
    spans = compared.where("passages is null").select("doc_id", *SIDES).union(grouped_passages(compared.where("passages is not null"), least))

    sizes = marked.select("doc_id", "copy", F.regexp_count("text", F.lit(WORD)).alias("n")).where(F.col("n") >= least)
    copies = sizes.groupBy("copy").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    whole = sizes.join(copies, "copy").select("doc_id", F.lit(0).alias("begin"), F.col("n").alias("end"), F.lit(0).alias("later_begin"), F.when(F.col("doc_id") > F.col("first"), F.col("n")).otherwise(0).alias("later_end"))
    lists = spans.union(whole).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("any"), F.collect_set(F.struct(F.col("later_begin").alias("begin"), F.col("later_end").alias("end"))).alias("later"))
    return lists.select("doc_id", united("any").alias("repeated"), united("later").alias("redundant"))


def grouped_passages(suffixes: DataFrame, least: int) -> DataFrame:
    """Spans of the passages that several documents name, for each place of a suffix."""
    named = suffixes.select("doc_id", "places", F.posexplode("passages").alias("before", "passage")).where("passage is not null")
    holders = named.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    later = F.col("doc_id") > F.col("first")
    reach = [F.max("before"), least - F.min("before"), F.max(F.when(later, F.col("before"))), least - F.min(F.when(later, F.col("before")))]
    found = named.join(holders, "passage").groupBy("doc_id", "places").agg(*(x.alias(name) for x, name in zip(reach, SIDES, strict=True)))
    at = found.withColumn("at", F.explode("places"))
    return at.select("doc_id", *(F.coalesce(F.col("at") + (F.col(x) if x.endswith("end") else -F.col(x)), F.col("at")).cast("int").alias(x) for x in SIDES))


def united(spans: Column | str) -> Column:
    """Overlapping spans of a list united, as a flat list; empty ones are left out."""

    @F.arrow_udf("array<int>")
    def unite(rows: pa.Array) -> pa.Array:
        return pa.array([merge_spans((x["begin"], x["end"]) for x in row if x["end"] > x["begin"]) for row in rows.to_pylist()], pa.list_(pa.int32()))

    # not deterministic in name only: a filter on the result then doesn't run it a second time, in further Python processes
    return unite.asNondeterministic()(spans)


def cut_words(text: Column | str, spans: Column | str) -> Column:
    """The text without the words in ``spans`` and the white space after them; as it is where the list is null or empty."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, flat in zip(texts, lists.to_pylist(), strict=True):
            if flat and text.is_valid:
                raw = text.as_py().encode()
                words = find_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                edge = np.append(words.start, len(raw))[np.minimum(flat, len(words.start))].tolist()
                out.append(b"".join(raw[a:b] for a, b in zip([0, *edge[1::2]], [*edge[::2], len(raw)], strict=True)).decode())
            else:
                out.append(text.as_py())
        return pa.array(out, pa.string())

    return cut.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """``docs`` with each repeated passage left only where its smallest doc_id has it; texts that lose every word go.

    All columns are kept. Documents without such passages stay exactly as they are.
    """
    found = materialize(repeated_passages(docs, least).where(F.size("redundant") > 0)).select(F.col("doc_id").alias("repeats_doc_id"), F.col("redundant").alias("repeats_spans"))
    joined = docs.join(found, docs["doc_id"] == found["repeats_doc_id"], "left")
    shorter = joined.withColumn("text", cut_words("text", "repeats_spans"))
    return shorter.where(F.col("repeats_spans").isNull() | F.col("text").rlike(WORD)).select(*(shorter[f"`{c}`"] for c in docs.columns))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too."""
    return repeated_passages(read_table(spark, root, "documents"))
