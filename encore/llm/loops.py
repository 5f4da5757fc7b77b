"""Periodic runs in texts: stretches of words that repeat themselves over and over.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, at least
three times the period and 24 words long, and as long as it can be. The stretch
then equals itself ``q`` words later over two periods or more. So it holds a
group of words of that guaranteed length that occurs again ``q`` words on, and
such groups are looked for:

1. Groups of 16 words that occur again in their text are the seeds; most texts
   have none. For longer periods, longer groups grown from them are used.
2. Two occurrences of a group lie on the diagonal of their distance, the lag.
   A group that is itself periodic can't give the period of a run with so long
   a lag; leaving it out leaves at most a few pairs for each word.
3. Each pair is extended both ways by comparing words. For each lag, the place
   that extensions have covered so far is kept, and pairs before it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import BLANKS, find_words, mix, run_hashes, text_slices

#: Least words, and least periods, of a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3


def lag_ranges(longest: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of lags (first, last) with the words that a run of any such period shares with itself one period later."""
    first = LEAST_WORDS // LEAST_PERIODS
    yield 1, min(first, longest), LEAST_WORDS - first
    while first < longest:
        first += 1
        last = min(first + first // 2, longest)
        yield first, last, (LEAST_PERIODS - 1) * first
        first = last


def matching_pairs(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length of the groups, first words and lags of pairs of equal groups of words of one text, range by range of lags.

    ``words`` are hashes and ``text`` the text of each word, in order.
    """
    seeds = np.arange(len(words))
    for first, last, size in lag_ranges(longest):
        seeds = seeds[seeds + size <= len(words)]
        seeds = seeds[text[seeds] == text[seeds + size - 1]]
        keys = mix(run_hashes(words, seeds, seeds + size) + text[seeds].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], seeds[order]
        same = np.r_[keys[1:] == keys[:-1], False][: len(keys)]
        again = same | np.r_[False, same][:-1]
        keys, at = keys[again], at[again]
        if not len(at):
            return  # longer groups can't occur again either
        seeds = np.sort(at)
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        gaps = np.append(np.diff(at), 0)
        gaps[np.append(begins[1:], len(at)) - 1] = longest + 1
        closest = np.repeat(np.minimum.reduceat(gaps, begins), np.diff(np.append(begins, len(at))))
        usable = (closest + last > size) | (first == 1)
        keys, at = keys[usable], at[usable]
        step = 1
        while step < len(at):
            lags = at[step:] - at[:-step]
            near = (keys[step:] == keys[:-step]) & (lags <= last)
            if not near.any():
                break
            wanted = near & (lags >= first)
            yield size, at[:-step][wanted], lags[wanted]
            if first == 1:
                break  # with so short a period, the next occurrence is one period on
            step += 1


def equal_words(words: np.ndarray, a: int, b: int, limit: int, way: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, at most ``limit``; ``way`` is 1 forwards and -1 backwards."""
    done, width = 0, 32
    while done < limit:
        width = min(2 * width, limit - done)
        x, y = (words[k + done : k + done + width] if way > 0 else words[k - done - width + 1 : k - done + 1][::-1] for k in (a, b))
        apart = np.flatnonzero(x != y)
        if len(apart):
            return done + int(apart[0])
        done += width
    return done


def find_runs(words: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each text, in order; ``first`` are the texts' word numbers in ``words``."""
    sizes = np.diff(first)
    longest = int(sizes.max(initial=0)) // LEAST_PERIODS
    found: list[dict[tuple[int, int], int]] = [{} for _ in sizes]
    if longest * LEAST_PERIODS < LEAST_WORDS:
        return [[] for _ in sizes]
    text = np.repeat(np.arange(len(sizes)), sizes)
    covered: dict[tuple[int, int], int] = {}
    for size, at, lags in matching_pairs(words, text, longest):
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        # pairs that follow on one another on a diagonal are one match
        starts = np.r_[True, (lags[1:] != lags[:-1]) | (at[1:] > at[:-1] + size)][: len(at)]
        for i, lag in zip(at[starts].tolist(), lags[starts].tolist(), strict=True):
            owner = int(text[i])
            if i < covered.get((owner, lag), 0):
                continue
            low, high = int(first[owner]), int(first[owner + 1])
            begin = i - equal_words(words, i - 1, i - 1 + lag, i - low, -1)
            end = i + lag + equal_words(words, i, i + lag, high - i - lag, 1)
            covered[owner, lag] = end - lag
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                span = begin - low, end - begin
                found[owner][span] = min(lag, found[owner].get(span, lag))
    return [sorted((a, n, period) for (a, n), period in spans.items()) for spans in found]


def collapse(text: Column | str) -> Column:
    """Runs of a whole text, and the text with each of them cut down to its first period.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` in
    words, ordered by start and period; ``collapsed`` the words left, joined by
    one space. Words are runs of characters other than ASCII white space, and
    case counts. A null or empty text has no runs and collapses to ``''``.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def both(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for _, _, data, bounds in text_slices(texts):
            words = find_words(data, bounds, BLANKS, lower=False)
            raw = data.tobytes()
            for k, spans in enumerate(find_runs(words.hash, words.first)):
                own = raw[bounds[k] : bounds[k + 1]].split()  # bytes split at the same six characters
                if spans:
                    kept = np.ones(len(own), bool)
                    for start, length, period in spans:
                        kept[start + period : start + length] = False
                    own = [own[i] for i in np.flatnonzero(kept).tolist()]
                runs.append([{"start": a, "length": n, "period": p} for a, n, p in spans])
                collapsed.append(b" ".join(own).decode())
        kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return both.asNondeterministic()(text)


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """Per document its ``runs`` and its ``collapsed`` text, as :func:`collapse` gives them.

    Repeated rows give repeated rows, an empty table gives none, and other
    columns of ``docs`` are not read.
    """
    return docs.select("doc_id", collapse("text").alias("found")).select("doc_id", "found.*")


def strongest_run(runs: Column | str) -> Column:
    """The run that repeats its period most often; of several the first, then that of the shortest period. Null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs

    def better(best: Column, one: Column) -> Column:
        # lengths and periods are at most a text's words, so the products are exact
        return F.when(best.isNull() | (one.length * best.period > best.length * one.period), one).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the strongest of them, and digests of all runs and of the collapsed text."""
    rows = collapsed_documents(docs).withColumn("best", strongest_run("runs"))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start.cast("string"), x.length.cast("string"), x.period.cast("string")), F.lit("\n")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
