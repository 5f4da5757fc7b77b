"""Document quality by hierarchical empirical Bayes.

Good documents are of good quality and not toxic. A document's own evidence comes
from a naive Bayes classifier on counts of its whole text and on the words that
tell good documents from bad ones. It is combined with what is known of the place it comes from: the
share of good documents on its site and in its section of the site. Sections are
shrunk toward their site and sites toward the share of all labelled documents,
the more so the fewer labels they have. How strongly is estimated from how much
the sites, and the sections, differ.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.cleaning import clean_text
from encore.llm.language import NO_LETTERS
from encore.llm.words import find_words, text_slices
from encore.session import materialize
from encore.sources.tables import read_table

#: Features of a text, each as a whole number from a small range.
FEATURES = {
    "symbols": "least(floor(10 * n_symbols / nullif(n_words, 0)), 20)",
    "repeats": "floor(10 * n_repeat_words / nullif(n_words, 0))",
    "passing": "floor(10 * kept_words / nullif(n_words, 0))",
    "letters": "least(floor(word_chars / nullif(n_words, 0)), 20)",
    "doubles": "least(n_dup_lines, 5)",
    "length": "least(floor(log2(n_words + 1)), 20)",
}

#: Words are told apart by so many bits of their hash.
WORD_BITS = 20
#: A word counts if its documents are good so many times more or less often than others, and by so many standard deviations.
WORD_RATIO, WORD_DEVIATIONS = 3.0, 4.0


def features() -> Column:
    """The features of a text's counts as an array of ``name:value``."""
    return F.array(*(F.concat(F.lit(f"{name}:"), F.coalesce(F.expr(f"try_cast({how} as int)"), F.lit(-1))) for name, how in FEATURES.items()))


def evidence(labelled: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of good and bad documents for each feature value, from columns ``features`` and ``good``.

    There are as many values as FEATURES allow, however many documents there are.
    """
    counts = labelled.select(F.explode("features").alias("value"), "good").groupBy("value").agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect()
    good, bad = (sum(max(x, 0) for x in side) / len(FEATURES) for side in ([r.good for r in counts], [r.n - r.good for r in counts]))
    return {r.value: math.log((r.good + 1) / (good + 2)) - math.log((r.n - r.good + 1) / (bad + 2)) for r in counts}


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and word number of each distinct word of each text, whatever its case (A-Z only), in row order."""
    keys = [np.zeros(0, np.int64)]
    for first, _, data, bounds in text_slices(texts):
        words = find_words(data, bounds, NO_LETTERS)
        keys.append(np.unique((words.text_of_word + first << WORD_BITS) + (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64)))
    found = np.concatenate(keys)
    return found >> WORD_BITS, found & ((1 << WORD_BITS) - 1)


def word_evidence(labelled: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of good and bad documents for each word number, from columns ``text`` and ``good``; 0 for words that tell little."""

    @F.arrow_udf("array<int>")
    def words(texts: pa.Array) -> pa.Array:
        rows, found = distinct_words(texts)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()), pa.array(found, pa.int32()))

    ratios = np.zeros(1 << WORD_BITS)
    n, good = labelled.agg(F.count("good"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if not 0 < good < n:
        return ratios
    share = good / n
    counts = labelled.select(F.explode(words("text")).alias("word"), "good").groupBy("word").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    apart = F.abs(F.col("good") - F.col("n") * share) > WORD_DEVIATIONS * F.sqrt(F.col("n") * share * (1 - share))
    counts = counts.where(apart).toPandas()  # at most one row for each word number
    ratio = np.log((counts["good"] + 1) / (good + 2)) - np.log((counts["n"] - counts["good"] + 1) / (n - good + 2))
    ratios[counts["word"]] = np.where(ratio.abs() >= math.log(WORD_RATIO), ratio, 0.0)
    return ratios


def summed_words(text: Column | str, ratios: np.ndarray) -> Column:
    """Sum of the ratios of a text's distinct words; 0 for a null text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def total(texts: pa.Array) -> pa.Array:
        rows, found = distinct_words(texts)
        return pa.array(np.bincount(rows, shared.value[found], len(texts)).astype(float))

    return total.asNondeterministic()(text)


def shrunk(groups: DataFrame, name: str) -> DataFrame:
    """Posterior share of good documents per group, added as column ``name``.

    ``groups`` has ``n`` labels, ``good`` of them good, and the ``prior`` share.
    The prior counts for as many labels as make the spread of the groups'
    shares, beyond what chance gives, fit a beta distribution (moments).
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = F.sum(F.when(F.col("n") > 0, (F.col("good") - F.col("n") * F.col("prior")) ** 2 / F.col("n") - chance)) / F.greatest(F.sum("n"), F.lit(1))
    weight = groups.agg(F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.avg(chance) / F.greatest(spread, F.lit(1e-9)) - 1))).scalar()
    return groups.withColumn(name, (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight))


def labelled_sample(quality: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labels (doc_id, good), chosen by a hash of doc_id; all if there are no more. Small enough to broadcast."""
    share = F.least(F.lit(1.0), F.lit(float(rows)) / quality.agg(F.count("*")).scalar())
    return F.broadcast(quality.where(F.pmod(F.xxhash64("doc_id", F.lit("word evidence")), F.lit(1 << 20)) < share * (1 << 20)))


def scored_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", least_score: float = 0.5, word_rows: int = 20_000) -> DataFrame:
    """Per document its ``score``, the probability that it is good, and whether it is ``kept``.

    ``labels`` has doc_id, quality (1 good, 0 bad) and toxic (1 or 0) for some
    documents. Toxic ones are bad whatever their quality; other rows without
    quality are ignored, and of several for one document the mean counts. What words
    tell is learned from about ``word_rows`` labelled documents, so their texts are
    read but never shuffled; everything else from all of them. ``text_evidence`` is the classifier's log-odds, ``place_share`` the
    posterior share of its site's section. Null sites and sections are places of
    their own, null texts count as empty, and repeated rows give repeated rows.
    Without any labels every score is 0.5 and all are kept. An empty table of
    documents gives an empty one.
    """
    good = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))
    quality = labels.select("doc_id", good.alias("good")).where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.avg("good").alias("good"))
    quality = materialize(quality)
    words = summed_words("text", word_evidence(docs.select("doc_id", "text").join(labelled_sample(quality, word_rows), "doc_id")))
    counted = docs.select("doc_id", F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"), clean_text("text", with_text=False).alias("counts"), words.alias("words"))
    described = materialize(counted.select("doc_id", "site", "section", "words", "counts.*").select("doc_id", "site", "section", "words", features().alias("features")))
    labelled = described.join(quality, "doc_id")
    ratios = evidence(labelled)
    ratio = F.create_map(*(F.lit(x) for pair in ratios.items() for x in pair)) if ratios else F.create_map(F.lit(""), F.lit(0.0))

    sections = described.join(quality, "doc_id", "left").groupBy("site", "section").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
    sections = materialize(sections)
    overall = sections.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("n")), F.lit(0.5))).scalar()
    sites = shrunk(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", overall), "share")
    sites = sites.select(F.col("site").alias("of_site"), F.col("share").alias("prior"))
    places = shrunk(sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site"), "place_share")
    places = places.select(F.col("site").alias("of_site"), F.col("section").alias("of_section"), "place_share")

    placed = described.join(places, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
    total = F.aggregate(F.transform("features", lambda x: F.coalesce(F.element_at(ratio, x), F.lit(0.0))), F.col("words"), lambda a, b: a + b)
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("place_share")))
    scored = placed.withColumn("text_evidence", total).withColumn("score", 1 / (1 + F.exp(-F.col("text_evidence") - F.log(share / (1 - share)))))
    return scored.select("doc_id", "text_evidence", "place_share", "score", (F.col("score") >= least_score).alias("kept"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by its text and by the source and language section it comes from."""
    return scored_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
