"""Mixing sources to target weights, block by block.

Each source's documents are laid end to end in a pseudorandom order and cut into
blocks of a fixed number of words. The mix is a row of shards:

1. Every source has a target, its share of all words by weight. No source may be
   taken more often than a limit, and what it leaves is shared out to the others.
2. How many blocks a shard takes from each source is a multinomial draw. The
   draws keep each source's total, since free ones would miss small targets.
3. The slots that a shard has for a source go through the source's pseudorandom
   permutation of block numbers, once more for every further pass over it.
4. Slots and blocks are joined by that number.

Everything follows from hashes of ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.keys import with_surrogate_key
from encore.operators.ordered import with_running_sum
from encore.session import materialize
from encore.sources.tables import read_table

#: Words of a block, and blocks that a shard holds on average.
BLOCK_WORDS, SHARD_BLOCKS = 512, 4096
#: Times that a source may be taken at most.
MOST_PASSES = 3
#: Slices into which the ordered rows of one source are split, as a power of two.
SLICE_BITS = 14
#: Draws that one row stands for before they are dealt to shards.
DRAWS_TOGETHER = 4096


def word_count(text: Column | str) -> Column:
    """Words of a text: runs of characters other than ASCII white space. 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def with_targets(sources: DataFrame, most: int = MOST_PASSES) -> DataFrame:
    """Add ``target``, each source's part of the sum of ``source_size``, by ``weight`` (above 0).

    A target stops at ``most`` times the source's size. What is above is shared
    out again by weight among the others until no target is above.
    """
    full = F.lit(most) * F.col("source_size")
    words_each = -1.0  # for a weight of 1
    while True:
        held = full <= F.lit(words_each) * F.col("weight")
        rest, weights = sources.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(held, full)), F.lit(0)), F.sum(F.when(~held, F.col("weight")))).first()
        if not weights or rest / weights <= words_each:
            break
        words_each = rest / weights
    return sources.withColumn("target", F.least(full.cast("double"), F.lit(words_each) * F.col("weight")) if weights else full.cast("double"))


def pseudorandom(*of: Column | str | int) -> Column:
    return F.xxhash64(*(F.lit(x) if isinstance(x, int) else x for x in of))


def _slice(key: str) -> Column:
    """A coarse part of a hash that rises with it."""
    return F.shiftright(key, 64 - SLICE_BITS)


def laid_out(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the place of each document's first word in its source (``source_no``)."""
    placed = with_running_sum(docs.withColumn("key", pseudorandom("doc_id", seed)), ["source_no"], ["key", "doc_id", "size"], "size", _slice("key"), "upto")
    return placed.withColumn("start", F.col("upto") - F.col("size")).drop("upto", "key")


def document_parts(docs: DataFrame, block_words: int) -> DataFrame:
    """The parts of laid-out documents in each block: ``block``, the words before it there (``at``), and its ``words``."""
    last = F.col("start") + F.col("size") - 1
    parts = docs.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    words = F.least(last, (F.col("block") + 1) * block_words - 1) - begin + 1
    return parts.select("doc_id", "source_no", "start", "block", (begin - F.col("start")).alias("first_word"), (begin - F.col("block") * block_words).alias("at"), words.alias("words"))


def permuted_blocks(parts: DataFrame, sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Each block's ``place``, from 0, in its source's permutation. A last, shorter block comes last."""
    blocks = parts.where("at = 0").select("source_no", "block").join(sources.select("source_no", "source_size"), "source_no")
    short = (F.col("block") + 1) * block_words > F.col("source_size")
    key = F.when(short, F.lit((1 << 63) - 1)).otherwise(pseudorandom("source_no", "block", seed))
    blocks = blocks.select("source_no", "block", key.alias("key"), F.lit(1).alias("one"))
    numbered = with_running_sum(blocks, ["source_no"], ["key", "block"], "one", _slice("key"), "place")
    return numbered.select("source_no", "block", (F.col("place") - 1).alias("place"))


def drawn_slots(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """Slots of all shards: ``shard``, ``source_no``, the ``place`` in the source's permutation, and the words taken there."""
    blocks, passes = F.expr(f"(source_size + {block_words - 1}) div {block_words}"), F.expr("wanted div source_size")
    left = F.expr("wanted % source_size")
    sources = sources.where("source_size > 0").withColumn("wanted", F.round("target").cast("bigint"))
    sources = sources.select("source_no", blocks.alias("blocks"), passes.alias("passes"), left.alias("left"))
    sources = sources.withColumn("draws", F.col("passes") * F.col("blocks") + F.expr(f"(left + {block_words - 1}) div {block_words}"))
    shards = sources.agg(F.greatest(F.lit(1), F.ceil(F.sum("draws") / shard_blocks))).scalar()
    together = sources.where("draws > 0").select("source_no", "draws", F.explode(F.sequence(F.lit(0), F.expr(f"(draws - 1) div {DRAWS_TOGETHER}"))).alias("part"))
    together = together.repartition("source_no", "part")
    draws = together.select("source_no", "part", F.explode(F.sequence(F.lit(1), F.least(F.lit(DRAWS_TOGETHER), F.col("draws") - F.col("part") * DRAWS_TOGETHER))).alias("draw"))
    shard = F.pmod(pseudorandom("source_no", "part", "draw", seed), shards)
    counts = draws.groupBy("source_no", shard.alias("shard")).agg(F.count("*").alias("slots"))
    counts = with_running_sum(counts, ["source_no"], ["shard"], "slots", F.expr("shard div 4096"), "upto")
    slots = counts.select("source_no", "shard", F.explode(F.sequence(F.col("upto") - F.col("slots"), F.col("upto") - 1)).alias("nth"))
    slots = slots.join(sources, "source_no").withColumns({"place": F.col("nth") % F.col("blocks"), "pass": F.expr("nth div blocks")})
    within = F.when(F.col("pass") < F.col("passes"), F.lit(block_words)).otherwise(F.least(F.lit(block_words), F.col("left") - F.col("place") * block_words))
    return slots.select("shard", "source_no", "nth", "place", within.alias("within"))


def counted_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of each document, read once."""
    return materialize(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size")))


def weights_in_turn(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source`` and ``weight``: the weights in turn for the sources by code point, null last."""
    sources = docs.select("source").distinct()
    numbered = with_surrogate_key(sources, "turn", [F.col("source").isNull(), "source"])
    return numbered.select("source", F.element_at(F.array(*map(F.lit, weights)), ((F.col("turn") - 1) % len(weights) + 1).cast("int")).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, most: int = MOST_PASSES, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The mix of counted documents (``doc_id``, ``source``, ``size``) by the ``weight`` of each ``source``, null included.

    Returns two tables. The documents, each with its source's ``source_size`` and
    ``target`` in words and the words that the mix takes of it, repeats counted
    (``taken``). And the mix: for each ``shard`` and each block in it (``slot``,
    in pseudorandom order) the parts of documents that it holds, ``words`` words
    from ``first_word`` on, beginning at word ``at`` of the block.

    The words taken of a source are its target, rounded. Documents without words
    are not in the mix, nor are sources without a weight. Repeated rows count as
    documents of their own. Empty tables give empty ones.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("of_source"), "weight"), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    sources = materialize(with_targets(materialize(with_surrogate_key(weighted, "source_no", ["source"])), most))
    named = sources.select(F.col("source").alias("of_source"), "source_no")
    placed = materialize(laid_out(docs.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source", "source"), seed))
    parts = document_parts(placed, block_words)
    slots = drawn_slots(sources, block_words, shard_blocks, seed).join(permuted_blocks(parts, sources, block_words, seed), ["source_no", "place"])
    mix = slots.join(parts, ["source_no", "block"]).where("at < within")
    mix = mix.withColumn("words", F.least("words", F.col("within") - F.col("at")))

    taken = mix.groupBy("source_no", "start").agg(F.sum("words").alias("taken")).withColumnsRenamed({"source_no": "of_no", "start": "of_start"})
    found = placed.join(taken, (F.col("source_no") == F.col("of_no")) & (F.col("start") == F.col("of_start")) & (F.col("size") > 0), "left")
    found = found.join(sources.select("source_no", "source", "source_size", "target"), "source_no")
    found = found.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    return found, mix.select("shard", pseudorandom("source_no", "nth", seed).alias("slot"), "source_no", "doc_id", "first_word", "at", "words")


def mixed_texts(mix: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of each block of a mix: ``shard``, ``slot`` and ``text``, its words joined by one space. Needs unique doc_ids."""
    words = docs.select("doc_id", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda x: x != "").alias("all_words"))
    parts = mix.join(words, "doc_id").withColumn("part", F.array_join(F.slice("all_words", (F.col("first_word") + 1).cast("int"), F.col("words").cast("int")), " "))
    blocks = parts.groupBy("shard", "slot", "source_no").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    return blocks.select("shard", "slot", F.array_join(F.transform("parts", lambda x: x.part), " ").alias("text"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with weights of 1, 2 and 3 in turn."""
    docs = counted_documents(read_table(spark, root, "documents"))
    found, _ = mix_sources(docs, weights_in_turn(docs))
    return found.select("doc_id", "size", "source_size", "target", "taken")
