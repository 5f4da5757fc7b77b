"""Co-occurrence counts of item pairs.

Where groups are small, their pairs are few: each group names its pairs by two
numbers, and counting them is one aggregation.

A group of thousands of items has millions of pairs. Counting, for every pair
of items, the groups that contain both is the matrix product C = A^T A of the
0/1 group-by-item incidence matrix A, and where groups are large, the product
is computed in blocks instead:

* items that appear in fewer than ``min_count`` groups are dropped (they
  cannot reach the threshold) and the rest are cut into blocks, by a hash, so
  that popular items are spread over all of them;
* a group's items in one block are one short list of numbers, and for each two
  blocks one task receives the lists of all groups with items in both;
* that task sees every group of its pairs, so its counts are final: it names
  the pairs that reach the threshold and nothing else leaves it.

The number of blocks follows the number of incidences, so a task's input stays
the same however much data there is, and a list is sent once per block that its
group has items in. A task expands its product a few rows at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.keys import with_surrogate_key
from encore.session import materialize

# The block product runs on Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS = "item_a string, item_b string, together long, groups_a long, groups_b long"
#: Blocks at least, so that there are tasks for a whole cluster, and incidences in a block at most, on average.
LEAST_BLOCKS, BLOCK_INCIDENCES = 16, 4_000_000
#: Pairs for each incidence, on average, and items of one group, up to which pairs are counted one by one.
FEW_PAIRS, SMALL_GROUP = 24, 2_000
#: Entries of the product expanded at a time, and pairs in one batch of results.
EXPANDED, BATCH = 4_000_000, 250_000


def _products(first: np.ndarray, row: np.ndarray, second: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """``a * width + b`` for each item a of the first block with each b of the second in the same group, all of one a together.

    ``row`` is the group of each entry of ``first``; group r has the items ``second[offsets[r]:offsets[r + 1]]``.
    """
    order = np.argsort(first, kind="stable")
    first, row = first[order], row[order]
    sizes = offsets[row + 1] - offsets[row]
    ends = np.cumsum(sizes)
    last = np.append(np.flatnonzero(np.diff(first)), len(first) - 1)  # the last entry of each item
    upto = ends[last]
    lo = 0
    while lo < len(first):
        done = ends[lo - 1] if lo else 0
        hi = last[max(np.searchsorted(upto, done + EXPANDED, "right") - 1, np.searchsorted(last, lo))] + 1
        n = sizes[lo:hi]
        place = np.arange(ends[hi - 1] - done) + np.repeat(offsets[row[lo:hi]] - (ends[lo:hi] - n - done), n)
        yield np.repeat(first[lo:hi] * width, n) + second[place]
        lo = hi


def _block_product(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        same = table["_lo"][0] == table["_hi"][0]
        items = table.filter(pc.is_valid(table["_item"]))
        lists = table.filter(pc.is_null(table["_item"]))
        if not lists.num_rows:
            return
        # Numbers of both blocks' items, and their places in byte order of the names.
        items = items.take(pc.sort_indices(items["_item"].cast(pa.binary())))
        names, groups, numbers = items["_item"].combine_chunks(), items["_n"].to_numpy(), items["_ix"].to_numpy()
        by_number = np.argsort(numbers)

        def places(column: str) -> tuple[np.ndarray, np.ndarray]:
            found = lists[column].combine_chunks()
            sizes = pc.list_value_length(found).to_numpy(zero_copy_only=False)
            flat = found.flatten().to_numpy(zero_copy_only=False)
            return by_number[np.searchsorted(numbers, flat, sorter=by_number)].astype(np.int64), sizes.astype(np.int64)

        (first, sizes), (second, others) = places("_first"), places("_second")
        offsets, width = np.append(0, np.cumsum(others)), len(names)
        for keys in _products(first, np.repeat(np.arange(len(sizes)), sizes), second, offsets, width):
            if same:
                keys = keys[keys // width < keys % width]
            pairs, together = np.unique(keys, return_counts=True)
            pairs, together = pairs[together >= min_count], together[together >= min_count]
            for i in range(0, len(pairs), BATCH):
                x, y = np.divmod(pairs[i:i + BATCH], width)
                a, b = np.minimum(x, y), np.maximum(x, y)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(a)), names.take(pa.array(b)), pa.array(together[i:i + BATCH].astype(np.int64)),
                     pa.array(groups[a]), pa.array(groups[b])], names=["item_a", "item_b", "together", "groups_a", "groups_b"])

    return product


def _incidences(incidence: DataFrame, group: str, item: str) -> DataFrame:
    """Each group's different items, as (_g, _item)."""
    return materialize(incidence.select(F.col(group).alias("_g"), F.col(item).alias("_item")).where(F.col("_g").isNotNull()).distinct())


def _listed_pairs(inc: DataFrame, min_count: int) -> DataFrame:
    """Counts of pairs that each group names one by one."""
    support = inc.groupBy("_item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    # Numbers in the order of the names put the pairs of a group in that order too.
    index = with_surrogate_key(support, "_ix", ["_item"]).select("_item", F.col("_ix").cast("int").alias("_ix"))
    lists = inc.join(index, "_item").groupBy("_g").agg(F.sort_array(F.collect_list("_ix")).alias("_items"))
    firsts = lists.where(F.size("_items") > 1).select("_items", F.posexplode("_items").alias("_i", "_x"))
    pairs = firsts.select("_x", F.explode(F.slice("_items", F.col("_i") + 2, F.size("_items"))).alias("_y"))
    counts = pairs.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_count)
    x, y = (index.select(F.col("_ix").alias(n), F.col("_item").alias(name)) for n, name in (("_x", "item_a"), ("_y", "item_b")))
    return counts.join(x, "_x").join(y, "_y").select("item_a", "item_b", "together")


def pair_counts(incidence: DataFrame, group: str, item: str, min_count: int,
                item_block: int | None = None, group_block: int | None = None) -> DataFrame:
    """(item_a, item_b, together) for item pairs found together in at least ``min_count`` groups.

    ``item_a`` is before ``item_b`` in byte order; ``incidence`` holds (group, item)
    rows, repeats allowed. Items must not be NULL. Pairs are counted in blocks, see
    :func:`pair_counts_with_sizes`, if a block is given or groups are large.
    """
    if not item_block and not group_block:
        inc, n = _incidences(incidence, group, item), F.col("_n")
        sizes = inc.groupBy("_g").agg(F.count(F.lit(1)).cast("double").alias("_n"))
        n_pairs, n_incidences, largest = sizes.agg(F.sum(n * (n - 1) / 2), F.sum(n), F.max(n)).first()
        if not n_pairs or (n_pairs <= FEW_PAIRS * n_incidences and largest <= SMALL_GROUP):
            return _listed_pairs(inc, min_count)
        incidence, group, item = inc, "_g", "_item"
    return pair_counts_with_sizes(incidence, group, item, min_count, item_block, group_block).select("item_a", "item_b", "together")


def pair_counts_with_sizes(incidence: DataFrame, group: str, item: str, min_count: int,
                           item_block: int | None = None, group_block: int | None = None) -> DataFrame:
    """:func:`pair_counts` with the number of groups that each of the two items is in: ``groups_a`` and ``groups_b``.

    ``item_block`` is the number of items in a block, by default chosen by the
    number of incidences. With ``group_block`` the groups are also cut, into
    buckets of about so many, whose counts are then summed.
    """
    spark = incidence.sparkSession
    inc = _incidences(incidence, group, item)
    support = inc.groupBy("_item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    index = with_surrogate_key(support, "_ix", [F.xxhash64("_item"), "_item"], -1)
    n_items, n_incidences = index.agg(F.count(F.lit(1)), F.sum("_n")).first()
    if n_items < 2:
        return spark.createDataFrame([], PAIRS)
    blocks = math.ceil(n_items / item_block) if item_block else max(LEAST_BLOCKS, math.ceil(n_incidences / BLOCK_INCIDENCES))
    buckets = math.ceil(inc.select("_g").distinct().count() / group_block) if group_block else 1
    index = index.select("_item", "_n", F.col("_ix").cast("int").alias("_ix"), F.pmod("_ix", F.lit(blocks)).cast("int").alias("_ib"))

    lists = inc.join(index, "_item").select("_g", "_ix", "_ib").repartition("_g").groupBy("_g", "_ib").agg(F.collect_list("_ix").alias("_first"))
    others = lists.select(F.col("_g").alias("_h"), F.col("_ib").alias("_hi"), F.col("_first").alias("_second"))
    bucket = F.pmod(F.xxhash64("_g"), F.lit(buckets)).cast("int").alias("_gb")
    met = lists.join(others, (F.col("_g") == F.col("_h")) & (F.col("_ib") <= F.col("_hi"))).select(
        bucket, F.col("_ib").alias("_lo"), "_hi", "_first", "_second")
    # Every task also gets the names of its two blocks' items.
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    named = index.withColumn("_other", every).withColumn("_gb", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).select(
        "_gb", F.least("_ib", "_other").alias("_lo"), F.greatest("_ib", "_other").alias("_hi"), "_item", "_ix", "_n")
    tasks = met.unionByName(named, allowMissingColumns=True).groupBy("_gb", "_lo", "_hi")
    counts = tasks.applyInArrow(_block_product(min_count if buckets == 1 else 1), PAIRS)
    if buckets == 1:
        return counts
    return counts.groupBy("item_a", "item_b", "groups_a", "groups_b").agg(F.sum("together").alias("together")).where(
        F.col("together") >= min_count).select("item_a", "item_b", "together", "groups_a", "groups_b")
