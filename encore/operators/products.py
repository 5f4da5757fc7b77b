"""The greatest products of two sets of vectors, without storing or dealing out all pairs.

Vectors of both sides are cut into blocks, and a task meets one block of each.
It keeps only the best few of every left vector. The right vectors are taken
from the longest to the shortest: a product is at most the product of the
lengths, so the rest can be left out once it can't reach the best ones found.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The helper runs on Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors of a block at most, about.
LEFT_BLOCK, RIGHT_BLOCK = 32_768, 262_144
#: Vectors multiplied at once.
LEFT_ROWS, RIGHT_ROWS = 256, 8_192


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.array(vectors.combine_chunks().flatten(), dtype=np.float32).reshape(len(vectors), -1)


def _best(k: int):
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({"left": pa.array([], pa.int32()), "right": pa.array([], pa.int32()), "product": pa.array([], pa.float32())})
        if not len(left) or not len(right):
            return empty
        x, y, ids = _matrix(left["vector"]), _matrix(right["vector"]), right["right"].to_numpy()
        lengths = np.linalg.norm(y, axis=1)
        order = np.lexsort((ids, -lengths))
        y, ids, lengths = y[order], ids[order], lengths[order]
        # Places of the pairs to leave out.
        lists = left["skip"].combine_chunks().fill_null([])
        rows, skipped = np.repeat(np.arange(len(x)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        by_id = np.argsort(ids)
        places = by_id[np.minimum(np.searchsorted(ids, skipped, sorter=by_id), len(ids) - 1)]
        rows, places = rows[ids[places] == skipped], places[ids[places] == skipped]
        found = [empty]
        for a in range(0, len(x), LEFT_ROWS):
            some = x[a:a + LEFT_ROWS]
            reach, at = np.linalg.norm(some, axis=1) * 1.0001, slice(*np.searchsorted(rows, (a, a + LEFT_ROWS)))
            top, chosen = np.full((len(some), k), -np.inf, np.float32), np.zeros((len(some), k), ids.dtype)
            for b in range(0, len(y), RIGHT_ROWS):
                if (reach * lengths[b] <= top[:, -1]).all():
                    break
                products = some @ y[b:b + RIGHT_ROWS].T
                here = (places[at] >= b) & (places[at] < b + RIGHT_ROWS)
                products[rows[at][here] - a, places[at][here] - b] = -np.inf
                if b == 0 and products.shape[1] > k:
                    c = np.argpartition(products, -k, axis=1)[:, -k:].ravel()
                    r = np.repeat(np.arange(len(some)), k)
                else:
                    r, c = np.nonzero(products > top[:, -1:])
                r, values, names = np.r_[np.repeat(np.arange(len(some)), k), r], np.r_[top.ravel(), products[r, c]], np.r_[chosen.ravel(), ids[b + c]]
                order = np.lexsort((names, -values, r))
                kept = order[np.arange(len(r)) - np.searchsorted(r[order], r[order]) < k]
                top, chosen = values[kept].reshape(-1, k), names[kept].reshape(-1, k)
            r, c = np.nonzero(top > -np.inf)
            found.append(pa.table({"left": left["left"].to_numpy()[a + r], "right": chosen[r, c], "product": top[r, c]}, schema=empty.schema))
        return pa.concat_tables(found)

    return best


def _block(number: Column | str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(blocks)).cast("int")


def greatest_products(left: DataFrame, right: DataFrame, skip: DataFrame, k: int) -> DataFrame:
    """For each vector of ``left`` its ``k`` greatest products with vectors of ``right``: (left, right, product).

    Both sides have an integer ``id`` and a ``vector`` of floats, and ``skip``
    has distinct pairs (left, right) to leave out.
    """
    lefts, rights = (max(1, -(-rows.count() // size)) for rows, size in ((left, LEFT_BLOCK), (right, RIGHT_BLOCK)))
    lists = skip.groupBy("left", _block("right", rights).alias("_r")).agg(F.collect_list("right").alias("skip"))
    xs = left.select(F.col("id").alias("left"), "vector", _block("id", lefts).alias("_l"), F.explode(F.sequence(F.lit(0), F.lit(rights - 1))).alias("_r"))
    ys = right.select(F.col("id").alias("right"), "vector", _block("id", rights).alias("_r"), F.explode(F.sequence(F.lit(0), F.lit(lefts - 1))).alias("_l"))
    cells = xs.join(lists, ["left", "_r"], "left").groupBy("_l", "_r").cogroup(ys.groupBy("_l", "_r"))
    blocks = cells.applyInArrow(_best(k), "left int, right int, product float")
    if rights == 1:
        return blocks
    return blocks.groupBy("left").agg(F.slice(F.sort_array(F.collect_list(F.struct("product", (-F.col("right")).alias("_minus"))), asc=False), 1, k).alias("_best")).select(
        "left", F.explode("_best").alias("_one")).select("left", (-F.col("_one._minus")).alias("right"), "_one.product")
