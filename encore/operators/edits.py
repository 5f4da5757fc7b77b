"""Joining pairs of short texts that differ by a few edits, without comparing every two rows.

A text cut into ``n + 1`` pieces keeps at least one of them through ``n`` edits,
and that piece can only have moved by a few characters. So rows are joined on
pieces, and only rows that share them are compared. Both texts of a row take
part: of ``m`` edits in all, some ``a`` at most are in the first text and
``m - a`` in the second, so a piece of each is kept. Rows that have only a
common artist name or a common title in common therefore never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: Column, length: Column, number: int, pieces: int, moved: int = 0) -> Column:
    """Hash of one piece of a text of ``length`` characters, as found ``moved`` characters further on in ``text``."""
    start, end = (length * number / pieces).cast("int"), (length * (number + 1) / pieces).cast("int")
    inside = (length >= 0) & (start + moved >= 0) & (end + moved <= F.length(text))
    return F.when(inside, F.xxhash64(F.lit(number), length, F.substr(text, start + moved + 1, end - start)))


def _own_pieces(text: Column, edits: int) -> Column:
    return F.array(*[_piece(text, F.length(text), i, edits + 1) for i in range(edits + 1)])


def _possible_pieces(text: Column, edits: int) -> Column:
    """Pieces of any text within ``edits`` of this one that may be found in it.

    Before piece ``i`` lie at most ``i`` edits or after it at most ``edits - i``,
    for some kept piece both; that bounds how far it can have moved.
    """
    found = [
        _piece(text, F.length(text) - longer, i, edits + 1, moved)
        for longer in range(-edits, edits + 1)
        for i in range(edits + 1)
        for moved in range(-i, i + 1)
        if abs(moved - longer) <= edits - i
    ]
    return F.array_distinct(F.array_compact(F.array(*found)))


def _keys(first: Column, second: Column, edits: int, pieces) -> Column:
    """Every piece of the first text with every piece of the second, for each way to share the edits."""
    def combined(a: int) -> Column:
        others = pieces(second, edits - a)
        return F.flatten(F.transform(pieces(first, a), lambda x: F.transform(others, lambda y: F.xxhash64(F.lit(a), x, y))))

    return F.explode(F.concat(*[combined(a) for a in range(edits + 1)]))


def near_pairs(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], max_edits: int) -> DataFrame:
    """Pairs of distinct rows whose two texts differ by at most ``max_edits`` edits together, with their ``edits``.

    ``on`` names the two text columns of ``left``, each with its counterpart of
    ``right``; all four names differ and are returned. Edits are the Levenshtein
    distance in characters. Null texts are near nothing.
    """
    (l1, r1), (l2, r2) = on
    probes = left.select(l1, l2).distinct().select(l1, l2, _keys(F.col(l1), F.col(l2), max_edits, _possible_pieces).alias("_key"))
    index = right.select(r1, r2).distinct().select(r1, r2, _keys(F.col(r1), F.col(r2), max_edits, _own_pieces).alias("_key"))
    first, second = (F.levenshtein(a, b, max_edits) for a, b in on)
    near = (first >= 0) & (second >= 0) & (first + second <= max_edits)
    return probes.join(index, "_key").where(near).select(l1, l2, r1, r2, (first + second).alias("edits")).distinct()
