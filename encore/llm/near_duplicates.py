"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. The join is a grouped prefix join. Each set is put
in one order for all documents, rare shingles first; two similar sets then share
a shingle among the first fifth of either. The steps are:

1. Count shingles roughly, in a table of fixed size, to know the frequent ones.
2. Collapse documents with equal sets, and sets with equal prefix and size.
3. Bring together the groups that share a prefix shingle, under one of them.
4. Compare counts of the sets' hashes by range there, and leave out what can't be similar.
5. Fetch one text of each set left, compare the sets, and keep links that span
   each cluster.
6. Join the links into components and name each by its smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.words import find_words, mix, text_slices, window_hashes
from encore.session import materialize
from encore.sources.tables import read_table

#: Cells of the table of rough shingle counts: 4 MB, whatever the input's size.
CELLS = 1 << 20
#: Shingles among which those that occur twice are looked for and counted.
COUNTED_TOGETHER = 4_000_000
#: Texts, and characters of text, that are compared in one piece of a cluster. Larger clusters are compared piece by piece.
PIECE_TEXTS = 1024
PIECE_CHARS = 8_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words has one shingle, one without words none."""
    for _, _, data, bounds in text_slices(texts):
        words = find_words(data, bounds)
        hashes = window_hashes(words.hash, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(hashes[a : b - size + 1])
            else:
                yield window_hashes(words.hash[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1 if n else 0


class ShingleOrder:
    """Puts shingles in one order for all documents: by the magnitude of their rough count, then by hash."""

    def __init__(self, counts: np.ndarray):
        self.magnitude = np.ceil(np.log2(counts.astype(np.float64) + 1)).astype(np.uint64) << np.uint64(58)

    def prefix(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        keys = self.magnitude[(shingles >> np.uint64(44)).astype(np.int64)] | shingles & np.uint64((1 << 58) - 1)
        keys.sort()
        return keys[: prefix_length(len(keys), percent)]


def range_counts(shingles: np.ndarray) -> np.ndarray:
    """How many hashes of a set lie in each of equal ranges, 255 at most. There are 4 to 8 hashes for each range, on average."""
    bits = (len(shingles) >> 3).bit_length()
    where = (shingles >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    return np.minimum(np.bincount(where, minlength=1 << bits), 255).astype(np.uint8)


def may_be_similar(ranges: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For every two sets whether their sizes and counts per range allow a similarity of ``percent``.

    Sets differ in at least as many hashes as their counts do in all. So no two
    similar sets are ever told apart; most others are.
    """
    order = np.argsort(sizes, kind="stable")
    out = np.eye(len(sizes), dtype=bool)
    halved: dict[int, np.ndarray] = {}  # the counts of all sets in this order, for each number of ranges; zeros where a set has fewer
    for width in {len(x) for x in ranges}:
        held = halved[width] = np.zeros((len(sizes), width), np.int16)
        for k, i in enumerate(order.tolist()):
            if len(ranges[i]) >= width:
                held[k] = ranges[i].reshape(width, -1).sum(1, dtype=np.int64).clip(max=255)
    ordered = sizes[order]
    ends = np.searchsorted(percent * ordered, 100 * ordered, "right")
    for k, i in enumerate(order.tolist()):
        others = slice(k + 1, int(ends[k]))
        held = halved[len(ranges[i])]
        apart = np.abs(held[others] - held[k]).sum(1, dtype=np.int64)
        near = order[others][(100 + percent) * apart <= (100 - percent) * (ordered[others] + ordered[k])]
        out[i, near] = out[near, i] = True
    return out


def set_key(shingles: np.ndarray) -> int:
    """A number for a set of hashes, equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def rough_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Roughly how often the shingles of each cell occur in all documents.

    Every task counts what it reads and passes its table on in strips; the sum
    of the tables is as large as one of them. Of some thousand documents read
    one after another only what two of them share is counted. Most shingles occur once,
    and would hide the frequent ones in their cells.
    """
    strip = CELLS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        held: list[np.ndarray] = []

        def count_shared() -> None:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]))
            same = np.zeros(len(found), bool)
            same[1:] = found[1:] == found[:-1]
            same[:-1] |= same[1:]
            np.add(total, np.bincount((found[same] >> np.uint64(44)).astype(np.int64), minlength=CELLS), out=total)
            held.clear()

        for batch in batches:
            held.append(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"], size)]))
            if sum(map(len, held)) >= COUNTED_TOGETHER:
                count_shared()
        count_shared()
        if total.any():
            yield pa.RecordBatch.from_pydict({"strip": pa.array(range(64), pa.int32()), "counts": [x.tobytes() for x in total.reshape(64, strip)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["strip"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"strip": pa.array(sums, pa.int32()), "counts": [x.tobytes() for x in sums.values()]})

    kind = "strip int, counts binary"
    total = np.zeros((64, strip), np.int64)
    for row in docs.select("text").mapInArrow(count, kind).repartition(64, "strip").mapInArrow(add, kind).collect():
        total[row.strip] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Per document its number of shingles, and the smallest doc_id that it is linked to, itself included.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Documents link when 100 times the shingles they share are at least
    ``percent`` times all their shingles. A null or empty text, or one without
    words, has no shingles and links with nothing. Rows that repeat a doc_id are
    kept as they are. A row without doc_id links with nothing and gets a null
    component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null and text is not null")
    order = spark.sparkContext.broadcast(ShingleOrder(rough_counts(named, size)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"], size):
                n = len(shingles)
                rows.append((n, set_key(shingles), set_key(order.value.prefix(shingles, percent)) ^ n, range_counts(shingles).tobytes()) if n else (0, None, None, None))
            counts, sets, groups, ranges = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(counts, pa.int64()), "set": pa.array(sets, pa.int64()), "prefix": pa.array(groups, pa.int64()), "ranges": pa.array(ranges, pa.binary())})

    described = materialize(docs.mapInArrow(describe, "doc_id bigint, n bigint, set bigint, prefix bigint, ranges binary"))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, np.ndarray] = {}
            for shingles in shingle_sets(batch["text"], size):
                if len(shingles):
                    prefix = order.value.prefix(shingles, percent)
                    groups.setdefault(set_key(prefix) ^ len(shingles), prefix)
            if groups:
                owners = np.repeat(np.array(list(groups), np.int64), [len(x) for x in groups.values()])
                yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(list(groups.values())).view(np.int64), "prefix": owners})

    def bring_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of groups that share a shingle, each with the first of them. Rows come sorted by shingle and group."""
        shingle = head = None
        for batch in batches:
            shingles, groups = batch["shingle"].to_numpy(), batch["prefix"].to_numpy()
            starts = np.flatnonzero(np.r_[len(shingles) > 0, shingles[1:] != shingles[:-1]])
            heads = groups[starts]
            if len(starts) and shingles[0] == shingle:
                heads[0] = head
            shingle, head = (shingles[-1], heads[-1]) if len(starts) else (shingle, head)
            heads = np.repeat(heads, np.diff(np.append(starts, len(shingles))))
            pairs = np.unique(np.stack([heads, groups], 1)[heads != groups], axis=0)
            yield pa.RecordBatch.from_pydict({"head": pairs[:, 0], "prefix": pairs[:, 1]})

    shared = named.mapInArrow(postings, "shingle bigint, prefix bigint").repartition("shingle").sortWithinPartitions("shingle", "prefix")
    pairs = materialize(shared.mapInArrow(bring_together, "head bigint, prefix bigint").distinct())
    clusters = pairs.union(pairs.select("head", F.col("head").alias("prefix")).distinct())

    # one text for each set of shingles, wherever its group has come together with others
    sets = described.where("doc_id is not null and set is not null").groupBy("prefix", "set", "n", "ranges").agg(F.min("doc_id").alias("doc_id"))
    alike = sets.groupBy("prefix").agg(F.count("*").alias("sets")).where("sets > 1").select(F.col("prefix").alias("head"), "prefix")
    members = clusters.union(alike).distinct().join(sets, "prefix").select("head", "set", "n", "doc_id", "ranges")
    likely = materialize(likely_members(members, percent))
    links = compare_texts(likely, named, percent, size)

    found = components(links)
    rows = described.join(found, described.set == found.node, "left").select("doc_id", "n", F.coalesce("root", "set").alias("part"))
    least = rows.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "part", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def in_pieces(members: DataFrame) -> DataFrame:
    """Members of each ``head`` dealt into jobs of bounded size, such that every two of them meet in one.

    A head's members are split into pieces by their set, and each pair of
    pieces is a job. Most heads have one piece and so one job.
    """
    pieces = members.groupBy("head").agg((F.greatest(F.count("*") / PIECE_TEXTS, F.sum("n") * 7 / PIECE_CHARS) + 1).cast("int").alias("pieces"))
    dealt = members.join(pieces, "head").withColumn("piece", F.pmod(F.xxhash64("set"), F.col("pieces")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda k: F.struct(F.least(k, "piece").alias("a"), F.greatest(k, "piece").alias("b")))
    return dealt.withColumn("pair", F.explode(pairs)).withColumn("job", F.xxhash64("head", "pair")).drop("pieces", "piece", "pair")


def jobs_of(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], Iterable[tuple]]) -> Iterator[list[list[tuple]]]:
    """For each batch of rows sorted by job, the jobs that end in it, as lists of what ``read`` gives for each row."""
    job, held = None, []
    for batch in batches:
        jobs, done = batch["job"].to_numpy(), []
        for k, row in enumerate(read(batch)):
            if jobs[k] != job:
                done.append(held)
                job, held = jobs[k], []
            held.append(row)
        yield done
    yield [held]


def likely_members(members: DataFrame, percent: int) -> DataFrame:
    """Members that may be similar to another one, by their counts per range, under the least set of those they are connected with.

    The same texts often come together under several heads; here they become one cluster.
    """

    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        for name, n, doc, ranges in zip(*(batch[x].to_pylist() for x in ("set", "n", "doc_id", "ranges")), strict=True):
            yield name, np.frombuffer(ranges, np.uint8), n, doc

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for jobs in jobs_of(batches, read):
            rows = set()
            for held in jobs:
                held = sorted({x[0]: x for x in held}.values(), key=lambda x: x[0])
                if len(held) > 1:
                    part = first_connected(may_be_similar([x[1] for x in held], np.array([x[2] for x in held]), percent))
                    joined = np.bincount(part, minlength=len(held)) > 1
                    rows |= {(held[k][0], name, n, doc) for k, (name, _, n, doc) in zip(part.tolist(), held, strict=True) if joined[k]}
            yield pa.RecordBatch.from_pydict({x: pa.array(column, pa.int64()) for x, column in zip(("head", "set", "n", "doc_id"), zip(*rows, strict=True) if rows else [()] * 4, strict=True)})

    dealt = in_pieces(members).select("job", "set", "n", "doc_id", "ranges").repartition("job").sortWithinPartitions("job", "set")
    return dealt.mapInArrow(choose, "head bigint, set bigint, n bigint, doc_id bigint").distinct()


def compare_texts(members: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Links between the sets (``set`` numbers) under one head: not all, but enough to connect whatever is linked."""

    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(batch["set"].to_pylist(), shingle_sets(batch["text"], size), strict=True)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for jobs in jobs_of(batches, read):
            found = [x for held in jobs for x in spanning_links(held, percent)]
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    texts = in_pieces(members).select("job", "set", "doc_id").join(docs, "doc_id").select("job", "set", "text")
    return texts.repartition("job").sortWithinPartitions("job", "set").mapInArrow(link, "a bigint, b bigint")


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with, directly or not."""
    part = np.arange(len(linked))
    while True:
        least = np.where(linked, part[None, :], len(part)).min(1)
        least = least[least]
        if (least == part).all():
            return part
        part = least


def spanning_links(members: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that connect each set with the first one it is linked to, directly or not."""
    members = [(name, x) for name, x in dict(members).items() if len(x)]
    if len(members) < 2:
        return []
    sizes = np.array([len(x) for _, x in members])
    shared = shared_counts([x for _, x in members])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    part = first_connected(linked)
    return [(members[i][0], members[k][0]) for i, k in enumerate(part.tolist()) if i != k]


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, as a product of 0/1 matrices, some thousand elements at a time."""
    sizes = [len(x) for x in sets]
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(first) - 1
    often = np.bincount(column)[column] > 1
    owner, column = owner[often], (np.cumsum(first[often]) - 1)
    shared = np.diag(np.array(sizes, np.int64))
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - k * width] = 1
        shared += (held @ held.T).astype(np.int64)
    np.fill_diagonal(shared, sizes)
    return shared


def keep_first_of_each(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The rows of ``docs``, all columns kept, without near duplicates: of each component the smallest doc_id stays.

    Repeated rows of one doc_id count as copies, and one of them stays. Rows without doc_id stay.
    """
    found = near_duplicates(docs, percent, size)
    gone = found.where("component_id != doc_id").select(F.col("doc_id").alias("near_duplicate_id")).distinct()
    rest = docs.join(gone, docs["doc_id"] == gone["near_duplicate_id"], "left_anti")
    return rest.where("doc_id is not null").dropDuplicates(["doc_id"]).union(rest.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count and the component of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))
