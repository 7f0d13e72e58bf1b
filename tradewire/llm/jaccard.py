"""Near duplicates: documents whose word shingles overlap by a given share.

The join is exact and never compares all documents with each other:

1. Equal shingle sets become one node, so copies cost nothing further.
2. Shingles are hashed into groups, and a node's point holds its number of
   shingles per group.  Two sets share at most the sum over the groups of the
   smaller count, which bounds their overlap from the points alone.
3. Points meet in cells.  Of ``n`` shingles at least ``t * n`` must be in any
   partner, so two partners share one of the ``n - ceil(t * n) + 1`` shingles
   that come first in one common order.  The rarest come first, which keeps
   passages that very many documents hold out of the cells.  Each keeps its place in
   that order: nothing that a pair shares comes before its first common shingle, so
   in that cell the places limit the overlap too.
4. In a cell the points are packed into a flat list of leaves: sorted by set size,
   eight points to a leaf, each leaf bounded by its largest counts.  Leaves that
   cannot hold partners are skipped, then pairs of points.
5. Surviving pairs are verified on the full shingle sets.

Groups of many similar texts would still give many pairs that add nothing to
the components.  So each cell first offers only the pairs with its most central
point; a large cell has one such point per block, and those are paired with the
most central of them.  Once these pairs are verified, cells within one component
are done, and the others offer only pairs between different components.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.components import connected_components
from tradewire.llm.staging import broadcast_if_small, by_value, release_memory, stage
from tradewire.llm.words import shingle_sets

by_value(__name__)

GROUPS = 64  # coordinates of a point
LEAF = 8  # points in a leaf
CELL_BLOCK = 2048  # larger cells are compared block by block, each pair of blocks in its own task
SKETCH_BITS = 22  # the frequency table has 2**22 counters whatever the corpus size
SKETCH_PART_BITS = 16
NEAR_KEY = "_near_text_key"
FULL = 255  # a coordinate of 255 stands for any larger count


def _sketch_parts(k: int):
    def count(batches):
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        waiting, n = [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0), k):
                waiting.append((found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64))
                n += len(found)
                if n > 2_000_000:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                    waiting, n = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
        parts = counts.reshape(-1, 1 << SKETCH_PART_BITS)
        for i, part in enumerate(parts):
            if part.any():
                yield pa.record_batch({"part": pa.array([i], pa.int32()), "counts": pa.array([np.minimum(part, 65535).astype("<u2").tobytes()], pa.binary())})
        del counts, parts
        release_memory()

    return count


def _sum_parts(batches):
    sums = {}
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[i] = sums.get(i, 0) + np.frombuffer(counts.as_buffer(), "<u2").astype(np.int64)
    for i, counts in sums.items():
        levels = np.minimum(255, np.round(8 * np.log2(1 + counts))).astype(np.uint8)
        yield pa.record_batch({"part": pa.array([i], pa.int32()), "levels": pa.array([levels.tobytes()], pa.binary())})


def shingle_levels(docs: DataFrame, k: int) -> np.ndarray:
    """How common shingles are over all documents, on a logarithmic scale, by the
    first 22 bits of their hash.  The table has four megabytes for any corpus.
    It only orders shingles: the join stays exact whatever it says."""
    parts = docs.select("text").mapInArrow(_sketch_parts(k), "part int, counts binary")
    summed = parts.repartition(1 << (SKETCH_BITS - SKETCH_PART_BITS), "part").mapInArrow(_sum_parts, "part int, levels binary")
    levels = np.zeros((1 << (SKETCH_BITS - SKETCH_PART_BITS), 1 << SKETCH_PART_BITS), np.uint8)
    for row in summed.collect():
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def _describe(k: int, share: Fraction, levels):
    """Per document: its set's key and size, the shingles it meets partners by,
    and its point."""

    def describe(batches):
        table = levels.value
        for batch in batches:
            keys, sizes, firsts, points = [], [], [], []
            for found in shingle_sets(batch.column("text"), k):
                n = len(found)
                # Sums of the hashes and of their squares: equal for equal sets.
                keys.append(np.array([found.sum(dtype=np.uint64), (found * found | np.uint64(1)).sum(dtype=np.uint64)]).tobytes())
                sizes.append(n)
                order = (table[found >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) << np.uint64(56)) | ((found << np.uint64(8)) >> np.uint64(8))
                take = n - ceil(share * n) + 1 if n else 0
                firsts.append(np.sort(np.partition(order, take - 1)[:take]).view(np.int64) if n else order.view(np.int64))
                points.append(np.minimum(np.bincount((found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS), FULL).astype(np.uint8).tobytes())
            ends = np.cumsum([0, *map(len, firsts)])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_key": batch.column("text_key"),
                    "set_key": pa.array(keys, pa.binary()),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "firsts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(firsts) if firsts else [], pa.int64())),
                    "point": pa.array(points, pa.binary()),
                }
            )
        release_memory()

    return describe


def _ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts (2, 3): which one each item belongs to (0 0 1 1 1) and its
    place there (0 1 0 1 2)."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class _Cells:
    """Whole cells of points, sorted by cell and set size."""

    def __init__(self, table: pa.Table, share: Fraction):
        column = lambda name: table.column(name).to_numpy()
        cell = np.cumsum(np.append(0, np.any([np.diff(column(c)) != 0 for c in ("token", "block_a", "block_b")], axis=0)))
        order = np.lexsort((column("node"), column("n_shingles"), cell))
        self.share, self.cell, self.token = share, cell[order], column("token")[order]
        self.node, self.n, self.component, self.second = (column(c)[order] for c in ("node", "n_shingles", "component", "second"))
        self.left = self.n - column("place")[order]  # shingles from the common one on
        self.crossed = (column("block_a") != column("block_b"))[order]
        point = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8).reshape(-1, GROUPS)[order].astype(np.uint16)
        self.point = np.where(point == FULL, np.uint16(65535), point)

    def may_link(self, a, b, point_a=None, point_b=None, n=None) -> np.ndarray:
        """Whether the summed minima of two points (or bounds of leaves) allow
        enough common shingles."""
        shared = np.minimum(self.point[a] if point_a is None else point_a, self.point[b] if point_b is None else point_b).sum(1, dtype=np.int64)
        n = self.n[a] + self.n[b] if n is None else n
        return shared * (self.share.denominator + self.share.numerator) >= self.share.numerator * n

    def central_pairs(self):
        starts = np.flatnonzero(np.append(True, np.diff(self.cell) != 0))
        sizes = np.diff(np.append(starts, len(self.cell)))
        owner = np.repeat(np.arange(len(starts)), sizes)
        mean = np.add.reduceat(self.point, starts, dtype=np.float32) / sizes[:, None].astype(np.float32)
        away = np.abs(self.point - mean[owner]).sum(1)
        hub = np.lexsort((self.node, away, owner))[starts][owner]
        at = np.arange(len(owner))
        keep = (self.node != self.node[hub])
        keep[keep] = self.may_link(at[keep], hub[keep])
        return at[keep], hub[keep], hub[starts]

    def tree_pairs(self, at_once: int = 100_000):
        starts = np.flatnonzero(np.append(True, np.diff(self.cell) != 0))
        sizes = np.diff(np.append(starts, len(self.cell)))
        leaves = -(-sizes // LEAF)
        owner, place = _ragged(leaves)
        first = starts[owner] + place * LEAF
        size = np.minimum(LEAF, starts[owner] + sizes[owner] - first)
        bound = np.maximum.reduceat(self.point, first)
        least, most = self.n[first], self.n[first + size - 1]
        following = leaves[owner] - place  # leaves from this one to the end of its cell
        ends = np.cumsum(following)
        at = 0
        while at < len(first):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + at_once, "right")))
            a, step = _ragged(following[at:to])
            a += at
            b = a + step
            near = least[b] * self.share.numerator <= most[a] * self.share.denominator
            a, b = a[near], b[near]
            near = self.may_link(None, None, bound[a], bound[b], least[a] + least[b])
            a, b = a[near], b[near]
            for i in range(0, len(a), at_once // LEAF):
                x, y = a[i : i + at_once // LEAF], b[i : i + at_once // LEAF]
                pair, k = _ragged(size[x] * size[y])
                p, q = first[x][pair] + k // size[y][pair], first[y][pair] + k % size[y][pair]
                keep = (p < q) & (self.component[p] != self.component[q]) & (~self.crossed[p] | (self.second[p] != self.second[q]))
                p, q = p[keep], q[keep]
                shared = np.minimum(self.left[p], self.left[q])
                keep = shared * (self.share.denominator + self.share.numerator) >= self.share.numerator * (self.n[p] + self.n[q])
                p, q = p[keep], q[keep]
                keep = self.may_link(p, q)
                yield p[keep], q[keep]
            at = to


def _by_cell(search):
    """Apply ``search`` to whole cells; rows arrive sorted by cell."""

    def searched(batches):
        kept = []
        for batch in batches:
            if not batch.num_rows:
                continue
            token = [batch.column(c).to_numpy() for c in ("token", "block_a", "block_b")]
            last = batch.num_rows - int(np.argmax(np.append(np.any([x[::-1] != x[-1] for x in token], axis=0), True)))
            if last:  # a cell begins in this batch: all before it is whole
                yield from search(pa.Table.from_batches([*kept, batch.slice(0, last)]))
                kept = [batch.slice(last)]
            else:
                same = not kept or all(kept[-1].column(c)[-1] == batch.column(c)[0] for c in ("token", "block_a", "block_b"))
                if not same:
                    yield from search(pa.Table.from_batches(kept))
                    kept = []
                kept.append(batch)
        if kept:
            yield from search(pa.Table.from_batches(kept))
        release_memory()

    return searched


def _central(share: Fraction):
    """Each point with the central one of its block, and that one with itself."""

    def pairs_of(table):
        cells = _Cells(table, share)
        a, b, hubs = cells.central_pairs()
        at = np.append(a, hubs)
        yield pa.record_batch({"a": pa.array(cells.node[at]), "b": pa.array(cells.node[np.append(b, hubs)]), "token": pa.array(cells.token[at])})

    return _by_cell(pairs_of)


def _between(share: Fraction):
    """Pairs of points of different components."""

    def pairs_of(table):
        cells = _Cells(table, share)
        for a, b in cells.tree_pairs():
            a, b = cells.node[a], cells.node[b]
            found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            if len(found):
                yield pa.record_batch({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return _by_cell(pairs_of)


def _searched(dealt: DataFrame, search, schema: str) -> DataFrame:
    dealt = dealt.select("token", "block_a", "block_b", "second", "node", "place", "n_shingles", "component", "point")
    return dealt.repartition("token", "block_a", "block_b").sortWithinPartitions("token", "block_a", "block_b").mapInArrow(search, schema)


def _blocks():
    return F.ceil(F.col("members") / CELL_BLOCK).cast("int")


def _own_block():
    return F.pmod(F.xxhash64("node"), _blocks()).cast("int")


def _central_pairs(spark: SparkSession, cells: DataFrame, share: Fraction) -> DataFrame:
    """``(a, b)`` with a central point as ``b``: about one pair per point of a cell,
    however large it is."""
    in_one_block = lambda block: {"block_a": block, "block_b": block, "second": F.lit(False)}
    found = stage(spark, _searched(cells.withColumns(in_one_block(_own_block())), _central(share), "a long, b long, token long"), "near-central")
    hubs = found.where("a = b").select("token", F.col("a").alias("node"))
    hubs = cells.where(_blocks() > 1).join(hubs, ["token", "node"], "left_semi")
    over_blocks = _searched(hubs.withColumns(in_one_block(F.lit(0))), _central(share), "a long, b long, token long")
    return found.union(over_blocks).where("a != b").select("a", "b").distinct()


def _pairs_between(cells: DataFrame, components: DataFrame, share: Fraction) -> DataFrame:
    """``(a, b)`` for points of different components.  A cell above ``CELL_BLOCK``
    rows is cut into blocks, and each pair of blocks is a task's work of its own."""
    cells = cells.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    divided = cells.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("token")
    cells = cells.join(divided, "token", "left_semi")
    dealt = cells.withColumn("own", _own_block()).withColumn("other", F.explode(F.sequence(F.lit(0), _blocks() - 1)))
    dealt = dealt.withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other"), "second": F.col("own") > F.col("other")})
    return _searched(dealt, _between(share), "a long, b long").distinct()


def _sets(k: int):
    def sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), k))
            ends = np.cumsum([0, *map(len, found)])
            values = pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())
            yield pa.record_batch({"node": batch.column("node"), "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})
        release_memory()

    return sets


def _verified(spark: SparkSession, docs: DataFrame, nodes: DataFrame, pairs: DataFrame, k: int, share: Fraction) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.  Only the texts of
    nodes in a pair are read again.  ``b`` may be in many pairs: its set joins last,
    so it is sent once and not with every pair."""
    pairs = stage(spark, pairs, "near-pairs")
    in_pairs = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stage(spark, nodes.join(in_pairs, "node").select("node", "some_text", "some_id"), "near-wanted")
    same = (docs["text_key"] == F.col("some_text")) & docs["doc_id"].eqNullSafe(F.col("some_id"))
    texts = docs.join(broadcast_if_small(wanted), same).select("node", "text")
    sets = stage(spark, texts.mapInArrow(_sets(k), "node long, shingles array<long>"), "near-sets").dropDuplicates(["node"])
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    enough = shared * (share.denominator + share.numerator) >= share.numerator * (F.size("in_a") + F.size("in_b"))
    return stage(spark, pairs.join(a, "a").join(b, "b").where(enough).select("a", "b"), "near-links")


def near_duplicates(spark: SparkSession, documents: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, text_key, n_shingles, component_id,
    component)``, one row per document.

    Two documents link when the distinct shingles of ``words`` words that both
    have are at least ``similarity`` of those that either has.  ``component_id``
    is the smallest doc_id that links lead to.  A text with fewer words is one
    shingle; a null, empty or blank text has none and links with nothing.
    Repeated doc_ids with different texts are different documents; other columns
    are ignored.  ``text_key`` is ``xxhash64(text)``; ``component`` tells components
    apart even where all their doc_ids are null, and is null without shingles.
    """
    share = Fraction(similarity)
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    levels = spark.sparkContext.broadcast(shingle_levels(docs, words))
    described = stage(
        spark,
        docs.mapInArrow(_describe(words, share, levels), "doc_id long, text_key long, set_key binary, n_shingles long, firsts array<long>, point binary"),
        "near-described",
    )
    nodes = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key", "n_shingles", "firsts", "point")).alias("one"))
    nodes = nodes.select(
        F.monotonically_increasing_id().alias("node"), "set_key", "least_id",
        F.col("one.doc_id").alias("some_id"), F.col("one.text_key").alias("some_text"), "one.n_shingles", "one.firsts", "one.point",
    )
    nodes = stage(spark, nodes, "near-nodes")

    meeting = nodes.select("node", F.posexplode("firsts").alias("place", "token"))
    members = meeting.groupBy("token").agg(F.count("*").alias("members")).where("members > 1")
    points = nodes.select("node", "n_shingles", "point")
    cells = stage(spark, meeting.join(members, "token").join(points, "node").withColumn("component", F.col("node")), "near-cells")
    links = _verified(spark, docs, nodes, _central_pairs(spark, cells, share), words, share)
    found = stage(spark, connected_components(spark, links), "near-components")
    more = _verified(spark, docs, nodes, _pairs_between(cells, found, share), words, share)
    found = connected_components(spark, links.union(more))

    of_set = nodes.select("node", "set_key", "least_id").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = of_set.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_set = stage(spark, of_set.join(least, "component").select("set_key", "component", "component_id"), "near-result")
    return described.join(of_set, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "component"
    )


def one_of_each(spark: SparkSession, documents: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """``documents`` without near duplicates: of each component the row with the
    smallest doc_id stays, and of repeated rows one.  Texts without words stay."""
    rows = near_duplicates(spark, documents, words, similarity).where("component is not null").groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    rows = stage(spark, rows, "near-rows")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    stays = F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))
    moved = stage(spark, rows.join(first, "component").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "copies", stays.alias("stays")).where("not stays or copies > 1"), "near-moved")
    docs = documents.withColumns({NEAR_KEY: F.xxhash64("text")})
    same = docs["doc_id"].eqNullSafe(F.col("id")) & (docs[NEAR_KEY] == F.col("key"))
    single = docs.join(broadcast_if_small(moved.select("id", "key")), same, "left_anti")
    repeated = docs.join(broadcast_if_small(moved.where("stays").select("id", "key")), same, "left_semi").dropDuplicates(["doc_id", NEAR_KEY])
    return single.union(repeated).select(documents.columns)
