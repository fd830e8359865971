"""Exact Jaccard join of documents over word shingles, with a count-vector R-tree.

Shingles are hashed into groups, and each text becomes a point: its number of shingles in every
group. Two texts share at most the sum over groups of the smaller count, and a tree node bounds
all its points by their largest counts, so most pairs are refused without seeing a shingle.

Counts alone can't part long texts of like length, so texts are first routed to cells: two texts
that are similar enough must share one of their first shingles in any fixed order. The order puts
shingles that are common in a sample last, which keeps cells small and changes no result. In each
cell, a pivot meets all other texts. The texts of small cells that it leaves apart are searched with
the tree. In large cells further pivots come first, those that already have most links, as the tree
search could find most pairs of a large group. No link between components is lost and no group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

from .components import connected_components
from .hashing import FOLDED, RangeHash, mix, small_batches, text_slices, word_ranges

WORDS, PERCENT = 4, 85
GROUPS, LEAF = 256, 32
#: Texts sampled to find common shingles, and how many of these are remembered.
SAMPLE_TEXTS, MOST_COMMON = 2000, 50_000
#: Most texts whose ids are sent to all executors when their shingles are compared.
MOST_BROADCAST_IDS = 1_000_000
_TOP = np.uint64(1 << 63)
_MEMBER = "node long, size int, unit int, counts binary"
_MEMBERS = "struct(node, size, unit, counts, root)"
_POINT = ("size", "unit", "counts")
#: Texts of a small cell, further pivots that a larger one tries, and partners that meet a pivot in one group.
SMALL_CELL, PIVOTS, PARTNERS = 64, 2, 10_000
_TEXT_BYTES = 1 << 20


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct 63-bit hashes of each text's shingles; a shorter text is one shingle."""
    for _, data, offsets in text_slices(column, _TEXT_BYTES):
        start, end, first = word_ranges(data, offsets)
        hashes = RangeHash(data, FOLDED)(start, end)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = mix(rolled * np.uint64(31) + hashes[k : k + len(rolled)])
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1] & ~_TOP)
            else:
                short = np.full(min(b - a, 1), b - a, np.uint64)
                for value in hashes[a:b]:
                    short = mix(short * np.uint64(31) + value)
                yield short & ~_TOP


def common_shingles(documents: DataFrame, words: int, sample: int = SAMPLE_TEXTS) -> np.ndarray:
    """Sorted hashes of shingles that several sampled texts share; they only steer the order."""
    rate = max(1, documents.count() // sample)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in shingle_sets(batch["text"], words):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["h"])

    texts = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rate)) == 0).select("text")
    counted = texts.mapInArrow(hashes, "h long").groupBy("h").count().filter("count >= 4")
    return np.sort(counted.orderBy(F.desc("count"), "h").limit(MOST_COMMON).toArrow()["h"].to_numpy().view(np.uint64))


def fingerprint(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, node (a hash of the shingle set), size, the point (unit, counts) and the first shingles."""
    shared = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.append(shared.value, ~np.uint64(0))
        for batch in small_batches(batches, 1024):
            rows = []
            for found in shingle_sets(batch["text"], words):
                counts = np.bincount((found >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                unit = max(1, -(-int(counts.max()) // 255))
                first = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                held = common[np.searchsorted(common, found)] == found
                order = np.concatenate((found[~held], found[held]))[:first]
                node = int(mix(found * np.uint64(3)).sum().astype(np.int64)) if len(found) else None
                rows.append((node, len(found), unit, (-(-counts // unit)).astype(np.uint8).tobytes(), order.view(np.int64)))
            arrays = [pa.array(list(x)) for x in list(zip(*rows, strict=True))[1:4]] if rows else []
            if rows:
                node, first = pa.array([r[0] for r in rows], pa.int64()), pa.array([r[4] for r in rows], pa.list_(pa.int64()))
                size, unit, counts = arrays[0].cast(pa.int32()), arrays[1].cast(pa.int32()), arrays[2]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], node, size, unit, counts, first], ["doc_id", "row", "node", "size", "unit", "counts", "first"])

    schema = f"doc_id long, row long, {_MEMBER}, first array<long>"
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
    return keyed.mapInArrow(describe, schema)


def can_link(bound: np.ndarray, sizes: np.ndarray, size: int, percent: int = PERCENT) -> np.ndarray:
    """Whether sets that share at most `bound` shingles can reach the similarity."""
    return 100 * bound >= percent * (sizes + size - bound)


class CountTree:
    """R-tree of points packed in order of size; a node keeps its largest counts and size range."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points.T[:2], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.most = np.maximum.reduceat(self.points, starts, axis=0)
        self.least_size = np.minimum.reduceat(self.sizes, starts)

    def search(self, point: np.ndarray, size: int, percent: int = PERCENT) -> np.ndarray:
        """Points that may be similar enough to the given one, by their original numbers."""
        nodes = np.flatnonzero(can_link(np.minimum(self.most, point).sum(1), self.least_size, size, percent))
        at = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(self.points)]
        shared = np.minimum(self.points[at], point).sum(1)
        shared = np.minimum(shared, np.minimum(self.sizes[at], size))
        return self.order[at[can_link(shared, self.sizes[at], size, percent)]]


def shared_cells(classes: DataFrame) -> DataFrame:
    """(cell, node) of the cells that hold several texts, one for each distinct set of texts.

    Near copies share most of their first shingles, so most shared cells hold the same texts as
    another one and would only repeat its pairs. A cell is named by a digest of its texts.
    """
    routed = classes.select("node", F.explode("first").alias("shingle"))
    held, mixed = Window.partitionBy("shingle"), F.xxhash64("node")
    digest = F.xxhash64(F.sum(mixed.cast("decimal(38,0)")).over(held), F.count("*").over(held), F.min("node").over(held))
    shared = routed.withColumns({"cell": digest, "held": F.count("*").over(held)}).filter("held > 1")
    return shared.select("cell", "node").distinct()


def _points(column: pa.Array, unit: pa.Array) -> np.ndarray:
    counts = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS)
    return counts * unit.to_numpy()[:, None].astype(np.int64)


def pivot_pairs(members: DataFrame, points: DataFrame, links: DataFrame | None, tried: DataFrame | None, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, pivot) of each cell's next pivot with texts of other components, and the pivots.

    The next pivot is the text with most links that has not been one in this cell.
    """
    free = members if tried is None else members.join(tried, ["cell", "node"], "left_anti")
    degree = F.lit(0)
    if links is not None:
        ends = links.select(F.explode(F.array("a", "pivot")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        free, degree = free.join(ends, "node", "left"), F.coalesce("degree", F.lit(0))
    best = free.groupBy("cell").agg(F.min_by(F.struct("node", "root"), F.struct(-degree, "node")).alias("p"))
    best = materialize(best.select("cell", F.col("p.node").alias("p_node"), F.col("p.root").alias("p_root")), "pivots")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shared = np.minimum(_points(batch["counts"], batch["unit"]), _points(batch["p_counts"], batch["p_unit"])).sum(1)
                size, other = (batch[x].to_numpy().astype(np.int64) for x in ("size", "p_size"))
                near = can_link(np.minimum(shared, np.minimum(size, other)), size, other, percent)
                yield pa.RecordBatch.from_arrays([batch["node"], batch["p_node"]], ["a", "pivot"]).filter(pa.array(near))

    met = members.join(best, "cell").filter("root <> p_root").select("node", "p_node").distinct()
    met = met.join(points, "node").join(points.withColumnsRenamed({x: f"p_{x}" for x in ("node", *_POINT)}), "p_node")
    return met.mapInArrow(bound, "a long, pivot long"), best.select("cell", F.col("p_node").alias("node"))


def tree_pairs(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, pivot) of all texts of one cell that lie in different components and may be similar."""
    cells = members.join(points, "node").groupBy("cell").agg(F.collect_list(F.expr(_MEMBERS)).alias("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                cell = members.values
                node, size, root = (cell.field(x).to_numpy() for x in ("node", "size", "root"))
                points = _points(cell.field("counts"), cell.field("unit"))
                tree = CountTree(points, size.astype(np.int64))
                for k in range(len(node)):
                    met = tree.search(points[k], int(size[k]), percent)
                    met = met[(root[met] != root[k]) & (node[met] < node[k])]
                    if len(met):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(met), node[k])), pa.array(node[met])], ["a", "pivot"])

    return cells.select("members").mapInArrow(search, "a long, pivot long").distinct()


def verify(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs (a, pivot) whose shingle sets are similar enough, by comparing the sets themselves.

    The set of each `a` travels to its pivot. A pivot with many partners meets them in several groups,
    and a group streams by with only the pivot's set in memory.
    """
    groups = pairs.groupBy("pivot").agg(F.floor(F.count("*") / PARTNERS).alias("last"))
    sized = pairs.join(groups, "pivot").select(F.col("a").alias("node"), "pivot", F.pmod("a", F.col("last") + 1).alias("part"), F.col("a").alias("other"))
    own = groups.select(F.col("pivot").alias("node"), "pivot", F.explode(F.sequence(F.lit(0), "last")).alias("part"), F.lit(None).cast("long").alias("other"))
    sent = sized.unionByName(own).join(nodes, "node").groupBy("row").agg(F.collect_list(F.struct("pivot", "part", "other")).alias("to"))
    sent = materialize(sent, "sent")
    if sent.count() <= MOST_BROADCAST_IDS and pairs.count() <= MOST_BROADCAST_IDS:
        sent = F.broadcast(sent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            found = [x.tobytes() for x in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays([batch["to"], pa.array(found, pa.binary())], ["to", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in batches:
            yes = []
            for other, found in zip(batch["other"].to_pylist(), batch["shingles"], strict=True):
                found = np.frombuffer(found.as_buffer(), np.uint64)
                if other is None:
                    held = found.copy()
                    yes.append(False)
                else:
                    at = np.minimum(np.searchsorted(held, found), len(held) - 1)
                    both = int((held[at] == found).sum())
                    yes.append(100 * both >= percent * (len(held) + len(found) - both))
            yield pa.RecordBatch.from_arrays([batch["other"], batch["pivot"]], ["a", "pivot"]).filter(pa.array(yes, pa.bool_()))

    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(sent, "row").select("to", "text")
    held = texts.mapInArrow(sets, "to array<struct<pivot: long, part: long, other: long>>, shingles binary")
    held = held.select(F.inline("to"), "shingles").repartition("pivot", "part")
    ordered = held.sortWithinPartitions("pivot", "part", F.asc_nulls_first("other"))
    return ordered.mapInArrow(compare, "a long, pivot long").distinct()


def link_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, row) for each row; a component is named by its least doc_id.

    `row` is xxhash64(doc_id, text), which tells rows apart where ids repeat.

    Texts link when 100 * shared >= percent * united shingles. Equal texts form one class before
    any comparison. Null and wordless texts have no shingles and stay alone.
    """
    keyed = documents.select("doc_id", "text")
    rows = materialize(fingerprint(keyed, words, percent), "fingerprints")
    classes = rows.filter("size > 0").groupBy("node").agg(
        *(F.first(x).alias(x) for x in ("size", "unit", "counts", "first"))
    )
    classes = materialize(classes, "classes")
    placed = materialize(shared_cells(classes), "cells")
    points = classes.select("node", *_POINT)
    holders = rows.filter("size > 0").groupBy("node").agg(F.min("row").alias("row"))
    links = tried = None
    roots = classes.select("node", F.col("node").alias("root")).limit(0)
    for turn in range(PIVOTS + 2):
        members = placed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = members.groupBy("cell").agg(F.count("*").alias("held"), F.min("root").alias("_low"), F.max("root").alias("_high"))
        split = split.filter("_low < _high" if turn < 2 else f"_low < _high AND held > {SMALL_CELL}").select("cell", "held")
        members = materialize(members.join(split, "cell"), "members")
        if members.isEmpty():
            break
        if turn <= PIVOTS:
            pairs, pivots = pivot_pairs(members if turn == 0 else members.filter(F.col("held") > SMALL_CELL), points, links, tried, percent)
            tried = pivots if tried is None else tried.unionByName(pivots)
            if turn == 1:
                pairs = pairs.unionByName(tree_pairs(members.filter(F.col("held") <= SMALL_CELL), points, percent)).distinct()
        else:
            pairs = tree_pairs(members, points, percent)
        new = verify(materialize(pairs, "pairs"), keyed, holders, words, percent)
        new = materialize(new, "found")
        links = new if links is None else links.unionByName(new)
        # Earlier links are in the components already.
        roots = connected_components(new.toDF("a", "b").unionByName(roots.toDF("a", "b")))
    named = rows.filter("size > 0").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("node", "root").agg(F.min("doc_id").alias("_least"))
    names = names.join(names.groupBy("root").agg(F.min("_least").alias("component_id")), "root").select("node", "component_id")
    return rows.join(names, "node", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "row",
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of near copies among all documents."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"))
