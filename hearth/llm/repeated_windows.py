"""Remove every passage of a hundred bytes that already stood earlier in the corpus.

A radix sort that stops at the window length: windows that are equal end in one group, and all but
the first of a group go. The first digit is a short anchor, the window's least-hashed 20 bytes,
which equal windows share; neighbouring windows mostly share it too, so a run of them moves as one
row. Runs equal as a whole are settled by that digit. Only where texts begin or cease to agree are
the remaining digits, the bytes around the anchor, compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

from .hashing import MULTIPLIER, RangeHash, mix, text_slices

LENGTH, ANCHOR = 100, 20
_FIRST_ID = -(1 << 63)
_SLICE_BYTES = 1 << 19
#: Runs whose windows are compared at once.
_RUNS_AT_ONCE = 4096


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first start, count, anchor hash, content hash.

    Windows never cross texts; texts shorter than a window have none.
    """
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    eight = np.ndarray(len(data) + 9, "<u8", padded.data, 0, (1,))
    places = np.arange(len(data) - ANCHOR + 1)
    tail = eight[places + ANCHOR - 8]
    grams = mix(mix(eight[places] * MULTIPLIER) + mix(eight[places + 8] + tail * np.uint64(0xD6E8FEB86659FD93)))
    anchor = _least((grams & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64), length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)
    valid = np.zeros(len(anchor) + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid)[:-1] > 0)
    if not len(starts):
        return window_runs(data[:0], offsets[:1], length)
    anchor = anchor[starts].astype(np.int64)
    new = np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
    first = starts[new]
    count = np.diff(np.append(np.flatnonzero(new), len(starts)))
    return first, count, grams[anchor[new]], RangeHash(data)(first, first + count + length - 1)


def _sliced_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """`window_runs` of about half a megabyte of texts at a time, as its working arrays take many times the text."""
    found, row = [], 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        first, *rest = window_runs(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], length)
        found.append((first + offsets[row], *rest))
        row = end
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of all texts as (anchor, content, doc_id, row, start, n, covered).

    A run that equals an earlier one of the same batch is covered at once and gets an anchor of its
    own, so that no passage, however common, gathers more than one row of each batch in one group.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["doc_id"].to_numpy(), batch["row"].to_numpy()
            for top, data, offsets in text_slices(batch["text"]):
                first, count, anchor, content = _sliced_runs(data, offsets, length)
                text = np.searchsorted(offsets, first, "right") - 1
                start, doc_id, row = first - offsets[text], ids[top + text], rows[top + text]
                order = np.lexsort((start, doc_id, content))
                leader = np.concatenate(([True], np.diff(content[order]) != 0))[: len(order)]
                lead = order[np.maximum.accumulate(np.where(leader, np.arange(len(order)), 0))]
                covered = np.zeros(len(order), bool)
                covered[order] = (doc_id[lead] != doc_id[order]) | (start[lead] != start[order])
                anchor = np.where(covered, mix(anchor + row.view(np.uint64) + start.astype(np.uint64) * MULTIPLIER), anchor)
                arrays = [anchor.view(np.int64), content.view(np.int64), doc_id, row, start.astype(np.int32), count.astype(np.int32), covered]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["anchor", "content", "doc_id", "row", "start", "n", "covered"])

    schema = "anchor long, content long, doc_id long, row long, start int, n int, covered boolean"
    return texts.mapInArrow(runs, schema)


def settle_runs(runs: DataFrame) -> DataFrame:
    """Keep runs that stand earlier as a whole (covered), and those that share only their anchor."""
    place = F.struct("doc_id", "start")
    alike, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    settled = runs.withColumn("covered", F.col("covered") | (F.min(place).over(alike) < place))
    settled = settled.withColumn("_open", F.min("content").over(near) != F.max("content").over(near))
    return settled.filter("covered OR _open").select("row", "doc_id", "start", "n", "anchor", "covered")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about `rows` rows from batches sorted by long keys; rows with equal keys stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        for top in range(0, batch.num_rows, rows):
            piece = batch.slice(top, rows)
            new = np.zeros(piece.num_rows, bool)
            for key in keys:
                values = piece[key].to_numpy()
                new[1:] |= values[1:] != values[:-1]
                new[0] |= bool(rest) and rest[-1][key][-1].as_py() != values[0]
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0
            if new.any() and (rest or last):
                yield pa.Table.from_batches([*rest, piece.slice(0, last)])
                rest = []
            rest.append(piece.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


class SeenHashes:
    """A growing set of hashes, kept as sorted arrays of falling size."""

    def __init__(self):
        self.parts: list[np.ndarray] = []

    def add(self, hashes: np.ndarray) -> None:
        self.parts.append(np.unique(hashes))
        while len(self.parts) > 1 and 2 * len(self.parts[-1]) >= len(self.parts[-2]):
            self.parts.append(np.union1d(self.parts.pop(), self.parts.pop()))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for part in self.parts:
            found |= part[np.minimum(np.searchsorted(part, hashes), len(part) - 1)] == hashes
        return found


def settle_windows(open_runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Spans (row, start, end) of single windows that stand earlier, among runs with equal anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, some) in enumerate(zip(batch["text"], batch["runs"], strict=True)):
                data, part = text.as_py().encode(), some.values
                start, n = part.field("start").to_numpy(), part.field("n").to_numpy()
                around = pa.array([data[a : a + k + length - 1] for a, k in zip(start, n, strict=True)], pa.binary())
                same = [pa.array(np.full(len(start), batch[x][i].as_py())) for x in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([part.field("anchor"), *same, part.field("start"), around], ["anchor", "row", "doc_id", "start", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, seen_anchor = SeenHashes(), None
        for table in whole_groups(batches, ["anchor", "doc_id"], _RUNS_AT_ONCE):
            around = table["around"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(around.buffers()[1], np.int64)[around.offset : around.offset + len(around) + 1]
            data = np.frombuffer(around.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            n = np.diff(offsets) - length + 1
            run = np.repeat(np.arange(len(n)), n)
            inside = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            at = offsets[run] + inside
            hashes = RangeHash(data)(at, at + length)
            doc_id, start = table["doc_id"].to_numpy()[run], table["start"].to_numpy()[run] + inside
            order = np.lexsort((start, doc_id, hashes))
            leader = np.concatenate(([True], np.diff(hashes[order]) != 0))
            lead = order[np.maximum.accumulate(np.where(leader, np.arange(len(order)), 0))]
            late = np.zeros(len(order), bool)
            late[order] = (doc_id[lead] != doc_id[order]) | (start[lead] != start[order])
            # Documents come in order, so windows of the same anchor in earlier tables stand earlier.
            anchor = table["anchor"].to_numpy()
            if anchor[0] == seen_anchor:
                open_windows = int(n[anchor == seen_anchor].sum())
                late[:open_windows] |= seen.holds(hashes[:open_windows])
            if anchor[-1] != seen_anchor:
                seen, seen_anchor = SeenHashes(), anchor[-1]
            seen.add(hashes[len(hashes) - int(n[anchor == seen_anchor].sum()) :])
            edge = np.concatenate(([True], np.diff(run) != 0)) | np.concatenate(([True], ~late[:-1]))
            first = np.flatnonzero(late & edge)
            last = np.flatnonzero(late & np.append(edge[1:] | ~late[1:], True))
            row = table["row"].to_numpy()[run[first]]
            ends = (start[last] + length).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(start[first].astype(np.int32)), pa.array(ends)], ["row", "start", "end"])

    packed = open_runs.groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    cuts = texts.join(packed, "row").mapInArrow(cut, "anchor long, row long, doc_id long, start int, around binary")
    ordered = cuts.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return ordered.mapInArrow(compare, "row long, start int, end int")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add the bytes that remain of each text, `kept`, with n_bytes, n_removed and n_spans.

    A byte goes if a string of `length` bytes over it also starts earlier: in a document with a
    smaller id, or before it in the same one. Null texts are empty; null ids come first. All columns
    are kept, and those named like a result are replaced.
    """
    documents = documents.drop("kept", "n_bytes", "n_removed", "n_spans")
    key = F.xxhash64("doc_id", "text")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID))
    texts = documents.select(key.alias("row"), doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    settled = materialize(settle_runs(find_runs(texts, length)), "runs")
    whole = settled.filter("covered").select("row", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    single = settle_windows(settled.filter("NOT covered"), texts, length)
    spans = whole.unionByName(single).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, as each is held here as text, bytes and what remains.
        for batch in (batch.slice(top, 1024) for batch in batches for top in range(0, batch.num_rows, 1024)):
            results = []
            for text, spans in zip(batch["text"].to_pylist(), batch["_spans"], strict=True):
                data, kept, done, removed, count = (text or "").encode(), [], 0, 0, 0
                if spans.is_valid:
                    for a, b in zip(*(spans.values.field(x).to_pylist() for x in ("start", "end")), strict=True):
                        if a > done or not count:
                            kept.append(data[done:a])
                            count += 1
                            done = a
                        if b > done:
                            removed += b - done
                            done = b
                kept.append(data[done:])
                results.append((b"".join(kept), len(data), removed, count))
            columns = [pa.array(list(x), kind) for x, kind in zip(zip(*results, strict=True), (pa.binary(), *[pa.int64()] * 3), strict=False)]
            if results:
                names = [x for x in batch.schema.names if x != "_spans"]
                yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), *columns], [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    joined = documents.withColumn("_row", key).join(spans.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInArrow(cut, f"{fields}, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document, and a digest of what remains."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
