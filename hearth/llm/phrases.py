"""Find phrases whose words stand together far more often than chance would put them there.

A phrase is only as frequent as the pairs of neighbours in it. So hashes are counted first: those of
words and pairs, then those of longer phrases made of frequent pairs. The frequent ones become a bit
map of fixed size, which can pass a rare phrase but never misses a frequent one. Phrases that pass are
counted exactly, in a trie on word ids whose containers are hash tables that burst into a level of
their own when they grow. A full trie spills its largest subtrees as sorted runs, and the runs of each
prefix are added up in one partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

from .hashing import FOLDED, MULTIPLIER, RangeHash, mix, text_slices

MOST_WORDS, LEAST_COUNT, TOP = 5, 100, 2000
#: Bits of the map of frequent words and pairs, 2 to this power: 32 MB, whatever the input.
MAP_BITS = 28
#: Entries at which a container bursts, and entries that a trie holds before it spills.
BURST, TRIE_ENTRIES = 2000, 300_000
_RUN_BYTES = 2 << 20
#: Keys that a task holds before it writes a run, and text for each part that runs are cut into.
_KEYS_HELD, _PART_BYTES = 2_000_000, 16 << 20
#: Marks a node of a trie, and counts the phrase that ends there.
_ENDS_HERE = None
_NO_LANG = "und"
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANKS = _BREAKS.copy()
_BLANKS[[0x20, 0x09]] = True
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class WordRun:
    """Words of a run of texts in one language: their bytes, hashes, and which have a next word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: str):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~_BLANKS[data]
        before = np.concatenate(([False], inside[:-1]))
        tops = offsets[:-1][np.diff(offsets) > 0]
        starts, ends = inside & ~before, before & ~inside
        starts[tops] = inside[tops]
        ends[tops] |= before[tops]
        self.data, self.start, self.end = data, np.flatnonzero(starts), np.flatnonzero(ends)
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[data])))
        text = np.searchsorted(offsets, self.start, "right")
        here, there = slice(None, -1), slice(1, None)
        self.joined = (breaks[self.end[here]] == breaks[self.start[there]]) & (text[here] == text[there])
        salt = mix(np.array([zlib.crc32(lang.encode())], np.uint64) * MULTIPLIER)
        self.word = mix(RangeHash(data, FOLDED)(self.start, self.end) + salt)
        self.pair = mix(self.word[here] * np.uint64(31) + self.word[there])

    def spell(self, word: int) -> str:
        return self.data[self.start[word] : self.end[word]].tobytes().translate(_LOWER).decode()

    def phrases(self, bits: np.ndarray | None, most_words: int, exact: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, starts, keys) of the phrases of each length whose pairs are in the bit map, if there is one.

        With `exact`, the map must also hold the phrases themselves.
        """
        linked = self.joined if bits is None else self.joined & _holds(bits, self.pair)
        keys, going = self.word, np.ones(len(self.word), bool)
        if exact:
            # A rare pair that passes by chance may hold a rare word.
            linked &= _holds(bits, self.word[1:])
        for words in range(1, most_words + 1):
            if exact:
                going &= _holds(bits, keys)
            first = np.flatnonzero(going)
            yield words, first, keys[first]
            last = len(self.word) - words
            if last <= 0:
                return
            keys = mix(keys[:last] * np.uint64(31) + self.word[words:])
            going = going[:last] & linked[words - 1 :]


def word_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, WordRun]]:
    """The batch's texts by language, in runs of whole texts."""
    langs = batch["lang"].to_pylist()
    for lang in dict.fromkeys(langs):
        own = batch["text"].filter(pa.array([x == lang for x in langs], pa.bool_()))
        for _, data, offsets in text_slices(own, _RUN_BYTES):
            if len(data):
                yield lang, WordRun(data, offsets, lang)


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run from several: its distinct keys and their total counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def count_keys(texts: DataFrame, bits: np.ndarray | None, lengths: range, least: int) -> DataFrame:
    """`key` of every phrase of the given lengths that stands at least `least` times.

    Keys travel as packed sorted runs, cut by key into parts that grow in number with the texts.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // _PART_BYTES
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def cut(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = keys % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(part[order])) + 1, len(keys))
        start = 0
        for end in ends.tolist():
            some = order[start:end]
            row = [[int(part[some[0]])], [keys[some].tobytes()], [counts[some].astype(np.uint32).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "n"])
            start = end

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for _, run in word_runs(batch):
                for words, _, found in run.phrases(shared.value, lengths[-1], False):
                    if words in lengths and len(found):
                        found, n = np.unique(found, return_counts=True)
                        keys.append(found)
                        counts.append(n)
                        held += len(found)
                if held > _KEYS_HELD:
                    yield from cut(*_add_up(keys, counts))
                    keys, counts, held = [], [], 0
        if held:
            yield from cut(*_add_up(keys, counts))

    def merge(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["keys"]]
        found, n = _add_up(keys, [np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in group["n"]])
        return pa.table({"key": found[n >= least].view(np.int64)})

    return texts.mapInArrow(hashes, "part long, keys binary, n binary").groupBy("part").applyInArrow(merge, "key long")


def map_keys(keys: DataFrame, bits: np.ndarray) -> None:
    """Set the bit of every key."""
    # Spark's bit maps count from one.
    bit = F.col("key").bitwiseAND((1 << MAP_BITS) - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    for part in parts.toLocalIterator():
        held = np.frombuffer(part.bits, np.uint8)
        bits[(part.part - 1) * len(held) : part.part * len(held)] |= held


def frequent_map(texts: DataFrame, most_words: int, least: int) -> np.ndarray:
    """Bit map, by hash, of all phrases of up to `most_words` words that stand at least `least` times."""
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    map_keys(count_keys(texts, None, range(1, 3), least), bits)
    map_keys(count_keys(texts, bits, range(3, most_words + 1), least), bits)
    return bits


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


class PhraseTrie:
    """Counts of phrases by word ids: a trie whose leaves are hash tables from the rest of a phrase.

    A table that outgrows `burst` entries becomes a node with one table for each next word.
    """

    def __init__(self, burst: int = BURST, most: int = TRIE_ENTRIES):
        self.burst, self.most = burst, most
        self._clear()

    def _clear(self) -> None:
        self.names: dict[int, str] = {}
        self.root: dict[int, dict] = {}
        self.sizes: dict[int, int] = {}
        self.entries = 0

    def add_run(self, run: WordRun, bits: np.ndarray, most_words: int) -> None:
        """Count the frequent phrases of a run."""
        for words, first, keys in run.phrases(bits, most_words, True):
            _, place, n = np.unique(keys, return_index=True, return_counts=True)
            ids = run.word[first[place][:, None] + np.arange(words)].tolist()
            if words == 1:
                self.names.update((key, run.spell(at)) for (key,), at in zip(ids, first[place].tolist(), strict=True) if key not in self.names)
            for phrase, count in zip(ids, n.tolist(), strict=True):
                self.add(phrase, count)

    def add(self, phrase: list[int], n: int) -> None:
        top, *rest = phrase
        table, rest = self.root.setdefault(top, {}), tuple(rest)
        while rest and _ENDS_HERE in table:
            table, rest = table.setdefault(rest[0], {}), rest[1:]
        key = _ENDS_HERE if _ENDS_HERE in table else rest
        held = table.get(key, 0)
        if not held:
            self.sizes[top] = self.sizes.get(top, 0) + 1
            self.entries += 1
        table[key] = held + n
        if key is rest and len(table) > self.burst:
            self._burst(table)

    def _burst(self, table: dict) -> None:
        """Turn a hash table into a node: one table for each next word, and the phrase that ends here."""
        entries = list(table.items())
        table.clear()
        table[_ENDS_HERE] = 0
        for rest, n in entries:
            if rest:
                table.setdefault(rest[0], {})[rest[1:]] = n
            else:
                table[_ENDS_HERE] = n

    def _phrases(self, table: dict, before: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        if _ENDS_HERE not in table:
            yield from ((before + rest, n) for rest, n in table.items())
            return
        for word, below in table.items():
            if word is not _ENDS_HERE:
                yield from self._phrases(below, (*before, word))
            elif below:
                yield before, below

    def is_full(self) -> bool:
        return max(self.entries, len(self.names)) > self.most

    def spill(self, keep: int = 0) -> Iterator[list[tuple[str, int]]]:
        """Sorted runs of the largest subtrees, removed until at most `keep` entries and names are left."""
        keep = keep if len(self.names) <= self.most else 0
        for top in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.entries <= keep:
                return
            found = self._phrases(self.root.pop(top), (top,))
            yield sorted((" ".join([self.names[i] for i in ids]), n) for ids, n in found)
            self.entries -= self.sizes.pop(top)
        self._clear()


def count_phrases(texts: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to `most_words` words that stands at least `least` times.

    The empty phrase counts all words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_map(texts, most_words, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        totals: dict[str, int] = {}

        def rows(lang: str, runs: Iterable[list[tuple[str, int]]]) -> Iterator[pa.RecordBatch]:
            for run in runs:
                phrases, n = zip(*run, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(phrases), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            for lang, run in word_runs(batch):
                trie = tries.setdefault(lang, PhraseTrie())
                totals[lang] = totals.get(lang, 0) + len(run.word)
                trie.add_run(run, shared.value, most_words)
                if trie.is_full():
                    yield from rows(lang, trie.spill(trie.most // 2))
        for lang, trie in tries.items():
            yield from rows(lang, trie.spill())
            yield from rows(lang, [[("", totals[lang])]])

    prefix = F.substring_index("phrase", " ", 2)
    runs = texts.mapInArrow(count, "lang string, phrase string, n long").withColumn("prefix", prefix)
    counted = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def score_phrases(counts: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """Score each phrase by its weakest cut, and drop those that never stand outside a longer one.

    A cut into first part and rest scores floor(1000 * phrase * words / (first * rest)).
    """
    total = counts.filter("phrase = ''").select("lang", F.col("n").alias("words"))
    size = F.size(F.split("phrase", " "))
    phrases = counts.withColumn("size", size).filter("size > 1")
    whole = phrases.filter(F.col("size") <= most_words)
    # A phrase as frequent as a longer one around it is as frequent as one with a single word more.
    after, ahead = F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    inner = whole.filter("size > 2").select("lang", "n", F.explode(F.array(after, ahead)).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    kept = whole.join(covered, ["lang", "phrase", "n"], "left_anti")
    cut = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cut = cut.withColumnRenamed("n", "a")
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cut = cut.join(total, "lang")
    exact = [F.col(x).cast("decimal(19,0)") for x in ("a", "words", "l", "r")]
    cut = cut.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * (exact[0] * exact[1]), "below": exact[2] * exact[3]})
    weakest = cut.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", F.col("words").alias("n"))).alias("cut")
    )
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def mine_phrases(documents: DataFrame, top: int = TOP, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a (its count), l, r, n, score.

    Texts are lower-cased (A-Z) and phrases never cross punctuation or lines. A null language is
    `und`; null, empty and wordless texts add nothing; repeated rows count each time. Ties go to the
    more frequent phrase, then to the first in byte order. Other columns aren't read.
    """
    texts = documents.select(F.coalesce("lang", F.lit(_NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    scored = score_phrases(materialize(count_phrases(texts, most_words, least), "phrases"), most_words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of every language among all documents."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
