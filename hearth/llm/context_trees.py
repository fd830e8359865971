"""Log-probabilities of texts under a context-tree weighting model of their bytes.

A text is its words, each closed by a space, and one end sign. Each byte is coded as eight binary
choices. For every choice the tree holds counts under the last 0 to 5 bytes, across words, and mixes
the Krichevsky-Trofimov estimates of all these depths by how well each coded the training texts.

The tree is as large as the corpus makes it. A gram is a byte with the five before it; Spark counts
the grams of all texts and deals them by their last two context bytes, so that each task holds whole
subtrees. Only the crown above them, at most 2^16 nodes, passes through the driver. The result is a
table with the cost of every gram. Frequent grams and words are sent to all tasks, others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

from .hashing import text_slices
from .toxicity import crc_of_id
from .words import words_of

DEPTH = 5
#: Context bytes that grams of one subtree share.
_DEALT = 2
#: Bounds on what every executor receives; rarer grams and words are joined instead.
MOST_SHARED_GRAMS, MOST_SHARED_WORDS = 1_000_000, 200_000
_RUN_OF_GRAMS, _RUN_OF_BYTES = 200_000, 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes.maketrans(_UPPER.encode(), _LOWER.encode())
_SLOT_BITS = 22


def tokens_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and the empty word that stands for its end."""
    return [*(text or "").encode().translate(_FOLD).split(), b""]


def grams_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte of the texts, with up to `DEPTH` bytes before it, as one number; and its text.

    The byte itself is lowest, the one before it next. Before a text there are zeros.
    """
    coded = [b" ".join(tokens) + b"\n" for tokens in texts]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    grams = data.copy()
    for back in range(1, DEPTH + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back]
        for place in range(back):
            earlier[starts[lengths > place] + place] = 0
        grams |= earlier << np.uint64(8 * back)
    return grams, np.repeat(np.arange(len(texts)), lengths)


def count_grams(documents: DataFrame, is_training: Column) -> DataFrame:
    """(gram, n) over all texts; n counts training texts only, so other texts' own grams have 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in text_slices(batch["text"], 2 * _RUN_OF_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                for weight, rows in ((1, part.filter(part["training"])), (0, part.filter(pc.invert(part["training"])))):
                    found, n = np.unique(grams_of(list(map(tokens_of, rows["text"].to_pylist())))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(weight * n)], ["gram", "n"])

    rows = documents.select("text", F.coalesce(is_training, F.lit(False)).alias("training"))
    return rows.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return series - sum(np.log(x + k) for k in range(8))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


class Level:
    """Nodes of one depth for one bit: their counts, and what they and all below them make of the data."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.zeros, self.ones = zeros, ones
        own = _estimate(zeros, ones)
        self.mixed = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.share = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - self.mixed)
        self.seen = zeros + ones > 0
        self.chance = (ones + 0.5) / (zeros + ones + 1)

    def predict(self, node: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Chance of a one at each node, given that of the next deeper one (nan: never seen in training)."""
        share, own = self.share[node], self.chance[node]
        mixed = np.where(np.isnan(deeper), own, share * own + (1 - share) * deeper)
        return np.where(self.seen[node], mixed, deeper)


def _nodes(grams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node that codes one bit of each gram's byte: `depth` bytes before it and its earlier bits."""
    context = (grams >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
    return context << np.uint64(8) | ((grams & np.uint64(255)) | np.uint64(256)) >> np.uint64(8 - bit)


def _bit(grams: np.ndarray, bit: int) -> np.ndarray:
    return (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1


def subtree(grams: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, Level]:
    """Mix the depths from `DEPTH` up to `_DEALT` for one bit of whole subtrees.

    Returns each gram's chance of a one (nan if training never came there), and the top nodes: the
    first gram of each and their level.
    """
    is_one, deeper, level, first = _bit(grams, bit), np.full(len(grams), np.nan), None, None
    for depth in range(DEPTH, _DEALT - 1, -1):
        _, leaders, node = np.unique(_nodes(grams, depth, bit), return_index=True, return_inverse=True)
        below = None if level is None else np.bincount(node[first], level.mixed, len(leaders))
        level = Level(np.bincount(node, counts * ~is_one, len(leaders)), np.bincount(node, counts * is_one, len(leaders)), below)
        deeper, first = level.predict(node, deeper), leaders
    return deeper, first, level


class Crown:
    """The two shallowest depths, over all subtrees."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        zeros, ones, below = (np.bincount(nodes, x, 1 << 16) for x in (zeros, ones, below))
        self.one_byte = Level(zeros, ones, below)
        zeros, ones, below = (x.reshape(256, 256).sum(0) for x in (zeros, ones, self.one_byte.mixed))
        self.no_byte = Level(zeros, ones, below)

    def log10(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's byte after the bytes before it; the grams make whole subtrees."""
        total = np.zeros(len(grams))
        for bit in range(8):
            chance = self.one_byte.predict(_nodes(grams, 1, bit).astype(np.int64), subtree(grams, counts, bit)[0])
            chance = self.no_byte.predict(_nodes(grams, 0, bit).astype(np.int64), chance)
            chance = np.where(np.isnan(chance), 0.5, chance)
            total += np.log10(np.where(_bit(grams, bit), chance, 1 - chance))
        return total


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a sorted stream of grams into runs of whole subtrees."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        grams = np.concatenate([grams, batch["gram"].to_numpy().view(np.uint64)])
        counts = np.concatenate([counts, batch["n"].to_numpy().astype(float)])
        if len(grams) >= _RUN_OF_GRAMS:
            dealt = _nodes(grams, _DEALT, 0)
            end = int(np.flatnonzero(dealt != dealt[-1])[-1]) + 1 if dealt[0] != dealt[-1] else 0
            if end:
                yield grams[:end], counts[:end]
                grams, counts = grams[end:], counts[end:]
    if len(grams):
        yield grams, counts


def price_grams(counted: DataFrame) -> DataFrame:
    """(gram, n, cost): the log10 probability of every counted gram's byte in its context."""
    near = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * _DEALT) - 1))
    dealt = counted.withColumn("near", near).repartition("near").sortWithinPartitions("near")

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _subtrees(batches):
            for bit in range(8):
                _, first, level = subtree(grams, counts, bit)
                columns = _nodes(grams[first], 1, bit).astype(np.int64), level.zeros, level.ones, level.mixed
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "zeros", "ones", "below"])

    sums = [F.sum(name).alias(name) for name in ("zeros", "ones", "below")]
    found = dealt.mapInArrow(tops, "node long, zeros double, ones double, below double").groupBy("node").agg(*sums).toArrow()
    crown = counted.sparkSession.sparkContext.broadcast(Crown(*(column.to_numpy() for column in found.columns)))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _subtrees(batches):
            columns = grams.view(np.int64), counts.astype(np.int64), crown.value.log10(grams, counts)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["gram", "n", "cost"])

    return dealt.mapInArrow(price, "gram long, n long, cost double")


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Rows with the highest `n`, by whole steps of frequency, `most` at most."""
    step = F.floor(8 * F.log2(F.col("n") + 1))
    least, held = None, 0
    for row in sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return counted.filter(step >= least if least is not None else F.lit(False))


class Prices:
    """Costs of the shared grams, found through a table of slots."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.costs, self.slots = grams[order], costs[order], None

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost of each gram, and whether it is shared (else its cost is 0)."""
        if not len(self.grams):
            return np.zeros(len(grams)), np.zeros(len(grams), bool)
        if self.slots is None:
            self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
            self.slots[self._slot(self.grams)] = np.arange(len(self.grams))
        at = self.slots[self._slot(grams)]
        known = self.grams[at] == grams
        # Grams whose slot another one took.
        others = np.flatnonzero(~known)
        at[others] = np.minimum(np.searchsorted(self.grams, grams[others]), len(self.grams) - 1)
        known[others] = self.grams[at[others]] == grams[others]
        return np.where(known, self.costs[at], 0), known


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) over all texts, with A-Z in lower case; the empty word counts the ends of texts."""
    words = words_of(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER))
    return documents.select(F.explode(F.array_append(words, F.lit(""))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def score_texts(documents: DataFrame, is_training: Column, shared_grams: int = MOST_SHARED_GRAMS, shared_words: int = MOST_SHARED_WORDS) -> DataFrame:
    """Score every text with the tree and with smoothed word frequencies, both learned from the
    rows where `is_training` holds.

    Returns doc_id, is_training, n_tokens, n_known, train_tokens, base_score and score. A null text is
    empty and consists of its end alone. Repeated rows count and are scored as often as they stand
    there; without training rows every bit costs the same. A text is held whole by one task. The two
    bounds set what is broadcast and don't change the result.
    """
    vocabulary = materialize(count_words(documents.filter(is_training)), "vocabulary")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    priced = materialize(price_grams(materialize(count_grams(documents, is_training), "grams")), "prices")
    common = most_frequent(vocabulary, shared_words).toArrow()
    grams = most_frequent(priced, shared_grams).select("gram", "cost").toArrow()
    prices = Prices(grams["gram"].to_numpy().astype(np.int64).view(np.uint64), grams["cost"].to_numpy().astype(float))
    logs = np.log10(common["n"].to_numpy().astype(float) + 1)
    shared = documents.sparkSession.sparkContext.broadcast((common["word"].cast(pa.binary()).to_pylist(), logs, prices))
    schema = "doc_id long, is_training boolean, row long, n_tokens long, n_common long, counts double, score double, words array<string>, grams array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs, prices = shared.value
        number = {word: i for i, word in enumerate(words)}.get
        for batch in batches:
            for first, _, offsets in text_slices(batch["text"], _RUN_OF_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                texts = list(map(tokens_of, part["text"].to_pylist()))
                rare, rows = [], []
                for tokens in texts:
                    at = np.fromiter(map(number, tokens, repeat(-1)), np.int64, len(tokens))
                    rare.append([tokens[i].decode() for i in np.flatnonzero(at < 0)])
                    at = at[at >= 0]
                    rows.append((len(tokens), len(at), logs[at].sum()))
                grams, owner = grams_of(texts)
                costs, known = prices.find(grams)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~known], minlength=len(texts)))])
                rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[~known].view(np.int64)))
                sums = *map(list, zip(*rows, strict=True)), np.bincount(owner, costs, len(texts))
                arrays = [part["doc_id"], part["is_training"], part["row"], *map(pa.array, sums), pa.array(rare, pa.list_(pa.string())), rest]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in schema.split(", ")])

    keyed = documents.select(F.col("doc_id").cast("long"), is_training.alias("is_training"), F.xxhash64("doc_id", "text").alias("row"), "text")
    scored = materialize(keyed.mapInArrow(score, schema), "scored")
    texts = scored.dropDuplicates(["row"])
    words = texts.select("row", F.explode("words").alias("word")).join(vocabulary, "word")
    words = words.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_counts"), F.count("*").alias("more_known"))
    grams = texts.select("row", F.explode("grams").alias("gram")).join(priced, "gram").groupBy("row").agg(F.sum("cost").alias("more_score"))
    unit = float(np.log10(size[0] + size[1] + 1))
    return scored.drop("words", "grams").join(words, "row", "left").join(grams, "row", "left").select(
        "doc_id",
        "is_training",
        "n_tokens",
        (F.col("n_common") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(size[0]).cast("long").alias("train_tokens"),
        (F.col("counts") + F.coalesce("more_counts", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, holding a seventh of them out of training."""
    held_out = F.coalesce(crc_of_id(F.col("doc_id")) % 7 == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scored.withColumn("is_training", ~F.col("is_training")).withColumnRenamed("is_training", "held_out")
