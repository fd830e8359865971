"""Toxicity scores that see through obfuscated spelling.

Writers hide insults as `1d10t`, `i d i o t` or `idiooot`. Each such fragment becomes a lattice of
readings (look-alike characters swapped, separators dropped or read as word breaks, stretched letters
shortened), a Viterbi search picks the reading that a model of known words and of characters finds
likeliest, and a logistic model scores the restored words. Spark counts words, characters and signs
over all labelled rows and fits the logistic model on all of them; every document is then scored
whole, inside the task that read it, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

from .hashing import small_batches

THRESHOLD = 0.3
#: Words that the decoder knows by name, the most frequent ones; it reads rarer ones by their characters.
KNOWN_WORDS = 50_000
#: Character triples that it keeps, most frequent first; alphabets have far fewer.
KNOWN_TRIPLES = 200_000
#: Signs that the classifier weighs, and toxic texts that must show one.
SIGNS_KEPT, LEAST_TOXIC = 400, 4
#: Weight of the penalty on the classifier's weights.
PENALTY = 0.3
#: Counted signs that a task holds before it passes them on.
_MOST_HELD = 100_000
#: Most labelled rows whose labels are sent to all executors; with more, texts are shuffled to their labels.
MOST_BROADCAST_LABELS = 2_000_000

#: Letters that a look-alike character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SWAP_COST = 1.0
#: Added to a word that no text of the sample has.
NEW_WORD_COST = 2.0
#: Longer fragments hardly repeat, so their readings aren't kept.
_KEPT_LENGTH = 80
_MARKS = " .,;:!?\"'()[]{}<>*#$%&|=~`^/\\-_+"
_SPACED = re.compile(r" \w \w \w \w(?: \w)*(?!\w)")
_NUMBER = re.compile(r"[\d.,:/+\-$€%]*")
_RUN = re.compile(r"(.)\1*", re.DOTALL)
_TRIPLES = [3 * letter for letter in "abcdefghijklmnopqrstuvwxyz"]
_STEMS = range(4, 8)


def fragments(text: str) -> tuple[set[str], set[str]]:
    """Distinct plain words of a text, and the fragments that may hide words, whatever their length.

    Plain numbers, dates and prices hide none.
    """
    text = text.lower()
    words, hidden = set(), set()
    single = 0
    for token in set(text.split()):
        word = token.strip(_MARKS)
        if word.isalpha():
            words.add(word)
            single += len(word) == 1
        elif not _NUMBER.fullmatch(word):
            hidden.add(token)
    for letters in _TRIPLES:
        if letters in text:
            hidden.update(word for word in words if letters in word)
    if single >= 3:
        hidden.update(m[0] for m in _SPACED.finditer(" " + text))
    return words, hidden


class Decoder:
    """Restores hidden words with a Viterbi search over known words and a character trigram model."""

    def __init__(self, words: Iterable[str] | dict[str, int], triples: dict[str, int] | None = None, total: int | None = None):
        """Learn from words or their counts; one that comes more often is a likelier reading.

        Where `words` are only the frequent ones, `triples` counts the character triples of all
        distinct words, each with two blanks before it and one after it, and `total` all words.
        """
        counts = Counter(words)
        if triples is None:
            triples = Counter(f"  {word} "[i : i + 3] for word in counts for i in range(len(word) + 1))
        pairs = Counter()
        for triple, n in triples.items():
            pairs[triple[:2]] += n
        self.cost = {t: -math.log((n + 0.05) / (pairs[t[:2]] + 2.0)) for t, n in triples.items()}
        self.unseen = {p: -math.log(0.05 / (n + 2.0)) for p, n in pairs.items()}
        total = total or sum(counts.values())
        self.known = {"  " + word: math.log(total / n) for word, n in counts.items()}
        self.starts = {word[:i] for word in self.known for i in range(2, len(word) + 1)}

    def step(self, state: str, letter: str) -> float:
        return self.cost.get(state + letter) or self.unseen.get(state, 4.0)

    def _ended(self, state: str, cost: float, begun: float) -> float:
        """Cost after the word of a state ends there."""
        if state == "  ":
            return cost
        new = cost + self.step(state[-2:], " ") + NEW_WORD_COST
        return min(new, begun + self.known[state]) if state in self.known else new

    def restore(self, fragment: str) -> str:
        """The likeliest reading, words parted by spaces; letters that need no change stay as they are.

        A state is two blanks and the word so far while a known word starts so, else `?` and the last
        two letters. It holds its cost, the cost without the letters of its word, and what was read.
        """
        best: dict[str, tuple[float, float, tuple]] = {"  ": (0.0, 0.0, ())}
        for run in _RUN.finditer(fragment.strip(" .,;:?\"'()")):
            sign, length = run[1], len(run[0])
            readings = [(sign, 0.0)] if sign.isalpha() else [(x, SWAP_COST) for x in LOOKALIKES.get(sign, "")]
            options = [(x * n, c) for x, c in readings for n in ((1, 2) if length > 2 else (length,))]
            reached: dict[str, tuple[float, float, tuple]] = {}
            if not sign.isalnum():
                reached.update(best)
                ends = ((self._ended(state, cost, begun), read) for state, (cost, begun, read) in best.items())
                cost, read = min(ends, key=lambda end: end[0])
                if "  " not in reached or cost < reached["  "][0]:
                    reached["  "] = cost, cost, (read, " ")
            for state, (cost, begun, read) in best.items():
                for letters, extra in options:
                    now, total = state, cost + extra
                    for letter in letters:
                        total += self.step(now[-2:], letter)
                        now += letter
                        if now not in self.starts:
                            now = "?" + now[-2:]
                    if now not in reached or total < reached[now][0]:
                        reached[now] = total, begun + extra, (read, letters)
            best = reached or best
        read = min(((self._ended(state, cost, begun), read) for state, (cost, begun, read) in best.items()), key=lambda end: end[0])[1]
        parts = []
        while read:
            read, letters = read
            parts.append(letters)
        return "".join(reversed(parts)).strip()


def signs(words: Iterable[str]) -> Iterator[str]:
    """What the classifier looks at: whole words and their stems."""
    for word in words:
        yield word + " "
        for n in _STEMS:
            if len(word) >= n:
                yield word[:n]


class ToxicityModel:
    """Logistic regression over counts of words and stems that tell the classes apart."""

    def __init__(self, decoder: Decoder, weights: dict[str, float], bias: float, length_weight: float):
        self.decoder, self.weights, self.bias, self.length_weight = decoder, weights, bias, length_weight
        self.heads = {sign.rstrip()[:4] for sign in weights}
        self.restore = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"restore": None}

    @classmethod
    def constant(cls, decoder: Decoder, toxic: int, rows: int) -> ToxicityModel:
        """A model that gives every text the share of toxic ones."""
        rate = (toxic + 0.5) / (rows + 1) if rows else 0.01
        return cls(decoder, {}, math.log(rate / (1 - rate)), 0.0)

    @classmethod
    def fit(cls, rows: list[tuple[Iterable[str], Iterable[str], int]], signs_kept: int = SIGNS_KEPT) -> ToxicityModel:
        """Fit on (words, hidden fragments, label) in memory; `fit_toxicity` does the same for tables.

        Without both classes the score is constant.
        """
        decoder = Decoder(word for words, _, _ in rows for word in words)
        label = np.array([y for _, _, y in rows], float)
        if not 0 < label.sum() < len(label):
            return cls.constant(decoder, int(label.sum()), len(label))

        restore = lru_cache(50_000)(decoder.restore)

        def read(row: tuple[Iterable[str], Iterable[str], int]) -> set[str]:
            return {*row[0], *(word for hidden in row[1] for word in restore(hidden).split())}

        # Only signs that several toxic texts show are counted in the others, so few are held.
        toxic, clean = Counter(), Counter()
        for row in rows:
            if row[2]:
                toxic.update(set(signs(read(row))))
        toxic = {s: n for s, n in toxic.items() if n >= LEAST_TOXIC}
        for row in rows:
            if not row[2]:
                clean.update(s for s in set(signs(read(row))) if s in toxic)
        t, c = label.sum(), len(label) - label.sum()
        gain = {s: n / t - clean[s] / c for s, n in toxic.items() if n / t > 3 * clean[s] / c}
        kept = sorted(gain, key=lambda s: (-gain[s], s))[:signs_kept]
        column = {s: i for i, s in enumerate(kept)}
        x = np.zeros((len(rows), len(kept) + 1), np.float32)
        for i, row in enumerate(rows):
            for s, n in Counter(s for s in signs(read(row)) if s in column).items():
                x[i, column[s]] = math.log1p(n)
            x[i, -1] = math.log1p(len(row[0])) - 5
        weights, bias = _logistic(x, label)
        return cls(decoder, dict(zip(kept, map(float, weights), strict=False)), bias, float(weights[-1]))

    def read(self, words: Iterable[str], hidden: Iterable[str]) -> set[str]:
        """The plain words of a text and those that its other fragments hide."""
        if self.restore is None:
            self.restore = lru_cache(50_000)(self.decoder.restore)
        found = set(words)
        for fragment in hidden:
            restore = self.restore if len(fragment) <= _KEPT_LENGTH else self.decoder.restore
            found.update(restore(fragment).split())
        return found

    def found_signs(self, words: Iterable[str]) -> Counter:
        """How many of the words show each sign that the model weighs."""
        weights, heads = self.weights, self.heads
        return Counter(s for s in signs(word for word in words if word[:4] in heads) if s in weights)

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        words, hidden = fragments(text)
        z = self.bias + self.length_weight * (math.log1p(len(words)) - 5)
        z += sum(self.weights[s] * math.log1p(n) for s, n in self.found_signs(self.read(words, hidden)).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 150) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the penalised log loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-2:] = 0.001
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        probe = x.T @ (x @ probe)
        size = float(np.linalg.norm(probe))
        probe /= size
    rate = 1 / (size / 4 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        moved = ahead - rate * (x.T @ (p - y).astype(np.float32) + shrink * ahead)
        ahead = moved + k / (k + 3) * (moved - w)
        w = moved
    return w[:-1], float(w[-1])


def crc_of_id(doc_id: Column) -> Column:
    """crc32 of an id written as text, the key that splits rows into folds."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def _labelled_words(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, words, hidden): the fragments of every labelled text, parted by spaces and by line feeds."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter("label IN (0, 1)")
    labels = materialize(labels.dropna().distinct(), "labels")
    if labels.count() <= MOST_BROADCAST_LABELS:
        labels = F.broadcast(labels)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            parts = [fragments(text or "") for text in batch["text"].to_pylist()]
            words, hidden = (pa.array([sign.join(p[k]) for p in parts], pa.string()) for k, sign in enumerate(" \n"))
            yield pa.RecordBatch.from_arrays([batch["label"], words, hidden], ["label", "words", "hidden"])

    rows = documents.select("doc_id", "text").join(labels, "doc_id").select("label", "text")
    return materialize(rows.mapInArrow(split, "label int, words string, hidden string"), "labelled-words")


def _fit_decoder(rows: DataFrame) -> Decoder:
    """Count the words of all rows, and the characters of all distinct words."""
    words = rows.select(F.explode(F.split("words", " ")).alias("word")).filter("word <> ''")
    words = materialize(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    known = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    padded = F.concat(F.lit("  "), "word", F.lit(" "))
    places = F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    triples = words.select(padded.alias("padded"), places.alias("at")).groupBy(F.expr("substring(padded, at, 3)").alias("triple")).count()
    triples = triples.orderBy(F.desc("count"), "triple").limit(KNOWN_TRIPLES).collect()
    return Decoder(dict(map(tuple, known)), dict(map(tuple, triples)), words.agg(F.sum("n")).first()[0])


def _telling_signs(rows: DataFrame, reader: ToxicityModel, toxic: int, clean: int) -> list[str]:
    """The signs whose share of toxic texts exceeds that of the others most, and more than three times."""
    shared = rows.sparkSession.sparkContext.broadcast(reader)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            for label, counts in enumerate(held):
                columns = [pa.array(list(counts), pa.string()), pa.array([label] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["sign", "label", "n"])
                counts.clear()

        for batch in small_batches(batches, 256):
            for label, words, hidden in zip(*(batch[x].to_pylist() for x in ("label", "words", "hidden")), strict=True):
                held[label].update(set(signs(shared.value.read(words.split(), filter(None, hidden.split("\n"))))))
                if len(held[0]) + len(held[1]) > _MOST_HELD:
                    yield from counted()
        yield from counted()

    share = [F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)) for y in (0, 1)]
    found = rows.mapInArrow(count, "sign string, label int, n long").groupBy("sign").agg(share[0].alias("clean"), share[1].alias("toxic"))
    gain = F.col("toxic") / toxic - F.col("clean") / clean
    found = found.filter((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") / toxic > 3 * F.col("clean") / clean))
    return [r.sign for r in found.orderBy(gain.desc(), "sign").limit(SIGNS_KEPT).collect()]


def _fit_weights(rows: DataFrame, reader: ToxicityModel, kept: list[str]) -> tuple[np.ndarray, float]:
    """Weights of the signs and of the text's length, and the bias, from a logistic regression over all rows.

    Texts with the same signs and length are one row with a weight, which leaves few of them.
    """
    # Imported here, as tasks that only score texts would hold it in memory for nothing.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import SparseVector, VectorUDT

    shared = rows.sparkSession.sparkContext.broadcast(reader)
    column = {s: i for i, s in enumerate(kept)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            lengths, found = [], []
            for words, hidden in zip(*(batch[x].to_pylist() for x in ("words", "hidden")), strict=True):
                words = words.split()
                signs_of = shared.value.found_signs(shared.value.read(words, filter(None, hidden.split("\n"))))
                lengths.append(len(words))
                found.append([x for s in sorted(signs_of, key=column.get) for x in (column[s], signs_of[s])])
            columns = [batch["label"], pa.array(lengths, pa.int32()), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "length", "found"])

    @F.udf(VectorUDT())
    def vector(length, found):
        values = [*(math.log1p(n) for n in found[1::2]), math.log1p(length) - 5]
        return SparseVector(len(column) + 1, [*found[::2], len(column)], values)

    alike = rows.mapInArrow(describe, "label int, length int, found array<int>").groupBy("label", "length", "found").count()
    alike = materialize(alike.select("label", F.col("count").cast("double").alias("weight"), vector("length", "found").alias("features")), "signs")
    penalty = PENALTY / alike.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False).fit(alike)
    return model.coefficients.toArray(), float(model.intercept)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents; rows without a label or an id are left out."""
    rows = _labelled_words(documents, labels)
    counts = dict(map(tuple, rows.groupBy("label").count().collect()))
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    reader = ToxicityModel.constant(_fit_decoder(rows), toxic, toxic + clean)
    if not toxic or not clean:
        return reader
    kept = _telling_signs(rows, reader, toxic, clean)
    reader = ToxicityModel(reader.decoder, dict.fromkeys(kept, 0.0), 0.0, 0.0)
    weights, bias = _fit_weights(rows, reader, kept)
    return ToxicityModel(reader.decoder, dict(zip(kept, map(float, weights), strict=False)), bias, float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxic_score` (0 to 1) to every document; a null or empty text gets the base rate.

    All columns are kept; one already named `toxic_score` is replaced.
    """
    documents = documents.drop("toxic_score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py() or "") for text in texts], pa.float64())

    return documents.withColumn("toxic_score", score("text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning labels only from ids outside the held-out quarter."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(documents, labels.filter(crc_of_id(F.col("doc_id")) % 4 != 2))
    held_out = F.coalesce(crc_of_id(F.col("doc_id")) % 4 == 2, F.lit(False))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
