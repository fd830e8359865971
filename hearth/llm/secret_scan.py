"""Find credentials in texts: known key formats, and values that are named as secrets and hard to guess.

A value behind a word like `password` is priced by the cheapest way to guess it: cut it into common
words, dates, repeats, keyboard walks and single characters, so that the guesses needed, multiplied,
are fewest. `password: required` costs an attacker a few thousand guesses and is prose; a value that
costs a hundred million is a secret. How common a word is comes from all texts of the corpus, without
the values themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12

#: A value named as a secret, as a pattern that Spark and Python read alike.
_NAMES = r"pass(?:word|wd|phrase|code)?|pwd|(?:secret|api|access|auth|private)[\x20_-]?key|secret|token|credentials?"
CONTEXT = rf"""(?<![A-Za-z])(?:{_NAMES})["']?\x20*(?:[:=]>?|is\x20)\x20*["']?([^\s"'<>]{{3,}}[^\s"'<>.,;:!?)])"""
_CONTEXT = re.compile("(?ia)" + CONTEXT)

#: Guesses, as a power of ten, from which a value counts as a secret.
SECRET_COST = 8.0
#: Words an attacker tries: the most frequent ones of the corpus, at most this many.
DICTIONARY_WORDS = 100_000
_WORD_SIZES = range(3, 21)
_PERIODS = range(1, 9)
_RANK_STEPS = 8

_DATE = re.compile(
    r"(?=((?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01]))?))"
    r"|(?=((?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\4(?:19|20)\d\d))"
)
_YEAR_COST, _DATE_COST = log10(200), log10(200 * 366)
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {key: (row, place) for row, keys in enumerate(_KEY_ROWS) for place, key in enumerate(keys)}


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The move from one key to a neighbour of it; None if the keys don't touch."""
    if a not in _KEYS or b not in _KEYS:
        return None
    move = _KEYS[b][0] - _KEYS[a][0], _KEYS[b][1] - _KEYS[a][1]
    return move if max(map(abs, move)) == 1 else None


def priced_spans(value: str, words: dict[str, float]) -> Iterator[tuple[int, int, float]]:
    """Ways to guess parts of a value at once: (start, end, guesses as a power of ten), by end."""
    lower = value.lower()
    dates: dict[int, list[tuple[int, float]]] = {}
    for found in _DATE.finditer(value):
        text = found[1] or found[3]
        start = found.start()
        dates.setdefault(start + len(text), []).append((start, _DATE_COST if len(text) > 4 else _YEAR_COST))
        if len(text) > 4 and found[1]:
            dates.setdefault(start + 4, []).append((start, _YEAR_COST))
    walk, turns, move = 0, 0, None
    agreeing = dict.fromkeys(_PERIODS, 0)
    for end in range(1, len(value) + 1):
        yield end - 1, end, 1.0
        for size in _WORD_SIZES:
            if size > end:
                break
            cost = words.get(lower[end - size : end])
            if cost is not None:
                yield end - size, end, cost + (0.0 if value[end - size : end].islower() else log10(2))
        yield from ((start, end, cost) for start, cost in dates.get(end, ()))
        if end > 1:
            new = _step(lower[end - 2], lower[end - 1])
            if new is None:
                walk, turns = end - 1, 0
            elif new != move:
                turns += 1
            move = new
            if end - walk >= 3:
                yield walk, end, log10(len(_KEYS)) + turns * log10(8) + log10(end - walk)
        for period in _PERIODS:
            if period < end and value[end - 1] == value[end - 1 - period]:
                agreeing[period] += 1
                if agreeing[period] >= period:
                    yield end - agreeing[period], end, log10(1 + agreeing[period])
            else:
                agreeing[period] = 0


def guess_cost(value: str, words: dict[str, float]) -> float:
    """Guesses needed for a value, as a power of ten: the cheapest cut into spans, one span after another."""
    least = [0.0]
    for start, end, cost in priced_spans(value, words):
        if end == len(least):
            least.append(least[start] + cost)
        else:
            least[end] = min(least[end], least[start] + cost)
    return least[-1]


def common_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> dict[str, float]:
    """Frequent words with their cost: the power of ten of how many words are as frequent or more so.

    Words of every text are counted. Frequencies are taken in steps, and whole steps are kept while at
    most `most` words are in them.
    """
    prose = F.when(F.col("text").rlike("(?i)" + CONTEXT), F.regexp_replace("text", "(?i)" + CONTEXT, " ")).otherwise(F.col("text"))
    words = documents.select(F.explode(F.split(F.lower(prose), r"[^\p{L}]+")).alias("word"))
    words = words.filter(F.length("word").between(_WORD_SIZES[0], _WORD_SIZES[-1]))
    counted = words.groupBy("word").count().withColumn("step", F.floor(F.log2("count") * _RANK_STEPS))
    counted = materialize(counted.select("word", "step"), "words")
    ranks, total = {}, 0
    for step, size in sorted(map(tuple, counted.groupBy("step").count().collect()), reverse=True):
        total += size
        if total > most:
            break
        ranks[step] = log10(1 + total)
    if not ranks:
        return {}
    kept = counted.filter(F.col("step") >= min(ranks)).toArrow()
    return {word: ranks[step] for word, step in zip(kept["word"].to_pylist(), kept["step"].to_pylist(), strict=True)}


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every match of the known formats, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), kind, m.end()) for kind, pattern in enumerate((ACCESS, HEX), 1) for m in pattern.finditer(text)]
    return sorted(found)


def costly_values(text: str, known: list[tuple[int, int, int]], words: dict[str, float]) -> list[tuple[int, int, int]]:
    """Values named as secrets that no known format covers and that are hard to guess."""
    found = []
    starts, reach = [x[0] for x in known], list(accumulate((x[2] for x in known), max))
    for m in _CONTEXT.finditer(text):
        before = bisect_left(starts, m.end())
        covered = before > 0 and reach[before - 1] > m.start(1)
        if not covered and guess_cost(m[1], words) >= SECRET_COST:
            found.append((m.start(), 3, m.end()))
    return found


def _spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of all secrets in each whole text: doc_id, known and spans, each `kind:start:end` joined by commas.

    Spans count code points, end exclusive, and cover the name and the value. `known` holds the known
    formats only, `spans` also the values that are hard to guess (kind `guess`). Null and empty texts
    have none; each repeated row has its own result; other columns aren't read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = texts.sparkSession.sparkContext.broadcast(common_words(texts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            known, spans = [], []
            for text in batch["text"]:
                text = text.as_py()
                found = known_secrets(text)
                known.append(_spell(found))
                spans.append(_spell(sorted(found + costly_values(text, found, words))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(known, pa.string()), pa.array(spans, pa.string())], ["doc_id", "known", "spans"])

    return texts.mapInArrow(scan, "doc_id long, known string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, counted by format, with a digest of the known ones."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.size(F.regexp_extract_all("known", F.lit(f"{kind}:"), F.lit(0))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2("known", 256).alias("base_sha256"), "spans")
