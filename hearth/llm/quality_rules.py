"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

Every statistic is a Spark expression over one row, so a document is measured where it is read and
no rows move. Sequential covering then grows one rule at a time on a bounded sample of labelled
statistics, prunes it on rows held back from growing, and emits the list as one CASE expression
that anyone can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled rows whose statistics are fetched to learn the rules.
SAMPLE_ROWS = 6000
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BREAK = "[ \\t-\\r]+"


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules read, over whole texts; a null text counts as empty.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside five-word windows that occur twice or more), besides n_capitals. Columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(_SPACE))
    words = F.when(trimmed != "", F.split(trimmed, _WORD_BREAK)).otherwise(F.array().cast("array<string>"))
    measured = documents.withColumn("_words", words).withColumn("n_words", F.size("_words").cast("long"))
    measured = measured.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words")
    firsts = F.slice("_hashes", 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int"))
    windows = F.transform(firsts, lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW))))
    measured = measured.withColumn("_windows", windows).drop("_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    measured = measured.withColumn("_placed", F.when(repeats, F.sort_array(placed))).drop("_windows")
    twice = F.filter(
        "_placed", lambda x, k: x.h.eqNullSafe(F.get("_placed", k - 1).h) | x.h.eqNullSafe(F.get("_placed", k + 1).h)
    )
    measured = measured.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x.i))).drop("_placed")
    # A repeated window adds its words up to the start of the next one.
    covers = F.transform("_starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW))))
    covered = F.aggregate(covers, F.lit(0), lambda a, b: a + b)
    measured = measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")
    has_word = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    measured = measured.withColumn("_lines", has_word).withColumn("_bare", F.translate(text, _SPACE, ""))
    measured = measured.withColumn("word_chars", F.length("_bare").cast("long"))
    return (
        measured.withColumn("n_symbols", F.col("word_chars") - F.length(F.translate("_bare", SYMBOLS, "")))
        .withColumn("n_capitals", F.col("word_chars") - F.length(F.translate("_bare", _CAPITALS, "")))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_lines", "_bare")
    )


def rule_features() -> dict[str, Column]:
    """The ratios that thresholds are learned on, as expressions over the statistics."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "capital_share": F.col("n_capitals") / letters,
        "dup_lines": F.col("n_dup_lines").cast("double"),
        "repeat_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Rule:
    """Reject a document if every (feature, is_above, threshold) condition holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, features: dict[str, Column]) -> Column:
        return reduce(and_, (features[f] >= t if above else features[f] < t for f, above, t in self.conditions))

    def covers(self, row: dict[str, float]) -> bool:
        return all((row[f] >= t) == above for f, above, t in self.conditions)


def learn_rules(rows: list[dict[str, float]], bad: list[bool], most: int = 12, precision: float = 0.8) -> list[Rule]:
    """Sequential covering: grow a conjunction by information gain, prune it on held-back rows,
    keep it if it is precise there, drop what it covers, and go on.

    Every third row is held back from growing. No bad rows, or none separable, gives no rules.
    """
    names = sorted(rows[0]) if rows else []
    grow = [(r, b) for i, (r, b) in enumerate(zip(rows, bad, strict=True)) if i % 3]
    prune = [(r, b) for i, (r, b) in enumerate(zip(rows, bad, strict=True)) if not i % 3]
    rules: list[Rule] = []
    while len(rules) < most and any(b for _, b in grow):
        conditions: list[tuple[str, bool, float]] = []
        covered = grow
        while any(not b for _, b in covered) and len(conditions) < 4:
            best = _best_condition(covered, names)
            if best is None:
                break
            conditions.append(best)
            covered = [(r, b) for r, b in covered if Rule((best,)).covers(r)]
        if not conditions:
            break
        rule = max((Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)), key=lambda r: _worth(r, prune))
        hit = [b for r, b in prune if rule.covers(r)]
        if len(hit) < 3 or sum(hit) < precision * len(hit):
            break
        rules.append(rule)
        grow, prune = ([(r, b) for r, b in part if not rule.covers(r)] for part in (grow, prune))
    return rules


def _worth(rule: Rule, rows: list[tuple[dict[str, float], bool]]) -> float:
    hit = [b for r, b in rows if rule.covers(r)]
    return (2 * sum(hit) - len(hit)) / (len(hit) + 2)


def _best_condition(rows: list[tuple[dict[str, float], bool]], names: list[str]) -> tuple[str, bool, float] | None:
    """The threshold whose side gains most information about bad rows."""
    total, wrong = len(rows), sum(b for _, b in rows)
    base = log2((wrong + 1e-9) / total)
    best, gain = None, 1e-6
    for name in names:
        order = sorted((r[name], b) for r, b in rows)
        below = 0
        for i in range(1, total):
            below += order[i - 1][1]
            if order[i][0] == order[i - 1][0]:
                continue
            for above, hit, size in ((True, wrong - below, total - i), (False, below, i)):
                if hit and size < total and (now := hit * (log2(hit / size) - base)) > gain:
                    best, gain = (name, above, (order[i][0] + order[i - 1][0]) / 2), now
    return best


def fit_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from at most `sample_rows` labelled documents, chosen by a hash of their ids."""
    chosen = labels.select("doc_id", F.col("quality").alias("_label")).dropna().distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(sample_rows)
    sample = text_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    features = rule_features()
    rows = sorted(tuple(r) for r in sample.select("doc_id", "_label", *(c.alias(n) for n, c in features.items())).collect())
    return learn_rules([dict(zip(features, r[2:], strict=True)) for r in rows], [r[1] == 0 for r in rows])


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one CASE expression: the first rule that holds rejects, else keep."""
    features = rule_features()
    decision = reduce(lambda case, rule: case.when(rule.column(features), False), rules, F.when(F.lit(False), False))
    return decision.otherwise(True)


def quality_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, the fixed base rule, and the learned verdict."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rules = fit_rules(documents, spark.read.parquet(f"{root}/labels.parquet"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return text_statistics(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(rules)).alias("kept"),
    )
