"""Text scores against a direct computation of the tree on a few made-up texts."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from hearth.llm.context_trees import DEPTH, score_texts

TEXTS = [
    (1, "the cat sat on the mat", True), (2, "The cat  sat\n", True), (2, "The cat  sat\n", True), (3, None, True),
    (4, "", False), (5, "a cat in the hat", False), (6, "ß € xyz", False), (7, "the the the", True), (None, "the mat", True),
]


def coded(text):
    """The bytes of a text, each with its context and its bits."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    data = bytes(DEPTH) + " ".join([*words, ""]).encode() + b"\n"
    for i in range(DEPTH, len(data)):
        yield data[i - DEPTH : i], f"{data[i]:08b}"


def direct_scores(rows):
    counts, children = defaultdict(Counter), defaultdict(set)
    for _, text, training in rows:
        for context, bits in coded(text) if training else ():
            for k, bit in enumerate(bits):
                for depth in range(DEPTH + 1):
                    node = context[DEPTH - depth :], bits[:k]
                    counts[node][bit] += 1
                    if depth < DEPTH:
                        children[node].add((context[DEPTH - depth - 1 :], bits[:k]))

    def own(node):
        zeros, ones = counts[node]["0"], counts[node]["1"]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    @cache
    def mixed(node):
        if len(node[0]) == DEPTH:
            return own(node)
        return math.log(0.5 * math.exp(own(node)) + 0.5 * math.exp(sum(map(mixed, children[node]))))

    def chance(context, before, bit):
        result = None
        for depth in range(DEPTH, -1, -1):
            node = context[DEPTH - depth :], before
            if node in counts:
                here = (counts[node][bit] + 0.5) / (sum(counts[node].values()) + 1)
                share = 1 if result is None else 0.5 * math.exp(own(node) - mixed(node))
                result = share * here + (1 - share) * (result or 0)
        return 0.5 if result is None else result

    return [sum(math.log10(chance(c, bits[:k], b)) for c, bits in coded(text) for k, b in enumerate(bits)) for _, text, _ in rows]


@pytest.mark.parametrize("shared", [0, 20, 10_000])
def test_scores_match_a_direct_computation(spark, shared):
    documents = spark.createDataFrame(TEXTS, "doc_id long, text string, training boolean").withColumn("score", F.lit("kept out"))
    found = sorted((str(r.doc_id), r.n_tokens, r.score) for r in score_texts(documents, F.col("training"), shared, shared).collect())
    tokens = [len((text or "").split()) + 1 for _, text, _ in TEXTS]
    expected = sorted((str(row[0]), n, score) for row, n, score in zip(TEXTS, tokens, direct_scores(TEXTS), strict=True))
    assert [row[:2] for row in found] == [row[:2] for row in expected]
    assert [row[2] for row in found] == pytest.approx([row[2] for row in expected], rel=1e-7)


def test_base_score_counts_words(spark):
    documents = spark.createDataFrame(TEXTS, "doc_id long, text string, training boolean")
    counts = Counter(w for _, text, training in TEXTS if training for w in [*(text or "").lower().split(), ""])
    total = sum(counts.values())
    for shared in (0, 10_000):
        for r in score_texts(documents, F.col("training"), shared, shared).filter("doc_id in (5, 6)").collect():
            words = [*dict((i, t) for i, t, _ in TEXTS)[r.doc_id].split(), ""]
            assert (r.train_tokens, r.n_known) == (total, sum(w in counts for w in words))
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))


def test_empty_tables_and_no_training(spark):
    documents = spark.createDataFrame(TEXTS, "doc_id long, text string, training boolean")
    assert score_texts(documents.limit(0), F.col("training")).count() == 0
    untrained = score_texts(documents.filter("doc_id = 4"), F.lit(False)).first()
    assert (untrained.n_known, untrained.train_tokens) == (0, 0) and untrained.score == pytest.approx(8 * math.log10(0.5))
