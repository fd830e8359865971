"""Proximity matches of benchmark passages against a direct search over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from hearth.llm.decontamination import find_near_passages


def near_pairs(documents, items, width, distance):
    words = {key: (text or "").lower().split() for key, text in documents}
    counts = Counter(w for key, _ in documents for w in words[key])
    pairs = set()
    for item, text in items:
        test = (text or "").lower().split()
        for start in range(max(len(test) - width, 0) + 1 if test else 0):
            rare = set(sorted(set(test[start : start + width]), key=lambda w: (counts[w], w))[:2])
            pairs |= {(key, item) for key, text in words.items() if any(rare <= set(text[i : i + distance]) for i in range(len(text)))}
    return pairs


def test_near_passages_are_those_of_a_direct_search(spark):
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(40)]
    text = lambda most: " ".join(pick.choices(vocabulary, range(1, 41), k=pick.randrange(most)))
    documents = [(i, text(60)) for i in range(60)] + [(60, None), (61, ""), (62, "W1 " * 3000 + "w2")]
    items = [(f"i{i}", text(14)) for i in range(12)] + [("none", None), ("one", "w5"), ("unseen", "w5 nowhere")]
    table = lambda rows, key: spark.createDataFrame(rows, f"{key}, text string")
    documents += documents[:5]
    found = find_near_passages(table(documents, "doc_id long"), table(items + items[:2], "item_id string"), 5, 4)
    pairs = [tuple(r) for r in found.collect()]
    expected = near_pairs(documents, items, 5, 4)
    assert len(pairs) == len(set(pairs)) and len(expected) > 20
    assert set(pairs) == expected


def test_no_rows_give_no_pairs(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert find_near_passages(documents, spark.createDataFrame([("a", "b c")], "item_id string, text string")).count() == 0
