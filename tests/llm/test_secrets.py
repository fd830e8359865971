"""Secret scan against plain scanning; all credentials here are made up for the test."""

from __future__ import annotations

from itertools import combinations

import pytest

from hearth.llm.secret_scan import find_secrets, guess_cost, priced_spans

WORDS = {"sun": 1.0, "shine": 1.5, "sunshine": 2.0, "the": 0.3}


def cheapest(value):
    """Guess cost over every way to cut the value."""
    spans = {}
    for start, end, cost in priced_spans(value, WORDS):
        spans[start, end] = min(cost, spans.get((start, end), 99.0))
    costs = []
    for n in range(len(value)):
        for cuts in combinations(range(1, len(value)), n):
            parts = list(zip((0, *cuts), (*cuts, len(value))))
            if all(p in spans for p in parts):
                costs.append(sum(spans[p] for p in parts))
    return min(costs)


@pytest.mark.parametrize("value", ["sunshine12", "Sun1999", "qwerfdsa", "abababab", "xK9#qLw2", "31/12/2001", "aaaaaaa1", "a"])
def test_cost_is_the_least_over_all_cuts(value):
    assert guess_cost(value, WORDS) == pytest.approx(cheapest(value))


def test_costs_rank_values():
    assert guess_cost("sunshine1999", WORDS) < guess_cost("x7$Kq!pZ2v", WORDS)
    assert guess_cost("q" * 100_000, WORDS) < 8


def test_spans_of_odd_rows(spark):
    key = "AKIA" + "Q7" * 8
    texts = [
        f"é {key} and token = 0123456789abcdef0123",
        "the password is x7$Kq!pZ2v, keep it",
        "password: sunshine",
        "TOKEN=short secret='abcdef.ghijkl'",
        None,
        "",
        "the password is x7$Kq!pZ2v, keep it",
        "sunshine " * 50_000 + "pwd: x7$Kq!pZ2v",
    ]
    # A column named like a result must not matter.
    rows = spark.createDataFrame([(i % 6, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = sorted(map(tuple, find_secrets(rows).collect()), key=str)
    long = 9 * 50_000
    expected = [
        (0, "access:2:22,assign:27:55,hex:35:55", "access:2:22,assign:27:55,hex:35:55"),
        (1, "", "guess:4:26"),
        (2, "", ""),
        (3, "assign:12:33", "assign:12:33"),
        (4, "", ""),
        (5, "", ""),
        (0, "", "guess:4:26"),
        (1, "", f"guess:{long}:{long + 15}"),
    ]
    assert found == sorted(expected, key=str)
    assert find_secrets(rows.limit(0)).count() == 0
