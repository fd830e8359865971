"""Comparison of repeated windows a few runs at a time."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hearth.llm.repeated_windows import SeenHashes, remove_repeats, whole_groups


def test_windows_are_compared_in_small_tables():
    keys = [(a, d) for a in range(4) for d in range(5) for _ in range(1 + a * d)]
    columns = [pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)]
    batch = pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id"])
    tables = list(whole_groups(iter([batch.slice(0, 7), batch.slice(7, 0), batch.slice(7)]), ["anchor", "doc_id"], 3))
    found = [list(zip(*(t[x].to_pylist() for x in ("anchor", "doc_id")))) for t in tables]
    assert [k for part in found for k in part] == keys and max(map(len, found)) <= 1 + 3 * 4 + 3
    assert all(a[-1] != b[0] for a, b in zip(found, found[1:]))
    seen = SeenHashes()
    for k in range(20):
        seen.add(np.arange(k, 400, 20, dtype=np.uint64) if k % 2 else np.zeros(0, np.uint64))
    assert (seen.holds(np.arange(500, dtype=np.uint64)) == [k % 2 == 1 and k < 400 for k in range(500)]).all()


def test_a_passage_with_ever_new_neighbours_is_compared_across_tables(spark):
    """Made-up texts: 9,000 of them hold one passage, and every third text its longer form."""
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    passage, longer = letters(60), letters(60)
    texts = [(i, letters(60) + passage + (longer if i % 3 == 0 else letters(60))) for i in range(9000)]
    found = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(40)).collect()
    first, expected = {}, {}
    for i, text in texts:
        late = [k for k in range(len(text) - 99) if first.setdefault(text[k : k + 100], i) < i]
        expected[i] = late[-1] + 100 - late[0] if late else 0
    assert {r.doc_id: r.n_removed for r in found} == expected and sum(map(bool, expected.values())) == 2999
