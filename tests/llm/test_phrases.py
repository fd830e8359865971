"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from hearth.llm.phrases import PhraseTrie, mine_phrases


def mined(rows, least, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    phrases = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inner = {(p[0], *p[i:j]) for p, n in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and n >= counts[p[0], *p[i:j]]}
    ranked = defaultdict(list)
    for p, a in phrases.items():
        if p not in inner:
            n, cuts = words[p[0]], [(counts[p[:k]], counts[p[0], *p[k:]]) for k in range(2, len(p))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r, n))
    return [(lang, i, p.decode(), -a, l, r, n, -s) for lang, found in ranked.items() for i, (s, a, p, l, r, n) in enumerate(sorted(found)[:top], 1)]


def test_phrases_match_a_full_count(spark):
    pick = random.Random(5)
    words = ["new", "York", "CITY", "é", "of", "the", "a b", "x-y"]
    text = lambda: "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(pick.randrange(60)))
    rows = [(pick.choice(["en", "fr", None, "und"]), text()) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " . "), ("de", "go " * 20_000), *rows[:20]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, rank int")
    for least, top in ((4, 50), (20, 1000)):
        found = mine_phrases(table, top=top, least=least).collect()
        assert sorted(map(tuple, found)) == sorted(mined(rows, least, top))
    assert mine_phrases(table.limit(0)).count() == 0


def test_trie_keeps_counts_through_bursts_and_spills():
    pick, counts, spilled = random.Random(2), Counter(), Counter()
    trie = PhraseTrie(burst=3, most=40)
    for _ in range(3000):
        phrase = [pick.randrange(4) for _ in range(pick.randint(1, 5))]
        trie.names.update((i, "abcd"[i]) for i in phrase)
        trie.add(phrase, 2)
        counts[" ".join("abcd"[i] for i in phrase)] += 2
        if trie.is_full():
            for run in trie.spill(20):
                assert run == sorted(run)
                spilled.update(dict(run))
    for run in trie.spill():
        spilled.update(dict(run))
    assert spilled == counts
