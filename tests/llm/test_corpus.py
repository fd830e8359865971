"""Corpus operators against brute force, on small invented rows that include odd ones."""

from __future__ import annotations

import random
import re

import pytest

from hearth.llm import html_text
from hearth.llm.decontamination import find_contamination, folded_words
from hearth.llm.mixing import mix_sources, mix_texts
from hearth.llm.near_duplicates import link_documents
from hearth.llm.quality_rules import Rule, learn_rules, text_statistics
from hearth.llm.quotations import link_quotations
from hearth.llm.repeated_windows import remove_repeats
from hearth.llm.toxicity import Decoder, ToxicityModel, fragments

SCHEMA = "doc_id long, text string, source string, row string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near and exact copies, shared passages, null, blank and very short texts."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6)))
    base = [" ".join(word() for _ in range(n)) for n in (5, 40, 80, 200, 3)]
    near = base[3].split()
    near[90] = "changed"
    texts = [*base, base[2], " ".join(near), base[1] + "\n" + base[2] + " " + base[1], None, "", " \n ", "ß", "go " * 150]
    out = [(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in enumerate(texts)]
    return [*out, out[3], (None, base[2], "a", None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_components_match_all_pairs(documents, rows):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    least = {r: min((rows[i][0] for i, x in enumerate(root) if x == r and rows[i][0] is not None), default=None) for r in root}
    expected = [(r[0], len(s), least[root[i]]) for i, (r, s) in enumerate(zip(rows, sets))]
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in link_documents(documents).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_repeats_match_every_window(documents, rows):
    place = lambda r: -1 if r[0] is None else r[0]
    first = {}
    for r in rows:
        data = (r[1] or "").encode()
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            first[window] = min(first.get(window, (place(r), i)), (place(r), i))
    expected = []
    for r in rows:
        data = (r[1] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if first[data[i : i + 100]] < (place(r), i):
                gone[i : i + 100] = [True] * 100
        expected.append((r[0], len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    found = remove_repeats(documents)
    assert set(documents.columns) < set(found.columns)
    found = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found.collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_contamination_matches_a_scan(spark, documents, rows):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = [(1, " ".join(rows[3][1].split()[50:75])), (2, "ß"), (3, None), (4, rows[1][1].upper().replace("É", "é"))]
    windows = [(i, w[k : k + 10]) for i, t in items for w in [words(t)] for k in range(max(1, len(w) - 9) if w else 0)]
    expected = []
    for r in rows:
        own, hit, ids = words(r[1]), set(), set()
        for i, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    ids.add(i)
        expected.append((r[0], len(own), len(hit), len(ids)))
    found = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in found))) == sorted(map(str, expected))
    assert spark.createDataFrame([("A1-É b",)], "text string").select(folded_words("text")).first()[0] == ["a1", "É", "b"]


def test_mix_meets_targets(spark):
    documents = spark.createDataFrame([(i, "w " * (50 + i), "abc"[i % 3]) for i in range(120)], "doc_id long, text string, source string")
    found = mix_sources(documents, block_words=16).toPandas()
    assert len(found) == 120 and (found.taken <= 3 * found["size"]).all()
    total = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((total.taken / total.target - 1).abs() < 0.02).all()
    assert total.target.sum() == pytest.approx(found["size"].sum())


def test_mix_holds_the_text_of_its_sources(spark):
    texts = [(i, " ".join(f"{i}.{k}" for k in range(i % 7 * 9)), ("a", "b", None)[i % 3]) for i in range(90)]
    documents = spark.createDataFrame([*texts, texts[5], (None, "no id", "a")], "doc_id long, text string, source string")
    mixed = mix_texts(documents, block_words=16).collect()
    source = {word: s for _, text, s in [*texts, (None, "no id", "a")] for word in text.split()}
    assert all(source[word] == r.source for r in mixed for word in r.text.split())
    assert sorted(r.slot for r in mixed if r.shard == 0) == list(range(sum(r.shard == 0 for r in mixed)))
    blocks = {(r.source, r.block): r.text.split() for r in mixed}
    short = [key for key, words in blocks.items() if len(words) != 16]
    assert all(block == max(b for s, b in blocks if s == name) for name, block in short)
    # A source that is taken once or more stands in the mix whole, its repeated row twice.
    counts = mix_sources(documents, block_words=16).collect()
    assert len(counts) == 92 and sum(r.taken for r in counts) == sum(len(r.text.split()) for r in mixed)
    whole = {r.source for r in counts if r.target >= r.source_size}
    for name in whole:
        held = sorted(word for (s, _), words in blocks.items() if s == name for word in words)
        assert held == sorted(word for r in documents.collect() if r.source == name for word in r.text.split())
    assert whole


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert link_documents(none).count() == remove_repeats(none).count() == mix_sources(none).count() == mix_texts(none).count() == 0
    assert find_contamination(none, items).count() == 0


def test_statistics_and_rules(documents, rows):
    found = {(r.doc_id, r.text): r for r in text_statistics(documents).collect()}
    assert found[12, "go " * 150].n_repeat_words == 150 and found[8, None].n_words == 0
    samples = [{"x": float(i), "y": float(i % 7)} for i in range(90)]
    rules = learn_rules(samples, [r["x"] >= 60 for r in samples])
    assert rules == [Rule((("x", True, 59.5),))] or all(r.covers({"x": 80.0, "y": 0.0}) for r in rules[:1])
    assert learn_rules([], []) == []


def test_hidden_insults_are_restored():
    # Made-up examples of obfuscated spelling.
    decoder = Decoder(["idiot", "moron", "there", "other", "ridden", "motor"])
    assert [decoder.restore(x) for x in ("1d10t", "i d i o t", "idiooot", "m.o.r.o.n")] == ["idiot", "idiot", "idiot", "moron"]
    rows = [(*fragments(f"some {'idiot' if i % 2 else 'kind'} text {i}"), i % 2) for i in range(40)]
    model = ToxicityModel.fit(rows)
    assert model.score("an 1d10t here") > 0.5 > model.score("a kind one") and 0 <= model.score("") <= 1


def test_insults_are_found_beside_other_words_and_in_long_fragments():
    # Made-up examples of obfuscated spelling.
    plain = ["you", "are", "a", "an", "kind", "some", "text", "there", "amount", "i", "motor"]
    decoder = Decoder([*plain * 20, "idiot", "moron"])
    hidden = {"a m o r o n": "a moron", "you-idiot": "you idiot", "1d107": "idiot", ",".join(["idiot"] * 7): " ".join(["idiot"] * 7)}
    assert {x: decoder.restore(x) for x in hidden} == hidden
    rows = [(*fragments(f"you are a {('kind one', 'moron', 'kind one', 'idiot')[i % 4]} text {i}"), i % 2) for i in range(200)]
    model = ToxicityModel.fit(rows)
    long = "m o r o n " * 12, "idi" + "o" * 100 + "t"
    for text in ("you are a m o r o n", "you-idiot", "1d107", ",".join(["idiot"] * 9), *long):
        assert model.score(text) > 0.5 > model.score("you are a kind one 107 2024-10-07"), text


def test_page_text():
    labeller = html_text.train_labeller(pages=300)
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li>Home</li></ul></nav>
    <article><h1>A &amp; B</h1><p>First   line<br>goes on.<p>Second one.</article><div class="comments"><p>Nice!</p></div><footer>&copy; x</footer>"""
    assert list(labeller.main_texts([page, ""])) == ["A & B\n\nFirst line goes on.\n\nSecond one.", ""]


def test_text_after_a_self_closed_icon_is_kept():
    page = """<p>Before</p><svg class="a>b" /><p>Between <svg/>words</p><svg viewBox="0 0 1 1"><path d="M0"/><text>no</text></svg><p>After</p>"""
    assert [text for _, text in html_text.leaf_blocks(page)] == ["Before", "Between words", "After"]


def test_quotes_find_their_source(spark):
    # An invented conversation.
    said = [(1, 0, "user", "Hello.\nHow are you?"), (1, 1, "assistant", "> how are  you?\nFine."), (1, 2, "user", "> Hello\n>> lost\nYes"), (2, 0, "user", None)]
    found = link_quotations(spark.createDataFrame(said, "conv_id int, turn int, role string, text string"))
    rows = {(r.conv_id, r.turn): (r.text, r.n_quoted, r.n_linked, r.reply_to) for r in found.collect()}
    assert rows == {(1, 0): ("Hello.\nHow are you?", 0, 0, None), (1, 1): ("Fine.", 1, 1, 0), (1, 2): ("Yes", 2, 1, 0), (2, 0): ("", 0, 0, None)}


def test_wrapped_and_partial_quotes_find_their_source_in_reply_order(spark):
    # An invented conversation.
    said = [
        (1, 0, "user", "Hello. How are you?\nTell me about\nthe weather. Thanks."),
        (1, 1, "assistant", "Fine. It is sunny."),
        (1, 2, "user", "A new topic"),
        (1, 3, "assistant", "> How are\n> you?\nStill fine."),
        (1, 4, "assistant", "> Tell me about the weather.\nRain.\n> a new topic\nYes."),
        (1, 5, "user", "> It is\n> sunny.\nGood."),
    ]
    found = link_quotations(spark.createDataFrame(said, "conv_id int, turn int, role string, text string")).collect()
    assert [(r.turn, r.n_quoted, r.n_linked, r.reply_to) for r in found] == [
        (0, 0, 0, None), (3, 2, 2, 0), (1, 0, 0, 0), (5, 2, 2, 1), (2, 0, 0, 1), (4, 2, 2, 2)
    ]
