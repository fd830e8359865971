"""Main text of web pages, by a recurrent network that labels every block of a page.

A page becomes its sequence of leaf blocks. Each block is described by hashed tags and class names
on its path, hashed words and a few lengths; a bidirectional LSTM in numpy reads the sequence both
ways, so a block is judged by all that stands before and after it. The network is trained when a
job starts, on page layouts composed from the usual building parts of sites. Pages are then
labelled in the task that reads them, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 8, 12
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 4
TRAINING_PAGES = 600
_PAGES_AT_ONCE = 128

_INLINE = frozenset("a abbr b bdi bdo big cite code em font i kbd mark q s small span strike strong sub sup time tt u wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|template|noscript|svg|title|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")


@lru_cache(20_000)
def _signs(tag: str, attributes: str) -> tuple[str, ...]:
    """What a tag adds to the path: its name and the words of its class, id and role."""
    names = " ".join(map("".join, _NAMES.findall(attributes))).lower()
    return tag, *(f".{x}" for x in _NAME_PART.findall(names))


def leaf_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of a page in order, as (signs on the path, text with single spaces).

    Scripts, styles, comments and form fields are no text. A self-closed svg is empty. Unclosed and stray tags are tolerated.
    """
    blocks: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []

    def flush() -> None:
        if text and (said := " ".join(unescape("".join(text)).split())):
            blocks.append((tuple(sign for _, signs in stack for sign in signs), said))
        text.clear()

    end = 0
    for found in _MARKUP.finditer(html):
        if found.start() > end:
            text.append(html[end : found.start()])
        end = found.end()
        if not (tag := found[3]):
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag in _VOID or tag in _INLINE:
            continue
        flush()
        if found[2] or (tag in ("p", "li") and stack and stack[-1][0] == tag):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        if not found[2] and not found[4].endswith("/"):
            stack.append((tag, _signs(tag, found[4])))
    text.append(html[end:])
    flush()
    return blocks


@lru_cache(20_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    return np.array([crc32(sign.encode()) % PATH_SIZE for sign in path if sign != ".keep"] or [0])


def describe(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One input row for each block."""
    x = np.zeros((len(blocks), INPUT_SIZE), np.float32)
    for row, (path, text) in zip(x, blocks, strict=True):
        row[_path_slots(path)] = 1
        words = text.encode().split()
        slots = np.bincount([crc32(word) % WORD_SIZE for word in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-4] = slots / len(words)
        row[-4:] = np.log1p(len(text)) / 8, len(path) / 16, text[-1] in ".!?", 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs, one for each direction, and a logistic output for each block."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.weights = {
            side: (random.normal(size=(INPUT_SIZE + HIDDEN, 4 * HIDDEN)) / np.sqrt(24)).astype(np.float32) for side in (0, 1)
        }
        self.weights[2] = (random.normal(size=(2 * HIDDEN + 1, 1)) / 5).astype(np.float32)

    def _run(self, side: int, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States (time, page, hidden); padding leaves a state as it was."""
        weights = self.weights[side]
        driven = x @ weights[:INPUT_SIZE]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), [None] * len(x)
        for t in range(len(x)) if side == 0 else range(len(x) - 1, -1, -1):
            gates = driven[t] + h @ weights[INPUT_SIZE:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            now = f * c + i * g
            kept[t] = h, c, i, f, o, g, np.tanh(now), m
            c = m * now + (1 - m) * c
            h = m * (o * kept[t][6]) + (1 - m) * h
            states[t] = h
        return states, kept

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability that each block (time, page) belongs to the main text."""
        both = np.concatenate([self._run(0, x, mask)[0], self._run(1, x, mask)[0]], axis=2)
        return _sigmoid(both @ self.weights[2][:-1, 0] + self.weights[2][-1, 0])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[int, np.ndarray]:
        """Gradients of the mean log loss, by backpropagation through time."""
        runs = [self._run(side, x, mask) for side in (0, 1)]
        both = np.concatenate([runs[0][0], runs[1][0], np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        wrong = (_sigmoid(both @ self.weights[2][:, 0]) - y) * mask / mask.sum()
        found = {2: np.einsum("tbh,tb->h", both, wrong)[:, None]}
        for side, (_, kept) in enumerate(runs):
            weights, grad = self.weights[side], np.zeros_like(self.weights[side])
            out = wrong[:, :, None] * self.weights[2][side * HIDDEN : (side + 1) * HIDDEN, 0]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1) if side == 0 else range(len(x)):
                h, c, i, f, o, g, squashed, m = kept[t]
                dh = dh + out[t]
                inner = m * (dh * o * (1 - squashed**2) + dc)
                gates = np.hstack(
                    [inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * squashed * o * (1 - o), inner * i * (1 - g**2)]
                )
                grad[:INPUT_SIZE] += x[t].T @ gates
                grad[INPUT_SIZE:] += h.T @ gates
                dh = gates @ weights[INPUT_SIZE:].T + (1 - m) * dh
                dc = inner * f + (1 - m) * dc
            found[side] = grad
        return found

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 12, rate: float = 0.02) -> BlockLabeller:
        """Adam over batches of pages, each a pair of inputs and 0/1 labels."""
        random = np.random.default_rng(3)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(passes):
            order = random.permutation(len(pages))
            for some in np.array_split(order, max(1, len(pages) // 40)):
                x, mask = pad([pages[k][0] for k in some])
                y = np.zeros(mask.shape, np.float32)
                for column, k in enumerate(some):
                    y[: len(pages[k][1]), column] = pages[k][1]
                step += 1
                for k, grad in self.gradients(x, mask, y).items():
                    first[k] = 0.9 * first[k] + 0.1 * grad
                    second[k] = 0.99 * second[k] + 0.01 * grad**2
                    speed = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[k] = self.weights[k] - speed * first[k] / (np.sqrt(second[k]) + 1e-8)
        return self

    def main_texts(self, pages: list[str]) -> Iterator[str]:
        """The main text of each page, its blocks joined by an empty line."""
        for start in range(0, len(pages), _PAGES_AT_ONCE):
            parsed = [leaf_blocks(html) for html in pages[start : start + _PAGES_AT_ONCE]]
            texts = [""] * len(parsed)
            order = sorted((k for k in range(len(parsed)) if parsed[k]), key=lambda k: len(parsed[k]))
            while order:
                # Pages of like length share a batch, so a very long one pads no others.
                some = [order.pop()]
                while order and len(some) < 64 and 2 * len(parsed[order[-1]]) >= len(parsed[some[0]]):
                    some.append(order.pop())
                keep = self.predict(*pad([describe(parsed[k]) for k in some])) >= 0.5
                for column, k in enumerate(some):
                    texts[k] = "\n\n".join(text for (_, text), yes in zip(parsed[k], keep[:, column], strict=False) if yes)
            yield from texts


def pad(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack pages as (time, page, input) with a mask of real blocks."""
    x = np.zeros((max(map(len, rows)), len(rows), INPUT_SIZE), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for column, row in enumerate(rows):
        x[: len(row), column], mask[: len(row), column] = row, 1
    return x, mask


#: Parts that sites put around an article, as opening tags; `form` parts hold fields and labels.
FURNITURE = """<nav> <header> <footer> <aside> <form> <div class="ad"> <div class="ads"> <div class="advert"> <div class="banner">
<div class="advertisement"> <div class="sponsored"> <div class="promo"> <div class="sidebar"> <div id="sidebar"> <ul class="menu"> <div class="menu">
<div class="navbar"> <div class="breadcrumb"> <ol class="breadcrumbs"> <div class="cookie"> <div class="cookie-notice"> <div class="consent">
<div class="notice"> <div class="alert"> <div role="alert"> <section class="comments"> <div id="comments"> <div class="comment"> <ol class="comment-list">
<div class="related"> <div class="share"> <div class="social"> <div class="newsletter"> <div class="subscribe"> <div class="widget">
<div class="popup"> <div class="modal"> <div class="header"> <div class="footer"> <div id="footer"> <div id="header"> <div class="login">
<div role="navigation"> <div role="banner"> <div role="contentinfo"> <div role="complementary"> <div class="copyright"> <div class="tags">"""
ARTICLES = """<article> <main> <div class="content"> <div id="content"> <div class="post"> <div class="entry-content"> <div class="article-body">
<div class="story"> <div role="main"> <section> <div class="text"> <div> <div class="main"> <div class="article">"""


def composed_page(random: np.random.Generator) -> str:
    """A page of invented words for training; `keep` in a class marks its main text."""
    furniture, articles = re.findall(r"<[^>]+>", FURNITURE), re.findall(r"<[^>]+>", ARTICLES)

    def words(least: int, most: int) -> str:
        said = ("".join(random.choice(list("abcdefghilmnoprstu"), 5)) for _ in range(random.integers(least, most)))
        return " ".join(said).capitalize() + random.choice([".", ".", ""])

    def close(tag: str) -> str:
        return f"</{re.match(r'<(\w+)', tag)[1]}>"

    def part() -> str:
        tag, inner = furniture[random.integers(len(furniture))], random.choice(["li", "p", "div", "", "h3"])
        texts = [words(1, random.choice([4, 30])) for _ in range(random.integers(1, 7 if inner else 2))]
        return tag + "".join(f"<{inner}>{x}</{inner}>" if inner else x for x in texts) + close(tag)

    body = [f"<h1 class=keep>{words(2, 9)}</h1>"] * (random.random() < 0.8)
    for _ in range(int(random.choice([1, 2, 4, 8, 16]))):
        tag = random.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
        body.append(f"<{tag} class=keep>{words(1, random.choice([3, 12, 60]))}</{tag}>")
        if random.random() < 0.06:
            body.append(part())
    tag = articles[random.integers(len(articles))]
    inside = "".join(body) + "".join(part() for _ in range(random.integers(0, 2)))
    around = [[part() for _ in range(random.integers(0, 4))] for _ in range(2)]
    return "<html><body>" + "".join(around[0]) + tag + inside + close(tag) + "".join(around[1]) + "</body></html>"


def train_labeller(pages: int = TRAINING_PAGES, seed: int = 11) -> BlockLabeller:
    """Train on composed layouts; the same arguments give the same network."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(pages):
        blocks = leaf_blocks(composed_page(random))
        rows.append((describe(blocks), np.array([".keep" in path for path, _ in blocks], np.float32)))
    return BlockLabeller().fit(rows)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """Add `text`, the main text of the whole `html` of each page; null or textless pages give ''.

    All other columns are kept; one already named `text` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or train_labeller())

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.main_texts(html.fillna("").tolist())), dtype=object)

    return pages.drop("text").withColumn("text", main_text("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
