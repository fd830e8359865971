"""Token alignment against a walk over the bytes of each text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hearth.llm.token_alignment import align_tokens, byte_level_alphabet, places


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_gallop_finds_every_place():
    pick = random.Random(1)
    for size in (0, 1, 5, 400):
        longer = np.array(sorted(pick.sample(range(2000), size)), np.int64)
        shorter = np.array(sorted(pick.sample(range(2000), size // 2)), np.int64)
        assert places(longer, shorter).tolist() == np.searchsorted(longer, shorter).tolist()


def walk(text, paths):
    """(ids of a, ids of b, groups, links) by laying every token over the bytes it covers."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    encoded = a.encode(" " + text, add_special_tokens=False)
    covers = [[(i, len(token)) for i, token in zip(encoded.ids, encoded.tokens)], []]
    data = [bytes(alphabet[c] for token in encoded.tokens for c in token), b""]
    for i in b.encode(text):
        piece = bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        covers[1].append((i, len(piece)))
        data[1] += piece
    if not text or {*data} != {(" " + text).encode()}:
        return [], [], [], []
    at = [[n for n, (_, size) in enumerate(x) for _ in range(size)] for x in covers]
    links = sorted(set(zip(*at)))
    groups, start = [], 0
    for end in range(1, len(data[0]) + 1):
        if end == len(data[0]) or all(x[end] != x[end - 1] for x in at):
            groups.append("|".join(",".join(str(c[n][0]) for n in sorted(set(x[start:end]))) for c, x in zip(covers, at)))
            start = end
    return covers[0], covers[1], groups, [(covers[0][i][0], covers[1][j][0]) for i, j in links]


def test_alignment_of_odd_rows(spark, paths):
    texts = ["Hello world, it's  fine\n\n", None, "", "a▁b", "<|endoftext|> and </s>", "ß 漢字 🙂 x", "Hello world, it's  fine\n\n", "the " * 3000, "\u0000﻿ ", " x"]
    rows = [(i or None, text, 1) for i, text in enumerate(texts)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, run int"), *paths)
    walked = [walk(text or "", paths) for text in texts]
    count = Counter(link for *_, links in walked for link in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    expected = []
    for (doc_id, *_), (a, b, groups, links) in zip(rows, walked):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((doc_id, len(a), len(b), len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_no_rows(spark, paths):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
