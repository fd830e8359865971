"""Align the tokens of two tokenizers over the same bytes, and count which tokens meet.

Both tokenizers cut a text into byte ranges, so a text is two sorted lists of token ends. The shorter
list drives a galloping search through the longer one: its places there tell the ends that both lists
hold, which cut the text into groups, and which tokens overlap. Texts are handled in runs of half a
megabyte. Each distinct id pair of a run goes through the shuffle once with its number of links, so
a pair that stands in every text costs one row for each run, and its corpus-wide count comes back the
same way.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

from .hashing import text_slices

RUN_BYTES = 1 << 19
_LEAP = 32
#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_RUN = f"run long, documents array<struct<{_DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, links binary, pair array<long>, n array<long>"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it prints, else the next one from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: how it encodes texts, the bytes of every token and their lengths."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        names = [b"%d" % i for i in range(len(tokens))]
        self.inner = np.array([x + b"," for x in names], object)
        self.names = names


def byte_level_side(definition: str) -> Side:
    """A byte-level BPE from its JSON definition; special strings in a text are plain text."""
    content = json.loads(definition)
    special = {x["id"] for x in content["added_tokens"]}
    vocabulary, alphabet = content["model"]["vocab"], byte_level_alphabet()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = b"" if i in special else bytes(alphabet[c] for c in token)
    ranks = {token: i for i, token in enumerate(tokens) if token}
    encoder = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoder.encode_ordinary(" " + text) for text in texts], tokens)


def piece_side(model: bytes) -> Side:
    """A SentencePiece model; it puts a space before the text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return Side(lambda texts: pieces.encode(texts, num_threads=1), tokens)


@lru_cache(1)
def _sides(definition: str, model: bytes) -> tuple[Side, Side]:
    return byte_level_side(definition), piece_side(model)


def gallop(longer: np.ndarray, keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many entries of `longer` are below each key, searching onwards from `start`.

    All searches step together: each doubles its step until it passes its key, then halves the
    interval that holds it.
    """
    low, step, open_ = start.copy(), np.ones(len(keys), np.int64), np.arange(len(keys))
    high = np.full(len(keys), len(longer), np.int64)
    while len(open_):
        at = low[open_] + step[open_] - 1
        inside = at < len(longer)
        below = inside & (longer[np.minimum(at, len(longer) - 1)] < keys[open_])
        stopped = open_[inside & ~below]
        high[stopped] = at[inside & ~below]
        low[open_[below]] = at[below] + 1
        open_ = open_[below]
        step[open_] *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = longer[middle] < keys[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def places(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """How many entries of `longer` are below each entry of `shorter`, both sorted."""
    if not len(longer) or not len(shorter):
        return np.zeros(len(shorter), np.int64)
    leads = gallop(longer, shorter[::_LEAP], np.zeros(-(-len(shorter) // _LEAP), np.int64))
    return gallop(longer, shorter, np.repeat(leads, _LEAP)[: len(shorter)])


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens that close a group on either side, and the token numbers (a, b) of every overlap.

    Both lists must end at the same byte.
    """
    swapped = len(a_ends) > len(b_ends)
    longer, shorter = (a_ends, b_ends) if swapped else (b_ends, a_ends)
    last = places(longer, shorter)
    shared = longer[np.minimum(last, len(longer) - 1)] == shorter if len(longer) else np.zeros(0, bool)
    first = np.concatenate(([0], (last + shared)[:-1])).astype(np.int64)[: len(last)]
    count = last - first + 1
    driver = np.repeat(np.arange(len(shorter)), count)
    other = np.arange(len(driver)) - np.repeat(np.cumsum(count) - count - first, count)
    closing = np.flatnonzero(shared), last[shared]
    return (*closing[::-1], other, driver) if swapped else (*closing, driver, other)


def _spell_groups(sides: tuple[Side, Side], ids: tuple[np.ndarray, np.ndarray], closing: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text parts `a1,a2|` and `b1,b2;`, and where the parts of each group end."""
    sizes = [np.diff(np.concatenate(([-1], x))) for x in closing]
    ends = np.cumsum(sizes[0] + sizes[1])
    parts = np.empty(len(ids[0]) + len(ids[1]), object)
    for side, found, last, size, shift, mark in zip(sides, ids, closing, sizes, (ends - np.cumsum(sizes[0]) - sizes[1], np.cumsum(sizes[0])), (b"|", b";"), strict=True):
        at = np.arange(len(found)) + np.repeat(shift, size)
        parts[at] = side.inner[found]
        parts[at[last]] = [side.names[i] + mark for i in found[last].tolist()]
    return parts, ends


def align_run(sides: tuple[Side, Side], texts: list[str]) -> tuple[list[dict], np.ndarray]:
    """What each text of a run holds, and the id pair (a * size of b + b) of every link in order.

    A text whose tokens don't give its bytes back has no tokens; neither has an empty one.
    """
    encoded = [side.encode(texts) for side in sides]
    for i, text in enumerate(texts):
        data = b" " + text.encode()
        if not text or any(b"".join(map(side.tokens.__getitem__, x[i])) != data for side, x in zip(sides, encoded, strict=True)):
            encoded[0][i] = encoded[1][i] = []
    ids = [np.fromiter(chain.from_iterable(found), np.int64) for found in encoded]
    bounds = [np.cumsum([0, *map(len, found)]) for found in encoded]
    ends = [np.cumsum(side.sizes[found]) for side, found in zip(sides, ids, strict=True)]
    a_close, b_close, a, b = overlaps(*ends)
    parts, part_ends = _spell_groups(sides, ids, (a_close, b_close))
    groups, links = np.searchsorted(a_close, bounds[0]), np.searchsorted(a, bounds[0])
    cuts = np.concatenate(([0], part_ends))[groups]
    counts = [np.diff(x).tolist() for x in (*bounds, groups, links)]
    documents = []
    for i, numbers in enumerate(zip(*counts, strict=True)):
        spelled = b"".join(parts[cuts[i] : cuts[i + 1]].tolist())[:-1]
        digest = hashlib.sha256(spelled).hexdigest() if spelled else ""
        documents.append(dict(zip(_COUNTS, numbers, strict=True)) | {"groups": digest})
    return documents, ids[0][a] * len(sides[1].tokens) + ids[1][b]


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, all lowest bytes first, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Tokens, groups and links of each text under a byte-level BPE (a) and a SentencePiece model (b).

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the most frequent of its
    b token in the corpus, ties included), count_sum (corpus-wide links of the pair, summed over the
    links) and groups_sha256. Null and empty texts, and texts that the tokens don't give back byte
    by byte, have zeros and no groups. Repeated rows count each time; other columns aren't read.
    """
    spark = documents.sparkSession
    with open(byte_level_path, encoding="utf-8") as a_file, open(piece_path, "rb") as b_file:
        definitions = spark.sparkContext.broadcast((a_file.read(), b_file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        sides, run = _sides(*definitions.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].fill_null("")
            for top, _, offsets in text_slices(texts, RUN_BYTES):
                count = len(offsets) - 1
                found, pairs = align_run(sides, texts.slice(top, count).to_pylist())
                for document, doc_id in zip(found, batch["doc_id"].slice(top, count).to_pylist(), strict=True):
                    document["doc_id"] = doc_id
                distinct, place, n = np.unique(pairs, return_inverse=True, return_counts=True)
                row = {"run": run, "documents": found, "links": _planes(place), "pair": distinct, "n": n}
                yield pa.RecordBatch.from_pylist([row], schema)
                run += 1

    document = pa.struct([("doc_id", pa.int64()), *((x, pa.int64()) for x in _COUNTS), ("groups", pa.string())])
    schema = pa.schema([("run", pa.int64()), ("documents", pa.list_(document)), ("links", pa.binary()), ("pair", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = materialize(texts.mapInArrow(align, _RUN), "aligned")
    b_size = len(_sides(*definitions.value)[1].tokens)
    met = runs.select("run", F.inline(F.arrays_zip("pair", "n")))
    counted = met.groupBy("pair").agg(F.sum("n").alias("count"))
    # A b token has at most one pair for each entry of a's vocabulary.
    most = F.max("count").over(Window.partitionBy(F.col("pair") % b_size))
    counted = counted.withColumn("best", F.col("count") == most)
    known = met.join(counted, "pair").groupBy("run").agg(F.collect_list(F.struct("pair", "count", "best")).alias("known"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, links, known in zip(batch["documents"], batch["links"], batch["known"], strict=True):
                count = best = np.zeros(1, np.int64)
                if known.is_valid:
                    order = np.argsort(known.values.field("pair").to_numpy())
                    place = _from_planes(links.as_py())
                    count = np.concatenate(([0], np.cumsum(known.values.field("count").to_numpy()[order][place])))
                    best = np.concatenate(([0], np.cumsum(known.values.field("best").to_numpy(zero_copy_only=False)[order][place])))
                found = found.values
                ends = np.cumsum(found.field("n_links").to_numpy())
                starts = ends - found.field("n_links").to_numpy()
                sums = [pa.array((x[ends] - x[starts]).astype(np.int64)) for x in (best, count)]
                yield pa.RecordBatch.from_arrays([*map(found.field, ("doc_id", *_COUNTS)), *sums, found.field("groups")], names)

    names = [x.split()[0] for x in _RESULT.split(", ")]
    return runs.select("run", "documents", "links").join(known, "run", "left").select("documents", "links", "known").mapInArrow(add_up, _RESULT)


def aligned_documents(spark: SparkSession, root: str, byte_level_path: str, piece_path: str) -> DataFrame:
    """Alignment of two tokenizers over all documents."""
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"), byte_level_path, piece_path)
