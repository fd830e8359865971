"""Token counts per document, tokenising each distinct pre-token once.

Tokens never span white space in a vocabulary whose pre-tokeniser drops it, so a text has as many
tokens as its white-space-free pieces have together. Each task keeps a table from piece to count,
fills it for the pieces of a run of documents that it hasn't met yet, and joins every document's
pieces to it. Token ids are never kept and nothing is shuffled, so a hot source or a huge group of
copies costs no more than any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pieces that a task remembers at most; beyond that it starts a new table.
PIECES_KEPT = 1_000_000
CONTEXT_TOKENS = 2048
_RUN_OF_TEXTS = 200
_PIECES_AT_ONCE = 5000
_MARKS = b".,;:!?*#$%&|"


class TokenCounter:
    """Counts tokens of whole texts with a tokenizer definition in JSON."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def encode(self, pieces: list[bytes]) -> None:
        plain, model = [x for x in pieces if x.isalpha() and x.islower()], self.tokenizer.model
        self.known.update((x, len(model.tokenize(x.decode()))) for x in plain)
        pieces = [x for x in pieces if x not in self.known]
        for start in range(0, len(pieces), _PIECES_AT_ONCE):
            some = pieces[start : start + _PIECES_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([x.decode() for x in some], add_special_tokens=False)
            self.known.update(zip(some, map(len, encoded), strict=True))

    def learn(self, pieces: set[bytes]) -> None:
        """Count new pieces; a word and the punctuation behind it are pre-tokens of their own."""
        parts = {piece: (head, piece[len(head) :]) for piece in pieces if _ends_in_letter(head := piece.rstrip(_MARKS)) and len(head) < len(piece)}
        new = pieces - parts.keys()
        for pair in parts.values():
            new.update(pair)
        self.encode([piece for piece in new if piece not in self.known])
        for piece, (head, marks) in parts.items():
            self.known[piece] = self.known[head] + self.known[marks]

    def count(self, texts: list[str]) -> Iterator[int]:
        for start in range(0, len(texts), _RUN_OF_TEXTS):
            pieces = [_pieces(text) for text in texts[start : start + _RUN_OF_TEXTS]]
            if len(self.known) > PIECES_KEPT:
                self.known = {}
            self.learn({piece for piece in set().union(*pieces) if piece not in self.known})
            for found in pieces:
                yield sum(map(self.known.__getitem__, found))


def _pieces(text: str) -> list[bytes]:
    """Runs without white space; letter case only matters where a special token may stand."""
    raw = text.encode()
    return (raw if b"<|" in raw else raw.lower()).split()


def _ends_in_letter(head: bytes) -> bool:
    return head[-1:].isalpha() and b"<|" not in head


@lru_cache(1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the tokens of each whole text without added special tokens (null text: 0).

    The tokenizer must drop white space before it splits words, as word-end vocabularies do. All
    columns are kept; one already named `n_tokens` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(definition.value)
        return pd.Series(list(counter.count(texts.fillna("").tolist())), dtype="int64")

    return documents.drop("n_tokens").withColumn("n_tokens", tokens("text"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows one context window."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, tokenizer_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
