"""Find benchmark passages in training texts through a positional inverted index.

The index holds postings (term, document, position) with the words around each position. Test
windows look up only their rarest terms: the postings of the two rarest, moved back by each
term's offset in the window, must meet at one start. Surviving starts are compared word by word,
so common words never cause long lists and matches are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

WINDOW = 10
#: Most distinct test terms sent to every executor; beyond it Spark plans a shuffled join.
MOST_BROADCAST_TERMS = 500_000
_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded_words(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)
    return F.filter(parts, lambda word: word != "")


def test_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Distinct (item_id, window): `width` consecutive words, or all words of a shorter item."""
    words = items.select("item_id", folded_words("text").alias("_words")).filter(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - width + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("_words", s, width))).alias("window")).distinct()


def _small(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.limit(MOST_BROADCAST_TERMS + 1).count() <= MOST_BROADCAST_TERMS else terms


def plan_lookups(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The terms that each window looks up: (window, n_lookups, term, offset).

    Takes its two rarest distinct terms by how often the training texts hold them, ties going to
    the first in alphabetical order.
    """
    windows = windows.select("window").distinct()
    placed = windows.select("window", F.posexplode("window").alias("offset", "term"))
    placed = placed.groupBy("window", "term").agg(F.min("offset").alias("offset"))
    terms = _small(placed.select("term").distinct())
    held = texts.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("_n"))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("_n", F.lit(0)), "term")
    ranked = placed.join(held, "term", "left").withColumn("_rank", F.row_number().over(rarest)).filter("_rank <= 2")
    lookups = F.count("*").over(Window.partitionBy("window"))
    return ranked.select("window", lookups.alias("n_lookups"), "term", "offset")


def build_postings(texts: DataFrame, terms: DataFrame, width: int = WINDOW) -> DataFrame:
    """Postings (term, text_key, position, before, around) of the given terms in all texts.

    `around` holds the words up to `width` - 1 places away, `before` of them ahead of the term.
    """
    found = texts.select("text_key", "words", F.posexplode("words").alias("position", "term")).join(_small(terms), "term")
    before = F.least("position", F.lit(width - 1))
    around = F.slice("words", F.col("position") - before + 1, before + width)
    return found.select("term", "text_key", "position", before.alias("before"), around.alias("around"))


def find_phrases(postings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Exact occurrences (text_key, start, window) of the windows in the indexed texts."""
    start = F.col("position") - F.col("offset")
    ahead = F.col("before") - F.col("offset")
    same = (ahead >= 0) & (F.slice("around", F.greatest(ahead, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    moved = postings.join(lookups, "term").filter(start >= 0).filter(same)
    moved = moved.select("text_key", start.alias("start"), "window", "n_lookups", "term").distinct()
    met = moved.groupBy("text_key", "start", "window").agg(F.count("*").alias("_met"), F.first("n_lookups").alias("_all"))
    return met.filter("_met = _all").drop("_met", "_all")


def find_near(postings: DataFrame, lookups: DataFrame, distance: int = WINDOW) -> DataFrame:
    """Texts (text_key, window) that hold a window's rarest terms within `distance` words, in any order."""
    listed = postings.join(lookups, "term").select("text_key", "window", "n_lookups", "term", "position")
    near = Window.partitionBy("text_key", "window").orderBy("position").rangeBetween(0, distance - 1)
    terms = F.size(F.collect_set("term").over(near))
    return listed.withColumn("_terms", terms).filter("_terms = n_lookups").select("text_key", "window").distinct()


def find_contamination(documents: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Measure how much of each document's words lie inside windows of the test items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256, contaminated and text_key
    (xxhash64 of doc_id and text), one row for each row of `documents`. Null texts have no words; rows that repeat give equal results.
    """
    key = F.xxhash64("doc_id", "text")
    texts = documents.select("doc_id", key.alias("text_key"), folded_words("text").alias("words"))
    windows = materialize(test_windows(items, width), "test-windows")
    lookups = materialize(plan_lookups(texts, windows), "lookups")
    postings = build_postings(texts, lookups.select("term").distinct(), width)
    found = materialize(find_phrases(postings, lookups), "phrases")

    in_order = Window.partitionBy("text_key").orderBy("start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select("text_key", "start", (F.col("start") + F.size("window")).alias("_end")).distinct()
    reached = F.coalesce(F.max("_end").over(in_order), F.lit(0))
    new = F.greatest(F.col("_end") - F.greatest("start", reached), F.lit(0))
    hit = spans.withColumn("_new", new).groupBy("text_key").agg(F.sum("_new").alias("n_hit"))
    matched = found.join(windows, "window").select("text_key", F.col("item_id").cast("string").alias("_item")).distinct()
    matched = matched.groupBy("text_key").agg(F.sort_array(F.collect_list("_item")).alias("_items"))
    sized = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    joined = sized.join(hit.join(matched, "text_key", "left"), "text_key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("_items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "text_key",
    )


def find_near_passages(documents: DataFrame, items: DataFrame, width: int = WINDOW, distance: int = WINDOW) -> DataFrame:
    """Pairs (doc_id, item_id) where a document comes near a passage of an item without having to repeat it.

    A document is near if the two rarest terms of one of the item's windows stand within `distance`
    words of each other, in any order. Each pair comes once, repeated rows included; null texts and
    items without words have none.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), folded_words("text").alias("words"))
    windows = materialize(test_windows(items, width), "test-windows")
    lookups = materialize(plan_lookups(texts, windows), "lookups")
    near = find_near(build_postings(texts, lookups.select("term").distinct(), width).select("term", "text_key", "position"), lookups, distance)
    matched = near.join(windows, "window").select("text_key", "item_id").distinct()
    return texts.select("doc_id", "text_key").join(matched, "text_key").select("doc_id", "item_id").distinct()


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Search all documents for the passages of the benchmark table."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
