"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks. Every source gets as many slots
of the output as its target asks for; each slot picks its output shard at random, so a shard's
source counts are a multinomial draw, and finds its block through a pseudorandom permutation of
the source's block numbers. A second or third pass over a source uses other permutations, so no
block is taken a time more than another before all were. The drawn slots then fetch the text of their
blocks, which makes the shards of the mix. No step holds a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import has_words, words_of

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
BLOCK_WORDS = 64
#: Slots of the output in one shard, on average.
SHARD_SLOTS = 4096
#: Parts that each source's running word count is split into.
_PARTS = 512
#: Primes above any block count, so that multiplying by one permutes the block numbers.
_PRIMES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Add `target` to (source, source_size): shares of all words by weight, in name order.

    Weights repeat along the sources, a null source coming last. A target stops at `most` times
    its source's size and the excess is shared by weight among the others. Sources are few: the
    running sums over them run in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    ranked = sizes.withColumn("_weight", weight).withColumn("_most", most * F.col("source_size"))
    filled = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("_most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("_weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("_level", (F.sum("source_size").over(every) - before) / left)
    ranked = ranked.withColumn("_full", F.col("_most") <= F.col("_level") * F.col("_weight"))
    # The first source that isn't full sets the level for all that follow it.
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(every)
    target = F.when(F.col("_full"), F.col("_most").cast("double")).otherwise(level * F.col("_weight"))
    return ranked.withColumn("target", target).drop("_weight", "_most", "_level", "_full")


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """Output slots as (shard, slot, source, block), from (source, source_size, target).

    Slots are numbered from 0 in each shard, in random order of their sources.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.least(F.round(F.col("target") / F.col("source_size") * blocks), MOST_PASSES * blocks)
    counted = targets.filter("source_size > 0").select(
        "source", blocks.cast("long").alias("_blocks"), slots.cast("long").alias("_slots"), F.lit(0).alias("_all")
    )
    counted = counted.withColumn("_all", F.sum("_slots").over(Window.partitionBy("_all"))).filter("_slots > 0")
    runs = F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1, F.lit(SHARD_SLOTS).cast("long"))
    runs = counted.withColumn("_run", F.explode(runs)).repartition("source", "_run")
    end = F.least(F.col("_run") + SHARD_SLOTS, "_slots") - 1
    drawn = runs.withColumn("_slot", F.explode(F.sequence("_run", end)))
    shards = F.ceil(F.col("_all") / SHARD_SLOTS)
    place, turn = F.col("_slot") % F.col("_blocks"), F.floor(F.col("_slot") / F.col("_blocks"))
    drawn = drawn.select(
        "source",
        "_slot",
        F.pmod(F.xxhash64(F.lit(seed), "source", "_slot"), shards).alias("shard"),
        _permuted(place, F.col("_blocks"), F.xxhash64(F.lit(seed + 1), "source", turn)).alias("block"),
    )
    order = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 2), "source", "_slot"), "source", "_slot")
    return drawn.select("shard", (F.row_number().over(order) - 1).alias("slot"), "source", "block")


def _permuted(place: Column, size: Column, key: Column) -> Column:
    prime = F.get(F.array(*(F.lit(p).cast("long") for p in _PRIMES)), F.pmod(key, F.lit(len(_PRIMES))).cast("int"))
    return F.pmod(place * prime + F.pmod(key, size), size)


def _source_key() -> Column:
    """The source as text that is never null, so that equal keys meet in plain joins and groups."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _sized(documents: DataFrame) -> DataFrame:
    sized = documents.select("doc_id", "source", "text", F.size(words_of("text")).cast("long").alias("size"))
    # A column that can't be null needs no filter before a join, which would count all words again.
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", "size"), F.lit(_PARTS)), F.lit(0).cast("long"))
    return sized.select("*", _source_key().alias("_key"), part.alias("_part"))


def _part_sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("_key", "source", "_part").agg(F.sum("size").alias("_words"))


def _targets(parts: DataFrame) -> DataFrame:
    return source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")))


def _packed_blocks(sized: DataFrame, parts: DataFrame, block_words: int) -> DataFrame:
    """The text of every block, as (_key, block, pieces); a piece is what one document gives to it."""
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("_key", "_part", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_key", "_part").orderBy("doc_id", "size", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.filter(has_words("text")).withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(F.broadcast(bases), ["_key", "_part"]).withColumn("start", F.col("_base") + F.col("_inside"))
    start, end = F.col("start"), F.col("start") + F.col("size")

    def piece(words: Column, block: Column) -> Column:
        first = F.greatest(block * block_words, start)
        length = F.least((block + 1) * block_words, end) - first
        text = F.array_join(F.slice(words, (first - start + 1).cast("int"), length.cast("int")), " ")
        return F.struct(block.alias("block"), text.alias("text"))

    numbers = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    # The outer array has one element, the words, so a text is split once and not for each block.
    pieces = F.transform(F.array(words_of("text")), lambda words: F.transform(numbers, lambda block: piece(words, block)))
    cut = placed.select("_key", "doc_id", "size", "start", F.explode(F.flatten(pieces)).alias("_piece"))
    cut = cut.select("_key", F.col("_piece.block").alias("block"), F.struct("start", "doc_id", "size", "_piece.text").alias("_piece"))
    return cut.groupBy("_key", "block").agg(F.sort_array(F.collect_list("_piece")).alias("pieces"))


def _draws(sized: DataFrame, parts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Every packed block with each slot that draws it; a block that none draws has a null slot."""
    slots = draw_blocks(_targets(parts), block_words, seed).select("shard", "slot", "block", _source_key().alias("_key"))
    # Slots come from a handful of sources, so Spark takes them for few and would send all to every task.
    drawn = _packed_blocks(sized, parts, block_words).join(slots.hint("shuffle_hash"), ["_key", "block"], "left")
    return drawn.withColumn("source", F.when(F.col("_key") != "", F.expr("substring(_key, 2)")))


def mix_texts(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The mixed corpus as (shard, slot, source, block, text), one row per slot of a shard.

    Reading a shard by `slot` gives its training text. Words are parted by single spaces; only the
    last block of a source can be shorter than `block_words`. Reruns agree, as every draw is a hash.
    """
    sized = _sized(documents)
    drawn = _draws(sized, _part_sizes(sized), block_words, seed).filter("slot IS NOT NULL")
    text = F.array_join(F.transform("pieces", lambda piece: piece["text"]), " ")
    return drawn.select("shard", "slot", "source", "block", text.alias("text"))


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """How many words of each document stand in the mix of `mix_texts`, repeats counted.

    Returns doc_id, source, size, source_size, target and taken, one row per row of `documents`.
    Documents without words have size and taken 0.
    """
    sized = _sized(documents)
    parts = _part_sizes(sized)
    pieces = _draws(sized, parts, block_words, seed).select("source", "slot", F.explode("pieces").alias("_piece"))
    words = F.when(F.col("slot").isNotNull(), F.size(words_of(F.col("_piece.text")))).otherwise(0)
    pieces = pieces.select("_piece.doc_id", "source", "_piece.size", "_piece.start", words.alias("_taken"))
    taken = pieces.groupBy("doc_id", "source", "size", "start").agg(F.sum("_taken").alias("taken")).drop("start")
    nothing = F.lit(0).cast("long")
    empty = documents.filter(~has_words("text")).select("doc_id", "source", nothing.alias("size"), nothing.alias("taken"))
    targets = _targets(parts).withColumnRenamed("source", "_source")
    every = taken.unionByName(empty).join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
    return every.select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents of the corpus by the standard weights."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
