"""Link quoted lines of chat messages to the messages they come from, and drop the quotes.

Quoted lines start with one `>` for each level; adjacent lines of one level are a passage. Every
sentence of a passage is normalised and hashed, and finds the latest earlier message of its
conversation that said the same, however either text was wrapped. Each message then knows what it
answers, so conversations read in the order of replies, without repeating themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUOTE = "^(?:\\s*>)+\\s?"
_SENTENCE_END = "(?<=[.!?])\\s+|(?<=[。！？])"


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, _QUOTE, 0)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def _passages(text: Column) -> Column:
    """Adjacent lines of one level, as an array of (level, lines without their quote marks)."""

    def grouped(lines: Column) -> Column:
        size = F.size(lines)
        starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (lines[i].level != F.get(lines, i - 1).level))
        return _with(starts, lambda starts: F.transform(starts, lambda start, i: F.struct(
            lines[start].level.alias("level"),
            F.slice(lines, start + 1, F.coalesce(F.get(starts, i + 1), size) - start).said.alias("lines"),
        )))

    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        _level(line).alias("level"), F.regexp_replace(line, _QUOTE, "").alias("said")
    ))
    return _with(lines, grouped)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _sentences(lines: Column) -> Column:
    """Distinct normalised sentences of a passage.

    A line break may stand inside a sentence or, as after a heading, end one: both readings count.
    """
    split = F.flatten(F.transform(F.array_append(lines, F.array_join(lines, " ")), lambda text: F.split(text, _SENTENCE_END)))
    said = F.transform(split, lambda text: F.trim(F.regexp_replace(F.lower(text), "[\\s\\p{Punct}]+", " ")))
    return F.array_distinct(F.filter(said, lambda text: text != ""))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order: messages without quotes, each with the turn that it answers.

    Returns conv_id, turn, role, text, n_quoted (quoted lines), n_linked (those in passages found
    again), reply_to and thread_turn, one row for each message. A passage comes from where its longest
    known sentence was said last. The shallowest quote decides `reply_to`, then the latest source; a
    message that quotes nothing known answers the turn before it, null for a first one. Rows are
    sorted by (conv_id, thread_turn, turn), which puts every answer behind the message it quotes.
    Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = messages.select("conv_id", "turn", "role", "text", F.xxhash64("conv_id", "turn", "role", "text").alias("_id"))
    passages = keyed.select("conv_id", "turn", "_id", F.posexplode(_passages(text)).alias("_passage", "_its"))
    passages = passages.select(
        "conv_id", "turn", "_id", "_passage", F.col("_its.level").alias("_level"), F.explode(_sentences(F.col("_its.lines"))).alias("_text"),
        F.size(F.filter("_its.lines", lambda line: line.rlike("[^\\s\\p{Punct}]"))).alias("_lines"),
    )
    said = passages.select("*", F.xxhash64("_text").alias("_said"), F.length("_text").alias("_length")).drop("_text")
    # Only sentences that some message quotes are worth placing in order.
    quoted = said.filter("_level > 0")
    origins = said.filter("_level = 0").join(quoted.select("conv_id", "_said").distinct(), ["conv_id", "_said"], "left_semi")
    earlier = Window.partitionBy("conv_id", "_said").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("_level") == 0, F.col("turn"))).over(earlier)
    linked = quoted.unionByName(origins).withColumn("_source", source).filter("_level > 0")
    longest = F.max(F.when(F.col("_source").isNotNull(), F.struct("_length", F.col("_source").alias("turn"))))
    linked = linked.groupBy("_id", "_passage", "_level", "_lines").agg(longest.getField("turn").alias("_source"))
    best = F.max(F.when(F.col("_source").isNotNull(), F.struct((-F.col("_level")).alias("near"), F.col("_source").alias("turn"))))
    found = linked.groupBy("_id").agg(
        F.sum("_lines").alias("n_quoted"),
        F.sum(F.when(F.col("_source").isNotNull(), F.col("_lines"))).alias("n_linked"),
        best.getField("turn").alias("_answers"),
    )
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("turn"))
    own = F.filter(F.split(text, "\n"), lambda line: _level(line) == 0)
    joined = keyed.withColumn("_before", before).join(found, "_id", "left")
    return joined.select(
        "conv_id",
        "turn",
        "role",
        F.trim(F.array_join(own, "\n")).alias("text"),
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        F.coalesce("_answers", "_before").alias("reply_to"),
        F.coalesce("_answers", "turn").alias("thread_turn"),
    ).orderBy("conv_id", "thread_turn", "turn")
