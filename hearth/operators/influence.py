"""Influence in a network of votes: a vote counts for more if its voter has influence itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

# Share of influence that follows votes; the rest is spread evenly.
DAMPING = 0.85
# Largest error of any influence, as a share of the smallest possible one.
PRECISION = 1e-5


def rank_by_votes(votes: DataFrame) -> DataFrame:
    """``node, votes_given, votes_received, influence`` for every node of the votes ``(voter, choice)``.

    Repeated votes count each time. The influence of nodes that give no vote is spread evenly over
    all. Each round follows every distinct pair once and is written to shared storage; rounds stop
    when what still moves can't change any influence by more than ``PRECISION`` of the least one.
    """
    pairs = materialize(votes.groupBy("voter", "choice").agg(F.count(F.lit(1)).alias("n")), "votes")
    given = pairs.groupBy(F.col("voter").alias("node")).agg(F.sum("n").alias("votes_given"))
    received = pairs.groupBy(F.col("choice").alias("node")).agg(F.sum("n").alias("votes_received"))
    nodes = given.join(received, "node", "full").na.fill(0, ["votes_given", "votes_received"])
    nodes = materialize(nodes, "nodes")
    size = nodes.count()
    ranked = nodes.withColumn("influence", F.lit(1.0 / max(size, 1)))
    while size:
        share = ranked.select(F.col("node").alias("voter"), F.try_divide("influence", "votes_given").alias("share"))
        got = pairs.join(share, "voter").groupBy(F.col("choice").alias("node")).agg(F.sum(F.col("n") * F.col("share")).alias("got"))
        idle = ranked.select(F.coalesce(F.sum(F.when(F.col("votes_given") == 0, F.col("influence"))), F.lit(0.0))).scalar()
        new = (1 - DAMPING) / size + DAMPING * (F.coalesce("got", F.lit(0.0)) + idle / size)
        moved = ranked.join(got, "node", "left").select("node", "votes_given", "votes_received", new.alias("influence"),
                                                        F.abs(new - F.col("influence")).alias("change"))
        moved = materialize(moved, "influence")
        left = moved.agg(F.sum("change")).first()[0] * DAMPING / (1 - DAMPING)
        ranked = moved.drop("change")
        if left <= PRECISION * (1 - DAMPING) / size:
            break
    return ranked
