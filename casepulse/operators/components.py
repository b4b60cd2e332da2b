"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose links are the first two columns of ``links``.

    Returns ``(node, component)`` for every node with a link to another; ``component`` is the least node of
    its component. Links with a NULL end and links of a node to itself say nothing and are ignored.

    Alternates two steps until the links no longer change: every node points its greater neighbours, then
    its lesser ones, to the least node it knows. That halves distances instead of moving labels one link at a
    time, so a long chain takes a logarithmic number of rounds. Every round is an aggregation and a join on
    the node; links are checkpointed, so a round runs once and a lost executor repeats none."""
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        edges = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        edges = (edges.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
