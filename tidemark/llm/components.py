"""Connected groups of a graph, with links and labels spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed, free_unused_files
from tidemark.llm.skew import joined_to_groups

# Links of one node that a task takes without notice; nodes with more are looked at in every round.
STAR_LINKS = 100_000


def groups(links: DataFrame, *, star_links: int = STAR_LINKS) -> DataFrame:
    """``node`` and ``label`` for the ends of ``links`` (a, b): the smallest node it is connected to.

    Every round links each node's larger neighbours, then its smaller ones, to the
    smallest node around it (alternating large-star and small-star). Paths shrink
    by half or so each time until all nodes hang directly below their label. The links of
    a node with more than ``star_links`` of them stay spread over many tasks.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, count = None, edges.count()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"), F.count("*").alias("links"))
        large = joined_to_groups(both.where("b > a"), lowest, "a", "links", 2 * count, least=star_links)
        large = large.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("links"))
        joined = joined_to_groups(large, lowest, "a", "links", count, least=star_links)
        small = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        free_unused_files(links.sparkSession)
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            break
        before, count = after, after[0]
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return checkpointed(edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(tops))
