"""Joins of rows with facts about their group, where one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed


def joined_to_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, *, share: int = 1_000, least: int = 1_000
) -> DataFrame:
    """``rows`` with the columns of their group; groups have one row for each non-null ``key``.

    ``size`` names the groups' number of rows, which add up to ``total``. Groups with more than
    one ``share``-th of all rows number less than ``share``, so they are broadcast and their
    rows stay where they are, in many tasks. Only the rows of smaller groups are shuffled.
    Groups of up to ``least`` rows are never worth it.
    """
    bound = max(least, total // share)
    if total <= bound:
        return rows.join(groups, key)
    large = checkpointed(groups.where(F.col(size) > bound))
    if large.isEmpty():
        return rows.join(groups, key)
    spread = rows.join(F.broadcast(large), key)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return spread.unionByName(others.join(groups.where(F.col(size) <= bound), key))
