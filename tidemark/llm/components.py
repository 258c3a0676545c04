"""Connected components of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage_table


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to ``size`` - 1 joined by the pairs ``left``, ``right``, the
    smallest item each can reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def lowest(links: DataFrame) -> DataFrame:
    """Per ``a``, the smallest of itself and what it is linked to."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    in ``links`` (``a``, ``b``; whole numbers, any direction, repeats allowed).

    Each round first ties every node's larger neighbours to its smallest one,
    then every node and its smaller neighbours. Both keep what is connected and
    flatten it to stars in a few rounds. No node's links are gathered in one
    place; each round is written down, so lost executors cost one round.
    """
    ties = stage_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        both = ties.union(ties.select("b", "a"))
        wide = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.where("a <> b").distinct()
        near = wide.groupBy("a").agg(F.min("b").alias("low"))
        tied = wide.join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        ties = stage_table(tied.union(near).distinct(), "links")
        now = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = ties.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        seen = now
