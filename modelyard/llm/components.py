"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.staging import stage_table


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1, the smallest node that the links ``a`` to ``b`` lead to."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link to another.

    Each round joins all neighbours of a node to the smallest one, first the larger neighbours,
    then the others. Rounds grow with the logarithm of the longest chain, and a node with very
    many links is one row of an aggregate and one side of a join that Spark can split.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, before = stage_table(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        links = both.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        links = stage_table(links, "links")
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(least, "high")
        links = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select("high", F.col("least").alias("low")))
        links = stage_table(links.where("high > low").distinct(), "links")
