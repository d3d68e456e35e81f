"""Connected components of links, by rounds of joins that shrink every component to a star."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the long columns ``a`` and ``b``.

    ``component`` is the smallest node reachable. Each round links all larger neighbours of a node
    to its smallest neighbour, and then all smaller ones; the number of rounds grows with the
    logarithm of the longest path. A node with very many links is a skewed join key, which adaptive
    execution splits. Rounds are written to the shared folder, so lineage stays short.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            smallest = edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(smallest)
        before = state
        both = edges.union(edges.select("u", "v")).toDF("node", "other")
        # Stored, as adaptive execution splits a skewed key only where both sides come straight from a shuffle.
        least = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("v"), F.col("least").alias("u"))
        large = large.distinct()
        root = large.groupBy("v").agg(F.min("u").alias("root"))
        joined = large.join(root, "v")
        small = joined.select("v", F.col("root").alias("u")).union(joined.where("u <> root").select("u", "root"))
        edges = stored(small.distinct(), "links")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 of a task, the smallest node linked to each by the pairs ``a, b``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
