"""Connected components of a table of links, as a few Spark joins and aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes into the same components, one for each node but a component's smallest."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, label = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if np.array_equal(new, label):
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        label = new


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its component's smallest node), for every node but the smallest.

    ``links`` has two columns of node ids.  Each round points every node's larger
    neighbours, then the node and its smaller neighbours, at the smallest one it
    knows, until every component is a star.  Only minimums by node are gathered,
    so a node with very many links needs no more memory than any other.
    """
    one, other = links.columns
    pairs = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    pairs = saved(pairs.where("high <> low").distinct(), "links")
    state = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = mark
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("near")).union(pairs.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.join(least, "node").where("near > node")
        pairs = large.select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        small = pairs.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = saved(small.union(least.select("high", "least")).distinct(), "links")
