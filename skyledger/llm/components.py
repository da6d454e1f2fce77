"""Connected components: within one task in numpy, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.staging import staged


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]``. ``group`` names each row's smallest member."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return group
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := group[group], group):
            group = up


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links`` (``a``, ``b``).

    Each round points the larger neighbours of every node at its smallest neighbour,
    then the smaller ones, until every component is a star. Rounds grow with the
    logarithm of the longest chain. A node without links is absent.
    """
    stars = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.min("node")).first()
        if now == state:
            break
        state = now
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = staged(smaller.union(lowest.toDF("node", "root")).distinct(), "links")
    return stars
