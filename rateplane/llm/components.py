"""Connected components of links, for graphs of any size and shape."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateplane.plans.warehouse import materialize


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of n nodes is linked with, for links within one task."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, further := root[root]):
            root = further
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id: the smallest id that can be reached.

    ``links`` has two columns of ids; direction, repeats and links to oneself make no difference, and rows with a
    null are ignored. Stars replace links in two alternating ways until nothing changes: each id hands its
    larger neighbours, then its smaller ones, to the smallest of them. That takes few rounds even for
    long chains. A minimum is taken before rows meet, so an id with very many links is no hot spot.
    """
    a, b = links.columns
    pairs = links.filter(f"`{a}` != `{b}`").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs, before = materialize(pairs.distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Larger neighbours of each id go to the least of it and all its neighbours.
        least = pairs.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "id")
        larger = pairs.join(least, F.col("low") == F.col("id"), "left").select("high", F.coalesce("least", "low").alias("low"))
        # Smaller neighbours of each id, and the id itself, go to the least of them.
        larger = materialize(larger.distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "id")
        smaller = larger.join(least, F.col("high") == F.col("id"))
        both = smaller.select(F.col("low").alias("high"), F.col("least").alias("low")).filter("high != low")
        pairs = materialize(both.unionByName(smaller.select("high", F.col("least").alias("low"))).distinct())
    bottoms = pairs.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(bottoms)
