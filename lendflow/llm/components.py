"""Connected components, distributed over a table of links and locally over arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.shared import stored


def merge_links(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each item's root) after joining the roots of ``left`` and ``right`` pairwise; the least root wins."""
    while len(left):
        a, b = labels[left], labels[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node in ``links`` (columns ``a`` and ``b``, long).

    Alternating star contraction: each node's larger neighbours, then its
    smaller ones, are relinked to the least neighbour, until only stars are
    left. That takes a few rounds, each a minimum by node and a join, so a node
    with very many links is pre-aggregated and never gathered in one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        relinked = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        edges = stored(relinked.select("x.a", "x.b").where("a != b").distinct(), "links")
