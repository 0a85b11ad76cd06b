"""Connected components of a graph given as edges, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """From columns ``a`` and ``b`` to one row (``node``, ``root``) per node but the roots.

    ``root`` is the smallest node that ``node`` reaches.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest neighbour,
    which halves the paths; it ends when no edge changes.  A node with very many
    neighbours is only ever aggregated or joined, never gathered.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = state(current)
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        current = (small.select("b", "m").union(least.select("a", "m")).toDF("a", "b").filter("a > b").distinct().checkpoint())
        after = state(current)
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
