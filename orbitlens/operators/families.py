"""Orbit families: bodies in neighbouring crowded cells of a grid over their orbits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.session import ensure_checkpoint_dir

#: Width of a cell in semi-major axis (au), eccentricity and inclination (degrees).
CELL = {"a": 0.125, "e": 0.0625, "i": 4.0}
_AXES = list(CELL)


def _labelled(cells: DataFrame) -> DataFrame:
    """``cells`` with ``family``, a number that all cells share which neighbours lead to.

    Each round takes the smallest number among the neighbours, then that cell's
    own number, so a chain of cells needs few rounds.
    """
    near = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    shifted = cells.select(*_AXES, F.col("cell").alias("other"))
    for axis in _AXES:
        shifted = shifted.withColumn("step", near).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    links = shifted.join(cells, _AXES).select("cell", "other").checkpoint()
    labels = cells.select("cell", F.col("cell").alias("family"))
    while True:
        named = labels.withColumnRenamed("cell", "other")
        least = links.join(named, "other").groupBy("cell").agg(F.min("family").alias("other"))
        after = least.join(named, "other").select("cell", "family").checkpoint()
        moved = after.join(labels.withColumnRenamed("family", "old"), "cell").filter("family != old")
        labels = after
        if moved.isEmpty():
            return cells.join(labels, "cell")


def orbit_families(catalogue: DataFrame, least: int = 3, share: int = 5000) -> DataFrame:
    """One row per body and family, named by its smallest id; null for bodies in cells that aren't crowded.

    A crowded cell holds at least ``least`` bodies and one in ``share`` of all.  So
    there are about ``share`` of them at most, however large the catalogue is.
    """
    ensure_checkpoint_dir(catalogue.sparkSession)
    cells = [F.floor(F.col(axis) / width).alias(axis) for axis, width in CELL.items()]
    placed = catalogue.dropna(subset=_AXES).select("id", *cells).distinct().checkpoint()
    bodies = placed.agg(F.count_distinct("id")).scalar()
    crowded = (placed.groupBy(*_AXES).agg(F.count("*").alias("n"))
               .filter((F.col("n") >= least) & (F.col("n") * share >= bodies))
               .select(*_AXES, F.xxhash64(*_AXES).alias("cell")).checkpoint())
    member = placed.join(_labelled(crowded).drop("cell"), _AXES, "left").select("id", "family").distinct().checkpoint()
    named = member.filter("family is not null").groupBy("family").agg(F.min("id").alias("name"), F.count("*").alias("n_bodies"))
    return member.join(named, "family", "left").select("id", F.col("name").alias("family"), "n_bodies")
