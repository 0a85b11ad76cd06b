"""The catalogue as a history of orbit solutions, as counts with all subtotals, and with diameters in one unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.functions.labels import magnitude_category, size_category

_EPOCH = ("id", "epoch", "epoch_mjd", "epoch_cal")
_DIMENSIONS = ("class", "abs_mag_category", "size_category")


def solution_history(catalogue: DataFrame) -> DataFrame:
    """Per body and epoch, until when its solution held and the columns in which it differs from the one before.

    A column is compared by a 64-bit hash of the distinct values that the rows of
    one epoch hold, so repeated rows change nothing and little is sorted per body.
    """
    compared = sorted(c for c in catalogue.columns if c not in _EPOCH)
    # Neither sets nor hashes notice a null by itself.
    marked = {c: F.struct(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()) for c in compared}
    values = [F.xxhash64(F.array_sort(F.collect_set(v))).alias(c) for c, v in marked.items()]
    solutions = catalogue.groupBy("id", "epoch").agg(*values)
    in_time = Window.partitionBy("id").orderBy(F.col("epoch").asc_nulls_first())
    changed = [F.when(F.col(f"`{c}`") != F.lag(f"`{c}`").over(in_time), F.lit(c)) for c in compared]
    return solutions.select("id", "epoch", F.lead("epoch").over(in_time).alias("valid_to"),
                            F.array_compact(F.array(*changed)).alias("changed"))


def catalogue_cube(catalogue: DataFrame) -> DataFrame:
    """Rows, bodies and hazardous bodies per class, brightness and size, with every subtotal.

    ``level`` tells which of the three are totalled: 4 for class, 2 for brightness,
    1 for size.  Nearly every body has one combination only and counts once in each
    of its totals, so those totals are sums over few rows.  Only the other bodies
    are told apart at every level.
    """
    cells = catalogue.select("id", "class", magnitude_category().alias("abs_mag_category"), size_category().alias("size_category"),
                             F.coalesce(F.col("pha") == "Y", F.lit(False)).alias("hazardous"))
    cell = F.struct(*_DIMENSIONS).alias("cell")
    bodies = (cells.groupBy("id", *_DIMENSIONS).agg(F.count("*").alias("n"), F.max("hazardous").alias("h"))
              .groupBy("id").agg(F.collect_list(F.struct(cell, "n", "h")).alias("cells")))
    one = F.size("cells") == 1
    whole = (bodies.filter(one).select(F.col("cells")[0].alias("c")).groupBy("c.cell")
             .agg(F.sum("c.n").alias("n_rows"), F.count("*").alias("n_bodies"), F.count_if("c.h").alias("n_hazardous")))
    level = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("level")
    kept = [F.when(F.col("level").bitwiseAND(bit) == 0, F.col(f"cell.{c}")).alias(c) for c, bit in zip(_DIMENSIONS, (4, 2, 1))]
    split = (bodies.filter(~one).select("id", F.explode("cells").alias("c")).select("id", "c.*", level)
             .select("id", "level", *kept, "n", "h").groupBy("id", "level", *_DIMENSIONS)
             .agg(F.sum("n").alias("n_rows"), F.max("h").alias("h"))
             .select("level", *_DIMENSIONS, "n_rows", F.lit(1).alias("n_bodies"), F.col("h").cast("long").alias("n_hazardous")))
    parts = whole.select("*", level).select("level", *kept, "n_rows", "n_bodies", "n_hazardous").union(split)
    return parts.groupBy("level", *_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_bodies", "n_hazardous")])


def repaired_diameters(catalogue: DataFrame) -> DataFrame:
    """The catalogue with ``in_metres`` and the diameter and its uncertainty in kilometres.

    A body's size follows from its brightness and albedo.  A diameter far above it,
    by more than the square root of 1000, was entered in metres.
    """
    albedo = F.when(F.col("albedo") > 0, F.col("albedo")).otherwise(0.14)
    expected = 1329 / F.sqrt(albedo) * F.pow(F.lit(10.0), -F.col("H") / 5)
    in_metres = F.when(F.col("diameter").isNotNull(), F.col("diameter") > 31.6 * expected)
    marked = catalogue.withColumn("in_metres", in_metres)
    return marked.select("*", *[F.when(F.col("in_metres"), F.col(c) / 1000).otherwise(F.col(c)).alias(name)
                                for c, name in (("diameter", "repaired_diameter"), ("diameter_sigma", "repaired_sigma"))])
