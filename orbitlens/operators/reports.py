"""The catalogue reports: top-k, grouped means, counts and ordered listings.

Each report selects only the columns it needs, so the Parquet scan reads
only those, and every aggregation is a partial-then-final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.functions import labels
from orbitlens.operators.cleaning import CLASSIFICATION_REQUIRED, all_present

def size_order() -> tuple:
    """Size order of the catalogue: largest first, ties by id, then albedo with nulls first."""
    return (F.col("diameter").desc(), F.col("id").asc(), F.col("albedo").asc_nulls_first())


def largest_asteroids(df: DataFrame, k: int = 10, rows: int = 10) -> DataFrame:
    """The k largest bodies with the running mean and sample deviation of albedo.

    The frame reaches back ``rows - 1`` rows, which for the top k is all rows
    ranked above; the top k is taken first (a distributed partial top-k), so
    the window only ever sees k rows.
    """
    top = (df.filter(F.col("diameter").isNotNull())
           .select("id", "full_name", "diameter", "albedo")
           .orderBy(*size_order()).limit(k))
    frame = Window.orderBy(*size_order()).rowsBetween(-(rows - 1), Window.currentRow)
    return (top.select("*",
                       F.avg("albedo").over(frame).alias("avg_albedo"),
                       F.stddev_samp("albedo").over(frame).alias("stddev_albedo"))
            .orderBy(*size_order()))


def epoch_bucket(width: int = 10):
    """floor(epoch / width) * width: a bucket of ``width`` Julian days."""
    return (F.floor(F.col("epoch") / F.lit(width)) * F.lit(width)).cast("bigint")


def pha_avg_h(df: DataFrame, bucket: int = 10) -> DataFrame:
    """Mean H per hazard flag and ten-day epoch bucket, for rows with H."""
    return (df.filter(F.col("H").isNotNull())
            .groupBy(F.col("pha"), epoch_bucket(bucket).alias("epoch_bucket"))
            .agg(F.avg("H").alias("avg_H"))
            .orderBy(F.col("pha").asc_nulls_first(), F.col("epoch_bucket").asc_nulls_first()))


def neo_group_set(df: DataFrame) -> DataFrame:
    """Mean diameter, albedo and q of NEOs per label combination (plain GROUP BY)."""
    return (df.filter(F.col("neo") == "Y")
            .groupBy(labels.magnitude_category("H").alias("abs_mag_category"),
                     labels.orbit_category("orbit_id").alias("orbit_class_category"),
                     labels.size_category("diameter").alias("size_category"))
            .agg(F.avg("diameter").alias("avg_diameter"),
                 F.avg("albedo").alias("avg_albedo"),
                 F.avg("q").alias("avg_perihelion_distance")))


def perh_dist(df: DataFrame, min_diameter: float = 1000.0, max_q: float = 0.5) -> DataFrame:
    """Rows per class with diameter > min_diameter and q < max_q (units as stored)."""
    return (df.filter((F.col("diameter") > min_diameter) & (F.col("q") < max_q))
            .groupBy("class").count())


def sorted_with_ties_split(df: DataFrame, *order) -> DataFrame:
    """Sort by ``order``; rows tied on it may come in any order.

    A per-row tiebreaker joins the sort key, so the range partitioning of a
    global sort can split a run of equal keys (a common value, a null, or
    copies of one row) over many tasks instead of one.
    """
    cols = df.columns
    return df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").select(*cols)


def hazardous_asteroids(df: DataFrame) -> DataFrame:
    """Potentially hazardous bodies, smallest orbit intersection distance first (nulls first)."""
    rows = df.filter(F.col("pha") == "Y").select("full_name", "diameter", "albedo", "epoch", "per", "moid")
    return sorted_with_ties_split(rows, F.col("moid").asc_nulls_first())


def close_hazardous_asteroids(df: DataFrame, reference_mjd: float = 58484.0) -> DataFrame:
    """NEOs by |epoch_mjd - reference_mjd| ascending, nulls first.

    The value is the distance in days between the orbit epoch and the
    reference day (MJD 58484 is 2019-01-01), not a predicted approach; the
    selection is by the NEO flag, not the hazard flag.
    """
    gap = F.abs(F.col("epoch_mjd").cast("double") - F.lit(float(reference_mjd)))
    rows = (df.filter(F.col("neo") == "Y")
            .select(gap.alias("time_to_closest_approach"), "full_name", "diameter", "albedo"))
    return sorted_with_ties_split(rows, F.col("time_to_closest_approach").asc_nulls_first())


def neo_share(df: DataFrame) -> DataFrame:
    """Percentage of rows flagged exactly 'Y' as NEO and the rest; null for no rows.

    One conditional aggregate: a single scan for both counts.
    """
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("neo") == "Y").alias("k"))
    pct = F.try_divide(F.col("k").cast("double"), F.col("n").cast("double")) * F.lit(100.0)
    return counts.select(pct.alias("neo_percent"), (F.lit(100.0) - pct).alias("non_neo_percent"))


def class_summary(df: DataFrame) -> DataFrame:
    """Mean H and largest diameter per class value as read."""
    return df.groupBy("class").agg(F.avg("H").alias("mean_H"), F.max("diameter").alias("max_diameter"))


def cleaning_loss(df: DataFrame, required=CLASSIFICATION_REQUIRED) -> DataFrame:
    """Total rows next to the rows the classification cleaning keeps."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(all_present(required)).alias("kept_rows"))


PREVIEW_COLUMNS = ("id", "spkid", "full_name", "neo", "pha", "H", "diameter", "albedo",
                   "orbit_id", "epoch", "class")


def preview(df: DataFrame, n: int = 20, order_by=("id",), columns=PREVIEW_COLUMNS) -> DataFrame:
    """The first n rows in the given order (a top-n, not a full sort)."""
    return df.select(*columns).orderBy(*order_by).limit(n)


def select_columns(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns)


# Reference SQL of the reports, over the CTE ``cat`` (the catalogue, NaN as null).
SIZE_ORDER_SQL = 'diameter DESC, id ASC, albedo ASC NULLS FIRST'
LABELS_SQL = """
  CASE WHEN H < 15 THEN 'Very Bright' WHEN H >= 15 AND H < 20 THEN 'Moderately Bright' ELSE 'Dim' END
    AS abs_mag_category,
  CASE WHEN starts_with(orbit_id, 'M') THEN 'Main Belt' WHEN starts_with(orbit_id, 'O') THEN 'Outer Solar System'
       WHEN starts_with(orbit_id, 'I') THEN 'Inner Solar System' ELSE 'Unknown' END AS orbit_class_category,
  CASE WHEN diameter < 1 THEN 'Small' WHEN diameter >= 1 AND diameter <= 10 THEN 'Medium'
       WHEN diameter > 10 THEN 'Large' ELSE 'Unknown' END AS size_category"""

LABELLED_CATALOGUE_SQL = f"SELECT *, {LABELS_SQL} FROM cat"
LARGEST_ASTEROIDS_SQL = f"""
SELECT id, full_name, diameter, albedo,
       avg(albedo) OVER w AS avg_albedo, stddev_samp(albedo) OVER w AS stddev_albedo
FROM (SELECT id, full_name, diameter, albedo FROM cat WHERE diameter IS NOT NULL
      ORDER BY {SIZE_ORDER_SQL} LIMIT 10) top
WINDOW w AS (ORDER BY {SIZE_ORDER_SQL} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
ORDER BY {SIZE_ORDER_SQL}"""
PHA_AVG_H_SQL = """
SELECT pha, CAST(floor(epoch / 10) * 10 AS BIGINT) AS epoch_bucket, avg(H) AS avg_H
FROM cat WHERE H IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
NEO_GROUP_SET_SQL = f"""
SELECT abs_mag_category, orbit_class_category, size_category, avg(diameter) AS avg_diameter,
       avg(albedo) AS avg_albedo, avg(q) AS avg_perihelion_distance
FROM (SELECT diameter, albedo, q, {LABELS_SQL} FROM cat WHERE neo = 'Y') t GROUP BY 1, 2, 3"""
PERH_DIST_SQL = 'SELECT "class", count(*) AS "count" FROM cat WHERE diameter > 1000 AND q < 0.5 GROUP BY 1'
HAZARDOUS_ASTEROIDS_SQL = """
SELECT full_name, diameter, albedo, epoch, per, moid FROM cat WHERE pha = 'Y' ORDER BY moid NULLS FIRST"""
CLOSE_HAZARDOUS_ASTEROIDS_SQL = """
SELECT abs(CAST(epoch_mjd AS DOUBLE) - 58484.0) AS time_to_closest_approach, full_name, diameter, albedo
FROM cat WHERE neo = 'Y' ORDER BY 1 NULLS FIRST"""
NEO_SHARE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE neo = 'Y') / count(*) * 100.0 END AS neo_percent,
       CASE WHEN count(*) > 0 THEN 100.0 - count(*) FILTER (WHERE neo = 'Y') / count(*) * 100.0 END
         AS non_neo_percent
FROM cat"""
CLASS_SUMMARY_SQL = 'SELECT "class", avg(H) AS mean_H, max(diameter) AS max_diameter FROM cat GROUP BY 1'
CLEANING_LOSS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE H IS NOT NULL AND epoch IS NOT NULL AND diameter IS NOT NULL
                        AND diameter_sigma IS NOT NULL) AS kept_rows
FROM cat"""
CATALOGUE_PREVIEW_SQL = """
SELECT id, spkid, full_name, neo, pha, H, diameter, albedo, orbit_id, epoch, "class" FROM cat ORDER BY id LIMIT 20"""
EXPLORATION_SELECTION_SQL = "SELECT id, full_name, H, diameter FROM cat"
