"""Catalogue data quality: one current row per body, rule checks, code coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.operators.joins import small_side

DEDUP_COLUMNS = ("id", "spkid", "full_name", "neo", "pha", "H", "diameter", "albedo", "orbit_id",
                 "epoch", "epoch_mjd", "class")
FLAG_VALUES = ("Y", "N")


def latest_per_key(df: DataFrame, key: str, order: list[Column], columns) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (nulls lose).

    ``max`` over a struct sorts, but has a map-side partial step, so a key holding a large share of the rows is reduced to one row
    per map task before the shuffle.
    """
    ranked = [F.struct(o.isNotNull().alias(f"_h{i}"), o.alias(f"_o{i}")) for i, o in enumerate(order)]
    best = F.max(F.struct(*ranked, F.struct(*[F.col(c) for c in columns]).alias("_row")))
    return df.groupBy(key).agg(best.alias("_best")).select("_best._row.*")


def catalogue_dedup(df: DataFrame, columns=DEDUP_COLUMNS) -> DataFrame:
    """One row per exact id: the orbit solution with the latest epoch."""
    return latest_per_key(df, "id", [F.col("epoch")], columns)


def validation_reasons(df: DataFrame, classes: DataFrame, max_codes: int = 10000) -> DataFrame:
    """Add ``reasons``: the sorted names of the rules a row fails (empty when valid).

    Rules: 'neo' / 'pha' when the flag is present but not exactly Y or N;
    'class' when class is null or not exactly a code; 'nan' when any double
    column holds NaN (so read the catalogue without NaN conversion).  The code
    list joins as a broadcast only after its size is checked.
    """
    codes = classes.select(F.col("class").alias("_code")).distinct()
    codes = small_side(codes, max_codes)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(f"`{c}`")), F.lit(False))
    joined = df.join(codes, df["class"] == codes["_code"], "left")
    bad_flag = lambda c: F.col(c).isNotNull() & ~F.col(c).isin(*FLAG_VALUES)
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("_code").isNull(), F.lit("class")),
        F.when(any_nan, F.lit("nan")),
        F.when(bad_flag("neo"), F.lit("neo")),
        F.when(bad_flag("pha"), F.lit("pha")),
    )))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], reasons.alias("reasons"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``reasons``, quarantined rows whole, with ``reasons``)."""
    failing = F.size("reasons") > 0
    valid = checked.filter(~failing).drop("reasons")
    quarantine = checked.filter(failing)
    return valid, quarantine


def class_code_coverage(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows per code of the lookup, plus one 'unmatched' row (class null or unknown).

    The catalogue is read once and reduced to one row per class value before any join.
    """
    codes = classes.select("class", "class_name")
    known = codes.select("class", F.col("class").alias("code")).distinct()
    counts = (df.groupBy("class").agg(F.count(F.lit(1)).alias("n")).join(known, "class", "left")
              .groupBy("code", F.col("code").isNull().alias("other")).agg(F.sum("n").alias("n")))
    rest = df.sparkSession.range(1).select(F.lit(None).cast("string").alias("class"), F.lit("unmatched").alias("class_name"),
                                           F.lit(True).alias("listed_other"))
    listed = codes.withColumn("listed_other", F.lit(False)).unionByName(rest)
    same = (F.col("listed_other") == F.col("other")) & F.col("class").eqNullSafe(F.col("code"))
    return listed.join(counts, same, "left").select(
        "class", "class_name", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))


# Reference SQL.  Dedup reads the CTE ``cat`` (NaN as null); validation reads the raw table.
CATALOGUE_DEDUP_SQL = """
SELECT id, spkid, full_name, neo, pha, H, diameter, albedo, orbit_id, epoch, epoch_mjd, "class"
FROM cat QUALIFY row_number() OVER (PARTITION BY id ORDER BY epoch DESC NULLS LAST) = 1"""
CATALOGUE_QUARANTINE_SQL = """
SELECT id, reasons FROM (
  SELECT s.id, list_sort(list_filter([
      CASE WHEN k."class" IS NULL THEN 'class' END,
      CASE WHEN coalesce(isnan(H) OR isnan(diameter) OR isnan(albedo) OR isnan(diameter_sigma)
                OR isnan(epoch) OR isnan(epoch_cal) OR isnan(e) OR isnan(a) OR isnan(q) OR isnan(i)
                OR isnan(om) OR isnan(w) OR isnan(ad) OR isnan(n) OR isnan(per) OR isnan(per_y)
                OR isnan(moid) OR isnan(moid_ld) OR isnan(sigma_e) OR isnan(rms), false) THEN 'nan' END,
      CASE WHEN neo IS NOT NULL AND neo NOT IN ('Y', 'N') THEN 'neo' END,
      CASE WHEN pha IS NOT NULL AND pha NOT IN ('Y', 'N') THEN 'pha' END], lambda x: x IS NOT NULL)) AS reasons
  FROM sbdb_catalogue s LEFT JOIN orbit_class_codes k ON s."class" = k."class") t
WHERE len(reasons) > 0"""
CLASS_CODE_COVERAGE_SQL = """
WITH counts AS (SELECT "class", count(*) AS n FROM sbdb_catalogue GROUP BY 1)
SELECT k."class", k.class_name, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM orbit_class_codes k LEFT JOIN counts c ON c."class" = k."class"
UNION ALL
SELECT NULL, 'unmatched', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM counts c WHERE NOT EXISTS (SELECT 1 FROM orbit_class_codes k WHERE k."class" = c."class")"""


def neo_class_consistency(df: DataFrame, classes: DataFrame, max_codes: int = 10000) -> DataFrame:
    """Per class code: rows, rows flagged NEO, and rows whose Y/N flag contradicts the class.

    A class is near-Earth or not by the lookup; a row flagged 'Y' in a
    non-NEO class, or 'N' in a NEO class, disagrees.  Other flag values and
    classes outside the lookup are left out.  The catalogue is reduced to one
    row per (class, flag) before the join with the checked lookup.
    """
    counts = df.groupBy("class", "neo").agg(F.count(F.lit(1)).alias("n"))
    codes = small_side(classes.select("class", "is_neo_class"), max_codes)
    joined = counts.join(codes, "class")
    disagree = ((F.col("neo") == "Y") & ~F.col("is_neo_class")) | ((F.col("neo") == "N") & F.col("is_neo_class"))
    return (joined.groupBy("class", "is_neo_class")
            .agg(F.sum("n").alias("n_rows"),
                 F.sum(F.when(F.col("neo") == "Y", F.col("n")).otherwise(0)).alias("n_flagged_neo"),
                 F.sum(F.when(disagree, F.col("n")).otherwise(0)).alias("n_disagree")))


NEO_CLASS_CONSISTENCY_SQL = """
SELECT s."class", k.is_neo_class, count(*) AS n_rows, count(*) FILTER (WHERE neo = 'Y') AS n_flagged_neo,
       count(*) FILTER (WHERE (neo = 'Y' AND NOT k.is_neo_class) OR (neo = 'N' AND k.is_neo_class)) AS n_disagree
FROM sbdb_catalogue s JOIN orbit_class_codes k ON s."class" = k."class" GROUP BY 1, 2"""


def orbit_class_summary(df: DataFrame, classes: DataFrame, max_codes: int = 10000) -> DataFrame:
    """Per class code of the lookup: rows, distinct bodies, NEO and PHA rows, mean a, e and i.

    The catalogue is aggregated per class first (map-side partial
    aggregation), then joined with the checked lookup; rows whose class is not
    a code are left out.
    """
    per_class = df.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_bodies"),
        F.count_if(F.col("neo") == "Y").alias("n_neo"), F.count_if(F.col("pha") == "Y").alias("n_pha"),
        F.avg("a").alias("mean_a"), F.avg("e").alias("mean_e"), F.avg("i").alias("mean_i"))
    codes = small_side(classes.select("class", "class_name"), max_codes)
    return per_class.join(codes, "class").select("class", "class_name", "n_rows", "n_bodies", "n_neo", "n_pha",
                                                 "mean_a", "mean_e", "mean_i")


ORBIT_CLASS_SUMMARY_SQL = """
SELECT c."class", k.class_name, count(*) AS n_rows, count(DISTINCT id) AS n_bodies,
       count(*) FILTER (WHERE neo = 'Y') AS n_neo, count(*) FILTER (WHERE pha = 'Y') AS n_pha,
       avg(a) AS mean_a, avg(e) AS mean_e, avg(i) AS mean_i
FROM cat c JOIN orbit_class_codes k ON c."class" = k."class" GROUP BY 1, 2"""
