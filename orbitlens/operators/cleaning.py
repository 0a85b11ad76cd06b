"""Row filters, imputation and the labelled catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlens.functions import labels

CLASSIFICATION_REQUIRED = ("H", "epoch", "diameter", "diameter_sigma")
CLASSIFICATION_COLUMNS = ("albedo", "H", "H_divd", "diameter", "diameter_sigma", "epoch",
                          "can_be_seen", "brightness")


def all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require_present(df: DataFrame, columns) -> DataFrame:
    """Rows in which every one of ``columns`` is non-null."""
    return df.filter(all_present(columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows without a null (or NaN) in any column."""
    return df.na.drop("any")


def impute_albedo(df: DataFrame, value: float = 0.0) -> DataFrame:
    return df.withColumn("albedo", F.coalesce(F.col("albedo"), F.lit(float(value))))


def flagged(df: DataFrame, flag: str, value: str = "Y") -> DataFrame:
    """Rows whose flag column is exactly ``value``; null and other spellings fail."""
    return df.filter(F.col(flag) == F.lit(value))


def label_catalogue(df: DataFrame) -> DataFrame:
    """Add the three report labels; every input column is kept as read."""
    return df.select(
        "*",
        labels.magnitude_category("H").alias("abs_mag_category"),
        labels.orbit_category("orbit_id").alias("orbit_class_category"),
        labels.size_category("diameter").alias("size_category"),
    )


def classification_table(df: DataFrame, keep=()) -> DataFrame:
    """The visibility classifiers' input.

    Keeps rows with H, epoch, diameter and diameter_sigma present, sets a
    missing albedo to 0, and adds brightness, can_be_seen and H_divd.  The label
    is a threshold on albedo, which is also a feature: the classifiers learn
    that rule.  ``keep`` names extra columns to carry (the split needs ``id``).
    """
    base = impute_albedo(require_present(df, CLASSIFICATION_REQUIRED))
    return base.select(
        *[F.col(c) for c in keep],
        "albedo", "H",
        labels.scaled_magnitude("H").alias("H_divd"),
        "diameter", "diameter_sigma", "epoch",
        labels.visibility_label("albedo").alias("can_be_seen"),
        labels.brightness_label("albedo").alias("brightness"),
    )


def clustering_table(df: DataFrame) -> DataFrame:
    """Bodies with diameter and eccentricity, with the four-band size label."""
    return require_present(df, ("diameter", "e")).select(
        "diameter", "e", labels.size_category_fine("diameter").alias("size_category"))


# Reference SQL over the CTE ``cat`` (the catalogue, NaN as null).
CLASSIFICATION_TABLE_SQL = """
SELECT coalesce(albedo, 0.0) AS albedo, H, H / 5.0 AS H_divd, diameter, diameter_sigma, epoch,
       CASE WHEN coalesce(albedo, 0.0) >= 0.25 THEN 1.0 ELSE 0.0 END AS can_be_seen,
       CASE WHEN coalesce(albedo, 0.0) >= 0.25 THEN 'Moderately Bright' ELSE 'Can''t be seen' END AS brightness
FROM cat WHERE H IS NOT NULL AND epoch IS NOT NULL AND diameter IS NOT NULL AND diameter_sigma IS NOT NULL"""
CLUSTERING_TABLE_SQL = """
SELECT diameter, e,
       CASE WHEN diameter < 1 THEN 'Small' WHEN diameter < 5 THEN 'Medium' WHEN diameter < 10 THEN 'Large'
            ELSE 'X-Large' END AS size_category
FROM cat WHERE diameter IS NOT NULL AND e IS NOT NULL"""
