"""Reproducible splits from a hash of the row key.

``randomSplit`` depends on partitioning and order; a hash of the key does
not, and rows sharing a key always land together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column | str, seed: int | str = 1) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    bits = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 8), 16, 10)
    return bits.cast("bigint").cast("double") / F.lit(TWO_POW_32)


def weighted_split(df: DataFrame, weights: Sequence[float], names: Sequence, key: str = "id",
                   seed: int | str = 1, column: str = "split") -> DataFrame:
    """Tag each row with the name of its share; weights are normalised to sum 1."""
    total = float(sum(weights))
    u = unit_hash(key, seed)
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)


def holdout_split(df: DataFrame, train: float = 0.7, key: str = "id", seed: int | str = 1) -> DataFrame:
    return weighted_split(df, [train, 1.0 - train], ["training", "test"], key, seed, "split")


def fold_column(df: DataFrame, folds: int = 4, key: str = "id", seed: int | str = 1) -> DataFrame:
    """Fold numbers 1..folds of about equal size."""
    u = unit_hash(key, f"fold{seed}")
    return df.withColumn("fold", (F.floor(u * folds) + 1).cast("int"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


# Reference SQL of the splits over the CTE ``cat`` (NaN as null): the same md5 hashes.
_KEPT_SQL = """
SELECT id, coalesce(albedo, 0.0) AS albedo, H, H / 5.0 AS H_divd, diameter, diameter_sigma, epoch,
       CASE WHEN coalesce(albedo, 0.0) >= 0.25 THEN 1.0 ELSE 0.0 END AS can_be_seen,
       CASE WHEN coalesce(albedo, 0.0) >= 0.25 THEN 'Moderately Bright' ELSE 'Can''t be seen' END AS brightness,
       CAST(concat('0x', substr(md5(concat('1:', id)), 1, 8)) AS BIGINT) / 4294967296.0 AS u_split,
       CAST(concat('0x', substr(md5(concat('fold1:', id)), 1, 8)) AS BIGINT) / 4294967296.0 AS u_fold
FROM cat WHERE H IS NOT NULL AND epoch IS NOT NULL AND diameter IS NOT NULL AND diameter_sigma IS NOT NULL"""
HOLDOUT_SPLIT_SQL = f"""
SELECT id, albedo, H, H_divd, diameter, diameter_sigma, epoch, can_be_seen, brightness,
       CASE WHEN u_split < 0.7 THEN 'training' ELSE 'test' END AS split
FROM ({_KEPT_SQL}) k"""
CV_FOLDS_SQL = f"SELECT id, CAST(floor(u_fold * 4) + 1 AS INTEGER) AS fold FROM ({_KEPT_SQL}) k"
VISIBILITY_FEATURES_SQL = f"""
SELECT id, [H, H_divd, diameter, albedo] AS features, can_be_seen AS label,
       CASE WHEN u_split < 0.7 THEN 'training' ELSE 'test' END AS split
FROM ({_KEPT_SQL}) k"""
