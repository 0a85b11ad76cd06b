"""Column profiles: counts, nulls, moments, extremes and quartiles per column.

Counts, moments and extremes of every column come from one wide aggregation
(one scan, a one-row shuffle).  Quartiles, exact or from sketches, and distinct
counts are grouped by column over the table in long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.operators.quantiles import approximate, exact_quantiles, sketches

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)
PROFILE_COLUMNS = ("column_name", "data_type", "n_rows", "n_null", "mean", "stddev", "min",
                   "q1", "median", "q3", "max")


def _is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC)


def _wide_stats(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if _is_numeric(f):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    return df.agg(*aggs)


def to_long(df: DataFrame, columns: Sequence[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Numeric columns unpivoted to (name, value double) rows."""
    if not columns:
        return df.sparkSession.createDataFrame([], f"{name} string, {value} double")
    casted = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    return casted.unpivot([], list(columns), name, value)


def _stats(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """One row per column with its exact statistics, from one aggregate fetched as a single row."""
    wide = _wide_stats(df, fields).first()
    rows = []
    for i, f in enumerate(fields):
        moments = [wide[f"{name}{i}"] if _is_numeric(f) else None for name in ("mean", "sd", "min", "max")]
        rows.append((f.name, f.dataType.simpleString(), wide["__rows"], wide[f"n{i}"], *moments, i))
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, n_rows long, n_null long, "
                                                 "mean double, stddev double, min double, max double, position int")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with exact statistics and exact lower quartiles."""
    fields = [df.schema[c] for c in (columns or df.columns)]
    quartiles = exact_quantiles(to_long(df, [f.name for f in fields if _is_numeric(f)]), "column_name", "value", QUARTILES)
    pivot = quartiles.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
          for p, n in zip(QUARTILES, ("q1", "median", "q3"))])
    return (_stats(df, fields).join(F.broadcast(pivot), "column_name", "left")
            .orderBy("position").select(*PROFILE_COLUMNS))


def column_profile_approx(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """The profile with sketched quartiles and approximate distinct counts.

    Quartiles are values of the column whose rank is off by about 0.13% of the
    values; ``rsd`` is the distinct-count sketch's relative standard deviation.
    """
    fields = [df.schema[c] for c in (columns or df.columns)]
    quartiles = sketches(to_long(df, [f.name for f in fields if _is_numeric(f)]), "column_name", "value").select(
        "column_name", *[approximate("sketch", p).alias(n) for p, n in zip(QUARTILES, ("q1", "median", "q3"))])
    distinct = approx_distinct_per_column(df, [f.name for f in fields], rsd)
    return (_stats(df, fields).join(F.broadcast(quartiles), "column_name", "left")
            .join(F.broadcast(distinct), "column_name", "left")
            .orderBy("position").select(*PROFILE_COLUMNS, "approx_distinct"))


def approx_distinct_per_column(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) from one HyperLogLog++ sketch per column.

    The sketches are grouped by column name over the table in long form: one
    sketch per aggregation row keeps the buffer small, where a wide aggregate
    with one sketch per column would carry all of them in every buffer.
    Values are compared as text, which keeps distinct values distinct.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in columns
    ])).alias("s")).select("s.*")
    return long.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("approx_distinct"))


def quantiles_by_group_approx(df: DataFrame, group: str = "class", value: str = "diameter") -> DataFrame:
    """Exact count and sketched quartiles of ``value`` per group with any value."""
    return sketches(df.select(group, value), group, value).select(
        group, F.col("n").alias("n_values"), *[approximate("sketch", p).alias(n) for p, n in zip(QUARTILES, ("q1", "median", "q3"))])


def field_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Counts, nulls, mean, sample deviation, min, exact median and max per numeric field."""
    prof = column_profile(df, fields)
    return prof.select(F.col("column_name").alias("field"), F.col("n_rows").alias("n_records"),
                       "n_null", "mean", "stddev", "min", "median", "max")
