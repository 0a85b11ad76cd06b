"""Trailing statistics over a sorted table, without a single-partition window.

A frame such as ``ROWS BETWEEN 9 PRECEDING AND CURRENT ROW`` over a whole
table (or over one class holding most of it) would move every row to one
task.  Instead the rows are range-partitioned on (group, order), so a large
group spans many partitions, and the partitions are checkpointed so their
boundaries are fixed.  All but the first ``rows - 1`` rows of a partition have
their whole frame in it, so each task computes theirs batch by batch with numpy.
The frames of those first rows reach back over one border or more: they lie
within the first and last ``rows - 1`` rows of the partitions, a small table
over which Spark's own window runs.  Apart from the range exchange only these
border rows are shuffled, and no task holds more than its partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.functions.values import nan_to_null
from orbitlens.session import ensure_checkpoint_dir

GROUP_KEY = "_group_key"
PLACE = "_place"
# Spark's increasing ids hold the row's number within its partition in the lower 33 bits.
_ROW_NUMBER = (1 << 33) - 1

# The per-partition helpers below travel with each job by value, so executors
# run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _window_matrix(values: np.ndarray, groups: np.ndarray, rows: int) -> np.ndarray:
    """(n, rows) matrix: row i holds values i, i-1, ... of the same group, NaN elsewhere."""
    n = len(values)
    idx = np.arange(n)[:, None] - np.arange(rows)[None, :]
    inside = idx >= 0
    safe = np.where(inside, idx, 0)
    inside &= groups[safe] == groups[:, None]
    return np.where(inside, values[safe], np.nan)


def _mean_and_sample_std(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    present = ~np.isnan(window)
    count = present.sum(axis=1)
    total = np.where(present, window, 0.0).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(count > 0, total / np.maximum(count, 1), np.nan)
        dev = np.where(present, window - mean[:, None], 0.0)
        var = (dev * dev).sum(axis=1) / np.maximum(count - 1, 1)
    std = np.where(count > 1, np.sqrt(var), np.nan)
    return mean, std


def _border_rows(rows: int):
    """The first and the last ``rows - 1`` rows of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for pdf in batches:
            first = pdf[PLACE] & _ROW_NUMBER < rows - 1
            yield pdf[first]
            rest = pdf[~first]
            last = (rest if last is None else pd.concat([last, rest], ignore_index=True)).tail(rows - 1)
        if last is not None:
            yield last

    return run


def _stats_within_partition(value: str, rows: int, out_mean: str, out_std: str, columns: list[str]):
    """The statistics of all rows but the first ``rows - 1`` of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lead = None
        for pdf in batches:
            full = pdf if lead is None else pd.concat([lead, pdf], ignore_index=True)
            vals = pd.to_numeric(full[value], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
            mean, std = _mean_and_sample_std(_window_matrix(vals, pd.factorize(full[GROUP_KEY])[0], rows))
            full = full.assign(**{out_mean: mean, out_std: std})
            fresh = full.iloc[len(full) - len(pdf):]
            yield fresh.loc[fresh[PLACE] & _ROW_NUMBER >= rows - 1, columns + [out_mean, out_std]]
            lead = full[pdf.columns].tail(rows - 1)

    return run


def trailing_stats(df: DataFrame, value: str, order: Sequence, partition_by: Sequence[str] = (),
                   rows: int = 10, out_mean: str = "avg_albedo", out_std: str = "stddev_albedo",
                   columns: Sequence[str] | None = None, n_ranges: int | None = None) -> DataFrame:
    """Mean and sample deviation of ``value`` over each row and the ``rows - 1`` before it.

    ``order`` is a sequence of sort-order Columns (e.g. ``F.col('d').desc()``);
    the frame is taken within each ``partition_by`` group (the whole table when
    empty).  Nulls take a place in the frame but are skipped by the statistics;
    the mean needs one value and the deviation two.  The output holds
    ``columns`` (default: every input column) plus the two statistics, one row
    per input row, in no particular order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = list(columns or df.columns)
    key = (F.to_json(F.struct(*[F.col(c) for c in partition_by])) if partition_by
           else F.lit(""))
    needed = list(dict.fromkeys(columns + [value] + list(partition_by)))
    group_order = [F.col(c).asc_nulls_first() for c in partition_by]
    # Rows tied on the whole order may come in any order; a per-row tiebreaker
    # lets the range partitioning split a run of ties (or of copies of one row).
    keyed = df.select(*needed, key.alias(GROUP_KEY), F.monotonically_increasing_id().alias("_tie"))
    full_order = [*group_order, *order, F.col("_tie")]
    # Without an explicit count, adaptive execution sizes the ranges from the
    # data; coalesced ranges stay contiguous, which is all the carry needs.
    ranged = (keyed.repartitionByRange(n_ranges, *full_order) if n_ranges
              else keyed.repartitionByRange(*full_order))
    ranged = ranged.sortWithinPartitions(*full_order).checkpoint(eager=True)

    placed = ranged.withColumn(PLACE, F.monotonically_increasing_id())
    out_fields = [placed.schema[c] for c in columns] + [T.StructField(out_mean, T.DoubleType()),
                                                        T.StructField(out_std, T.DoubleType())]
    within = placed.mapInPandas(_stats_within_partition(value, rows, out_mean, out_std, columns), T.StructType(out_fields))
    frame = Window.partitionBy(GROUP_KEY).orderBy(PLACE).rowsBetween(1 - rows, Window.currentRow)
    number = nan_to_null(F.col(value).cast("double"))
    first = (placed.mapInPandas(_border_rows(rows), placed.schema)
             .withColumns({out_mean: F.avg(number).over(frame), out_std: F.stddev_samp(number).over(frame)})
             .filter(F.col(PLACE).bitwiseAND(_ROW_NUMBER) < rows - 1))
    return within.union(first.select(*columns, out_mean, out_std))


# Reference SQL of the trailing albedo statistics over the CTE ``cat`` (NaN as null).
TRAILING_ALBEDO_BY_CLASS_SQL = """
SELECT "class", id, diameter, albedo, avg(albedo) OVER w AS avg_albedo, stddev_samp(albedo) OVER w AS stddev_albedo
FROM cat WHERE diameter IS NOT NULL
WINDOW w AS (PARTITION BY "class" ORDER BY diameter DESC, id ASC, albedo ASC NULLS FIRST
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""
TRAILING_ALBEDO_GLOBAL_SQL = """
SELECT id, diameter, albedo, avg(albedo) OVER w AS avg_albedo, stddev_samp(albedo) OVER w AS stddev_albedo
FROM cat WHERE diameter IS NOT NULL
WINDOW w AS (ORDER BY diameter DESC, id ASC, albedo ASC NULLS FIRST ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""
