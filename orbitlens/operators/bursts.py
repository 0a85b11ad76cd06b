"""Bursts: rows of one object that follow each other closely in time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bursts shrink to a few bytes each in a shuffle, so Spark would put many millions of them
# into one task by their size there; they are dealt out by number instead.
BURSTS_PER_TASK = 1 << 18


def _joined(bursts: DataFrame, keys: list[str], gap: int, tasks: int) -> DataFrame:
    """Put bursts of equal ``keys`` together where less than ``gap`` microseconds lie between them."""
    in_time = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("burst_start") - F.unix_micros(reached) >= gap, F.lit(True))
    return (bursts.repartition(tasks, *keys).withColumn("apart", apart).withColumn("burst", F.count_if("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "burst").agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
                                         F.sum("n_records").alias("n_records")).drop("burst"))


def _tasks(rows: DataFrame) -> int:
    return max(1, math.ceil(rows.count() / BURSTS_PER_TASK))


def join_bursts(bursts: DataFrame, minutes: int = 10, tasks: int | None = None) -> DataFrame:
    """Bursts found in parts of the data, joined where they meet, whatever their order.

    Without a number of ``tasks`` the bursts are counted for it, so they should be stored or cached.
    """
    return _joined(bursts, ["asteroid_name"], minutes * 60_000_000, tasks or _tasks(bursts)).select("asteroid_name", "burst_start", "burst_end", "n_records")


def message_bursts(records: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per burst: records of one object with less than ``minutes`` between each and the next.

    Bursts are found per object and hour first.  An hour holds few of them, so
    little is left to join of an object that has a large share of all records.
    ``records`` is read twice and should be cached.
    """
    tasks = _tasks(records)
    alone = records.filter("asteroid_name is not null").select(
        "asteroid_name", F.date_trunc("hour", "timestamp").alias("hour"), F.col("timestamp").alias("burst_start"),
        F.col("timestamp").alias("burst_end"), F.lit(1).cast("long").alias("n_records"))
    return join_bursts(_joined(alone, ["asteroid_name", "hour"], minutes * 60_000_000, tasks), minutes, tasks)
