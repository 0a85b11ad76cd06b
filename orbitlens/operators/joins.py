"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The count runs a job on the (small) lookup side; a side over the bound
    joins as a normal shuffle join, which AQE may still turn into a
    broadcast from runtime statistics.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
