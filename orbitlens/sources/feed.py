"""Landed responses of the daily close-approach feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlens.schemas import FEED_PAGE_SCHEMA
from orbitlens.sources.landing import BATCH_BYTES


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_PAGE_SCHEMA).parquet(path)


def stream_feed_pages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing as a stream of pages; each new file is picked up once."""
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


def feed_scan(spark: SparkSession, path: str, as_of: dt.date | str = "2024-03-31", days: int = 10,
              streaming: bool = False) -> DataFrame:
    """Landed responses requested for the ``days`` days after ``as_of``, in batch or as a stream."""
    pages = stream_feed_pages(spark, path) if streaming else read_feed_pages(spark, path)
    return fetch_window(pages, as_of, days)


def fetch_window(pages: DataFrame, as_of: dt.date | str = "2024-03-31", days: int = 10) -> DataFrame:
    """Pages requested for ``as_of + 1`` to ``as_of + days`` inclusive.

    The bounds are literals, so the predicate reaches the Parquet scan (row
    group skipping, or partition pruning on a date-partitioned landing).
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first = as_of + dt.timedelta(days=1)
    last = as_of + dt.timedelta(days=days)
    return pages.filter((F.col("request_date") >= F.lit(first)) & (F.col("request_date") <= F.lit(last)))


# Reference SQL of the default fetch window (2024-04-01 to 2024-04-10).
FEED_FETCH_WINDOW_SQL = """
SELECT page_id, request_date, timezone('UTC', fetched_at) AS fetched_at, http_status, body FROM feed_pages
WHERE request_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-10'"""
