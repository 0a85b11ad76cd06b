"""Streaming jobs over topic and feed whose results don't depend on the order of arrival.

Each micro-batch stores a small summary of its new records under its epoch, so a
re-run epoch replaces its own.  Results are put together from the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.operators.bursts import join_bursts, message_bursts
from orbitlens.operators.feed import approach_records, parse_pages, usable_pages
from orbitlens.operators.intime import published_listings, unlisted_records
from orbitlens.operators.sketches import SUMMARY_SCHEMA, daily_summaries, distance_rollup, merged
from orbitlens.operators.topic import RECORD_KEY
from orbitlens.schemas import columns
from orbitlens.sources.feed import stream_feed_pages
from orbitlens.streaming.epochs import read_epochs, read_snapshot, run_available_now, write_epoch, write_snapshot
from orbitlens.streaming.topic_jobs import record_ingest, run_intake

BURST_SCHEMA = columns(asteroid_name=T.StringType, burst_start=T.TimestampType, burst_end=T.TimestampType, n_records=T.LongType)
LISTING_SCHEMA = columns(page_id=T.LongType, asteroid_name=T.StringType, fetched_at=T.TimestampType)
UNLISTED_SCHEMA = columns(topic=T.StringType, partition=T.IntegerType, offset=T.LongType, timestamp=T.TimestampType, asteroid_name=T.StringType)


def distance_rollup_stream(spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Miss distances and objects per day, month and in all; ``root/days`` keeps one summary per day."""
    def handle(fresh: DataFrame, epoch_id: int) -> None:
        before = read_snapshot(spark, f"{root}/days", SUMMARY_SCHEMA, before=epoch_id)
        write_snapshot(merged(before.union(daily_summaries(fresh)), "day"), f"{root}/days", epoch_id)

    run_intake(spark, topic_path, root, handle, max_files_per_trigger, source)
    return distance_rollup(read_snapshot(spark, f"{root}/days", SUMMARY_SCHEMA))


def message_burst_stream(spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Bursts of records about one object; each micro-batch adds its own, which join when read."""
    def handle(fresh: DataFrame, epoch_id: int) -> None:
        write_epoch(message_bursts(fresh), f"{root}/bursts", epoch_id)

    run_intake(spark, topic_path, root, handle, max_files_per_trigger, source)
    return join_bursts(read_epochs(spark, f"{root}/bursts", BURST_SCHEMA))


def publish_check_stream(spark: SparkSession, pages_path: str, topic_path: str, root: str,
                         max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Per page and listed object, the topic records within a day of the fetch.

    Both streams are stored as they land, since a page may come long after the
    records that it explains.  Each run then compares all that is stored and
    writes the records without a listing, see ``unlisted``.
    """
    def listings(batch: DataFrame, epoch_id: int) -> None:
        rows = approach_records(usable_pages(parse_pages(batch)), keep=("fetched_at",))
        write_epoch(rows.select("page_id", "asteroid_name", "fetched_at").distinct(), f"{root}/listings", epoch_id)

    run_available_now(stream_feed_pages(spark, pages_path, max_files_per_trigger), f"{root}/_pages", foreach_batch=listings)
    records = record_ingest(spark, topic_path, f"{root}/topic", max_files_per_trigger, source).select(
        *RECORD_KEY, "timestamp", "asteroid_name")
    listed = read_epochs(spark, f"{root}/listings", LISTING_SCHEMA)
    write_epoch(unlisted_records(records, listed), f"{root}/unlisted", _runs(spark, root) + 1)
    return published_listings(listed, records)


def _runs(spark: SparkSession, root: str) -> int:
    """The number of the last run that wrote the records without a listing."""
    known = read_epochs(spark, f"{root}/unlisted", UNLISTED_SCHEMA, missing_as_none=True)
    return 0 if known is None else spark.read.schema("epoch long").parquet(f"{root}/unlisted").agg(F.max("epoch")).first()[0] or 0


def unlisted(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that matched no listing in the last run of ``publish_check_stream``."""
    return spark.read.schema(UNLISTED_SCHEMA).parquet(f"{root}/unlisted/epoch={_runs(spark, root)}")
