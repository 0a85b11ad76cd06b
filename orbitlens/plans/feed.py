"""Feed jobs: from landed responses to approach records, messages and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orbitlens.operators import feed, intime
from orbitlens.plans.catalogue import _sink
from orbitlens.sources.feed import fetch_window, read_feed_pages
from orbitlens.sources.landing import FEED_PAGES, table_path
from orbitlens.sources.sinks import FolderSink, kafka_sink, message_folder_sink
from orbitlens.sources.topic import DEFAULT_TOPIC

DEFAULT_AS_OF = dt.date(2024, 3, 31)


def pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed_pages(spark, table_path(source_dir, FEED_PAGES))


def _usable(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.usable_pages(feed.parse_pages(pages(spark, source_dir)))


def feed_fetch_window(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      days: int = 10) -> DataFrame:
    """Landed responses requested for the days after ``as_of``."""
    return fetch_window(pages(spark, source_dir), as_of, days)


def feed_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per listed object of every usable response."""
    return feed.feed_objects(_usable(spark, source_dir))


def approach_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six-field approach record of every listed object."""
    return feed.approach_records(_usable(spark, source_dir))


def approach_message_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The topic's JSON message for every approach record."""
    return feed.encode_messages(feed.approach_records(_usable(spark, source_dir)))


def feed_page_quarantine(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    sink = _sink(spark, sink, "feed_page_quarantine")
    sink.write(feed.page_quarantine(feed.parse_pages(pages(spark, source_dir))), "feed_quarantine")
    return sink.read(spark, "feed_quarantine")


def _records_with_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.approach_records(_usable(spark, source_dir), keep=("fetched_at",))


def approach_record_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct approach, with the values of the latest fetch."""
    return feed.approach_record_dedup(_records_with_fetch(spark, source_dir))


def daily_approach_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of close approach: counts, diameters and the least miss distance."""
    return feed.daily_approach_summary(approach_record_dedup(spark, source_dir))


def closest_approaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten closest distinct approaches."""
    return feed.closest_approaches(approach_record_dedup(spark, source_dir))


def approach_feed_publish(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          days: int = 10, kafka_servers: str | None = None, topic: str = DEFAULT_TOPIC,
                          sink=None) -> DataFrame:
    """The feed job: records of the ten days after ``as_of``, one message each.

    The records are written once (table ``published_records``); the messages
    are encoded from that table and go to Kafka when ``kafka_servers`` is
    given, else to the folder ``messages`` of the sink.  Returns the written
    records, so the feed is parsed a single time.
    """
    sink = _sink(spark, sink, "approach_feed_publish")
    window = fetch_window(pages(spark, source_dir), as_of, days)
    sink.write(feed.publish_records(window, days), "published_records")
    records = sink.read(spark, "published_records")
    messages = feed.encode_messages(records, keys=())
    if kafka_servers:
        kafka_sink(messages, kafka_servers, topic)
    elif isinstance(sink, FolderSink):
        message_folder_sink(messages, sink.path("messages"), mode=sink.mode)
    else:
        sink.write(messages, "messages")
    return records


def feed_topic_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per approach day, the feed's distinct approaches against the topic's records."""
    from orbitlens.operators.reconcile import feed_topic_reconciliation as reconcile
    from orbitlens.plans.topic import records
    return reconcile(approach_record_dedup(spark, source_dir), records(spark, source_dir))


def feed_fetch_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requested day, how often and how late the feed was landed."""
    return feed.fetch_lag(feed.parse_pages(pages(spark, source_dir)))


def object_return_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every close approach of each object in time order, with the days since the one before."""
    return feed.return_visits(_usable(spark, source_dir))


def approach_forecast_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the predicted miss distance of each object and day moved between fetches."""
    return feed.forecast_drift(_usable(spark, source_dir))


def concurrent_approaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per close approach, how many others pass within an hour of it."""
    return intime.concurrent_approaches(approach_record_dedup(spark, source_dir))


def topic_record_last_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each topic record with what the feed last said about its object before."""
    from orbitlens.plans.topic import records
    return intime.last_listings(records(spark, source_dir), _records_with_fetch(spark, source_dir))


def object_cross_reference(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """Bodies by provisional designation across catalogue, feed and topic, written as ``cross_reference``."""
    from orbitlens.operators.reconcile import cross_reference
    from orbitlens.plans.catalogue import catalogue
    from orbitlens.plans.topic import records
    sink = _sink(spark, sink, "object_cross_reference")
    sink.write(cross_reference(catalogue(spark, source_dir), feed_objects(spark, source_dir), records(spark, source_dir)), "cross_reference")
    return sink.read(spark, "cross_reference")
