"""Streaming jobs bound to a landing folder.

Each call runs the stream until the landed data is processed (a restart
resumes from ``work_dir``'s checkpoint) and returns the job's output table.
Without ``work_dir`` a new folder under the session's work root is used.
Topic jobs follow the landed records, or ``source`` if given: any stream with
the same columns, such as ``sources.topic.kafka_source(spark, servers)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlens.session import fresh_dir
from orbitlens.sources.landing import FEED_PAGES, HOURLY_LANDINGS, TOPIC_RECORDS, table_path
from orbitlens.streaming import corrections, feed_jobs, summary_jobs, topic_jobs


def _root(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or fresh_dir(spark, name)


def _topic(source_dir: str) -> str:
    return table_path(source_dir, TOPIC_RECORDS)


def feed_records_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Approach records of every usable landed page; unusable pages go to the quarantine."""
    return feed_jobs.feed_records_stream(spark, table_path(source_dir, FEED_PAGES),
                                         _root(spark, work_dir, "feed_records_stream"))


def feed_to_topic_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                         kafka_servers: str | None = None) -> DataFrame:
    """One JSON message per approach record, to Kafka when servers are given, else a folder."""
    return feed_jobs.feed_to_topic_stream(spark, table_path(source_dir, FEED_PAGES),
                                          _root(spark, work_dir, "feed_to_topic_stream"), kafka_servers)


def approach_topic_tail(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Every record's message text, each record once."""
    return topic_jobs.topic_tail_stream(spark, _topic(source_dir), _root(spark, work_dir, "approach_topic_tail"), source=source)


def approach_record_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """The typed record table, each record once; undecodable values quarantined."""
    return topic_jobs.record_ingest(spark, _topic(source_dir), _root(spark, work_dir, "approach_record_ingest"), source=source)


def large_approach_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Records of objects at least 1000 m across, as they arrive."""
    return topic_jobs.large_object_stream(spark, _topic(source_dir), _root(spark, work_dir, "large_approach_stream"), source=source)


def large_approach_window_job(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Count and mean diameter of large objects per 5-minute window of record time."""
    return topic_jobs.windowed_mean_stream(spark, _topic(source_dir),
                                           _root(spark, work_dir, "large_approach_window_job"), source=source)


def large_approach_sliding_avg(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                               source: DataFrame | None = None) -> DataFrame:
    """As the window job, over 5-minute windows starting every minute."""
    return topic_jobs.windowed_mean_stream(spark, _topic(source_dir),
                                           _root(spark, work_dir, "large_approach_sliding_avg"), source=source,
                                           slide="1 minute")


def large_approach_window_by_approach_time(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                           source: DataFrame | None = None) -> DataFrame:
    """As the window job, by the predicted close-approach time."""
    return topic_jobs.windowed_mean_stream(spark, _topic(source_dir),
                                           _root(spark, work_dir, "large_approach_window_by_approach_time"), source=source,
                                           time_col="close_approach_ts")


def large_approach_window_by_hazard(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                    source: DataFrame | None = None) -> DataFrame:
    """As the window job, separately per hazard flag (null included)."""
    return topic_jobs.windowed_mean_stream(spark, _topic(source_dir),
                                           _root(spark, work_dir, "large_approach_window_by_hazard"), source=source,
                                           keys=("is_potentially_hazardous_asteroid",))


def hazardous_approach_hourly(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Records, hazardous records and records without a flag per hour."""
    return topic_jobs.hourly_hazard_stream(spark, _topic(source_dir),
                                           _root(spark, work_dir, "hazardous_approach_hourly"), source=source)


def object_latest_approach_upsert(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                  source: DataFrame | None = None) -> DataFrame:
    """Each object's newest record and its record count, merged batch by batch."""
    return topic_jobs.latest_approach_upsert(spark, _topic(source_dir),
                                             _root(spark, work_dir, "object_latest_approach_upsert"), source=source)


def late_record_drop(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Records that a 10-minute watermark drops because their five-minute window was closed."""
    return topic_jobs.late_record_report(spark, _topic(source_dir), _root(spark, work_dir, "late_record_drop"))


def large_approach_window_corrections(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Window means of large objects as first published, and each correction by late records."""
    return corrections.corrected_window_means(spark, table_path(source_dir, HOURLY_LANDINGS),
                                              _root(spark, work_dir, "large_approach_window_corrections"))


def approach_distance_rollup(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Miss distances and objects per day, month and in all, from stored summaries of days."""
    return summary_jobs.distance_rollup_stream(spark, _topic(source_dir), _root(spark, work_dir, "approach_distance_rollup"), source=source)


def object_message_bursts(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Bursts of topic records about one object, less than ten minutes apart."""
    return summary_jobs.message_burst_stream(spark, _topic(source_dir), _root(spark, work_dir, "object_message_bursts"), source=source)


def feed_publish_check(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """For every listed object, the topic records within a day of the fetch."""
    return summary_jobs.publish_check_stream(spark, table_path(source_dir, FEED_PAGES), _topic(source_dir),
                                             _root(spark, work_dir, "feed_publish_check"), source=source)
