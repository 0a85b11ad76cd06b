"""Structured Streaming jobs over landed feed responses.

New landing files are picked up once each (the file source's log is part of
the checkpoint).  Every micro-batch parses its pages once, then writes the
approach records, the quarantined pages and, for publishing, the messages,
each to its epoch folder, so a re-run epoch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orbitlens.operators.feed import (RECORD_COLUMNS, approach_records, encode_messages, page_quarantine,
                                      parse_pages, usable_pages)
from orbitlens.sources.feed import stream_feed_pages
from orbitlens.sources.sinks import kafka_sink
from orbitlens.sources.topic import DEFAULT_TOPIC
from orbitlens.streaming.epochs import read_epochs, read_if_present, run_available_now, write_epoch

RECORD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("date_key", T.DateType()),
    T.StructField("position", T.IntegerType()), T.StructField("asteroid_name", T.StringType()),
    T.StructField("estimated_diameter", T.DoubleType()), T.StructField("close_approach_date_time", T.StringType()),
    T.StructField("velocity_km_h", T.StringType()), T.StructField("distance_to_earth_km", T.StringType()),
    T.StructField("is_potentially_hazardous_asteroid", T.BooleanType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("request_date", T.DateType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("reason", T.StringType()),
])
MESSAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("date_key", T.DateType()),
    T.StructField("position", T.IntegerType()), T.StructField("message", T.StringType()),
])


def _published(spark: SparkSession, root: str, epoch_id: int) -> bool:
    """Whether this epoch's messages already reached the broker."""
    return read_if_present(spark.read.schema("epoch long"), f"{root}/published/epoch={epoch_id}") is not None


def _flatten_batch(batch: DataFrame, root: str, epoch_id: int, publish: bool,
                   kafka_servers: str | None, topic: str) -> None:
    parsed = parse_pages(batch).persist()
    try:
        records = approach_records(usable_pages(parsed)).select(*RECORD_COLUMNS)
        write_epoch(records, f"{root}/records", epoch_id)
        write_epoch(page_quarantine(parsed), f"{root}/quarantine", epoch_id)
    finally:
        parsed.unpersist()
    if publish:
        written = batch.sparkSession.read.schema(RECORD_SCHEMA).parquet(f"{root}/records/epoch={epoch_id}")
        messages = encode_messages(written)
        write_epoch(messages, f"{root}/messages", epoch_id)
        if kafka_servers and not _published(batch.sparkSession, root, epoch_id):
            kafka_sink(messages, kafka_servers, topic)
            # A re-run of this epoch finds the marker and does not publish again;
            # only a failure between the send and this write can repeat messages.
            marker = batch.sparkSession.createDataFrame([(int(epoch_id),)], "epoch long")
            marker.write.mode("overwrite").parquet(f"{root}/published/epoch={epoch_id}")


def feed_records_stream(spark: SparkSession, pages_path: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Approach records of every landed page, appended as pages land."""
    run_available_now(stream_feed_pages(spark, pages_path, max_files_per_trigger), f"{root}/_checkpoint",
                      foreach_batch=lambda b, e: _flatten_batch(b, root, e, False, None, DEFAULT_TOPIC))
    return read_epochs(spark, f"{root}/records", RECORD_SCHEMA)


def feed_to_topic_stream(spark: SparkSession, pages_path: str, root: str, kafka_servers: str | None = None,
                         topic: str = DEFAULT_TOPIC, max_files_per_trigger: int | None = None) -> DataFrame:
    """One unkeyed message per approach record, published as pages land."""
    run_available_now(stream_feed_pages(spark, pages_path, max_files_per_trigger), f"{root}/_checkpoint",
                      foreach_batch=lambda b, e: _flatten_batch(b, root, e, True, kafka_servers, topic))
    return read_epochs(spark, f"{root}/messages", MESSAGE_SCHEMA)


def quarantined_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
