"""The approach topic: landed records in batch or as a stream, or Kafka itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlens.schemas import TOPIC_RECORD_SCHEMA
from orbitlens.sources.landing import BATCH_BYTES

DEFAULT_TOPIC = "near_earth_objects"


def read_topic_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def stream_topic_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream, with the Kafka source's columns."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


def kafka_source(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 group_id: str | None = None, starting_offsets: str = "earliest",
                 options: dict | None = None) -> DataFrame:
    """Subscribe to the topic; rows have the same columns as the landed records.

    Needs the spark-sql-kafka package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
