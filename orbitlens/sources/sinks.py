"""Where the jobs write: folders of Parquet tables, JDBC databases and Kafka."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from orbitlens.sources.topic import DEFAULT_TOPIC


@dataclass
class FolderSink:
    """Tables as Parquet folders under ``root``; ``mode`` as in DataFrameWriter."""

    root: str
    mode: str = "errorifexists"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str) -> str:
        target = self.path(name)
        df.write.mode(self.mode).parquet(target)
        return target

    def read(self, spark, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


@dataclass
class JdbcSink:
    """Tables in a database.  Credentials come from the caller's ``properties``.

    ``num_partitions`` bounds the number of concurrent connections.
    """

    url: str
    properties: dict = field(default_factory=dict)
    mode: str = "errorifexists"
    num_partitions: int | None = None

    def write(self, df: DataFrame, name: str) -> str:
        props = dict(self.properties)
        if self.num_partitions:
            props["numPartitions"] = str(self.num_partitions)
        df.write.jdbc(self.url, name, mode=self.mode, properties=props)
        return name

    def read(self, spark, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=dict(self.properties))


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict | None = None,
              mode: str = "errorifexists") -> None:
    """Create ``table`` and insert every row; an existing table fails by default."""
    JdbcSink(url, properties or {}, mode).write(df, table)


def kafka_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict:
    """Producer settings of the feed job: 32 MiB buffer, 10 s request timeout."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.buffer.memory": "33554432",
        "kafka.request.timeout.ms": "10000",
    }


def kafka_payload(messages: DataFrame) -> DataFrame:
    """The ``message`` column as record values in UTF-8, without keys."""
    return messages.selectExpr("CAST(message AS BINARY) AS value")


def kafka_sink(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish one unkeyed record per row of a ``message`` column (batch)."""
    kafka_payload(messages).write.format("kafka").options(**kafka_options(servers, topic)).save()


def message_folder_sink(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Publish messages to a folder instead of a broker: one text line each."""
    messages.select("message").write.mode(mode).text(path)
