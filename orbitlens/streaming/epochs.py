"""Idempotent micro-batch outputs: one folder per epoch.

``foreachBatch`` may run an epoch again after a failure (the epoch's input is
fixed by the offset log before it runs).  Writing every output of epoch N to
``<table>/epoch=N`` with overwrite makes such a re-run replace, not repeat,
what the failed attempt wrote; readers take every epoch.

Aggregates are snapshots instead, kept in two alternating slots: epoch N
reads the snapshot of epoch N-1 from the other slot and overwrites its own
slot, which held epoch N-2.  At most two snapshots exist at any time, and a
re-run of epoch N still finds epoch N-1 intact.  Nothing is kept in the
driver between epochs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The table, or None where nothing has been written yet; any other error is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def epoch_path(table: str, epoch_id: int) -> str:
    return f"{table.rstrip('/')}/{EPOCH}={int(epoch_id)}"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(table, epoch_id))


def read_epochs(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None,
                missing_as_none: bool = False) -> DataFrame | None:
    """All rows of all epochs (or of those before ``before``), without the epoch column.

    A table that does not exist yet reads as empty (or as None if asked).
    """
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    df = read_if_present(spark.read.schema(full), table)
    if df is None:
        return None if missing_as_none else spark.createDataFrame([], schema)
    if before is not None:
        df = df.filter(F.col(EPOCH) < F.lit(int(before)))
    return df.drop(EPOCH)


SNAPSHOT_EPOCH = "snapshot_epoch"


def _slot_path(table: str, epoch_id: int) -> str:
    return f"{table.rstrip('/')}/slot={int(epoch_id) % 2}"


def write_snapshot(df: DataFrame, table: str, epoch_id: int) -> None:
    """Epoch ``epoch_id``'s snapshot, overwriting the one two epochs older."""
    (df.withColumn(SNAPSHOT_EPOCH, F.lit(int(epoch_id)).cast("long"))
     .write.mode("overwrite").parquet(_slot_path(table, epoch_id)))


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest snapshot, or the newest one older than epoch ``before``.

    With ``before`` only the other slot is read, so the caller may overwrite
    its own slot in the same job.
    """
    full = T.StructType(schema.fields + [T.StructField(SNAPSHOT_EPOCH, T.LongType())])
    path = table if before is None else _slot_path(table, int(before) - 1)
    df = read_if_present(spark.read.schema(full).option("recursiveFileLookup", "true"), path)
    if df is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.filter(F.col(SNAPSHOT_EPOCH) < F.lit(int(before)))
    newest = df.agg(F.max(SNAPSHOT_EPOCH)).scalar()
    return df.filter(F.col(SNAPSHOT_EPOCH) == newest).drop(SNAPSHOT_EPOCH)


def run_available_now(stream: DataFrame, checkpoint: str, foreach_batch=None, output_mode: str = "append",
                      sink_format: str | None = None, sink_path: str | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif sink_format:
        writer = writer.format(sink_format)
        if sink_path:
            writer = writer.option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
