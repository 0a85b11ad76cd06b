"""Structured Streaming jobs over the approach topic.

Every job reads the topic -- landed records by default, or any streaming
DataFrame with the Kafka source's columns passed as ``source`` (for example
``sources.topic.kafka_source``) -- and keeps exactly-once semantics without
an ever-growing state store:

* intake -- each micro-batch is de-duplicated on (topic, partition, offset),
  then anti-joined with the keys the job already accepted in earlier epochs.
  Accepted keys are stored by offset block, and the lookup reads only the
  blocks the batch touches, so it does not grow with the number of batches;
* outputs -- written per epoch (``epochs.write_epoch``), so a re-run epoch
  replaces its own output;
* aggregates -- kept as snapshots in two alternating slots: epoch N's
  snapshot is epoch N-1's merged with the partial aggregate of the new
  records.  A snapshot holds one row per window or object, not per record,
  and late records still land in their own window.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.operators.topic import (LATEST_FIELDS, RECORD_COLUMNS, RECORD_KEY, decode_messages,
                                       decoded_records, distinct_records, large_objects, latest_per_object, topic_tail)
from orbitlens.session import shuffle_partitions
from orbitlens.sources.topic import read_topic_landing, stream_topic_landing
from orbitlens.streaming.compaction import DAY, files_by_day, newest_copy, write_copy
from orbitlens.streaming.epochs import (EPOCH, read_epochs, read_if_present, read_snapshot, run_available_now,
                                        write_epoch, write_snapshot)

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("asteroid_name", T.StringType()), T.StructField("estimated_diameter", T.DoubleType()),
    T.StructField("close_approach_ts", T.TimestampType()), T.StructField("velocity_km_h", T.DoubleType()),
    T.StructField("distance_to_earth_km", T.DoubleType()),
    T.StructField("is_potentially_hazardous_asteroid", T.BooleanType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
TAIL_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value_text", T.StringType()),
])
KEY_SCHEMA = T.StructType([RECORD_SCHEMA["topic"], RECORD_SCHEMA["partition"], RECORD_SCHEMA["offset"]])

# Intake tables are laid out by offset block, then epoch: <table>/kb=<block>/epoch=<N>.
# A batch's key lookup lists only the blocks it touches, so its cost does not
# grow with the number of earlier micro-batches.
OFFSET_BLOCK = 1 << 20
BLOCK = "kb"
# Stored keys shrink to a few bytes each, so Spark would put many millions of them
# into one task by their size on disk; they are dealt out by number instead.
KEYS_PER_TASK = 1 << 20
# Whole messages that a task of the intake sorts to drop copies: some hundred bytes each.
MESSAGES_PER_TASK = 1 << 18


def _block():
    return F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).cast("long")


def write_blocks(df: DataFrame, table: str, epoch_id: int, task_rows: int | None = None) -> None:
    """Append epoch ``epoch_id``'s rows; a re-run replaces only that epoch's folders.

    Rows are brought together by block, so a block gets few files per epoch;
    Spark splits a block that is too large for one task.  With ``task_rows``
    each task takes a range of offsets with about that many rows; ``df`` is then
    read more than once and should be cached.
    """
    rows = df.withColumn(BLOCK, _block()).withColumn(EPOCH, F.lit(int(epoch_id)).cast("long"))
    if task_rows is None:
        rows = rows.hint("rebalance", BLOCK)
    else:
        rows = rows.repartitionByRange(max(1, math.ceil(df.count() / task_rows)), "offset")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BLOCK, EPOCH).parquet(table))


def read_blocks(spark: SparkSession, table: str, schema: T.StructType, blocks: list[int] | None = None,
                before: int | None = None) -> DataFrame | None:
    """Rows of the given offset blocks (all when None) from epochs before ``before``; None if absent.

    What a compacted copy holds is read from there, unless ``before`` lies inside it.
    """
    full = T.StructType(schema.fields + [T.StructField(BLOCK, T.LongType()), T.StructField(EPOCH, T.LongType())])
    path = table if blocks is None else f"{table}/{BLOCK}={{{','.join(str(b) for b in blocks)}}}"
    df = read_if_present(spark.read.schema(full).option("basePath", table), path)
    if df is not None and before is not None:
        df = df.filter(F.col(EPOCH) < F.lit(int(before)))
    copy = newest_copy(spark, table)
    if copy is None or (before is not None and before <= copy.through):
        return None if df is None else df.drop(BLOCK, EPOCH)
    held = spark.read.schema(T.StructType(schema.fields + [T.StructField(DAY, T.DateType())])).parquet(copy.path).drop(DAY)
    if blocks:
        held = held.filter(F.col("offset").between(min(blocks) * OFFSET_BLOCK, (max(blocks) + 1) * OFFSET_BLOCK - 1))
        held = held.filter(_block().isin(blocks))
    return held if df is None else held.unionByName(df.filter(F.col(EPOCH) > copy.through).drop(BLOCK, EPOCH))


def _read_all(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    df = read_blocks(spark, table, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def _touched_blocks(batch: DataFrame) -> list[int]:
    """Numbers of the offset blocks in the batch: a few per million records."""
    return sorted(int(r["b"]) for r in batch.select(_block().alias("b")).distinct().collect())


def unseen(batch: DataFrame, tables: list[str], epoch_id: int) -> DataFrame:
    """Rows of ``batch`` whose key is in none of ``tables``' epochs before ``epoch_id``."""
    spark = batch.sparkSession
    blocks = _touched_blocks(batch)
    if not blocks:
        return batch
    prior = None
    for table in tables:
        keys = read_blocks(spark, table, KEY_SCHEMA, blocks, before=epoch_id)
        if keys is not None:
            prior = keys if prior is None else prior.unionByName(keys)
    if prior is None:  # nothing accepted yet in these blocks
        return batch
    return batch.join(prior, list(RECORD_KEY), "left_anti")


class RecordIntake:
    """Exactly-once intake: typed records and a quarantine of undecodable values.

    Jobs that only need to know which records they have taken store the keys
    alone (``whole=False``).
    """

    def __init__(self, root: str, whole: bool = True):
        self.stored, self.task_rows = (RECORD_COLUMNS, None) if whole else (RECORD_KEY, KEYS_PER_TASK)
        self.records = f"{root}/records"
        self.quarantine = f"{root}/quarantine"
        self._held: list[DataFrame] = []

    def accept(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """Write the batch's new records and return them (cached until ``release``).

        The key lookup reads only epochs before this one, through a file
        listing taken before the writes, so the returned rows do not change
        if they are computed again.
        """
        # Copies are dropped after the exchange only: before it, a task would sort a whole landed file's messages.
        tasks = max(shuffle_partitions(batch.sparkSession), math.ceil(batch.count() / MESSAGES_PER_TASK))
        deduped = distinct_records(batch.repartition(tasks, *RECORD_KEY)).persist()
        fresh = unseen(deduped, [self.records, self.quarantine], epoch_id)
        decoded = decode_messages(fresh, keep=("value",)).persist()
        self._held = [deduped, decoded]
        write_blocks(decoded.filter("decoded").select(*self.stored), self.records, epoch_id, self.task_rows)
        write_blocks(decoded.filter(~F.col("decoded")).select(*RECORD_KEY, "timestamp", "value"),
                     self.quarantine, epoch_id)
        return decoded.filter("decoded").select(*RECORD_COLUMNS)

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held = []

    def table(self, spark: SparkSession) -> DataFrame:
        return _read_all(spark, self.records, RECORD_SCHEMA)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return _read_all(spark, self.quarantine, QUARANTINE_SCHEMA)


def run_intake(spark: SparkSession, topic_path: str, root: str, handle: Callable[[DataFrame, int], None] | None,
         max_files_per_trigger: int | None, source: DataFrame | None = None) -> RecordIntake:
    intake = RecordIntake(root, whole=handle is None)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        try:
            fresh = intake.accept(batch, epoch_id)
            if handle is not None:
                handle(fresh, epoch_id)
        finally:
            intake.release()

    stream = source if source is not None else stream_topic_landing(spark, topic_path, max_files_per_trigger)
    run_available_now(stream, f"{root}/_checkpoint", foreach_batch=on_batch)
    return intake


def record_ingest(spark: SparkSession, topic_path: str, root: str,
                  max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Typed record table, one row per record; undecodable ones go to ``root/quarantine``."""
    return run_intake(spark, topic_path, root, None, max_files_per_trigger, source).table(spark)


def compact_records(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """Rewrite the record table of ``record_ingest`` in few files; per UTC day, its records and files before and after.

    Takes all epochs up to ``through``, by default the newest.  While the stream
    runs, name an epoch that it has finished.
    """
    table = f"{root}/records"
    before = files_by_day(_read_all(spark, table, RECORD_SCHEMA)).select(DAY, F.col("n_files").alias("files_before")).collect()
    epochs = spark.read.schema(f"{BLOCK} long, {EPOCH} long").parquet(table)
    through = epochs.agg(F.max(EPOCH)).first()[0] if through is None else through
    if through is not None:
        write_copy(read_blocks(spark, table, RECORD_SCHEMA, before=through + 1), table, through, RECORD_KEY)
    after = files_by_day(_read_all(spark, table, RECORD_SCHEMA)).withColumnRenamed("n_files", "files_after")
    earlier = spark.createDataFrame(before, f"{DAY} date, files_before long").withColumnRenamed(DAY, "_day")
    return after.join(earlier, F.col(DAY).eqNullSafe(F.col("_day"))).select(DAY, "n_records", "files_before", "files_after")


def topic_tail_stream(spark: SparkSession, topic_path: str, root: str,
                      max_files_per_trigger: int | None = None, console: bool = False,
                      source: DataFrame | None = None) -> DataFrame:
    """Each record's message text once, appended to ``root/tail`` (and printed if ``console``)."""
    tail = f"{root}/tail"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = topic_tail(unseen(distinct_records(batch), [tail], epoch_id)).persist()
        try:
            write_blocks(rows, tail, epoch_id)
            if console:
                rows.show(truncate=False)
        finally:
            rows.unpersist()

    stream = source if source is not None else stream_topic_landing(spark, topic_path, max_files_per_trigger)
    run_available_now(stream, f"{root}/_checkpoint", foreach_batch=on_batch)
    return _read_all(spark, tail, TAIL_SCHEMA)


LARGE_COLUMNS = ("topic", "partition", "offset", "timestamp", "asteroid_name", "estimated_diameter")


def large_object_stream(spark: SparkSession, topic_path: str, root: str, min_m: float = 1000.0,
                        max_files_per_trigger: int | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Records of objects at least ``min_m`` metres across, passed on as they arrive."""
    out = f"{root}/large"

    def handle(fresh: DataFrame, epoch_id: int) -> None:
        write_epoch(large_objects(fresh, min_m).select(*LARGE_COLUMNS), out, epoch_id)

    run_intake(spark, topic_path, root, handle, max_files_per_trigger, source)
    schema = T.StructType([RECORD_SCHEMA[c] for c in LARGE_COLUMNS])
    return read_epochs(spark, out, schema)


def _merge_snapshot(spark: SparkSession, table: str, schema: T.StructType, partial: DataFrame,
                    keys: list[str], sums: list[str], epoch_id: int) -> None:
    """Snapshot N = snapshot before N plus ``partial``, summed per key (null keys group)."""
    prev = read_snapshot(spark, table, schema, before=epoch_id)
    merged = (prev.unionByName(partial.select(*schema.fieldNames()))
              .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]))
    write_snapshot(merged.select(*schema.fieldNames()), table, epoch_id)


def windowed_mean_stream(spark: SparkSession, topic_path: str, root: str, time_col: str = "timestamp",
                         size: str = "5 minutes", slide: str | None = None, keys=(), min_m: float = 1000.0,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Count and mean diameter of large objects per window of ``time_col``, kept current.

    Windows are tumbling unless ``slide`` is given; records with a null time
    are left out.  Late records are merged into their own window.
    """
    table = f"{root}/windows"
    key_fields = [RECORD_SCHEMA[k] for k in keys]
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()), *key_fields,
                           T.StructField("n_records", T.LongType()), T.StructField("sum_diameter", T.DoubleType())])
    group = ["window_start", "window_end", *keys]

    def handle(fresh: DataFrame, epoch_id: int) -> None:
        win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
        partial = (large_objects(fresh, min_m).filter(F.col(time_col).isNotNull())
                   .groupBy(win.alias("w"), *keys)
                   .agg(F.count(F.lit(1)).alias("n_records"), F.sum("estimated_diameter").alias("sum_diameter"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           *keys, "n_records", "sum_diameter"))
        _merge_snapshot(spark, table, schema, partial, group, ["n_records", "sum_diameter"], epoch_id)

    run_intake(spark, topic_path, root, handle, max_files_per_trigger, source)
    snap = read_snapshot(spark, table, schema)
    return snap.select(*group, "n_records", (F.col("sum_diameter") / F.col("n_records")).alias("avg_diameter"))


def hourly_hazard_stream(spark: SparkSession, topic_path: str, root: str,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Records, hazardous records and records without a flag per hour of record time."""
    table = f"{root}/hourly"
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("n_records", T.LongType()), T.StructField("n_hazardous", T.LongType()),
                           T.StructField("n_unknown", T.LongType())])

    def handle(fresh: DataFrame, epoch_id: int) -> None:
        flag = F.col("is_potentially_hazardous_asteroid")
        partial = (fresh.groupBy(F.window("timestamp", "1 hour").alias("w"))
                   .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(flag).alias("n_hazardous"),
                        F.count_if(flag.isNull()).alias("n_unknown"))
                   .select(F.col("w.start").alias("window_start"), "n_records", "n_hazardous", "n_unknown"))
        _merge_snapshot(spark, table, schema, partial, ["window_start"],
                        ["n_records", "n_hazardous", "n_unknown"], epoch_id)

    run_intake(spark, topic_path, root, handle, max_files_per_trigger, source)
    return read_snapshot(spark, table, schema)


LATEST_SCHEMA = T.StructType([RECORD_SCHEMA["asteroid_name"], *[RECORD_SCHEMA[c] for c in LATEST_FIELDS],
                              T.StructField("n_records", T.LongType())])


def latest_approach_upsert(spark: SparkSession, topic_path: str, root: str,
                           max_files_per_trigger: int | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Current-state table: per object its newest record, merged in batch by batch."""
    table = f"{root}/latest"

    def handle(fresh: DataFrame, epoch_id: int) -> None:
        prev = read_snapshot(spark, table, LATEST_SCHEMA, before=epoch_id)
        batch_latest = latest_per_object(fresh)
        both = prev.unionByName(batch_latest.select(*LATEST_SCHEMA.fieldNames()))
        best = F.max(F.struct(F.col("timestamp").alias("_t"), F.col("partition").alias("_p"),
                              F.col("offset").alias("_o"), *[F.col(c) for c in LATEST_FIELDS]))
        merged = (both.groupBy("asteroid_name")
                  .agg(best.alias("_b"), F.sum("n_records").alias("n_records"))
                  .select("asteroid_name", *[F.col(f"_b.{c}").alias(c) for c in LATEST_FIELDS], "n_records"))
        write_snapshot(merged, table, epoch_id)

    run_intake(spark, topic_path, root, handle, max_files_per_trigger, source)
    return read_snapshot(spark, table, LATEST_SCHEMA)


ON_TIME_SCHEMA = T.StructType([*KEY_SCHEMA.fields, T.StructField("window", T.StructType([
    T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]))])


def on_time_records(spark: SparkSession, root: str) -> DataFrame:
    """Key and window of each record that ``late_record_report`` found on time."""
    return spark.read.schema(ON_TIME_SCHEMA).parquet(f"{root}/on_time")


def on_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Records per window, without those that came after their window was closed."""
    return (on_time_records(spark, root).groupBy("window").agg(F.count(F.lit(1)).alias("n_records"))
            .select("window.start", "window.end", "n_records"))


def late_record_report(spark: SparkSession, topic_path: str, root: str, delay: str = "10 minutes",
                       size: str = "5 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """The records that Spark drops as late when it windows the topic with a ``delay`` watermark.

    The stream assigns each record to its window and appends it to
    ``root/on_time``; Spark leaves out records whose window the watermark has
    closed.  Landed records that are missing there are the late ones.
    """
    # The landing is listed before the stream starts, so the stream sees every file of it.
    landed = decoded_records(read_topic_landing(spark, topic_path)).select(*RECORD_KEY, "timestamp")
    stream = decode_messages(stream_topic_landing(spark, topic_path, max_files_per_trigger)).filter("decoded")
    windowed = (stream.withWatermark("timestamp", delay).select(*RECORD_KEY, F.window("timestamp", size).alias("window"))
                .dropDuplicates([*RECORD_KEY, "window"]))
    run_available_now(windowed, f"{root}/_checkpoint", sink_format="parquet", sink_path=f"{root}/on_time")
    return landed.join(on_time_records(spark, root), list(RECORD_KEY), "left_anti")
