"""Copies of a stream's table in few large files.

A stream adds small files with every epoch.  A copy holds all rows up to one epoch
again, a few files per UTC day.  It is listed beside the table once all its files
are written; from then on readers take the copy and the epochs after it.  The
stream's own files are never touched, so readers that started before go on, and so
does the stream.  Epochs that a listed copy holds may be archived, but for the last.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlens.functions.values import utc_date
from orbitlens.operators.joins import small_side
from orbitlens.streaming.epochs import read_if_present

DAY = "day"


class Copy(NamedTuple):
    through: int  # the last epoch it holds
    path: str


def newest_copy(spark: SparkSession, table: str) -> Copy | None:
    listed = read_if_present(spark.read.schema("through long, name string"), f"{table}-copies/list")
    newest = None if listed is None else listed.agg(F.max(F.struct("through", "name")).alias("c")).first()["c"]
    return None if newest is None else Copy(newest["through"], f"{table}-copies/{newest['name']}")


def write_copy(rows: DataFrame, table: str, through: int, key: tuple[str, ...], rows_per_file: int = 2_000_000) -> None:
    """Write ``rows`` (with a ``timestamp``) by day and list them as the table's copy up to epoch ``through``.

    A day of more than ``rows_per_file`` rows is dealt over several files by a hash of its keys.
    """
    by_day = rows.withColumn(DAY, utc_date("timestamp"))
    sizes = small_side(by_day.groupBy(F.col(DAY).alias("_day")).agg(F.count("*").alias("_n")), 100_000)
    name = uuid.uuid4().hex
    (by_day.join(sizes, F.col(DAY).eqNullSafe(F.col("_day")))
     .withColumn("_part", F.pmod(F.xxhash64(*key), F.ceil(F.col("_n") / rows_per_file)))
     .repartition(DAY, "_part").sortWithinPartitions(DAY, *key).drop("_day", "_n", "_part")
     .write.partitionBy(DAY).parquet(f"{table}-copies/{name}"))
    entry = rows.sparkSession.range(1).select(F.lit(through).cast("long").alias("through"), F.lit(name).alias("name"))
    entry.coalesce(1).write.mode("append").parquet(f"{table}-copies/list")


def files_by_day(rows: DataFrame) -> DataFrame:
    """Per UTC day, the rows and the files that hold them; ``rows`` must come straight from files."""
    return (rows.select(utc_date("timestamp").alias(DAY), F.input_file_name().alias("file"))
            .groupBy(DAY, "file").agg(F.count("*").alias("n"))
            .groupBy(DAY).agg(F.sum("n").alias("n_records"), F.count("*").alias("n_files")))
