"""Batch jobs over the landed approach topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlens.operators import profile, topic
from orbitlens.session import ensure_checkpoint_dir
from orbitlens.sources.landing import TOPIC_RECORDS, table_path
from orbitlens.sources.topic import read_topic_landing

PROFILED_FIELDS = ("estimated_diameter", "velocity_km_h", "distance_to_earth_km")


def landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_topic_landing(spark, table_path(source_dir, TOPIC_RECORDS))


def records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record once, decodable values only."""
    return topic.decoded_records(landed(spark, source_dir))


def approach_message_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed fields of every landed record, replays included, with ``decoded``."""
    return topic.decode_messages(landed(spark, source_dir))


def hot_object_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty objects with the most records and their share."""
    return topic.hot_objects(records(spark, source_dir))


def approach_distinct_objects_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day, records and an approximate count of distinct objects."""
    return topic.daily_distinct_objects(records(spark, source_dir))


def approach_record_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the three numeric fields of the decoded records.

    The profile reads its input more than once; the three fields are written
    once to the shared checkpoint folder, so decoding and de-duplication run
    a single time.
    """
    ensure_checkpoint_dir(spark)
    fields = records(spark, source_dir).select(*PROFILED_FIELDS).checkpoint(eager=True)
    return profile.field_profile(fields, PROFILED_FIELDS)


def _field_profile_sql() -> str:
    from orbitlens.operators.topic import DECODED_MESSAGES_SQL
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS field, count(*) AS n_records, count(*) - count({f}) AS n_null, avg({f}) AS mean, "
        f"stddev_samp({f}) AS stddev, min({f}) AS min, max({f}) AS max FROM topic_records"
        for f in PROFILED_FIELDS)
    values = " UNION ALL ".join(f"SELECT '{f}' AS field, {f} AS value FROM topic_records WHERE {f} IS NOT NULL"
                                for f in PROFILED_FIELDS)
    return f"""WITH {DECODED_MESSAGES_SQL},
stats AS ({parts}),
ranked AS (SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS rn,
                  count(*) OVER (PARTITION BY field) AS n FROM ({values}) v),
med AS (SELECT field, max(value) FILTER (WHERE rn = ceil(0.5 * n)) AS median FROM ranked GROUP BY 1)
SELECT s.field, n_records, n_null, mean, stddev, min, median, max FROM stats s LEFT JOIN med USING (field)"""


APPROACH_RECORD_PROFILE_SQL = _field_profile_sql()
