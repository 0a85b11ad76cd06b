"""Reconciling what the feed lists with what the topic carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.functions.values import approach_time, utc_date


def feed_topic_reconciliation(feed_dedup: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Per UTC day of close approach: approaches in the feed, in the topic, and in both.

    An approach is an object name with its approach time to the minute.  Both
    sides are reduced to distinct approaches before one full outer join on
    that key; the key includes the time, so an object listed very often is
    spread over many keys.
    """
    feed = (feed_dedup.select("asteroid_name", approach_time("close_approach_date_time").alias("ts"))
            .filter(F.col("ts").isNotNull()).distinct().withColumn("in_feed", F.lit(True)))
    topic = (topic_records.filter(F.col("asteroid_name").isNotNull() & F.col("close_approach_ts").isNotNull())
             .select("asteroid_name", F.col("close_approach_ts").alias("ts")).distinct()
             .withColumn("in_topic", F.lit(True)))
    both = feed.join(topic, ["asteroid_name", "ts"], "full")
    return (both.groupBy(utc_date("ts").alias("approach_date"))
            .agg(F.count_if(F.col("in_feed")).alias("n_feed"),
                 F.count_if(F.col("in_topic")).alias("n_topic"),
                 F.count_if(F.col("in_feed") & F.col("in_topic")).alias("n_both")))


# Reference SQL: needs the CTEs ``dedup`` (feed) and ``topic_records`` (topic) defined beside their queries.
FEED_TOPIC_RECONCILIATION_BODY_SQL = r"""
feed_side AS (
  SELECT DISTINCT asteroid_name, try_strptime(close_approach_date_time, '%Y-%b-%d %H:%M') AS ts FROM dedup
  WHERE regexp_full_match(close_approach_date_time,
        '^[0-9]{4}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2} [0-9]{2}:[0-9]{2}$')
    AND try_strptime(close_approach_date_time, '%Y-%b-%d %H:%M') IS NOT NULL),
topic_side AS (
  SELECT DISTINCT asteroid_name, close_approach_ts AS ts FROM topic_records
  WHERE asteroid_name IS NOT NULL AND close_approach_ts IS NOT NULL)
SELECT CAST(coalesce(f.ts, t.ts) AS DATE) AS approach_date, count(f.ts) AS n_feed, count(t.ts) AS n_topic,
       count(*) FILTER (WHERE f.ts IS NOT NULL AND t.ts IS NOT NULL) AS n_both
FROM feed_side f FULL JOIN topic_side t ON f.asteroid_name = t.asteroid_name AND f.ts = t.ts
GROUP BY 1"""


# Four digits, a space and two capitals, then digits or none, alone in round brackets.
DESIGNATION_PATTERN = r"\(([0-9]{4} [A-Z]{2}[0-9]*)\)"


def cross_reference(catalogue: DataFrame, listed: DataFrame, records: DataFrame) -> DataFrame:
    """One row per provisional designation in any source, with its smallest ids and its rows in each source.

    Names are reduced to counts per designation in each source first, so an
    object with a large share of the records is one row per task afterwards.
    """
    none = F.lit(None).cast("string")
    sources = ((catalogue, "full_name", F.col("id"), none), (listed, "name", none, F.col("object_id")), (records, "asteroid_name", none, none))
    parts = []
    for place, (rows, name, catalogue_id, feed_id) in enumerate(sources):
        counts = [F.lit(int(place == i)).cast("long").alias(c) for i, c in enumerate(("n_catalogue_rows", "n_feed_listings", "n_topic_records"))]
        parts.append(rows.select(F.regexp_extract(name, DESIGNATION_PATTERN, 1).alias("designation"),
                                 catalogue_id.alias("catalogue_id"), feed_id.alias("feed_id"), *counts))
    found = parts[0].union(parts[1]).union(parts[2]).filter("designation != ''")
    return found.groupBy("designation").agg(
        F.min("catalogue_id").alias("catalogue_id"), F.min("feed_id").alias("feed_id"),
        *[F.sum(c).alias(c) for c in ("n_catalogue_rows", "n_feed_listings", "n_topic_records")])
