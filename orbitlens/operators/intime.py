"""Joins in time: what held at a row's time, and how many rows lie around it.

The rows of a key are cut into stretches of time.  A running aggregate answers
within a stretch, and one row per stretch carries the answer into later ones.  So
a key that holds a large share of all rows is spread over many tasks, and no
pairs of rows are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.functions.values import approach_time
from orbitlens.operators.topic import RECORD_KEY
from orbitlens.session import ensure_checkpoint_dir

HOUR = 3_600_000_000


def _carried(rows: DataFrame, aggregate, joined, step: int = HOUR) -> DataFrame:
    """``rows`` (key, at, value, row) with ``value`` aggregated over all rows of the key up to ``at``, this one included.

    ``joined`` puts the results of a stretch and of those before it together.
    """
    cut = rows.withColumn("stretch", F.floor(F.col("at") / step))
    here = Window.partitionBy("key", "stretch").orderBy("at")
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy("key", "stretch").agg(aggregate("value").alias("value"))
              .select("key", "stretch", aggregate("value").over(earlier).alias("before")))
    return (cut.withColumn("value", aggregate("value").over(here)).join(before, ["key", "stretch"], "left")
            .withColumn("value", joined(F.col("value"), F.col("before"))).select("key", "at", "value", "row"))


def _last(rows: DataFrame) -> DataFrame:
    return _carried(rows, F.max, F.coalesce)


def _total(rows: DataFrame) -> DataFrame:
    return _carried(rows, F.sum, lambda here, before: F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0)))


def _side(df: DataFrame, key: str, at: Column, value: Column, row: Column) -> DataFrame:
    return df.select(F.col(key).alias("key"), at.alias("at"), value.alias("value"), row.alias("row"))


def _together(probes: DataFrame, facts: DataFrame) -> DataFrame:
    """Both sides in one table, written once, as every aggregate reads it twice; a null key meets nothing."""
    kinds = {c: facts.schema[c].dataType for c in ("value",)} | {"row": probes.schema["row"].dataType}
    asked = probes.withColumn("value", F.col("value").cast(kinds["value"]))
    known = facts.filter("key is not null").withColumn("row", F.lit(None).cast(kinds["row"]))
    return asked.unionByName(known).checkpoint()


def as_of_join(events: DataFrame, states: DataFrame, key: str, time: str, state: Column, since: str) -> DataFrame:
    """Each event, with ``state`` as it last was for the event's key at its ``time``, or null.

    ``state`` is a struct over ``states`` that starts with the time ``since`` which
    it holds; of several with this time the greatest counts.
    """
    ensure_checkpoint_dir(events.sparkSession)
    probes = _side(events, key, F.unix_micros(time), F.lit(None), F.struct(*events.columns))
    facts = _side(states, key, F.unix_micros(since), state, F.lit(None))
    return _last(_together(probes, facts)).filter("row is not null").select("row.*", F.col("value").alias("state"))


def last_listings(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Each topic record with the page, fetch time and diameter of the feed's last listing of its object before it."""
    latest = F.struct("fetched_at", "page_id", (-F.unix_date("date_key")).alias("d"), (-F.col("position")).alias("p"),
                      "estimated_diameter")
    found = as_of_join(records.select(*RECORD_KEY, "timestamp", "asteroid_name"), listings,
                       "asteroid_name", "timestamp", latest, "fetched_at")
    return found.select(*RECORD_KEY, "timestamp", "asteroid_name", "state.page_id", "state.fetched_at",
                        F.col("state.estimated_diameter").alias("listed_diameter"))


def published_listings(listings: DataFrame, records: DataFrame, hours: int = 24) -> DataFrame:
    """Per page and object, how many topic records came within ``hours`` of the fetch, and the first of them.

    ``listings`` has ``page_id``, ``asteroid_name`` and ``fetched_at``.  The
    number is the records up to the limit less those before the fetch.
    """
    ensure_checkpoint_dir(listings.sparkSession)
    listed = listings.filter("asteroid_name is not null").distinct()
    row = F.struct("page_id", "fetched_at", F.col("side"))
    fetched, time = F.unix_micros("fetched_at"), F.unix_micros("timestamp")
    ends = listed.withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
    limit = F.when(F.col("side") < 0, fetched - 1).otherwise(fetched + hours * HOUR)
    counted = _total(_together(_side(ends, "asteroid_name", limit, F.lit(None), row),
                               _side(records, "asteroid_name", time, F.lit(1).cast("long"), F.lit(None))))
    # Backwards in time, the last record before a fetch is the first one after it.
    first = _last(_together(_side(listed.withColumn("side", F.lit(0)), "asteroid_name", -fetched, F.lit(None), row),
                            _side(records, "asteroid_name", -time, -time, F.lit(None))))
    asked = F.col("row").isNotNull()
    both = (counted.filter(asked).select("key", "row", (F.col("row.side") * F.col("value")).alias("n"), F.lit(None).cast("long").alias("t"))
            .union(first.filter(asked).select("key", "row", F.lit(0).cast("long"), -F.col("value"))))
    total = both.groupBy(F.col("row.page_id"), F.col("key").alias("asteroid_name"), F.col("row.fetched_at")).agg(
        F.sum("n").alias("n_records"), F.max("t").alias("t"))
    return total.select("page_id", "asteroid_name", "fetched_at", "n_records",
                        F.when(F.col("n_records") > 0, F.timestamp_micros("t")).alias("first_record_at"))


def unlisted_records(records: DataFrame, listings: DataFrame, hours: int = 24) -> DataFrame:
    """Named topic records whose object no page fetched within ``hours`` before them lists."""
    found = as_of_join(records.filter("asteroid_name is not null"), listings, "asteroid_name", "timestamp",
                       F.struct("fetched_at"), "fetched_at")
    age = F.unix_micros("timestamp") - F.unix_micros("state.fetched_at")
    return found.filter(age.isNull() | (age > hours * HOUR)).drop("state")


def concurrent_approaches(dedup: DataFrame, minutes: int = 60) -> DataFrame:
    """Per close approach, the number of others at most ``minutes`` before or after it, and the hazardous ones of them.

    Approaches are first counted per instant.  Instants are dealt to stretches of
    time, those near a border to both sides, and summed there.
    """
    ensure_checkpoint_dir(dedup.sparkSession)
    hazardous = F.coalesce(F.col("is_potentially_hazardous_asteroid"), F.lit(False)).cast("long")
    rows = (dedup.select("asteroid_name", "close_approach_date_time", approach_time("close_approach_date_time").alias("approach_ts"),
                         hazardous.alias("h")).filter("approach_ts is not null").checkpoint())
    reach = minutes * HOUR // 60
    stretch = [F.floor((F.col("at") + d) / (24 * reach)) for d in (-reach, 0, reach)]
    instants = (rows.groupBy("approach_ts").agg(F.count("*").alias("n"), F.sum("h").alias("h"))
                .withColumn("at", F.unix_micros("approach_ts")))
    dealt = instants.select("*", stretch[1].alias("own"), F.explode(F.array_distinct(F.array(*stretch))).alias("stretch"))
    near = Window.partitionBy("stretch").orderBy("at").rangeBetween(-reach, reach)
    counts = (dealt.select("approach_ts", "own", "stretch", F.sum("n").over(near).alias("n_near"), F.sum("h").over(near).alias("h_near"))
              .filter("own = stretch"))
    return rows.join(counts, "approach_ts").select(
        "asteroid_name", "close_approach_date_time", "approach_ts", (F.col("n_near") - 1).alias("n_others"),
        (F.col("h_near") - F.col("h")).alias("n_hazardous_others"))
