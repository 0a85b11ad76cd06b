"""Approach-topic records: decoding, de-duplication and windowed statistics.

Messages are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type; a field is taken only when its JSON type is the expected
one (a diameter sent as a string gives null, not a number).  Everything here
is a column expression or an aggregate, so it runs unchanged in batch and in
Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlens.functions.values import approach_time, decimal_or_null, strict_json, utc_date

RECORD_KEY = ("topic", "partition", "offset")
DECODED_COLUMNS = ("topic", "partition", "offset", "timestamp", "decoded", "asteroid_name",
                   "estimated_diameter", "close_approach_ts", "velocity_km_h", "distance_to_earth_km",
                   "is_potentially_hazardous_asteroid")
RECORD_COLUMNS = tuple(c for c in DECODED_COLUMNS if c != "decoded")
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def value_text(value: Column | str = "value") -> Column:
    """The message bytes as UTF-8 text ('' stays '', null stays null)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _field(json: Column, name: str) -> tuple[Column, Column]:
    """(JSON type name, value as variant) of a top-level field."""
    v = F.variant_get(json, f"$.{name}", "variant")
    return F.schema_of_variant(v), v


def decode_messages(records: DataFrame, keep=()) -> DataFrame:
    """Typed approach fields for every landed record, with ``decoded``.

    ``decoded`` is true when the value is non-empty, valid UTF-8 and a JSON
    object.  Each field is null when the message is not decoded, the key is
    missing, or its JSON type differs from the expected one.
    """
    text = value_text("value")
    json = strict_json(text)
    # Valid JSON whose first non-blank character is '{' is an object; the
    # text test is cheaper than describing the parsed value's type.
    decoded = (F.coalesce(F.is_valid_utf8(text), F.lit(False))
               & json.isNotNull()
               & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)))

    def typed(name: str, json_type: str, as_type: str) -> Column:
        t, v = _field(F.col("_json"), name)
        cond = t.rlike(json_type) if json_type.startswith("^") else (t == json_type)
        return F.when(F.col("decoded") & cond, F.try_variant_get(v, "$", as_type))

    staged = records.select(*RECORD_KEY, "timestamp", *keep, json.alias("_json"), decoded.alias("decoded"))
    name = typed("asteroid_name", "STRING", "string")
    when_text = typed("close_approach_date_time", "STRING", "string")
    speed = typed("velocity_km_h", "STRING", "string")
    dist = typed("distance_to_earth_km", "STRING", "string")
    return staged.select(
        *RECORD_KEY, "timestamp", "decoded", *keep,
        name.alias("asteroid_name"),
        typed("estimated_diameter", NUMBER_TYPES, "double").alias("estimated_diameter"),
        approach_time(when_text).alias("close_approach_ts"),
        decimal_or_null(speed).alias("velocity_km_h"),
        decimal_or_null(dist).alias("distance_to_earth_km"),
        typed("is_potentially_hazardous_asteroid", "BOOLEAN", "boolean").alias("is_potentially_hazardous_asteroid"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; landed replays are byte-for-byte copies."""
    return records.dropDuplicates(list(RECORD_KEY))


def decoded_records(records: DataFrame) -> DataFrame:
    """The record table: each record once, decodable values only, without ``decoded``.

    Replays are byte-for-byte copies and decode alike, so decoding comes first:
    the de-duplicating shuffle then carries only the typed fields a query
    uses (Catalyst prunes the rest), never the raw message bytes.
    """
    return distinct_records(decode_messages(records)).filter("decoded").select(*RECORD_COLUMNS)


def large_objects(records: DataFrame, min_m: float = 1000.0) -> DataFrame:
    """Records of objects at least ``min_m`` metres across (null fails)."""
    return records.filter(F.col("estimated_diameter") >= F.lit(float(min_m)))


def window_mean(records: DataFrame, time_col: str = "timestamp", size: str = "5 minutes",
                slide: str | None = None, keys=()) -> DataFrame:
    """Record count and mean diameter per window (tumbling unless ``slide``).

    Windows are aligned to the Unix epoch, hence to whole hours UTC.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (records.filter(F.col(time_col).isNotNull())
            .groupBy(win.alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("n_records"), F.avg("estimated_diameter").alias("avg_diameter"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "n_records", "avg_diameter"))


def hourly_hazard_counts(records: DataFrame, time_col: str = "timestamp") -> DataFrame:
    flag = F.col("is_potentially_hazardous_asteroid")
    return (records.groupBy(F.window(time_col, "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(flag).alias("n_hazardous"),
                 F.count_if(flag.isNull()).alias("n_unknown"))
            .select(F.col("w.start").alias("window_start"), "n_records", "n_hazardous", "n_unknown"))


def hot_objects(records: DataFrame, k: int = 20) -> DataFrame:
    """The k names with the most records and their share of all named records.

    Counting per name aggregates map-side first, so one object holding a
    large share of the topic reaches the shuffle as one row per task.
    """
    counts = (records.filter(F.col("asteroid_name").isNotNull())
              .groupBy("asteroid_name").agg(F.count(F.lit(1)).alias("n_records")))
    total = counts.agg(F.sum("n_records")).scalar()
    return (counts.orderBy(F.col("n_records").desc(), F.col("asteroid_name").asc()).limit(k)
            .select("asteroid_name", "n_records",
                    (F.col("n_records").cast("double") / total.cast("double")).alias("share"))
            .orderBy(F.col("n_records").desc(), F.col("asteroid_name").asc()))


def daily_distinct_objects(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact record count and a sketch of distinct object names."""
    return (records.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.approx_count_distinct("asteroid_name", rsd).alias("approx_objects")))


LATEST_FIELDS = ("partition", "offset", "timestamp", "estimated_diameter", "close_approach_ts",
                 "velocity_km_h", "distance_to_earth_km", "is_potentially_hazardous_asteroid")


def latest_per_object(records: DataFrame) -> DataFrame:
    """Per name: fields of the record with the greatest (timestamp, partition, offset)."""
    best = F.max(F.struct(F.col("timestamp").alias("_t"), F.col("partition").alias("_p"),
                          F.col("offset").alias("_o"), *[F.col(c) for c in LATEST_FIELDS]))
    return (records.filter(F.col("asteroid_name").isNotNull())
            .groupBy("asteroid_name")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_records"))
            .select("asteroid_name", *[F.col(f"_b.{c}").alias(c) for c in LATEST_FIELDS], "n_records"))


def topic_tail(records: DataFrame) -> DataFrame:
    """Message text of each record, unparsed and unfiltered."""
    return records.select(*RECORD_KEY, "timestamp", value_text("value").alias("value_text"))


# Reference SQL: ``decoded_messages`` decodes every landed row of ``approach_messages``
# with the same type rules; ``topic_records`` keeps each record once, decodable only.
_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_APPROACH_TIME_SQL = r"'^[0-9]{4}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2} [0-9]{2}:[0-9]{2}$'"
DECODED_MESSAGES_SQL = f"""
decoded_messages AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decoded,
    CASE WHEN decoded AND json_type(txt, '$.asteroid_name') = 'VARCHAR' THEN txt ->> '$.asteroid_name' END
      AS asteroid_name,
    CASE WHEN decoded AND json_type(txt, '$.estimated_diameter') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(txt ->> '$.estimated_diameter' AS DOUBLE) END AS estimated_diameter,
    CASE WHEN decoded AND json_type(txt, '$.close_approach_date_time') = 'VARCHAR'
              AND regexp_full_match(txt ->> '$.close_approach_date_time', {_APPROACH_TIME_SQL})
      THEN try_strptime(txt ->> '$.close_approach_date_time', '%Y-%b-%d %H:%M') END AS close_approach_ts,
    CASE WHEN decoded AND json_type(txt, '$.velocity_km_h') = 'VARCHAR'
              AND regexp_full_match(txt ->> '$.velocity_km_h', {_DECIMAL_SQL})
      THEN TRY_CAST(txt ->> '$.velocity_km_h' AS DOUBLE) END AS velocity_km_h,
    CASE WHEN decoded AND json_type(txt, '$.distance_to_earth_km') = 'VARCHAR'
              AND regexp_full_match(txt ->> '$.distance_to_earth_km', {_DECIMAL_SQL})
      THEN TRY_CAST(txt ->> '$.distance_to_earth_km' AS DOUBLE) END AS distance_to_earth_km,
    CASE WHEN decoded AND json_type(txt, '$.is_potentially_hazardous_asteroid') = 'BOOLEAN'
      THEN CAST(txt ->> '$.is_potentially_hazardous_asteroid' AS BOOLEAN) END AS is_potentially_hazardous_asteroid
  FROM (SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS decoded
        FROM (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS txt
              FROM (SELECT *, TRY(decode(value)) AS raw FROM approach_messages) r) v) d),
topic_records AS (
  SELECT * EXCLUDE (decoded) FROM decoded_messages WHERE decoded
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1)"""

APPROACH_MESSAGE_DECODE_SQL = f"WITH {DECODED_MESSAGES_SQL} SELECT * FROM decoded_messages"
APPROACH_RECORD_INGEST_SQL = f"WITH {DECODED_MESSAGES_SQL} SELECT * FROM topic_records"
LARGE_APPROACH_STREAM_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT topic, "partition", "offset", "timestamp", asteroid_name, estimated_diameter
FROM topic_records WHERE estimated_diameter >= 1000"""
LARGE_APPROACH_WINDOW_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_records, avg(estimated_diameter) AS avg_diameter
FROM topic_records WHERE estimated_diameter >= 1000 GROUP BY 1, 2"""
LARGE_APPROACH_SLIDING_AVG_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") - to_minutes(k) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") - to_minutes(k) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_records, avg(estimated_diameter) AS avg_diameter
FROM topic_records, range(0, 5) AS s(k) WHERE estimated_diameter >= 1000 GROUP BY 1, 2"""
LARGE_APPROACH_WINDOW_BY_APPROACH_TIME_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, close_approach_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, close_approach_ts) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_records, avg(estimated_diameter) AS avg_diameter
FROM topic_records WHERE estimated_diameter >= 1000 AND close_approach_ts IS NOT NULL GROUP BY 1, 2"""
LARGE_APPROACH_WINDOW_BY_HAZARD_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       is_potentially_hazardous_asteroid, count(*) AS n_records, avg(estimated_diameter) AS avg_diameter
FROM topic_records WHERE estimated_diameter >= 1000 GROUP BY 1, 2, 3"""
HAZARDOUS_APPROACH_HOURLY_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS n_records,
       count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS n_hazardous,
       count(*) FILTER (WHERE is_potentially_hazardous_asteroid IS NULL) AS n_unknown
FROM topic_records GROUP BY 1"""
OBJECT_LATEST_APPROACH_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT asteroid_name, "partition", "offset", "timestamp", estimated_diameter, close_approach_ts, velocity_km_h,
       distance_to_earth_km, is_potentially_hazardous_asteroid, n_records
FROM (SELECT *, count(*) OVER (PARTITION BY asteroid_name) AS n_records FROM topic_records
      WHERE asteroid_name IS NOT NULL) t
QUALIFY row_number() OVER (PARTITION BY asteroid_name ORDER BY "timestamp" DESC, "partition" DESC,
                           "offset" DESC) = 1"""
HOT_OBJECT_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
counts AS (SELECT asteroid_name, count(*) AS n_records FROM topic_records
           WHERE asteroid_name IS NOT NULL GROUP BY 1)
SELECT asteroid_name, n_records, n_records / (SELECT sum(n_records) FROM counts) AS share
FROM counts ORDER BY n_records DESC, asteroid_name LIMIT 20"""
APPROACH_TOPIC_TAIL_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", TRY(decode(value)) AS value_text
FROM approach_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1"""


def stream_window_avg(records: DataFrame, time_col: str = "timestamp", size: str = "5 minutes",
                      slide: str | None = None, watermark: str = "10 minutes", keys=(),
                      dedup_keys=RECORD_KEY) -> DataFrame:
    """Spark's own event-time windowing for a streaming DataFrame, in append mode.

    The watermark bounds the state: replays of a record within the watermark
    delay are dropped (``dropDuplicatesWithinWatermark`` on ``dedup_keys``), a
    window is emitted once the watermark passes its end, and records older
    than the watermark are dropped.  Use it where dropping late records is
    acceptable (for example a console tail); the snapshot jobs in
    ``streaming.topic_jobs`` keep every record exactly once.
    """
    timed = records.withWatermark(time_col, watermark)
    if dedup_keys:
        timed = timed.dropDuplicatesWithinWatermark(list(dedup_keys))
    return window_mean(timed, time_col, size, slide, keys)
