"""Landed feed responses -> listed objects -> six-field approach records.

All steps are column expressions and generators (``from_json``, ``explode``,
``posexplode``, ``get``), so the same code runs on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.functions.values import approach_time, decimal_or_null, midpoint_diameter, strict_json, utc_date
from orbitlens.schemas import APPROACH_RECORD_FIELDS, FEED_APPROACH_SCHEMA, FEED_DOCUMENT_SCHEMA, FEED_OBJECT_SCHEMA

RECORD_COLUMNS = ("page_id", "date_key", "position", *APPROACH_RECORD_FIELDS)


def _object_with_feed_map(body: str = "body"):
    """True when the text is a JSON object whose near_earth_objects is an object."""
    v = strict_json(body)
    inner = F.variant_get(v, "$.near_earth_objects", "variant")
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT")
                      & F.schema_of_variant(inner).startswith("OBJECT"), F.lit(False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``reason`` (null for a usable page).

    Reasons, first match wins: 'status' (not HTTP 200), 'empty' (no body or
    white space only), 'malformed' (not exactly one JSON object whose
    near_earth_objects is an object).  The lists under the date keys stay text
    here and are parsed one by one, so a broken one loses only itself.
    """
    doc = F.from_json("body", FEED_DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("empty"))
              .when(~_object_with_feed_map(), F.lit("malformed")))
    return pages.withColumn("doc", doc).withColumn("reason", reason)


def usable_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def page_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("page_id", "request_date", "http_status", "reason")


def explode_objects(usable: DataFrame, keep=()) -> DataFrame:
    """One row per array element under each date key, with ``obj`` the element.

    Elements are parsed one by one, and so are their approaches: one that isn't
    an object has null fields and leaves its neighbours whole.
    """
    listed = usable.select("page_id", *keep, F.explode("doc.near_earth_objects").alias("_key", "_text"))
    # The parser would take a single object for a list of one.
    elements = F.when(F.ltrim("_text").startswith("["), F.from_json("_text", "array<string>"))
    by_element = listed.select(
        "page_id", *keep,
        F.to_date(F.try_to_timestamp(F.col("_key"), F.lit("yyyy-MM-dd"))).alias("date_key"),
        F.posexplode(elements).alias("position", "_element"))
    parsed = by_element.withColumn("obj", F.from_json("_element", FEED_OBJECT_SCHEMA)).drop("_element")
    approaches = F.transform("obj.close_approach_data", lambda a: F.from_json(a, FEED_APPROACH_SCHEMA))
    return parsed.withColumn("obj", F.col("obj").withField("close_approach_data", approaches))


def feed_objects(usable: DataFrame) -> DataFrame:
    """Listed objects with their diameter range, hazard flag and number of approaches."""
    meters = F.col("obj.estimated_diameter.meters")
    return explode_objects(usable).select(
        "page_id", "date_key", "position",
        F.col("obj.id").alias("object_id"), F.col("obj.name").alias("name"),
        meters["estimated_diameter_min"].alias("diameter_min_m"),
        meters["estimated_diameter_max"].alias("diameter_max_m"),
        F.col("obj.is_potentially_hazardous_asteroid").alias("is_potentially_hazardous_asteroid"),
        F.array_size("obj.close_approach_data").alias("n_approaches"))


def record_fields(obj: str = "obj") -> list:
    """The six approach-record fields of a listed object, from its first approach."""
    meters = F.col(f"{obj}.estimated_diameter.meters")
    first = F.get(F.col(f"{obj}.close_approach_data"), 0)
    return [
        F.col(f"{obj}.name").alias("asteroid_name"),
        midpoint_diameter(meters["estimated_diameter_min"], meters["estimated_diameter_max"])
        .alias("estimated_diameter"),
        first["close_approach_date_full"].alias("close_approach_date_time"),
        first["relative_velocity"]["kilometers_per_hour"].alias("velocity_km_h"),
        first["miss_distance"]["kilometers"].alias("distance_to_earth_km"),
        F.col(f"{obj}.is_potentially_hazardous_asteroid").alias("is_potentially_hazardous_asteroid"),
    ]


def approach_records(usable: DataFrame, keep=()) -> DataFrame:
    """One record per listed object; missing parts give nulls, never a dropped row."""
    return explode_objects(usable, keep).select("page_id", *keep, "date_key", "position", *record_fields())


def encode_messages(records: DataFrame, keys=("page_id", "date_key", "position")) -> DataFrame:
    """The topic's JSON message per record; null fields are written as JSON null."""
    body = F.to_json(F.struct(*[F.col(c) for c in APPROACH_RECORD_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(*keys, body.alias("message"))


def return_visits(usable: DataFrame) -> DataFrame:
    """All close approaches of each object in time order, with the days since the one before.

    Approaches listed on many pages are one before objects meet, so a window
    holds an object's distinct approaches only.
    """
    listed = explode_objects(usable).select(F.col("obj.id").alias("object_id"), F.explode("obj.close_approach_data").alias("a"))
    approaches = listed.select("object_id", F.timestamp_millis("a.epoch_date_close_approach").alias("approach_ts"),
                               decimal_or_null("a.miss_distance.kilometers").alias("km")).dropna(subset=["object_id", "approach_ts"])
    in_time = Window.partitionBy("object_id").orderBy("approach_ts")
    elapsed = F.unix_micros("approach_ts") - F.unix_micros(F.lag("approach_ts").over(in_time))
    return (approaches.groupBy("object_id", "approach_ts").agg(F.min("km").alias("miss_distance_km"))
            .select("object_id", "approach_ts", F.row_number().over(in_time).cast("long").alias("visit"),
                    (elapsed / F.lit(86_400_000_000.0)).alias("days_since_previous"), "miss_distance_km"))


def forecast_drift(usable: DataFrame) -> DataFrame:
    """Per object and day on two pages or more, the miss distance first and last fetched, and its change."""
    first_approach = F.get("obj.close_approach_data", F.lit(0))
    rows = explode_objects(usable, ("fetched_at",)).select(
        F.col("obj.id").alias("object_id"), "date_key", "page_id", "fetched_at", "position",
        decimal_or_null(first_approach["miss_distance"]["kilometers"]).alias("km")).dropna(subset=["object_id", "km"])
    # On one page the smallest position counts, whether the page is the first or the last.
    first = F.min(F.struct("fetched_at", "page_id", "position", "km"))
    latest = F.max(F.struct("fetched_at", "page_id", (-F.col("position")).alias("position"), "km"))
    return (rows.groupBy("object_id", "date_key")
            .agg(F.count_distinct("page_id").alias("n_pages"), first.alias("f"), latest.alias("l")).filter("n_pages > 1")
            .select("object_id", "date_key", "n_pages", F.col("f.fetched_at").alias("first_fetched_at"),
                    F.col("l.fetched_at").alias("latest_fetched_at"), F.col("f.km").alias("first_distance_km"),
                    F.col("l.km").alias("latest_distance_km"), (F.col("l.km") - F.col("f.km")).alias("change_km")))


def latest_page_per_day(usable: DataFrame) -> DataFrame:
    """(request_date, page_id) of the usable page fetched last each day (then greatest page_id).

    Only the small columns are aggregated, map-side first: a day fetched
    very many times is reduced before the shuffle and no page body moves.
    """
    best = F.max(F.struct(F.col("fetched_at").alias("f"), F.col("page_id").alias("p")))
    return usable.groupBy("request_date").agg(best.alias("_b")).select("request_date", F.col("_b.p").alias("page_id"))


def publish_records(window_pages: DataFrame, days: int = 10) -> DataFrame:
    """Records of the latest usable page of each requested day, with request_date.

    The winners hold one row per requested day, so at most ``days`` rows are
    broadcast to pick the pages to flatten.
    """
    parsed = parse_pages(window_pages)
    winners = latest_page_per_day(usable_pages(parsed)).select("page_id")
    chosen = usable_pages(parsed).join(F.broadcast(winners), "page_id", "left_semi")
    recs = approach_records(chosen, keep=("request_date",))
    return recs.select("request_date", *APPROACH_RECORD_FIELDS)


def approach_record_dedup(records_with_fetch: DataFrame) -> DataFrame:
    """One row per (asteroid_name, close_approach_date_time) across re-fetched pages.

    Values come from the latest fetch (then greatest page_id, earliest
    date_key, smallest position).  ``max`` of a struct and ``count(distinct)``
    aggregate map-side first, so an object that recurs on every page does
    not pile up in one task.
    """
    rows = records_with_fetch.filter(F.col("asteroid_name").isNotNull()
                                     & F.col("close_approach_date_time").isNotNull())
    best = F.max(F.struct(
        F.col("fetched_at").alias("f"), F.col("page_id").alias("p"),
        (-F.unix_date("date_key")).alias("d"), (-F.col("position")).alias("o"),
        F.col("estimated_diameter"), F.col("velocity_km_h"), F.col("distance_to_earth_km"),
        F.col("is_potentially_hazardous_asteroid"), F.col("page_id")))
    return (rows.groupBy("asteroid_name", "close_approach_date_time")
            .agg(best.alias("_b"), F.count_distinct("page_id").alias("n_pages"))
            .select("asteroid_name", "close_approach_date_time", "_b.estimated_diameter",
                    "_b.velocity_km_h", "_b.distance_to_earth_km", "_b.is_potentially_hazardous_asteroid",
                    "_b.page_id", "n_pages"))


def daily_approach_summary(dedup: DataFrame) -> DataFrame:
    """Per UTC day of close approach: counts, diameter mean and max, least miss distance."""
    day = utc_date(approach_time("close_approach_date_time"))
    return (dedup.withColumn("approach_date", day).filter(F.col("approach_date").isNotNull())
            .groupBy("approach_date")
            .agg(F.count(F.lit(1)).alias("n_approaches"),
                 F.count_if(F.col("is_potentially_hazardous_asteroid")).alias("n_hazardous"),
                 F.avg("estimated_diameter").alias("mean_diameter_m"),
                 F.max("estimated_diameter").alias("max_diameter_m"),
                 F.min(decimal_or_null("distance_to_earth_km")).alias("min_distance_km")))


def closest_approaches(dedup: DataFrame, k: int = 10) -> DataFrame:
    """The k approaches with the least numeric miss distance (ties by name, then time)."""
    return (dedup.select("asteroid_name", "close_approach_date_time",
                         decimal_or_null("distance_to_earth_km").alias("distance_km"),
                         decimal_or_null("velocity_km_h").alias("velocity_km_h"),
                         "estimated_diameter")
            .filter(F.col("distance_km").isNotNull())
            .orderBy("distance_km", "asteroid_name", "close_approach_date_time")
            .limit(k))


# Reference SQL over the table ``feed_pages``: pages with their reason, listed
# objects and approach records, decoded with DuckDB's JSON functions.
_FEED_CTES_SQL = r"""
checked AS (
  SELECT page_id, request_date, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM feed_pages),
pages AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'status'
                 WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
                 WHEN NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.near_earth_objects') = 'OBJECT',
                                   false) THEN 'malformed' END AS reason
  FROM checked),
date_keys AS (
  SELECT page_id, request_date, fetched_at, j, unnest(json_keys(j, '$.near_earth_objects')) AS k
  FROM pages WHERE reason IS NULL),
arrays AS (
  SELECT page_id, request_date, fetched_at, k,
         json_extract(j, '$.near_earth_objects."' || k || '"') AS arr FROM date_keys),
objects AS (
  SELECT page_id, request_date, fetched_at, TRY_CAST(k AS DATE) AS date_key, CAST(pos AS INTEGER) AS position,
         json_extract(arr, '$[' || pos || ']') AS o
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT)))
                    AS pos FROM arrays) a),
records AS (
  SELECT page_id, request_date, fetched_at, date_key, position,
         o ->> '$.name' AS asteroid_name,
         round_even((TRY_CAST(o -> '$.estimated_diameter.meters.estimated_diameter_min' AS DOUBLE)
                     + TRY_CAST(o -> '$.estimated_diameter.meters.estimated_diameter_max' AS DOUBLE)) / 2, 0)
           AS estimated_diameter,
         o ->> '$.close_approach_data[0].close_approach_date_full' AS close_approach_date_time,
         o ->> '$.close_approach_data[0].relative_velocity.kilometers_per_hour' AS velocity_km_h,
         o ->> '$.close_approach_data[0].miss_distance.kilometers' AS distance_to_earth_km,
         TRY_CAST(o -> '$.is_potentially_hazardous_asteroid' AS BOOLEAN) AS is_potentially_hazardous_asteroid
  FROM objects),
dedup AS (
  SELECT r.asteroid_name, r.close_approach_date_time, estimated_diameter, velocity_km_h, distance_to_earth_km,
         is_potentially_hazardous_asteroid, page_id, n.n_pages
  FROM records r JOIN (SELECT asteroid_name, close_approach_date_time, count(DISTINCT page_id) AS n_pages
                       FROM records GROUP BY 1, 2) n USING (asteroid_name, close_approach_date_time)
  WHERE r.asteroid_name IS NOT NULL AND r.close_approach_date_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.asteroid_name, r.close_approach_date_time
                             ORDER BY fetched_at DESC, page_id DESC, date_key, position) = 1)"""

FEED_OBJECTS_SQL = f"""WITH {_FEED_CTES_SQL}
SELECT page_id, date_key, position, o ->> '$.id' AS object_id, o ->> '$.name' AS name,
       TRY_CAST(o -> '$.estimated_diameter.meters.estimated_diameter_min' AS DOUBLE) AS diameter_min_m,
       TRY_CAST(o -> '$.estimated_diameter.meters.estimated_diameter_max' AS DOUBLE) AS diameter_max_m,
       TRY_CAST(o -> '$.is_potentially_hazardous_asteroid' AS BOOLEAN) AS is_potentially_hazardous_asteroid,
       CASE WHEN json_type(o, '$.close_approach_data') = 'ARRAY'
            THEN CAST(json_array_length(o, '$.close_approach_data') AS INTEGER) END AS n_approaches
FROM objects"""
APPROACH_RECORDS_SQL = f"""WITH {_FEED_CTES_SQL}
SELECT page_id, date_key, position, asteroid_name, estimated_diameter, close_approach_date_time, velocity_km_h,
       distance_to_earth_km, is_potentially_hazardous_asteroid FROM records"""
FEED_PAGE_QUARANTINE_SQL = f"""WITH {_FEED_CTES_SQL}
SELECT page_id, request_date, http_status, reason FROM pages WHERE reason IS NOT NULL"""
APPROACH_RECORD_DEDUP_SQL = f"WITH {_FEED_CTES_SQL} SELECT * FROM dedup"
_DECIMAL_TEXT_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_APPROACH_TEXT_SQL = r"'^[0-9]{4}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2} [0-9]{2}:[0-9]{2}$'"
DAILY_APPROACH_SUMMARY_SQL = f"""WITH {_FEED_CTES_SQL}
SELECT approach_date, count(*) AS n_approaches,
       count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS n_hazardous,
       avg(estimated_diameter) AS mean_diameter_m, max(estimated_diameter) AS max_diameter_m,
       min(CASE WHEN regexp_full_match(distance_to_earth_km, {_DECIMAL_TEXT_SQL})
                THEN TRY_CAST(distance_to_earth_km AS DOUBLE) END) AS min_distance_km
FROM (SELECT *, CASE WHEN regexp_full_match(close_approach_date_time, {_APPROACH_TEXT_SQL})
                     THEN CAST(try_strptime(close_approach_date_time, '%Y-%b-%d %H:%M') AS DATE) END
                  AS approach_date FROM dedup) d
WHERE approach_date IS NOT NULL GROUP BY 1"""
CLOSEST_APPROACHES_SQL = f"""WITH {_FEED_CTES_SQL}
SELECT asteroid_name, close_approach_date_time, distance_km,
       CASE WHEN regexp_full_match(velocity_km_h, {_DECIMAL_TEXT_SQL}) THEN TRY_CAST(velocity_km_h AS DOUBLE) END
         AS velocity_km_h, estimated_diameter
FROM (SELECT *, CASE WHEN regexp_full_match(distance_to_earth_km, {_DECIMAL_TEXT_SQL})
                     THEN TRY_CAST(distance_to_earth_km AS DOUBLE) END AS distance_km FROM dedup) d
WHERE distance_km IS NOT NULL
ORDER BY distance_km, asteroid_name, close_approach_date_time LIMIT 10"""
APPROACH_FEED_PUBLISH_SQL = f"""WITH {_FEED_CTES_SQL},
chosen AS (SELECT page_id FROM pages
           WHERE reason IS NULL AND request_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-10'
           QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT request_date, asteroid_name, estimated_diameter, close_approach_date_time, velocity_km_h,
       distance_to_earth_km, is_potentially_hazardous_asteroid
FROM records WHERE page_id IN (SELECT page_id FROM chosen)"""


def fetch_lag(parsed: DataFrame) -> DataFrame:
    """Per requested day: fetches, usable fetches, the first usable fetch and its lag in hours.

    The lag runs from the start of the requested day (UTC) to the first usable
    fetch; a negative lag means the day was fetched ahead of time.
    """
    usable = F.col("reason").isNull()
    first = F.min(F.when(usable, F.col("fetched_at")))
    day_start = F.unix_date("request_date").cast("long") * F.lit(86_400_000_000)
    return (parsed.groupBy("request_date")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(usable).alias("n_usable"),
                 first.alias("first_usable_fetch"))
            .select("request_date", "n_fetches", "n_usable", "first_usable_fetch",
                    ((F.unix_micros("first_usable_fetch") - day_start) / F.lit(3_600_000_000.0)).alias("lag_hours")))


FEED_FETCH_LAG_SQL = f"""WITH {_FEED_CTES_SQL}
SELECT request_date, count(*) AS n_fetches, count(*) FILTER (WHERE reason IS NULL) AS n_usable,
       min(timezone('UTC', fetched_at)) FILTER (WHERE reason IS NULL) AS first_usable_fetch,
       (epoch_us(min(timezone('UTC', fetched_at)) FILTER (WHERE reason IS NULL))
        - epoch_us(CAST(request_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM pages GROUP BY 1"""
