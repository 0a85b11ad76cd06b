"""Feed flattening and topic decoding.

All documents and messages here are made up for the test, including the
deliberately truncated and mistyped ones.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from orbitlens.operators import feed, topic
from orbitlens.schemas import FEED_PAGE_SCHEMA, TOPIC_RECORD_SCHEMA


def obj(name, lo=2.0, hi=3.0, approaches=None, hazardous=False, meters=True):
    """A feed object as the public feed lists it (values made up for the test)."""
    o = {"id": name, "name": name, "is_potentially_hazardous_asteroid": hazardous,
         "estimated_diameter": {"meters": {"estimated_diameter_min": lo, "estimated_diameter_max": hi}}
         if meters else {"kilometers": {}}}
    if approaches is not None:
        o["close_approach_data"] = approaches
    return o


def approach(when, speed="1.5", dist="100.25"):
    return {"close_approach_date_full": when, "relative_velocity": {"kilometers_per_hour": speed},
            "miss_distance": {"kilometers": dist}}


def pages_df(spark, bodies, status=None, dates=None):
    rows = []
    for i, body in enumerate(bodies):
        rows.append((i + 1, dates[i] if dates else dt.date(2024, 4, 1), dt.datetime(2024, 3, 31, 12, i),
                     (status or {}).get(i, 200), body))
    return spark.createDataFrame(rows, FEED_PAGE_SCHEMA)


def test_quarantine_reasons_in_order(spark):
    good = json.dumps({"near_earth_objects": {"2024-04-01": [obj("A")]}})
    pages = pages_df(spark, [good, good, "   ", None, good[:40], "[1, 2]", '{"near_earth_objects": null}', "{}"],
                     status={1: 503})
    got = {r["page_id"]: r["reason"] for r in feed.page_quarantine(feed.parse_pages(pages)).collect()}
    assert got == {2: "status", 3: "empty", 4: "empty", 5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed"}


def test_records_take_first_approach_and_round_half_even(spark):
    doc = {"near_earth_objects": {
        "2024-04-01": [obj("two", 2.0, 3.0, [approach("2024-Apr-02 10:00"), approach("2024-Apr-01 09:00")]),
                       obj("none", 3.0, 4.0, []), obj("missing", 999.0, 1000.0, None),
                       obj("nometers", meters=False, approaches=[approach("2024-Apr-01 01:00")])],
        "2024-04-02": [obj("Zoë", 1.0, 2.0, [approach("2024-Apr-02 00:00")])]}}
    usable = feed.usable_pages(feed.parse_pages(pages_df(spark, [json.dumps(doc)])))
    recs = {r["asteroid_name"]: r for r in feed.approach_records(usable).collect()}
    assert recs["two"]["estimated_diameter"] == 2.0 and recs["two"]["close_approach_date_time"] == "2024-Apr-02 10:00"
    assert recs["none"]["estimated_diameter"] == 4.0 and recs["none"]["velocity_km_h"] is None
    assert recs["missing"]["estimated_diameter"] == 1000.0 and recs["missing"]["distance_to_earth_km"] is None
    assert recs["nometers"]["estimated_diameter"] is None
    assert recs["Zoë"]["date_key"] == dt.date(2024, 4, 2) and recs["Zoë"]["position"] == 0
    objects = {r["name"]: r["n_approaches"] for r in feed.feed_objects(usable).collect()}
    assert objects["none"] == 0 and objects["missing"] is None and objects["two"] == 2


def test_messages_round_trip_with_nulls(spark):
    doc = {"near_earth_objects": {"2024-04-01": [obj("Zoë", 2.0, 3.0, []), obj("B", 1.0, 2.0, [approach("x")])]}}
    usable = feed.usable_pages(feed.parse_pages(pages_df(spark, [json.dumps(doc, ensure_ascii=True)])))
    recs = feed.approach_records(usable)
    msgs = feed.encode_messages(recs).collect()
    expected = {r["asteroid_name"]: r for r in recs.collect()}
    for m in msgs:
        parsed = json.loads(m["message"])
        assert set(parsed) == {"asteroid_name", "estimated_diameter", "close_approach_date_time", "velocity_km_h",
                               "distance_to_earth_km", "is_potentially_hazardous_asteroid"}
        rec = expected[parsed["asteroid_name"]]
        assert all(parsed[k] == rec[k] for k in parsed)
    assert any(json.loads(m["message"])["close_approach_date_time"] is None for m in msgs)


def test_publish_takes_latest_usable_page_per_day(spark):
    older = json.dumps({"near_earth_objects": {"2024-04-01": [obj("old")]}})
    newer = json.dumps({"near_earth_objects": {"2024-04-01": [obj("new")]}})
    broken = '{"near_earth_objects": {"2024-04-01": [{"name": "x"'
    pages = pages_df(spark, [older, newer, broken], dates=[dt.date(2024, 4, 1)] * 3)
    pages = pages.withColumn("fetched_at", F.when(F.col("page_id") == 3, F.lit(dt.datetime(2024, 4, 9)))
                             .otherwise(F.col("fetched_at")))
    got = [r["asteroid_name"] for r in feed.publish_records(pages).collect()]
    assert got == ["new"]


def records_df(spark, values, times=None):
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times else dt.datetime(2024, 1, 1, 0, i)
        rows.append(("near_earth_objects", 0, i, ts, 0, None, None if v is None else v.encode("utf-8")))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_decode_type_rules(spark):
    msgs = [
        '{"asteroid_name": "A", "estimated_diameter": 1000, "close_approach_date_time": "2024-Mar-05 13:47", '
        '"velocity_km_h": "12.5", "distance_to_earth_km": "7", "is_potentially_hazardous_asteroid": true}',
        '{"asteroid_name": "Zo\\u00eb", "estimated_diameter": "1000", "close_approach_date_time": "2024-03-05T13:47:00", '
        '"velocity_km_h": "", "distance_to_earth_km": 7}',
        '{"asteroid_name": "C", "close_approach_date_time": "2024-MAR-05 13:47", "velocity_km_h": "abc"}',
        '{"asteroid_name": "trunc',
        "",
        None,
        "[1, 2]",
    ]
    got = topic.decode_messages(records_df(spark, msgs)).orderBy("offset").collect()
    a, b, c = got[0], got[1], got[2]
    assert a["decoded"] and a["estimated_diameter"] == 1000.0 and a["velocity_km_h"] == 12.5
    assert a["close_approach_ts"] == dt.datetime(2024, 3, 5, 13, 47) and a["is_potentially_hazardous_asteroid"] is True
    assert b["decoded"] and b["asteroid_name"] == "Zoë" and b["estimated_diameter"] is None
    assert b["close_approach_ts"] is None and b["velocity_km_h"] is None and b["distance_to_earth_km"] is None
    assert b["is_potentially_hazardous_asteroid"] is None
    assert c["close_approach_ts"] is None and c["velocity_km_h"] is None
    assert [r["decoded"] for r in got[3:]] == [False, False, False, False]


def test_large_filter_and_tumbling_windows(spark):
    msgs = [json.dumps({"asteroid_name": n, "estimated_diameter": d}) for n, d in
            [("a", 1000.0), ("b", 2000.0), ("c", 4000.0), ("d", 999.0), ("e", None)]]
    times = [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 4), dt.datetime(2024, 1, 1, 0, 5),
             dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 2)]
    recs = topic.decoded_records(records_df(spark, msgs, times))
    large = topic.large_objects(recs)
    assert sorted(r["asteroid_name"] for r in large.collect()) == ["a", "b", "c"]
    wins = {r["window_start"]: (r["n_records"], r["avg_diameter"]) for r in topic.window_mean(large).collect()}
    assert wins == {dt.datetime(2024, 1, 1, 0, 0): (2, 1500.0), dt.datetime(2024, 1, 1, 0, 5): (1, 4000.0)}
    sliding = topic.window_mean(large, slide="1 minute").collect()
    assert sum(r["n_records"] for r in sliding) == 15


def test_replayed_records_count_once(spark):
    msg = json.dumps({"asteroid_name": "a", "estimated_diameter": 5.0})
    df = records_df(spark, [msg, msg])
    df = df.withColumn("offset", F.lit(7).cast("long"))
    assert topic.decoded_records(df).count() == 1


def test_a_mistyped_field_nulls_only_itself(spark):
    # A made-up page whose first object carries a text diameter.
    bad = obj("a", approaches=[approach("2024-Apr-01 01:00")])
    bad["estimated_diameter"]["meters"]["estimated_diameter_min"] = "abc"
    doc = {"near_earth_objects": {"2024-04-01": [bad, obj("b", 4.0, 6.0, [])]}}
    parsed = feed.parse_pages(pages_df(spark, [json.dumps(doc)]))
    assert parsed.filter("reason IS NOT NULL").count() == 0
    recs = {r["asteroid_name"]: r["estimated_diameter"] for r in feed.approach_records(feed.usable_pages(parsed)).collect()}
    assert recs == {"a": None, "b": 5.0}


def test_messages_of_the_landed_feed_parse_back_to_their_records(spark, data_dir):
    import os

    from orbitlens.plans import feed as feed_jobs
    from orbitlens.schemas import APPROACH_RECORD_FIELDS

    folder = os.path.join(data_dir, "sf0.01")
    records = feed_jobs.approach_records(spark, folder)
    schema = records.select(*APPROACH_RECORD_FIELDS).schema
    parsed = (feed_jobs.approach_message_encode(spark, folder)
              .select("page_id", "date_key", "position", F.from_json("message", schema).alias("m"))
              .select("page_id", "date_key", "position", "m.*"))
    assert parsed.count() == records.count()
    assert parsed.exceptAll(records).count() == 0 and records.exceptAll(parsed).count() == 0


def test_midpoint_rounds_halves_to_even(spark):
    from orbitlens.functions.values import midpoint_diameter

    df = spark.createDataFrame([(2.0, 3.0), (3.0, 4.0), (999.0, 1000.0), (None, 4.0)], "lo double, hi double")
    assert [r[0] for r in df.select(midpoint_diameter("lo", "hi")).collect()] == [2.0, 4.0, 1000.0, None]


def test_feed_scan_reads_only_the_requested_days(spark, data_dir):
    import os

    from orbitlens.sources.feed import feed_scan

    pages = feed_scan(spark, os.path.join(data_dir, "sf0.01", "feed_pages.parquet"), "2024-03-31", 10)
    days = {r["request_date"] for r in pages.select("request_date").collect()}
    assert days and all(dt.date(2024, 4, 1) <= d <= dt.date(2024, 4, 10) for d in days)


def test_invalid_utf8_and_blank_prefixed_values(spark):
    # Made-up raw message bytes: invalid UTF-8, and valid JSON after blank characters.
    rows = [("near_earth_objects", 0, 0, dt.datetime(2024, 1, 1), 0, None, b'\xff{"asteroid_name": "a"}'),
            ("near_earth_objects", 0, 1, dt.datetime(2024, 1, 1), 0, None, b' \n {"asteroid_name": "b"}')]
    got = topic.decode_messages(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("offset").collect()
    assert [r["decoded"] for r in got] == [False, True]
    assert got[1]["asteroid_name"] == "b"


def test_broken_date_keys_and_trailing_text(spark):
    """Made-up responses: one key that is no list beside a good one, and documents followed by other text."""
    from pyspark.sql import functions as F

    from orbitlens.functions.values import decimal_or_null, strict_json
    from orbitlens.operators import feed

    good = '{"near_earth_objects": {"2024-01-01": [{"name": "A"}], "2024-01-02": {"name": "B"}, "2024-01-03": 5}}'
    pages = spark.createDataFrame([(1, 200, good), (2, 200, good + " x"), (3, 200, good + good)],
                                  "page_id long, http_status int, body string")
    parsed = feed.parse_pages(pages)
    assert {r.page_id: r.reason for r in parsed.collect()} == {1: None, 2: "malformed", 3: "malformed"}
    assert [r.obj.name for r in feed.explode_objects(feed.usable_pages(parsed)).collect()] == ["A"]
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1}] [', '{"a":']
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_json("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in read] == [True, True] + [False] * 6
    row = spark.createDataFrame([("12.5\n", "12.5")], "a string, b string").select(decimal_or_null("a"), decimal_or_null(F.col("b"))).first()
    assert tuple(row) == (None, 12.5)


def test_odd_list_elements_cost_only_themselves(spark):
    from orbitlens.operators import feed
    from orbitlens.schemas import FEED_PAGE_SCHEMA

    a = '{"id": "1", "name": "A", "close_approach_data": [{"close_approach_date_full": "2024-Mar-01 10:00"}, 5]}'
    b = '{"id": "2", "name": "B", "estimated_diameter": 7, "close_approach_data": []}'
    body = '{"near_earth_objects": {"2024-03-01": [' + a + ', 5, null, ' + b + ']}}'
    pages = spark.createDataFrame([(1, None, None, 200, body)], FEED_PAGE_SCHEMA)
    usable = feed.usable_pages(feed.parse_pages(pages))
    got = {r.position: (r.object_id, r.name, r.n_approaches) for r in feed.feed_objects(usable).collect()}
    assert got == {0: ("1", "A", 2), 1: (None, None, None), 2: (None, None, None), 3: ("2", "B", 0)}
    assert [r.close_approach_date_time for r in feed.approach_records(usable).orderBy("position").collect()] == [
        "2024-Mar-01 10:00", None, None, None]
