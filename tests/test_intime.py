"""Joins in time, bursts, window corrections and distance summaries against plain loops over small rows."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from orbitlens.operators import bursts, intime
from orbitlens.operators.bursts import join_bursts, message_bursts
from orbitlens.schemas import FEED_PAGE_SCHEMA, TOPIC_RECORD_SCHEMA
from orbitlens.streaming import summary_jobs

START = dt.datetime(2024, 3, 1)
MINUTE = dt.timedelta(minutes=1)
RECORDS = "topic string, partition int, offset long, timestamp timestamp, asteroid_name string"
LISTINGS = "page_id long, date_key date, position int, fetched_at timestamp, asteroid_name string, estimated_diameter double"


@pytest.fixture
def named_rows():
    """Records and listings of three objects, one of them in most rows, with nulls and equal times."""
    rng = random.Random(7)
    names = ["hot"] * 6 + ["b", " b", None]

    def time():
        return START + rng.randrange(6000) * MINUTE

    records = [("t", 0, i, time(), rng.choice(names)) for i in range(400)]
    pages = [time() for _ in range(40)] + [records[0][3], records[1][3]]
    listings = [(p, START.date() if p % 7 else None, i, at, rng.choice(names), rng.choice([None, 5.0, 7.0]))
                for p, at in enumerate(pages) for i in range(3)]
    return records, listings


def test_last_listing_before_each_record(spark, named_rows):
    records, listings = named_rows
    got = intime.last_listings(spark.createDataFrame(records, RECORDS), spark.createDataFrame(listings, LISTINGS)).collect()
    expected = {}
    for *_, offset, at, name in records:
        before = [x for x in listings if name is not None and x[4] == name and x[3] <= at]
        last = max(before, key=lambda x: (x[3], x[0], -x[2]), default=None)
        expected[offset] = (last[0], last[3], last[5]) if last else (None, None, None)
    assert len(got) == len(records)
    assert {r.offset: (r.page_id, r.fetched_at, r.listed_diameter) for r in got} == expected


def test_records_published_within_a_day_of_the_fetch(spark, named_rows):
    records, listings = named_rows
    # One record exactly at each end of the limit, and one just outside.
    fetched = listings[0][3]
    ends = [fetched, fetched + 1440 * MINUTE, fetched - MINUTE, fetched + 1441 * MINUTE]
    listings = [(99, None, 0, fetched, "edge", None), *listings, *listings[:5]]
    records = records + [("t", 1, i, at, "edge") for i, at in enumerate(ends)]
    r, s = spark.createDataFrame(records, RECORDS), spark.createDataFrame(listings, LISTINGS)
    expected = set()
    for page, _, _, at, name, _ in listings:
        if name is not None:
            times = [x[3] for x in records if x[4] == name and at <= x[3] <= at + 1440 * MINUTE]
            expected.add((page, name, at, len(times), min(times, default=None)))
    got = intime.published_listings(s.select("page_id", "asteroid_name", "fetched_at"), r).collect()
    assert len(got) == len(expected) and {tuple(x) for x in got} == expected
    alone = {(x[1], x[2]) for x in records if x[4] is not None
             and not any(y[4] == x[4] and y[3] <= x[3] <= y[3] + 1440 * MINUTE for y in listings)}
    assert {(x.partition, x.offset) for x in intime.unlisted_records(r, s).collect()} == alone
    assert (1, 0) not in alone and (1, 2) in alone


def test_concurrent_approaches_cross_midnight_and_count_copies_of_a_time(spark):
    texts = ["2024-Mar-01 23:30", "2024-Mar-02 00:30", "2024-Mar-02 00:31", "2024-Mar-01 23:30", "2024-03-02", "2024-Mar-09 10:00"]
    rows = [(f"n{i}", t, None if i == 1 else i % 2 == 0) for i, t in enumerate(texts)]
    source = spark.createDataFrame(rows, "asteroid_name string, close_approach_date_time string, is_potentially_hazardous_asteroid boolean")
    got = {r.asteroid_name: (r.n_others, r.n_hazardous_others) for r in intime.concurrent_approaches(source).collect()}
    assert got == {"n0": (2, 0), "n1": (3, 2), "n2": (1, 0), "n3": (2, 1), "n5": (0, 0)}
    assert intime.concurrent_approaches(source.limit(0)).count() == 0


def _bursts(records):
    times, found = defaultdict(list), set()
    for *_, at, name in records:
        if name is not None:
            times[name].append(at)
    for name, all_times in times.items():
        burst = []
        for at in [*sorted(all_times), None]:
            if burst and (at is None or at - burst[-1] >= 10 * MINUTE):
                found.add((name, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(at)
    return found


def test_bursts_in_one_go_and_joined_from_parts(spark, named_rows):
    records, _ = named_rows
    # Exactly ten minutes apart, then a chain over several hours.
    records = records + [("t", 2, i, START + i * 10 * MINUTE, "edge") for i in range(3)]
    records += [("t", 3, i, START + i * 9 * MINUTE, "chain") for i in range(30)]
    whole = spark.createDataFrame(records, RECORDS)
    assert {tuple(r) for r in message_bursts(whole).collect()} == _bursts(records)
    parts = message_bursts(whole.filter("offset % 2 = 0")).union(message_bursts(whole.filter("offset % 2 = 1")))
    joined = join_bursts(parts).collect()
    assert len(joined) == len(_bursts(records)) and {tuple(r) for r in joined} == _bursts(records)


def _revisions(landings):
    latest, totals, published, found = dt.datetime.min, defaultdict(list), {}, []
    for number, rows in enumerate(landings, 1):
        for at, diameter in rows:
            latest = max(latest, at)
            if diameter is not None and diameter >= 1000:
                totals[at.replace(minute=at.minute // 5 * 5, second=0)].append(diameter)
        for window, values in totals.items():
            revision, n = published.get(window, (0, 0))
            if window + 5 * MINUTE <= latest - 10 * MINUTE and len(values) > n:
                found.append((window, revision, number, len(values), sum(values) / len(values)))
                published[window] = revision + 1, len(values)
    return sorted(found)


def _message(name, km):
    return json.dumps({"asteroid_name": name, "distance_to_earth_km": km}).encode()


def _land(spark, rows, path):
    spark.createDataFrame([("t", 0, i, at, 0, None, _message(*m)) for i, at, m in rows], TOPIC_RECORD_SCHEMA).write.parquet(path)


def test_distance_summaries_of_several_deliveries(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, START + rng.randrange(60 * 24 * 40) * MINUTE, (f"n{rng.randrange(300)}", str(rng.random()) if i % 9 else "")) for i in range(3000)]
    folder = str(tmp_path)
    for part in range(3):
        # Each delivery repeats some records of the one before.
        _land(spark, rows[max(0, part * 1000 - 50):part * 1000 + 1000], f"{folder}/topic/{part}")
        got = summary_jobs.distance_rollup_stream(spark, f"{folder}/topic", f"{folder}/job")
    periods = defaultdict(list)
    for _, at, message in rows:
        for period in (("day", at.date()), ("month", at.date().replace(day=1)), ("all", None)):
            periods[period].append(message)
    got = got.collect()
    assert {(r.level, r.period_start) for r in got} == set(periods)
    for r in got:
        messages = periods[r.level, r.period_start]
        values = sorted(float(km) for _, km in messages if km)
        assert (r.n_records, r.n_distances) == (len(messages), len(values))
        for p, value in ((0.1, r.p10), (0.5, r.median), (0.9, r.p90)):
            assert abs(values.index(value) + 1 - math.ceil(p * len(values) - 1e-9)) <= 0.01 * len(values)
        names = len({name for name, _ in messages})
        assert abs(r.approx_objects - names) <= 0.05 * names


def test_publishing_check_in_any_order_of_arrival(spark, tmp_path):
    def page(number, fetched, *names):
        body = {"near_earth_objects": {"2024-03-01": [{"name": n} for n in names]}}
        return number, fetched.date(), fetched, 200, json.dumps(body)

    pages = [page(1, START, "a", "a", "b"), page(2, START + 600 * MINUTE, "a", None)]
    records = [(0, START + 700 * MINUTE, ("a", "1")), (1, START - MINUTE, ("a", "1")), (2, START + 1440 * MINUTE, ("a", "1")), (3, START, ("c", "1"))]
    expected = {(1, "a", 2, START + 700 * MINUTE), (1, "b", 0, None), (2, "a", 2, START + 700 * MINUTE)}
    for name, order in (("forwards", (0, 1)), ("backwards", (1, 0))):
        folder = str(tmp_path / name)
        for turn in order:
            spark.createDataFrame([pages[turn]], FEED_PAGE_SCHEMA).write.parquet(f"{folder}/pages/{turn}")
            _land(spark, records[2 * turn:2 * turn + 3], f"{folder}/topic/{turn}")
            got = summary_jobs.publish_check_stream(spark, f"{folder}/pages", f"{folder}/topic", f"{folder}/job")
        assert {(r.page_id, r.asteroid_name, r.n_records, r.first_record_at) for r in got.collect()} == expected
        assert {r.offset for r in summary_jobs.unlisted(spark, f"{folder}/job").collect()} == {1, 3}


def test_tasks_that_join_bursts_grow_in_number_with_the_records(spark, monkeypatch):
    monkeypatch.setattr(bursts, "BURSTS_PER_TASK", 10)
    # Made-up records of 40 objects, an hour apart.
    made = [(f"o{i % 40}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(400)]
    found = message_bursts(spark.createDataFrame(made, "asteroid_name string, timestamp timestamp")).persist()
    try:
        assert found.count() == 400 and found.rdd.getNumPartitions() == 40
        assert join_bursts(found).rdd.getNumPartitions() == 40
    finally:
        found.unpersist()
