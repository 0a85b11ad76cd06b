"""Return visits, forecast drift, CSV deliveries and the models that fill gaps, on rows worked out by hand."""

import datetime as dt
import json
import math

from orbitlens.models import bodies
from orbitlens.operators import feed
from orbitlens.schemas import CATALOGUE_SCHEMA, FEED_PAGE_SCHEMA
from orbitlens.sources.catalogue import read_catalogue

DAY_MS = 86_400_000


def listed(object_id, *approaches):
    data = [{"epoch_date_close_approach": ms, "miss_distance": {"kilometers": km}} for ms, km in approaches]
    return {"id": object_id, "close_approach_data": data}


def usable_pages(spark, *pages):
    """Made-up responses, each (page id, hour of the fetch, listed objects)."""
    rows = [(n, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, hour), 200,
             json.dumps({"near_earth_objects": {"2024-01-01": objects}})) for n, hour, objects in pages]
    return feed.usable_pages(feed.parse_pages(spark.createDataFrame(rows, FEED_PAGE_SCHEMA)))


def test_return_visits(spark):
    pages = usable_pages(
        spark,
        (1, 1, [listed("a", (3 * DAY_MS, "5.5"), (0, "7")), listed(None, (0, "1")), listed("b", (None, "1"))]),
        (2, 2, [listed("a", (3 * DAY_MS, "4.5"), (4 * DAY_MS + DAY_MS // 2, "far")), {"id": "c"}]))
    got = [(r["object_id"], r["visit"], r["days_since_previous"], r["miss_distance_km"])
           for r in feed.return_visits(pages).orderBy("object_id", "visit").collect()]
    assert got == [("a", 1, None, 7.0), ("a", 2, 3.0, 4.5), ("a", 3, 1.5, None)]


def test_forecast_drift(spark):
    pages = usable_pages(
        spark,
        (3, 9, [listed("a", (0, "30")), listed("a", (0, "99")), listed("b", (0, "1"))]),
        (2, 5, [listed("a", (0, "none")), listed("a", (0, "20")), listed("a", (0, "98"))]),
        (1, 5, [listed("a", (0, "10"))]),
        (4, 9, [listed("a", (0, "45"), (0, "1")), listed("a", (0, "97"))]))
    (row,) = feed.forecast_drift(pages).collect()
    assert (row["object_id"], row["n_pages"], row["first_distance_km"], row["latest_distance_km"], row["change_km"]) == \
        ("a", 4, 10.0, 45.0, 35.0)


def test_csv_delivery_in_several_files(spark, tmp_path):
    header = "id,H,full_name,orbit_id,note,diameter\n"
    (tmp_path / "one.csv").write_text(header + 'a1,15.5,"  1 ""Ünal"", the\nfirst",007,x,NaN\n', encoding="utf-8")
    (tmp_path / "two.csv").write_text(header + "a2,,Two , M4,,2.5\n", encoding="utf-8")
    got = read_catalogue(spark, str(tmp_path), fmt="csv").orderBy("id")
    assert got.schema["H"].dataType == CATALOGUE_SCHEMA["H"].dataType
    assert [tuple(r) for r in got.collect()] == [
        ("a1", 15.5, '  1 "Ünal", the\nfirst', "007", "x", None), ("a2", None, "Two ", " M4", None, 2.5)]


def test_sizes_and_flags_are_learned_from_other_bodies(spark):
    # Made-up bodies with one albedo: the size follows from H alone; the hazard flag from moid and H.
    rows = []
    for n in range(900):
        h, moid = 12 + n % 13, (n * 37 % 100) / 500
        size = None if n % 3 == 0 else 3000 * 10 ** (-h / 5)
        pha = None if n % 10 == 0 else "Y" if moid < 0.05 and h < 22 else "N"
        rows.append((f"a{n}", float(h), size, None, 0.3, 0.9, 5.0, moid, pha))
    table = spark.createDataFrame(rows, "id string, H double, diameter double, a double, e double, q double, i double, "
                                        "moid double, pha string")
    sizes = bodies.complete_diameters(table).collect()
    assert len(sizes) == 900 and sum(r["role"] == "unmeasured" for r in sizes) == 300
    by_id = {f"a{n}": 3000 * 10 ** (-(12 + n % 13) / 5) for n in range(900)}
    assert all(abs(math.log(r["predicted_diameter"] / by_id[r["id"]])) < 0.01 for r in sizes)
    flags = bodies.propose_hazard_flags(table)
    metrics = bodies.flag_metrics(flags).first()
    assert metrics["precision"] > 0.9 and metrics["recall"] > 0.9
    assert flags.filter("role = 'unlabelled'").count() == 90
