"""Boundaries, nulls and empty input of the catalogue operators.

Every catalogue row here is made up for the test.
"""

import math

import pytest
from pyspark.sql import functions as F

from orbitlens.functions import labels
from orbitlens.operators import cleaning, quality, reports
from orbitlens.schemas import CATALOGUE_SCHEMA, ORBIT_CLASS_SCHEMA
from orbitlens.sources.catalogue import nan_as_null


def catalogue_rows(spark, rows):
    """Catalogue rows from dicts; unspecified columns are null."""
    names = CATALOGUE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CATALOGUE_SCHEMA)


def values(df, col=None):
    """The first column's values, or those of ``col``."""
    return [r[0] for r in (df if col is None else df.select(col)).collect()]


def test_magnitude_category_boundaries(spark):
    df = spark.createDataFrame([(14.99,), (15.0,), (19.99,), (20.0,), (None,)], "H double")
    got = values(df.select(labels.magnitude_category("H")))
    assert got == ["Very Bright", "Moderately Bright", "Moderately Bright", "Dim", "Dim"]


def test_orbit_category_is_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("M1",), ("O1",), ("I1",), ("m1",), (" M4",), ("JPL 4",), (None,)], "orbit_id string")
    got = values(df.select(labels.orbit_category("orbit_id")))
    assert got == ["Main Belt", "Outer Solar System", "Inner Solar System", "Unknown", "Unknown", "Unknown",
                   "Unknown"]


def test_two_size_schemes_disagree_at_ten(spark):
    df = spark.createDataFrame([(0.99,), (1.0,), (5.0,), (10.0,), (10.01,), (None,)], "diameter double")
    report = values(df.select(labels.size_category("diameter")))
    fine = values(df.select(labels.size_category_fine("diameter")))
    assert report == ["Small", "Medium", "Medium", "Medium", "Large", "Unknown"]
    assert fine == ["Small", "Medium", "Large", "X-Large", "X-Large", "Unknown"]


def test_nan_reads_as_null_and_never_ranks_largest(spark):
    cat = nan_as_null(catalogue_rows(spark, [
        {"id": "a1", "diameter": float("nan"), "albedo": 0.1},
        {"id": "a2", "diameter": 3.0, "albedo": float("nan")},
    ]))
    top = reports.largest_asteroids(cat).collect()
    assert [r["id"] for r in top] == ["a2"]
    assert top[0]["albedo"] is None and top[0]["avg_albedo"] is None


def test_largest_running_statistics_skip_null_albedo(spark):
    cat = catalogue_rows(spark, [
        {"id": "a1", "diameter": 30.0, "albedo": 0.1},
        {"id": "a2", "diameter": 20.0, "albedo": None},
        {"id": "a3", "diameter": 10.0, "albedo": 0.3},
    ])
    rows = reports.largest_asteroids(cat).collect()
    assert [r["avg_albedo"] for r in rows] == pytest.approx([0.1, 0.1, 0.2])
    assert rows[0]["stddev_albedo"] is None and rows[1]["stddev_albedo"] is None
    assert rows[2]["stddev_albedo"] == pytest.approx(math.sqrt(0.02))


def test_epoch_bucket_is_ten_days(spark):
    cat = catalogue_rows(spark, [{"id": "a", "H": 10.0, "epoch": 2458609.5, "pha": "N"},
                                 {"id": "b", "H": 12.0, "epoch": 2458610.0, "pha": "N"},
                                 {"id": "c", "H": 14.0, "epoch": None, "pha": None}])
    got = {(r["pha"], r["epoch_bucket"]): r["avg_H"] for r in reports.pha_avg_h(cat).collect()}
    assert got == {("N", 2458600): 10.0, ("N", 2458610): 12.0, (None, None): 14.0}


def test_perh_dist_thresholds_are_strict(spark):
    cat = catalogue_rows(spark, [{"id": "a", "diameter": 1000.0, "q": 0.4, "class": "APO"},
                                 {"id": "b", "diameter": 1001.0, "q": 0.5, "class": "APO"},
                                 {"id": "c", "diameter": 1001.0, "q": 0.4, "class": "APO"},
                                 {"id": "d", "diameter": None, "q": 0.1, "class": "APO"}])
    assert [tuple(r) for r in reports.perh_dist(cat).collect()] == [("APO", 1)]


def test_hazardous_order_puts_null_moid_first(spark):
    cat = catalogue_rows(spark, [{"id": "a", "pha": "Y", "moid": 0.2, "full_name": "A"},
                                 {"id": "b", "pha": "Y", "moid": None, "full_name": "B"},
                                 {"id": "c", "pha": "Y", "moid": 0.1, "full_name": "C"},
                                 {"id": "d", "pha": "y", "moid": 0.0, "full_name": "D"}])
    assert values(reports.hazardous_asteroids(cat), "full_name") == ["B", "C", "A"]


def test_close_hazardous_days_from_reference(spark):
    cat = catalogue_rows(spark, [{"id": "a", "neo": "Y", "epoch_mjd": 58480},
                                 {"id": "b", "neo": "Y", "epoch_mjd": 58488},
                                 {"id": "c", "neo": "Y", "epoch_mjd": None},
                                 {"id": "d", "neo": "N", "epoch_mjd": 58484}])
    assert values(reports.close_hazardous_asteroids(cat), "time_to_closest_approach") == [None, 4.0, 4.0]


def test_neo_share_counts_null_as_not_neo_and_is_null_when_empty(spark):
    cat = catalogue_rows(spark, [{"id": "a", "neo": "Y"}, {"id": "b", "neo": "N"}, {"id": "c", "neo": "N"},
                                 {"id": "d", "neo": None}])
    assert tuple(reports.neo_share(cat).first()) == (25.0, 75.0)
    empty = catalogue_rows(spark, [])
    assert tuple(reports.neo_share(empty).first()) == (None, None)


def test_classification_table_imputes_albedo_and_drops_incomplete(spark):
    cat = catalogue_rows(spark, [
        {"id": "a", "H": 6.9, "epoch": 2459000.0, "diameter": 106.699, "diameter_sigma": 3.14, "albedo": 0.274},
        {"id": "b", "H": 6.5, "epoch": 2459000.0, "diameter": 147.491, "diameter_sigma": 1.025, "albedo": 0.226},
        {"id": "c", "H": 5.0, "epoch": 2459000.0, "diameter": 100.0, "diameter_sigma": 1.0, "albedo": None},
        {"id": "d", "H": 5.0, "epoch": 2459000.0, "diameter": 100.0, "diameter_sigma": None, "albedo": 0.5},
        {"id": "e", "H": 5.0, "epoch": 2459000.0, "diameter": 100.0, "diameter_sigma": 1.0, "albedo": 0.25},
    ])
    assert cleaning.classification_table(cat).count() == 4  # only the row without diameter_sigma goes
    rows = {r["diameter"]: r for r in cleaning.classification_table(cat).collect()}
    r = rows[106.699]
    assert r["H_divd"] == pytest.approx(1.38) and r["can_be_seen"] == 1.0 and r["brightness"] == "Moderately Bright"
    assert rows[147.491]["can_be_seen"] == 0.0 and rows[147.491]["brightness"] == "Can't be seen"
    full = cleaning.classification_table(cat).filter(F.col("diameter") == 100.0).collect()
    assert sorted((x["albedo"], x["can_be_seen"]) for x in full) == [(0.0, 0.0), (0.25, 1.0)]


def test_dedup_keeps_latest_epoch_and_null_epoch_loses(spark):
    cat = catalogue_rows(spark, [{"id": "a", "epoch": 2459000.5, "orbit_id": "old"},
                                 {"id": "a", "epoch": 2459600.5, "orbit_id": "new"},
                                 {"id": "a", "epoch": None, "orbit_id": "none"},
                                 {"id": "b", "epoch": None, "orbit_id": "only"},
                                 {"id": "B", "epoch": 1.0, "orbit_id": "upper"}])
    got = {r["id"]: r["orbit_id"] for r in quality.catalogue_dedup(cat).collect()}
    assert got == {"a": "new", "b": "only", "B": "upper"}


def test_validation_reasons_and_complete_partition(spark):
    cat = catalogue_rows(spark, [
        {"id": "ok", "neo": "Y", "pha": "N", "class": "MBA", "H": 1.0},
        {"id": "bad", "neo": "y", "pha": "maybe", "class": "mba", "H": float("nan")},
        {"id": "sp", "neo": None, "pha": None, "class": "Mba ", "H": 1.0},
        {"id": "nul", "neo": "N", "pha": "N", "class": None, "H": 1.0},
    ])
    codes = spark.createDataFrame([("MBA", "Main-belt", "d", False)], ORBIT_CLASS_SCHEMA)
    checked = quality.validation_reasons(cat, codes)
    valid, quarantine = quality.split_valid(checked)
    got = {r["id"]: r["reasons"] for r in quarantine.collect()}
    assert got == {"bad": ["class", "nan", "neo", "pha"], "sp": ["class"], "nul": ["class"]}
    assert values(valid, "id") == ["ok"]


def test_class_code_coverage_sums_to_row_count(spark):
    cat = catalogue_rows(spark, [{"id": "1", "class": "MBA"}, {"id": "2", "class": "MBA"},
                                 {"id": "3", "class": "mba"}, {"id": "4", "class": None}])
    codes = spark.createDataFrame([("MBA", "Main-belt", "d", False), ("APO", "Apollo", "d", True)],
                                  ORBIT_CLASS_SCHEMA)
    got = {(r["class"], r["class_name"]): r["n_rows"] for r in quality.class_code_coverage(cat, codes).collect()}
    assert got == {("MBA", "Main-belt"): 2, ("APO", "Apollo"): 0, (None, "unmatched"): 2}


def test_ingest_keeps_unknown_columns_and_only_doubles_lose_nan(spark, tmp_path):
    from orbitlens.sources.catalogue import read_catalogue

    base = catalogue_rows(spark, [{"id": " a1", "full_name": "  Zoë ", "H": float("nan"), "neo": "y"},
                                  {"id": "a1", "H": 3.0}])
    extended = base.withColumn("note", F.lit("made-up extra column")).withColumn("score", F.lit(float("nan")))
    path = str(tmp_path / "landing")
    extended.write.parquet(path)
    read = read_catalogue(spark, path)
    assert read.columns == CATALOGUE_SCHEMA.fieldNames() + ["note", "score"]
    rows = sorted(read.collect(), key=lambda r: r["id"])
    assert rows[0]["id"] == " a1" and rows[0]["full_name"] == "  Zoë " and rows[0]["neo"] == "y"
    assert rows[0]["H"] is None and rows[1]["H"] == 3.0
    assert rows[0]["score"] is None and rows[0]["note"] == "made-up extra column"
    raw = read_catalogue(spark, path, nan_as_null_values=False)
    assert any(r["H"] is not None and math.isnan(r["H"]) for r in raw.collect())


def test_small_helpers(spark):
    from orbitlens.operators.splits import union_all, weighted_split
    from orbitlens.sources.catalogue import named_table

    cat = catalogue_rows(spark, [{"id": f"a{i}", "neo": ["Y", "N", None][i % 3], "H": float(i)} for i in range(300)])
    assert named_table(cat, "bodies").count() == 300
    assert spark.sql("SELECT count(*) FROM bodies WHERE neo = 'Y'").first()[0] == 100
    assert cleaning.flagged(cat, "neo").count() == 100
    assert union_all(cat, cat, cat).count() == 900
    small = spark.createDataFrame([(1.0, "x"), (None, "y"), (float("nan"), "z")], "v double, s string")
    assert [r["s"] for r in cleaning.drop_incomplete(small).collect()] == ["x"]
    parts = weighted_split(cat, [0.25] * 4, ["f1", "f2", "f3", "f4"], key="id", seed=1, column="part")
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == 300 and set(counts) == {"f1", "f2", "f3", "f4"}
    assert weighted_split(cat.repartition(7), [0.25] * 4, ["f1", "f2", "f3", "f4"], column="part") \
        .select("id", "part").exceptAll(parts.select("id", "part")).count() == 0


def test_a_column_that_only_a_later_file_has_is_kept(spark, tmp_path):
    from orbitlens.sources.catalogue import read_catalogue

    path = str(tmp_path / "catalogue")
    spark.createDataFrame([("a1",)], "id string").write.parquet(path)
    spark.createDataFrame([("b1", 7)], "id string, survey int").write.mode("append").parquet(path)
    assert {r.id: r.survey for r in read_catalogue(spark, path).collect()} == {"a1": None, "b1": 7}
