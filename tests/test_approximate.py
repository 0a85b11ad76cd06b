"""Approximate profiles stay within their stated error bounds."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from orbitlens.plans import catalogue, topic


def rank_window(values, v, p, tolerance=0.01):
    """True when v is a value whose rank is within tolerance * n of the exact p-quantile's rank."""
    xs = np.sort(np.asarray(values, dtype=float))
    n = len(xs)
    exact_rank = max(math.ceil(p * n), 1)
    lo = np.searchsorted(xs, v, side="left") + 1
    hi = np.searchsorted(xs, v, side="right")
    return v in xs and lo - tolerance * n <= exact_rank <= hi + tolerance * n


@pytest.fixture(scope="module")
def frame(data_dir):
    df = pq.read_table(os.path.join(data_dir, "sf0.1", "sbdb_catalogue.parquet")).to_pandas()
    return df


def test_profile_quartiles_and_distinct_counts(spark, data_dir, frame):
    prof = {r["column_name"]: r for r in catalogue.column_profile_approx(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert len(prof) == 32
    for name, r in prof.items():
        col = frame[name]
        present = col.dropna()
        if col.dtype.kind == "f":
            present = present[~np.isnan(present.astype(float))]
        exact_distinct = present.nunique()
        assert abs(r["approx_distinct"] - exact_distinct) <= 0.05 * max(exact_distinct, 1), name
        if r["q1"] is not None:
            for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
                assert rank_window(present.astype(float), r[key], p), (name, key)


def test_diameter_quantiles_by_class(spark, data_dir, frame):
    got = catalogue.diameter_quantiles_by_class_approx(spark, os.path.join(data_dir, "sf0.1")).collect()
    d = frame.assign(diameter=frame["diameter"].where(~np.isnan(frame["diameter"].astype(float))))
    for r in got:
        rows = d[d["class"].isna()] if r["class"] is None else d[d["class"] == r["class"]]
        values = rows["diameter"].dropna()
        assert r["n_diameters"] == len(values)
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert rank_window(values, r[key], p), (r["class"], key)


def test_daily_distinct_objects_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    recs = topic.records(spark, folder)
    from pyspark.sql import functions as F
    from orbitlens.functions.values import utc_date
    exact = {r["day"]: r["n"] for r in recs.groupBy(utc_date("timestamp").alias("day"))
             .agg(F.count_distinct("asteroid_name").alias("n")).collect()}
    for r in topic.approach_distinct_objects_approx(spark, folder).collect():
        assert abs(r["approx_objects"] - exact[r["day"]]) <= 0.05 * max(exact[r["day"]], 1)
