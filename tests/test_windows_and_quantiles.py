"""The distributed trailing window and exact quantiles against brute force."""

import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from orbitlens.operators import quantiles
from orbitlens.operators.quantiles import exact_quantiles
from orbitlens.operators.reports import size_order
from orbitlens.operators.windows import trailing_stats


def brute_trailing(rows, by_group, k=10):
    """Sort as the catalogue does and compute the frame statistics directly."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0] if by_group else None, []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: (-r[2], r[1], r[3] is not None, r[3] or 0))
        for i, r in enumerate(members):
            frame = [m[3] for m in members[max(0, i - k + 1): i + 1] if m[3] is not None]
            mean = sum(frame) / len(frame) if frame else None
            std = (math.sqrt(sum((x - mean) ** 2 for x in frame) / (len(frame) - 1)) if len(frame) > 1 else None)
            out.append((*r, mean, std))
    return out


def make_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One class holds most rows, as in the real catalogue; null class is a group.
        cls = rng.choice(["MBA"] * 8 + ["APO", None])
        diameter = float(rng.choice([1.0, 2.0, 5.0, rng.randint(1, 50)]))  # many ties
        albedo = None if rng.random() < 0.2 else rng.randint(1, 64) / 64
        rows.append((cls, f"id{rng.randint(0, n // 2):05d}", diameter, albedo))
    rows += rows[:5]  # exact repeats
    return rows


@pytest.mark.parametrize("by_group", [True, False])
@pytest.mark.parametrize("n_ranges", [1, 3, 17])
def test_trailing_stats_matches_brute_force(spark, by_group, n_ranges):
    rows = make_rows(700, seed=n_ranges)
    df = spark.createDataFrame(rows, "class string, id string, diameter double, albedo double")
    got = trailing_stats(df, "albedo", size_order(), partition_by=["class"] if by_group else [],
                         columns=["class", "id", "diameter", "albedo"], n_ranges=n_ranges).collect()
    from tests.compare import assert_same_rows
    assert_same_rows([tuple(r) for r in got], brute_trailing(rows, by_group), "trailing")


def test_trailing_stats_frame_of_one_row(spark):
    df = spark.createDataFrame([("a", 2.0, 0.5), ("b", 1.0, None)], "id string, diameter double, albedo double")
    got = {r["id"]: (r["avg_albedo"], r["stddev_albedo"])
           for r in trailing_stats(df, "albedo", size_order(), rows=1, n_ranges=2).collect()}
    assert got == {"a": (0.5, None), "b": (None, None)}


def test_trailing_stats_single_row_and_all_null(spark):
    df = spark.createDataFrame([("A", "x", 1.0, None), ("B", "y", 2.0, 0.5)],
                               "class string, id string, diameter double, albedo double")
    got = {r["id"]: (r["avg_albedo"], r["stddev_albedo"])
           for r in trailing_stats(df, "albedo", size_order(), ["class"], n_ranges=4).collect()}
    assert got == {"x": (None, None), "y": (0.5, None)}


def lower_quantile(values, p):
    v = sorted(values)
    return v[max(math.ceil(p * len(v)), 1) - 1]


@pytest.mark.parametrize("most", [1, 100, 1_000_000])
def test_exact_quantiles_match_sorted_rank(spark, most):
    rng = np.random.default_rng(7)
    data = {"a": list(rng.normal(size=3000)), "b": [1.0] * 1000 + list(rng.integers(0, 5, 200).astype(float)),
            "c": [3.5], "d": [2.0, 1.0]}
    rows = [(k, float(x)) for k, xs in data.items() for x in xs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], most).collect()}
    for g, xs in data.items():
        for p in (0.25, 0.5, 0.75):
            assert got[(g, p)] == lower_quantile(xs, p), (g, p)


@pytest.mark.parametrize("power", [0.8, 1.25])
def test_exact_quantiles_survive_a_sketch_that_is_far_off(spark, monkeypatch, power):
    monkeypatch.setattr(quantiles, "approximate",
                        lambda sketch, p: F.kll_sketch_get_quantile_double(sketch, F.lit([x ** power for x in p])))
    df = spark.range(2000).selectExpr("'a' g", "cast(id * 7 % 1999 as double) v")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 1.0], 300).collect()}
    values = [i * 7 % 1999 for i in range(2000)]
    assert got == {p: lower_quantile(values, p) for p in (0.25, 0.5, 1.0)}


def test_nan_is_the_greatest_value(spark):
    df = spark.createDataFrame([("a", x) for x in (1.0, 2.0, float("nan"), float("nan"))] + [("b", None)], "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.5, 1.0], 1).collect()}
    assert got.pop(("a", 0.5)) == 2.0
    assert [math.isnan(x) for x in got.values()] == [True]


def test_copies_of_one_row_spread_over_ranges(spark):
    # Made-up rows: one body copied 600 times next to 60 distinct ones.
    rows = [("A", "hot", 5.0, 0.25)] * 600 + [("A", f"id{i:03d}", float(i), 0.5) for i in range(60)]
    df = spark.createDataFrame(rows, "class string, id string, diameter double, albedo double")
    got = trailing_stats(df, "albedo", size_order(), ["class"], columns=["class", "id", "diameter", "albedo"],
                         n_ranges=6)
    from tests.compare import assert_same_rows
    assert_same_rows([tuple(r) for r in got.collect()], brute_trailing(rows, True), "copies")
    sizes = [len(p) for p in got.rdd.glom().collect()]
    assert max(sizes) < 600
