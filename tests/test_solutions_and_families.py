"""Orbit families, solution history, cube, unit repair and cross-reference against plain loops over small rows."""

import itertools
import math
import random
from collections import defaultdict

from orbitlens.operators.families import CELL, orbit_families
from orbitlens.operators.reconcile import cross_reference
from orbitlens.operators.solutions import catalogue_cube, repaired_diameters, solution_history


def test_families_are_chains_of_crowded_cells(spark):
    rng = random.Random(1)
    # A chain over six cells, a crowded cell on its own, and scattered bodies; some rows repeat or have nulls.
    rows = [(f"b{i:03}", 2.0 + 0.125 * (i % 6), 0.1, 5.0 + 4 * (i % 6)) for i in range(30)]
    rows += [(f"c{i}", 9.0, 0.5, 40.0) for i in range(4)] + [(f"d{i}", 20.0 + rng.random() * 90, 0.9, 9.0) for i in range(20)]
    rows += [rows[0], ("b001", 9.0, 0.5, 40.0), ("e", None, 0.1, 5.0)]
    cells = defaultdict(set)
    for body, *orbit in rows:
        if None not in orbit:
            cells[tuple(math.floor(v / w) for v, w in zip(orbit, CELL.values()))].add(body)
    family = {c: c for c, bodies in cells.items() if len(bodies) >= 3}
    for _ in family:
        for a, b in itertools.permutations(family, 2):
            if all(abs(x - y) <= 1 for x, y in zip(a, b)):
                family[a] = min(family[a], family[b])
    bodies = defaultdict(set)
    for c, f in family.items():
        bodies[f] |= cells[c]
    expected = {(b, *((min(bodies[family[c]]), len(bodies[family[c]])) if c in family else (None, None)))
                for c, members in cells.items() for b in members}
    got = orbit_families(spark.createDataFrame(rows, "id string, a double, e double, i double")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r.n_bodies for r in got} == {30, 5, None}


def test_history_names_changed_columns_and_notices_nulls(spark):
    rows = [("a", None, 1.0, "x"), ("a", 5.0, 1.0, None), ("a", 5.0, 1.0, None), ("a", 7.0, 2.0, "x"), ("a", 7.0, 2.0, None),
            ("b", 3.0, None, "y"), ("a", 9.0, 2.0, "x")]
    got = solution_history(spark.createDataFrame(rows, "id string, epoch double, `q.r` double, H string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", None, 5.0, []), ("a", 5.0, 7.0, ["H"]), ("a", 7.0, 9.0, ["H", "q.r"]), ("a", 9.0, None, ["H"]), ("b", 3.0, None, [])], key=str)


def test_cube_counts_a_body_once_in_each_total(spark):
    rng = random.Random(2)
    rows = [(f"b{rng.randrange(25)}", rng.choice(["APO", "MBA", None]), rng.choice([10.0, 17.0, None]), rng.choice([0.5, 5.0, None]),
             rng.choice(["Y", "N", "y", None])) for _ in range(60)]

    def labels(h, d):
        return ("Dim" if h is None else "Very Bright" if h < 15 else "Moderately Bright",
                "Unknown" if d is None else "Small" if d < 1 else "Medium")

    expected = defaultdict(list)
    for body, code, h, d, pha in rows:
        for level in range(8):
            cell = (code, *labels(h, d))
            expected[(level, *(None if level & bit else v for v, bit in zip(cell, (4, 2, 1))))].append((body, pha))
    got = catalogue_cube(spark.createDataFrame(rows, "id string, class string, H double, diameter double, pha string")).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == {(*k, len(v), len({b for b, _ in v}), len({b for b, p in v if p == "Y"})) for k, v in expected.items()}


def test_diameters_in_metres_are_found_by_brightness(spark):
    rows = [("a", 15.0, 0.14, 3500.0, 10.0), ("b", 15.0, None, 3.5, None), ("c", None, 0.1, 3500.0, 1.0), ("d", 15.0, -1.0, 3500.0, None),
            ("e", 15.0, 0.14, None, 2.0)]
    got = repaired_diameters(spark.createDataFrame(rows, "id string, H double, albedo double, diameter double, diameter_sigma double"))
    assert {r.id: (r.in_metres, r.repaired_diameter, r.repaired_sigma) for r in got.collect()} == {
        "a": (True, 3.5, 0.01), "b": (False, 3.5, None), "c": (None, 3500.0, 1.0), "d": (True, 3.5, None), "e": (None, None, 2.0)}


def test_cross_reference_takes_the_first_designation_in_brackets(spark):
    bodies = [("a2", "   412 Velora (2033 KD12)"), ("a1", "(2033 KD12) note"), ("a3", "(x) (2031 AB)(2032 CD)"), ("a4", "2033 KD12"), ("a5", "(2033 kd12)")]
    listed = [("9", "(2033 KD12)"), (None, "(2040 ZZ9)"), ("8", None)]
    got = cross_reference(spark.createDataFrame(bodies, "id string, full_name string"),
                          spark.createDataFrame(listed, "object_id string, name string"),
                          spark.createDataFrame([("(2033 KD12)\n",), ("( 2033 KD12)",), (None,)], "asteroid_name string"))
    assert {tuple(r) for r in got.collect()} == {("2033 KD12", "a1", "9", 2, 1, 1), ("2031 AB", "a3", None, 1, 0, 0), ("2040 ZZ9", None, None, 0, 1, 0)}
