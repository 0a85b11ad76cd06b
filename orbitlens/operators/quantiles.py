"""Quantiles at scale, without buffering a whole column in one task.

The exact p-quantile here is the smallest value with at least a fraction p of
the values at or below it: the value of rank ceil(p * n).  It is found by
narrowing the open interval that holds it:

1. a sketch of the values in the interval gives two cuts, a little below and a
   little above the wanted rank;
2. plain counts of the values below and up to each cut tell, exactly, on which
   side of it the rank lies, or that the cut is the quantile itself;
3. once few values are left in the interval, they are counted by value and ranked.

A sketch that is off its error bound costs a further pass, never a wrong result.
Sketches merge in two levels, so no task merges one from every scanned file.
What passes through the driver are a few numbers per group and quantile; the
groups are columns or classes, whose number does not grow with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: At this size ranks are off by about 0.13% of the values.
SKETCH_SIZE = 4096
#: Sketches of scanned files are first merged into this many per group.
SKETCH_PARTS = 256
#: An interval with this many values or fewer is ranked in one task.
RANKED_VALUES = 1_000_000
#: Cuts are taken from this many equal shares of the sketched values.
_STEPS = 200


def sketches(values: DataFrame, group: str, value: str) -> DataFrame:
    """One quantile sketch (``sketch``) per group, with the number of values (``n``); nulls and NaN are left out."""
    numbers = values.filter(F.col(value).isNotNull() & ~F.isnan(value))
    parts = (numbers.withColumn("_part", F.spark_partition_id() % SKETCH_PARTS).groupBy(group, "_part")
             .agg(F.count("*").alias("n"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")))
    return parts.groupBy(group).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def approximate(sketch: str, p: float | Sequence[float]) -> Column:
    """Values whose ranks are near the fractions ``p`` of the sketched values."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(p))


def _inside(values: DataFrame, spans: Sequence[tuple], columns: str, kind: str) -> DataFrame:
    """The values in each of a few open intervals; a null limit is none."""
    table = values.sparkSession.createDataFrame(spans, f"span int, g {kind}, lo double, hi double{columns}")
    above = F.col("lo").isNull() | (F.col("v") > F.col("lo"))
    below = F.col("hi").isNull() | (F.col("v") < F.col("hi"))
    return values.join(F.broadcast(table), F.col("_g").eqNullSafe(F.col("g")) & above & below)


def _cuts(values: DataFrame, spans: dict[tuple, int], wanted: list[tuple[int, float]], kind: str) -> dict[int, list[float]]:
    """Per interval the sorted cuts around the wanted fractions of its values."""
    held = sketches(_inside(values, [(i, *span) for span, i in spans.items()], "", kind), "span", "v")
    grid = [i / _STEPS for i in range(_STEPS + 1)]
    steps = {row["span"]: row["cuts"] for row in held.select("span", approximate("sketch", grid).alias("cuts")).collect()}
    found: dict[int, set[float]] = {}
    for i, p in wanted:
        at = round(p * _STEPS)
        found.setdefault(i, set()).update((steps[i][max(at - 1, 0)], steps[i][min(at + 1, _STEPS)]))
    return {i: sorted(cuts) for i, cuts in found.items()}


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: Sequence[float],
                    most: int = RANKED_VALUES) -> DataFrame:
    """Rows ``(group, p, quantile)`` for every group with non-null values and every p; NaN is the greatest value."""
    spark = long_df.sparkSession
    kind = long_df.schema[group].dataType
    out = T.StructType([T.StructField(group, kind), T.StructField("p", T.DoubleType()), T.StructField("quantile", T.DoubleType())])
    kind = kind.simpleString()
    present = long_df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("v")).filter("v is not null")
    values = present.filter(~F.isnan("v"))
    done, left = {}, {}
    for g, n, numbers in present.groupBy("_g").agg(F.count("*"), F.count_if(~F.isnan("v"))).collect():
        for p in map(float, probs):
            rank = max(math.ceil(p * n), 1)
            if rank > numbers:
                done[g, p] = math.nan
            else:
                left[g, p] = (rank, numbers, None, None)

    while wide := {key: state for key, state in left.items() if state[1] > most}:
        # Quantiles of one group share their first interval.
        spans = {span: i for i, span in enumerate(dict.fromkeys((key[0], lo, hi) for key, (_, _, lo, hi) in wide.items()))}
        place = {key: spans[key[0], lo, hi] for key, (_, _, lo, hi) in wide.items()}
        cuts = _cuts(values, spans, [(place[key], state[0] / state[1]) for key, state in wide.items()], kind)
        cut = [F.get("cuts", F.lit(j)) for j in range(max(map(len, cuts.values())))]
        counted = _inside(values, [(i, *span, cuts[i]) for span, i in spans.items()], ", cuts array<double>", kind)
        counts = {row[0]: row[1:] for row in counted.groupBy("span").agg(
            *[F.count_if(c) for x in cut for c in (F.col("v") < x, F.col("v") <= x)]).collect()}
        for key, (rank, n, lo, hi) in wide.items():
            passed, end = 0, n
            for j, x in enumerate(cuts[place[key]]):
                below, upto = counts[place[key]][2 * j:2 * j + 2]
                if rank <= below:
                    hi, end = x, below
                    break
                if rank <= upto:
                    done[key] = x
                    break
                lo, passed = x, upto
            left[key] = (rank - passed, end - passed, lo, hi)
            if key in done:
                del left[key]

    if left:
        spans = {span: i for i, span in enumerate(dict.fromkeys((key[0], lo, hi) for key, (_, _, lo, hi) in left.items()))}
        wanted = [(spans[g, lo, hi], g, p, rank) for (g, p), (rank, _, lo, hi) in left.items()]
        running = Window.partitionBy("span").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = (_inside(values, [(i, *span) for span, i in spans.items()], "", kind).groupBy("span", "v").count()
                  .withColumn("upto", F.sum("count").over(running)))
        table = spark.createDataFrame(wanted, f"span int, g {kind}, p double, rank long")
        for g, p, x in (ranked.join(F.broadcast(table), "span").filter("upto >= rank")
                        .groupBy("g", "p").agg(F.min("v")).collect()):
            done[g, p] = x
    return spark.createDataFrame([(g, p, x) for (g, p), x in done.items()], out)
