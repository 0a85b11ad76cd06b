"""Size clustering: k-means over (diameter, e), assignment and cost.

Centres are at most k pairs, so once fitted they are folded into column
expressions: assignment and cost are single narrow passes plus one
aggregate, with no join and no Python in the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE_FEATURES = ("diameter", "e")
DEFAULT_KS = (5, 10, 20)


def fit_centres(points: DataFrame, k: int, features: Sequence[str] = SIZE_FEATURES, seed: int = 1,
                max_iter: int = 20, init_steps: int = 10) -> list[tuple[float, ...]]:
    """k-means (squared Euclidean, k-means|| start) on the unscaled features.

    With a few huge values (diameters entered in metres) the default two
    k-means|| rounds can yield fewer than k distinct starting centres; ten
    rounds draw enough candidates to start from k.
    """
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initSteps=init_steps, featuresCol="features").fit(vec)
    return [tuple(float(x) for x in c) for c in model.clusterCenters()]


def centres_table(spark, centres_by_k: dict[int, list[tuple[float, ...]]],
                  features: Sequence[str] = SIZE_FEATURES) -> DataFrame:
    rows = [(int(k), i, *c) for k, cs in centres_by_k.items() for i, c in enumerate(cs)]
    schema = "k int, centre int, " + ", ".join(f"{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


def _squared_distances(centres: list[tuple[float, ...]], features: Sequence[str]) -> Column:
    dists = []
    for c in centres:
        terms = [(F.col(f) - F.lit(x)) * (F.col(f) - F.lit(x)) for f, x in zip(features, c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    return F.array(*dists)


def assign(points: DataFrame, centres: list[tuple[float, ...]],
           features: Sequence[str] = SIZE_FEATURES) -> DataFrame:
    """Add ``cluster``: index of the nearest centre, ties to the lower index."""
    d = _squared_distances(centres, features)
    nearest = (F.array_position(d, F.array_min(d)) - 1).cast("int")
    return points.withColumn("cluster", nearest)


def cost(points: DataFrame, centres: list[tuple[float, ...]], k: int,
         features: Sequence[str] = SIZE_FEATURES) -> DataFrame:
    """One row: k, points and the sum of squared distances to the nearest centre."""
    d = _squared_distances(centres, features)
    return points.agg(F.lit(int(k)).alias("k"), F.count(F.lit(1)).alias("n_points"),
                      F.coalesce(F.sum(F.array_min(d)), F.lit(0.0)).alias("cost"))


def fit_all(points: DataFrame, ks: Sequence[int] = DEFAULT_KS, seed: int = 1,
            max_iter: int = 20) -> dict[int, list[tuple[float, ...]]]:
    """Centres for each k; the points are cached once and the fits run side by side."""
    cached = points.select(*SIZE_FEATURES).cache()
    try:
        with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
            fitted = list(pool.map(lambda k: fit_centres(cached, k, seed=seed, max_iter=max_iter), ks))
        return dict(zip(ks, fitted))
    finally:
        cached.unpersist()
