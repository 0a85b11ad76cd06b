"""Models that fill gaps of the catalogue: body sizes and hazard flags.

Bodies are split by a hash of their id, so all rows of a body share a role and
every run learns from the same rows.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.operators.splits import holdout_split

ORBIT_FEATURES = ("a", "e", "q", "i")
HAZARD_FEATURES = ("H", "moid", "e", "q", "i")
# A body's diameter is proportional to 10^(-H/5) over the square root of its albedo.
_SIZE_PER_MAGNITUDE = math.log(10.0) / 5.0


def complete_diameters(catalogue: DataFrame) -> DataFrame:
    """``id``, ``diameter``, ``role`` and ``predicted_diameter`` (km) of every body with a magnitude.

    The magnitude's share of the size is known; a forest learns the rest, which
    depends on the surface, from the orbit.  Missing orbit values count as -1.
    """
    rows = holdout_split(catalogue.filter("H IS NOT NULL")).select(
        "id", "diameter", "H", *[F.coalesce(F.col(c), F.lit(-1.0)).alias(c) for c in ORBIT_FEATURES],
        F.when(F.col("diameter") > 0, F.col("split")).otherwise("unmeasured").alias("role"))
    rows = VectorAssembler(inputCols=list(ORBIT_FEATURES), outputCol="features").transform(rows)
    surface = F.ln("diameter") + F.col("H") * _SIZE_PER_MAGNITUDE
    forest = RandomForestRegressor(numTrees=20, maxDepth=6, seed=1, labelCol="surface", predictionCol="predicted")
    model = forest.fit(rows.filter("role = 'training'").withColumn("surface", surface))
    size = F.exp(F.col("predicted") - F.col("H") * _SIZE_PER_MAGNITUDE)
    return model.transform(rows).select("id", "diameter", "role", size.alias("predicted_diameter"))


def diameter_error(sizes: DataFrame) -> DataFrame:
    """Number of test rows and the median of their absolute log ratio of predicted to measured size."""
    error = F.abs(F.ln(F.col("predicted_diameter") / F.col("diameter")))
    return sizes.filter("role = 'test'").agg(F.count(F.lit(1)).alias("n_test"),
                                             F.percentile_approx(error, 0.5).alias("median_log_error"))


def propose_hazard_flags(catalogue: DataFrame) -> DataFrame:
    """``id``, ``pha``, ``role`` and ``prediction`` of every body whose orbit and magnitude are known."""
    known = catalogue.dropna(subset=list(HAZARD_FEATURES))
    labelled = F.coalesce(F.col("pha").isin("Y", "N"), F.lit(False))
    rows = holdout_split(known).select(
        "id", "pha", *HAZARD_FEATURES, F.when(labelled, F.col("split")).otherwise("unlabelled").alias("role"),
        (F.col("pha") == "Y").cast("double").alias("label"))
    rows = VectorAssembler(inputCols=list(HAZARD_FEATURES), outputCol="features").transform(rows)
    tree = DecisionTreeClassifier(maxDepth=8, maxBins=256, seed=1, predictionCol="predicted")
    model = tree.fit(rows.filter("role = 'training'"))
    return model.transform(rows).select("id", "pha", "role", F.when(F.col("predicted") == 1.0, "Y").otherwise("N").alias("prediction"))


def flag_metrics(flags: DataFrame) -> DataFrame:
    """Precision and recall of the flag 'Y' over the test rows."""
    given, found = F.col("pha") == "Y", F.col("prediction") == "Y"
    return flags.filter("role = 'test'").agg(
        F.count_if(given).alias("n_hazardous"), F.count_if(found).alias("n_predicted"), F.count_if(given & found).alias("n_hit")
    ).select("*", F.try_divide("n_hit", "n_predicted").alias("precision"), F.try_divide("n_hit", "n_hazardous").alias("recall"))
