"""Visibility classifiers, their metrics, the iteration sweep and cross-validation.

Features are assembled once and cached for all fits of a study; metrics are
computed from a (label, prediction) count table, which is tiny, so every
evaluation is one small aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes)
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.operators.cleaning import classification_table
from orbitlens.operators.splits import fold_column, holdout_split

VISIBILITY_FEATURES = ("H", "H_divd", "diameter", "albedo")
VISIBILITY_LABEL = "can_be_seen"


def classification_rows(catalogue: DataFrame) -> DataFrame:
    """The cleaned classification table with ``id``, tagged with the holdout split."""
    return holdout_split(classification_table(catalogue, keep=("id",)))


def assemble(df: DataFrame, features: Sequence[str] = VISIBILITY_FEATURES,
             label: str = VISIBILITY_LABEL, keep=("id", "split")) -> DataFrame:
    """``features`` as an MLlib vector (unscaled) and ``label`` as a double."""
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return vec.transform(df).select(*keep, "features", F.col(label).cast("double").alias("label"))


def assemble_formula(df: DataFrame, formula: str = "can_be_seen ~ H + H_divd + diameter + albedo",
                     keep=("id", "split")) -> DataFrame:
    """Features and label from an R-style formula, e.g. ``size_category ~ diameter + e``.

    A string label is indexed to a double, as the modelling formulas expect.
    """
    model = RFormula(formula=formula, featuresCol="features", labelCol="label").fit(df)
    return model.transform(df).select(*[c for c in keep if c in df.columns], "features", "label")


def feature_table(df: DataFrame) -> DataFrame:
    """The assembled rows with the vector shown as an array of doubles."""
    return df.select("id", vector_to_array("features").alias("features"), "label", "split")


def logistic(max_iter: int = 5):
    return LogisticRegression(family="binomial", maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
                              threshold=0.5)


def naive_bayes():
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


def linear_svc(max_iter: int = 100):
    """Hinge loss without regularisation.  Each iteration is one pass over the training rows."""
    return LinearSVC(maxIter=max_iter, regParam=0.0)


def decision_tree(max_depth: int = 5):
    return DecisionTreeClassifier(maxDepth=max_depth, impurity="gini")


# The three compared models, by the names the study reports.
STUDY_MODELS: dict[str, Callable] = {
    "Bayes": naive_bayes,
    "SVC": linear_svc,
    "Decision Tree": decision_tree,
}


def fit_and_score(estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on ``train``; predictions for ``test`` with ``label`` and ``prediction``."""
    return estimator.fit(train).transform(test)


def scored_rows(predictions: DataFrame, with_probability: bool = False) -> DataFrame:
    cols = ["id", "label"]
    if with_probability:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return predictions.select(*cols, "prediction")


def confusion(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n_test and the fraction predicted correctly."""
    return predictions.agg(F.count(F.lit(1)).alias("n_test"),
                           F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def weighted_metrics(predictions: DataFrame) -> DataFrame:
    """Support-weighted precision, recall and F1, and accuracy, in one row.

    Computed from the confusion counts: per label class, precision is 0 when
    the class is never predicted; weights are the class shares of the rows.
    """
    c = confusion(predictions)
    per_label = c.groupBy("label").agg(F.sum("n").alias("support"),
                                       F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                                             .otherwise(0)).alias("tp"))
    per_pred = c.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    joined = per_label.join(per_pred, "label", "left").fillna(0, ["predicted"])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    stats = joined.select("support", "tp", prec.alias("p"), rec.alias("r"), f1.alias("f"))
    total = F.sum("support")
    return stats.agg((F.sum(F.col("p") * F.col("support")) / total).alias("wp"),
                     (F.sum(F.col("r") * F.col("support")) / total).alias("wr"),
                     (F.sum("tp") / total).alias("a"),
                     (F.sum(F.col("f") * F.col("support")) / total).alias("f1"))


def iteration_sweep(features: DataFrame, max_iters: Sequence[int] = range(1, 6),
                    parallelism: int = 5) -> DataFrame:
    """A fresh logistic regression per iteration cap; metrics on the test split.

    The fits are independent, so up to ``parallelism`` run at the same time.
    """
    train = features.filter(F.col("split") == "training")
    test = features.filter(F.col("split") == "test")

    def run(i: int):
        m = weighted_metrics(fit_and_score(logistic(i), train, test)).first()
        return int(i), m["wp"], m["wr"], m["a"], m["f1"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(run, list(max_iters)))
    return features.sparkSession.createDataFrame(rows, "i int, wp double, wr double, a double, f1 double")


# A fit passes over its rows hundreds of times.  Rows are four numbers each, so with
# fewer of them in a task, starting the tasks takes longer than their work.
ROWS_PER_TASK = 250_000


def _in_few_tasks(cached: DataFrame) -> DataFrame:
    """The cached rows in no more partitions than their number needs."""
    return cached.coalesce(max(1, math.ceil(cached.count() / ROWS_PER_TASK)))


def _fold_accuracy(with_folds: DataFrame, make: Callable, i: int) -> tuple[int, float]:
    preds = fit_and_score(make(), with_folds.filter(F.col("fold") != i), with_folds.filter(F.col("fold") == i))
    row = accuracy(preds).first()
    return row["n_test"], row["accuracy"]


def cross_validate(features: DataFrame, models: dict[str, Callable] = STUDY_MODELS,
                   folds: int = 4, parallelism: int = 8) -> DataFrame:
    """Per model and fold: rows of the fold and accuracy of a model fit on the other folds.

    The fold table is cached once; up to ``parallelism`` fits run at the same
    time, as MLlib's CrossValidator does, since one iteration of a small fit
    leaves most executor cores idle.
    """
    spark = features.sparkSession
    with_folds = fold_column(features, folds).cache()
    tasks = [(name, make, i) for name, make in models.items() for i in range(1, folds + 1)]
    try:
        rows = _in_few_tasks(with_folds)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(lambda t: (t[0], t[2], *_fold_accuracy(rows, t[1], t[2])), tasks))
    finally:
        with_folds.unpersist()
    return spark.createDataFrame(results, "model string, fold int, n_test bigint, accuracy double")


def holdout_accuracy(features: DataFrame, make: Callable) -> float:
    train = features.filter(F.col("split") == "training")
    test = features.filter(F.col("split") == "test")
    return accuracy(fit_and_score(make(), train, test)).collect()[0]["accuracy"]


def model_comparison(features: DataFrame, models: dict[str, Callable] = STUDY_MODELS,
                     folds: int = 4, parallelism: int = 8) -> DataFrame:
    """One row per model: holdout accuracy and the unweighted mean of its fold accuracies.

    The holdout fits and the fold fits go to one pool, so they overlap.
    """
    spark = features.sparkSession
    with_folds = fold_column(features, folds).cache()
    rows = _in_few_tasks(with_folds)

    def run(task):
        kind, name, make, i = task
        if kind == "holdout":
            return kind, name, i, holdout_accuracy(features, make)
        return kind, name, i, _fold_accuracy(rows, make, i)[1]

    tasks = [("holdout", name, make, 0) for name, make in models.items()]
    tasks += [("fold", name, make, i) for name, make in models.items() for i in range(1, folds + 1)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, tasks))
    finally:
        with_folds.unpersist()
    compared = []
    for name in models:
        holdout = next(acc for kind, n, _, acc in results if kind == "holdout" and n == name)
        fold_accs = [acc for kind, n, _, acc in results if kind == "fold" and n == name]
        compared.append((name, float(holdout), float(sum(fold_accs) / len(fold_accs))))
    return spark.createDataFrame(compared, "model string, holdout_accuracy double, cv_accuracy double")
