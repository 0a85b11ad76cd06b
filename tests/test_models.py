"""Splits, metrics and clustering: invariants that hold whatever the fitted values."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from orbitlens.models import classifiers as clf
from orbitlens.models import clustering
from orbitlens.operators import cleaning
from orbitlens.operators.splits import fold_column, holdout_split
from orbitlens.plans.catalogue import catalogue


@pytest.fixture(scope="module")
def cat(spark, data_dir):
    return catalogue(spark, os.path.join(data_dir, "sf0.1"))


def test_splits_are_complete_disjoint_and_stable(spark, cat):
    rows = cleaning.classification_table(cat, keep=("id",))
    a = holdout_split(rows).select("id", "split")
    b = holdout_split(rows.repartition(13)).select("id", "split")
    assert a.count() == rows.count()
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("id").agg(F.count_distinct("split").alias("n")).filter("n > 1").count() == 0
    share = a.filter("split = 'training'").count() / a.count()
    assert abs(share - 0.7) < 0.03
    folds = fold_column(rows).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [1, 2, 3, 4]
    assert all(0.2 < r["count"] / rows.count() < 0.3 for r in folds)


def test_weighted_metrics_match_spark_evaluator(spark):
    # Made-up labels and predictions covering a class that is never predicted.
    preds = spark.createDataFrame([(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 3 + [(2.0, 1.0)] * 2,
                                  "label double, prediction double")
    m = clf.weighted_metrics(preds).first()
    ev = lambda name: MulticlassClassificationEvaluator(metricName=name).evaluate(preds)
    assert m["wp"] == pytest.approx(ev("weightedPrecision"))
    assert m["wr"] == pytest.approx(ev("weightedRecall"))
    assert m["f1"] == pytest.approx(ev("f1"))
    assert m["a"] == pytest.approx(ev("accuracy"))
    assert m["wr"] == pytest.approx(m["a"], abs=1e-12)


def test_visibility_models_learn_the_albedo_rule(spark, cat):
    feats = clf.assemble(clf.classification_rows(cat)).cache()
    test = feats.filter("split = 'test'")
    for make in (clf.linear_svc, clf.decision_tree):
        acc = clf.accuracy(clf.fit_and_score(make(), feats.filter("split = 'training'"), test)).first()["accuracy"]
        assert acc >= 0.95
    sweep = {r["i"]: r for r in clf.iteration_sweep(feats).collect()}
    assert sorted(sweep) == [1, 2, 3, 4, 5]
    majority = max(test.groupBy("label").count().collect(), key=lambda r: r["count"])["count"] / test.count()
    assert sweep[5]["a"] >= majority - 0.01
    feats.unpersist()


def test_kmeans_centres_assignment_and_cost(spark, cat):
    points = cleaning.clustering_table(cat)
    centres = clustering.fit_all(points)
    for k, cs in centres.items():
        assert len(cs) == k and len(set(cs)) == k
        ranges = points.agg(F.min("diameter"), F.max("diameter"), F.min("e"), F.max("e")).first()
        assert all(ranges[0] <= d <= ranges[1] and ranges[2] <= e <= ranges[3] for d, e in cs)
        cost = clustering.cost(points, cs, k).first()["cost"]
        mean = points.agg(F.avg("diameter"), F.avg("e")).first()
        assert cost <= clustering.cost(points, [tuple(mean)] * k, k).first()["cost"]
    assigned = clustering.assign(points, centres[10]).collect()
    assert len(assigned) == points.count()
    for r in assigned:
        d = [(r["diameter"] - c[0]) ** 2 + (r["e"] - c[1]) ** 2 for c in centres[10]]
        assert r["cluster"] == d.index(min(d))


def test_formula_and_assembler_give_the_same_features(spark, cat):
    rows = clf.classification_rows(cat)
    by_formula = clf.assemble_formula(rows).select("id", "features", "label")
    by_columns = clf.assemble(rows).select("id", "features", "label")
    assert by_formula.exceptAll(by_columns).count() == 0
    sized = clf.assemble_formula(cleaning.clustering_table(cat), "size_category ~ diameter + e", keep=())
    assert sized.select("label").distinct().count() == 4


def test_study_agrees_with_per_fold_accuracies(spark, data_dir, tmp_path):
    from orbitlens.plans import modelling
    from orbitlens.sources.sinks import FolderSink

    folder = os.path.join(data_dir, "sf0.01")
    folds = modelling.cross_validated_accuracy(spark, folder).collect()
    n_rows = modelling.classification_table(spark, folder).count()
    study = {r["model"]: r for r in modelling.classification_study(spark, folder, FolderSink(str(tmp_path))).collect()}
    assert set(study) == {"Bayes", "SVC", "Decision Tree"}
    for model in study:
        mine = [r for r in folds if r["model"] == model]
        assert sorted(r["fold"] for r in mine) == [1, 2, 3, 4]
        assert sum(r["n_test"] for r in mine) == n_rows
        assert study[model]["cv_accuracy"] == pytest.approx(sum(r["accuracy"] for r in mine) / 4, abs=1e-12)
        assert 0.0 <= study[model]["holdout_accuracy"] <= 1.0
    for model in ("SVC", "Decision Tree"):
        assert study[model]["holdout_accuracy"] >= 0.95 and study[model]["cv_accuracy"] >= 0.95
    assert study["Decision Tree"]["cv_accuracy"] != study["Decision Tree"]["holdout_accuracy"]
    written = {p.name for p in tmp_path.iterdir()}
    assert {"cleaning_loss", "logistic_iteration_sweep", "model_comparison", "size_kmeans_centres"} <= written


def test_logistic_scores_follow_the_threshold(spark, data_dir):
    from orbitlens.plans import modelling

    scored = modelling.visibility_logistic(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert scored and all(0.0 <= r["probability"] <= 1.0 for r in scored)
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in scored)
    labels = [r["label"] for r in scored]
    majority = max(labels.count(0.0), labels.count(1.0)) / len(labels)
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    assert accuracy >= majority - 0.01


def test_naive_bayes_equals_its_closed_form(spark):
    # Made-up counts: two features, two classes, smoothing 1.
    rows = [([3.0, 1.0], 0.0), ([2.0, 0.0], 0.0), ([0.0, 4.0], 1.0)]
    df = spark.createDataFrame([(Vectors.dense(x), y) for x, y in rows], ["features", "label"])
    model = clf.naive_bayes().fit(df)
    for c in (0, 1):
        totals = np.sum([x for x, y in rows if y == c], axis=0) + 1.0
        assert model.theta.toArray()[c] == pytest.approx(np.log(totals / totals.sum()))
        assert model.pi[c] == pytest.approx(np.log((sum(y == c for _, y in rows) + 1.0) / (len(rows) + 2.0)))
    scores = model.pi.toArray() + np.array([x for x, _ in rows]) @ model.theta.toArray().T
    assert [r["prediction"] for r in model.transform(df).collect()] == list(np.argmax(scores, axis=1))


def test_cross_validation_fits_few_rows_in_one_task(spark, monkeypatch):
    rows = spark.range(40, numPartitions=8).selectExpr("cast(id as string) as id", "cast(id % 2 as double) as label")
    seen = []
    monkeypatch.setattr(clf, "_fold_accuracy", lambda folds, make, i: (seen.append((folds.rdd.getNumPartitions(), folds.count())), (1, 1.0))[1])
    assert clf.cross_validate(rows, {"any": clf.naive_bayes}).count() == 4
    assert seen == [(1, 40)] * 4
