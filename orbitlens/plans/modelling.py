"""Modelling jobs: classification tables, splits, classifiers and size clustering."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlens.models import bodies
from orbitlens.models import classifiers as clf
from orbitlens.models import clustering
from orbitlens.operators import cleaning, reports
from orbitlens.operators.splits import fold_column
from orbitlens.plans.catalogue import _present, _sink, catalogue

CLASSIFICATION_COLUMNS = list(cleaning.CLASSIFICATION_COLUMNS)


def _classification_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue(spark, source_dir, prefilter=_present(*cleaning.CLASSIFICATION_REQUIRED))


def _clustering_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue(spark, source_dir, prefilter=_present("diameter", "e"))


def classification_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned classification rows."""
    return cleaning.classification_table(_classification_source(spark, source_dir))


def clustering_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bodies with diameter and eccentricity, with the four-band size label."""
    return cleaning.clustering_table(_clustering_source(spark, source_dir))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification rows tagged 'training' (about 70%) or 'test'."""
    return clf.classification_rows(_classification_source(spark, source_dir)).select(
        "id", *CLASSIFICATION_COLUMNS, "split")


def cv_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold 1 to 4 of every classification row."""
    rows = cleaning.classification_table(_classification_source(spark, source_dir), keep=("id",))
    return fold_column(rows).select("id", "fold")


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return clf.assemble(clf.classification_rows(_classification_source(spark, source_dir)))


def visibility_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature list and label of every classification row."""
    return clf.feature_table(_features(spark, source_dir))


def _holdout_predictions(spark: SparkSession, source_dir: str, estimator) -> DataFrame:
    feats = _features(spark, source_dir)
    train = feats.filter(F.col("split") == "training")
    test = feats.filter(F.col("split") == "test")
    return clf.fit_and_score(estimator, train, test)


def visibility_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic regression scores of the test rows."""
    return clf.scored_rows(_holdout_predictions(spark, source_dir, clf.logistic(5)), with_probability=True)


def visibility_naive_bayes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multinomial naive Bayes predictions for the test rows."""
    return clf.scored_rows(_holdout_predictions(spark, source_dir, clf.naive_bayes()))


def visibility_linear_svc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear SVC predictions for the test rows."""
    return clf.scored_rows(_holdout_predictions(spark, source_dir, clf.linear_svc()))


def visibility_decision_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision-tree predictions for the test rows."""
    return clf.scored_rows(_holdout_predictions(spark, source_dir, clf.decision_tree()))


def logistic_iteration_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five logistic fits over features assembled and cached once."""
    feats = _features(spark, source_dir).cache()
    try:
        return clf.iteration_sweep(feats)
    finally:
        feats.unpersist()


def cross_validated_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and fold, test rows and accuracy."""
    return clf.cross_validate(_features(spark, source_dir))


def size_kmeans_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means centres for k = 5, 10 and 20."""
    points = cleaning.clustering_table(_clustering_source(spark, source_dir))
    return clustering.centres_table(spark, clustering.fit_all(points))


def size_kmeans_assign(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Nearest k = 10 centre of every clustering row."""
    points = cleaning.clustering_table(_clustering_source(spark, source_dir))
    centres = clustering.fit_all(points, ks=(k,))[k]
    return clustering.assign(points, centres)


def size_kmeans_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within-cluster sum of squares for each k."""
    points = cleaning.clustering_table(_clustering_source(spark, source_dir))
    out = None
    for k, centres in clustering.fit_all(points).items():
        c = clustering.cost(points, centres, k)
        out = c if out is None else out.unionByName(c)
    return out


def classification_study(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """The modelling job: model comparison, with the cleaning count, the logistic
    sweep and the k-means centres written alongside.

    The features are assembled and cached once; the comparison, the sweep and
    the clustering are independent and run side by side.
    """
    sink = _sink(spark, sink, "classification_study")
    cat = catalogue(spark, source_dir)
    sink.write(reports.cleaning_loss(cat), "cleaning_loss")
    feats = clf.assemble(clf.classification_rows(cat)).cache()
    points = cleaning.clustering_table(cat)
    try:
        with ThreadPoolExecutor(max_workers=3) as pool:
            comparison = pool.submit(clf.model_comparison, feats)
            sweep = pool.submit(clf.iteration_sweep, feats)
            centres = pool.submit(clustering.fit_all, points)
            comparison, sweep, centres = comparison.result(), sweep.result(), centres.result()
    finally:
        feats.unpersist()
    sink.write(sweep, "logistic_iteration_sweep")
    sink.write(comparison, "model_comparison")
    sink.write(clustering.centres_table(spark, centres), "size_kmeans_centres")
    return sink.read(spark, "model_comparison")


def missing_diameter_model(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """A size for every body with a magnitude; the error on held-out bodies goes to ``diameter_error``."""
    sink = _sink(spark, sink, "missing_diameter_model")
    sink.write(bodies.complete_diameters(catalogue(spark, source_dir)), "completed_diameters")
    sizes = sink.read(spark, "completed_diameters")
    sink.write(bodies.diameter_error(sizes), "diameter_error")
    return sizes


def hazard_flag_model(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """Hazard flags learned from orbit and magnitude.

    Precision and recall on held-out bodies go to ``hazard_flag_metrics``, the flags of
    bodies that have none to ``proposed_hazard_flags``.
    """
    sink = _sink(spark, sink, "hazard_flag_model")
    sink.write(bodies.propose_hazard_flags(catalogue(spark, source_dir)), "hazard_flags")
    flags = sink.read(spark, "hazard_flags")
    sink.write(bodies.flag_metrics(flags), "hazard_flag_metrics")
    sink.write(flags.filter("role = 'unlabelled'").select("id", "prediction"), "proposed_hazard_flags")
    return flags
