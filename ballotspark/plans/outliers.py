"""Outlier jobs: fit, score, threshold, persist and evaluate the Isolation Forest.

Features per ballot are the ballot's area, the voter's home area and the vote
time in floored epoch seconds (see :func:`ballotspark.operators.ballots.vote_features`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.functions import epoch_seconds
from ballotspark.operators import ballots, integrity
from ballotspark.operators.ballots import FEATURE_COLUMNS
from ballotspark.operators.changes import distinct_changes
from ballotspark.operators.iforest import IsolationForest, IsolationForestModel, tree_table
from ballotspark.sources import schemas
from ballotspark.sources.tables import conform, cut_lineage, read_source, scratch_path, write_table

log = logging.getLogger(__name__)

SEED = 42


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined ballots with their three features, written once to the checkpoint folder.

    Fitting and scoring both read these rows; materialising them means the
    ballot-to-voter shuffle join runs once per job instead of twice.
    """
    votes, users = read_source(spark, source_dir, "votes"), read_source(spark, source_dir, "users")
    return cut_lineage(ballots.model_rows(votes, users))


def fit_forest(feats: DataFrame, seed: int = SEED, offset_method: str = "exact") -> IsolationForestModel:
    """100 trees, 256 rows each at most, contamination 0.05."""
    return IsolationForest(FEATURE_COLUMNS, num_trees=100, max_samples=256, contamination=0.05, seed=seed,
                           offset_method=offset_method).fit(feats)


def flagged_outliers(model: IsolationForestModel, feats: DataFrame) -> DataFrame:
    """Rows the model flags, shaped as the detected_anomalies table."""
    return conform(
        model.transform(feats).where(F.col("anomaly")).select(
            "vote_id", "user_id", "vote_area_id", "user_area_id", "vote_time", "anomaly", "anomaly_score"
        ),
        schemas.DETECTED_ANOMALIES,
    )


def detect_vote_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on all joined ballots and return the ballots flagged as outliers."""
    feats = features(spark, source_dir)
    return flagged_outliers(fit_forest(feats), feats)


def check_repeat_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the outlier table's one-row-per-voter rule on this run's flagged ballots."""
    return integrity.check_repeat_outliers(detect_vote_outliers(spark, source_dir))


def run_detect_vote_outliers(spark: SparkSession, source_dir: str, model_path: str, sink_path: str) -> DataFrame:
    """Fit, save the model (replacing the previous one) and append flagged ballots.

    Training errors are logged and raised, never swallowed.
    """
    try:
        feats = features(spark, source_dir)
        model = fit_forest(feats)
        model.save(model_path)
        flagged = cut_lineage(flagged_outliers(model, feats))
        write_table(flagged, sink_path, mode="append")
        log.info("outlier model saved to %s; flagged ballots appended to %s", model_path, sink_path)
        return flagged
    except Exception:
        log.exception("outlier job failed")
        raise


def iforest_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted forest as a node table (tree, node, feature, threshold, path_length, size)."""
    return tree_table(spark, fit_forest(features(spark, source_dir)))


def iforest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every joined ballot with raw score, anomaly score and label."""
    feats = features(spark, source_dir)
    model = fit_forest(feats)
    return model.transform(feats).select(
        "vote_id", "vote_area_id", "user_area_id", "vote_time", "raw_score", "anomaly_score", "anomaly"
    )


def iforest_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """rows_fitted, the exact interpolated offset, and how many rows fall strictly below it."""
    feats = features(spark, source_dir)
    model = fit_forest(feats)
    scored = model.transform(feats)
    return scored.agg(
        F.count(F.lit(1)).alias("rows_fitted"),
        F.count(F.when(F.col("raw_score") < F.lit(model.offset), 1)).alias("rows_flagged"),
    ).select("rows_fitted", F.lit(model.offset).alias("offset"), "rows_flagged")


def iforest_reload(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted model, load it into a new object, and score every row with both."""
    feats = features(spark, source_dir)
    model = fit_forest(feats)
    path = model_path or scratch_path(spark, "iforest_model", unique=True)
    model.save(path)
    model.save(path)
    loaded = IsolationForestModel.load(path)
    if loaded.offset != model.offset:
        raise AssertionError("saved offset differs from the fitted one")
    before = model.transform(feats).withColumnRenamed("anomaly_score", "score_before")
    return before.withColumn("score_after", loaded.raw_score_column(before) - F.lit(loaded.offset)).select(
        "vote_id", "score_before", "score_after"
    )


def approx_iforest_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores cut at an approximate 5th percentile (one pass, rank error n / 10000)."""
    feats = features(spark, source_dir)
    model = fit_forest(feats, offset_method="approx")
    return model.transform(feats).select(
        "vote_id", "raw_score", F.lit(model.offset).alias("offset"), "anomaly_score", "anomaly"
    )


def evaluate(scored: DataFrame, label: F.Column) -> DataFrame:
    """Precision and recall of ``anomaly`` against a boolean positive label (NULL labels left out)."""
    labelled = scored.withColumn("_pos", label).where(F.col("_pos").isNotNull())
    m = labelled.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count(F.when(F.col("_pos"), 1)).alias("positives"),
        F.count(F.when(F.col("anomaly"), 1)).alias("flagged"),
        F.count(F.when(F.col("anomaly") & F.col("_pos"), 1)).alias("true_positives"),
    )
    return m.select(
        "rows_scored", "positives", "flagged", "true_positives",
        F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("true_positives") / F.col("positives")).alias("recall"),
    )


def detector_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outlier model judged against the upstream invalid flag (false = positive)."""
    feats = features(spark, source_dir)
    scored = fit_forest(feats).transform(feats)
    return evaluate(scored, ~F.col("is_valid"))


def new_ballot_features(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Insert changes (one per lsn) joined to their voter, with the model's features."""
    inserts = distinct_changes(changes).where(F.col("op") == "c")
    home = ballots.voter_roll(users).withColumnRenamed("area_id", "user_area_id")
    return (
        inserts.join(home, "user_id", "inner")
        .select("lsn", "vote_id", F.col("area_id").alias("vote_area_id"), "user_area_id",
                epoch_seconds("vote_time").alias("vote_time"))
        .where(F.col("vote_area_id").isNotNull() & F.col("user_area_id").isNotNull()
               & F.col("vote_time").isNotNull())
    )


def score_with_saved_model(spark: SparkSession, model_path: str, feats: DataFrame) -> DataFrame:
    """Score rows with a saved model; the model is loaded, never refitted."""
    model = IsolationForestModel.load(model_path)
    return model.transform(feats)


def score_new_votes(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the batch model, then score ballots inserted later with the saved copy."""
    path = model_path or scratch_path(spark, "iforest_model", unique=True)
    fit_forest(features(spark, source_dir)).save(path)
    fresh = new_ballot_features(read_source(spark, source_dir, "vote_changes"), read_source(spark, source_dir, "users"))
    return score_with_saved_model(spark, path, fresh).select(
        "lsn", "vote_id", "vote_area_id", "user_area_id", "vote_time", "anomaly_score", "anomaly"
    )
