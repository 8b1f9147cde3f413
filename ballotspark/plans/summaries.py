"""Jobs that keep merged summaries current as ballots come in, and answer from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.functions.columns import epoch_start
from ballotspark.operators import summaries
from ballotspark.operators.ballots import FEATURE_COLUMNS
from ballotspark.operators.iforest import IsolationForest, IsolationForestModel
from ballotspark.plans.outliers import SEED, features, fit_forest
from ballotspark.sources.tables import read_source, scratch_path

ELECTION_DAY = dt.datetime(2026, 11, 3)
PERIODS = [
    (dt.datetime(2026, 10, 20), ELECTION_DAY),
    (ELECTION_DAY, dt.datetime(2026, 11, 4)),
    (dt.datetime(2026, 10, 20), dt.datetime(2026, 11, 4)),
]


def add_hourly_summary(votes: DataFrame, summary_path: str, batch_id: int) -> None:
    """Add a batch of ballots to the hourly summary table; the same batch again replaces its earlier rows."""
    summaries.hourly_summary(votes).write.mode("overwrite").parquet(f"{summary_path}/batch_id={int(batch_id)}")


def area_summary_by_period(spark: SparkSession, source_dir: str, periods=PERIODS) -> DataFrame:
    """Store the hourly summary of all ballots, then answer the periods from it."""
    path = scratch_path(spark, "hourly_summary", unique=True)
    add_hourly_summary(read_source(spark, source_dir, "votes"), path, 0)
    return summaries.area_summary_by_period(spark.read.parquet(path), read_source(spark, source_dir, "areas"), periods)


def _replace_days(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a table partitioned by vote_day, replacing only its own days; returns the whole table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("vote_day").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_days(model: IsolationForestModel, rows: DataFrame, root: str) -> DataFrame:
    """Score the ballots of new voting days once, and return them with the cut-off of their day.

    ``rows`` hold vote_id, vote_day and the model's features.  Scores and one sketch per day are stored under ``root``;
    a day's cut-off is the 5th percentile over it and all earlier days, taken from the stored sketches.  Days
    are added in order, one or several at a time, and leave the cut-offs of earlier days as they were.
    """
    days = rows.select("vote_day").distinct()
    stored_scores = _replace_days(model.transform(rows).select("vote_id", "raw_score", "vote_day"), f"{root}/scores")
    scores = stored_scores.join(days, "vote_day", "left_semi")
    offsets = summaries.offsets_by_day(_replace_days(summaries.score_summary(scores).select("sketch", "vote_day"), f"{root}/sketches"))
    flagged = scores.join(offsets, "vote_day").withColumn("anomaly_score", F.col("raw_score") - F.col("offset"))
    return flagged.select("vote_id", "vote_day", "raw_score", "offset", "anomaly_score", (F.col("anomaly_score") < 0).alias("anomaly"))


def with_vote_day(rows: DataFrame) -> DataFrame:
    """Model rows with the date (UTC) of their vote_time, which is in epoch seconds."""
    return rows.withColumn("vote_day", F.to_date(F.timestamp_add("SECOND", F.col("vote_time"), epoch_start())))


def outliers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the batch model, load it, and score all voting days with it."""
    root = scratch_path(spark, "outliers_by_day", unique=True)
    rows = features(spark, source_dir)
    fit_forest(rows).save(f"{root}/model")
    return score_days(IsolationForestModel.load(f"{root}/model"), with_vote_day(rows), root)


def refit_with_day(rows: DataFrame, root: str, day: dt.date, seed: int = SEED) -> IsolationForestModel:
    """Refit the outlier model with the ballots of one more day, and save it in place of the last one.

    ``rows`` are that day's model rows.  Of earlier days only the training sample and the number of rows are read, which
    are stored per day under ``root``.  Days are added in order; adding the last one again replaces it.
    """
    spark = rows.sparkSession
    forest = IsolationForest(FEATURE_COLUMNS, num_trees=100, max_samples=256, contamination=0.05, seed=seed)
    today = forest.sample(rows)
    counts = f"{root}/counts"
    rows.dropna(subset=FEATURE_COLUMNS).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{counts}/day={day}")
    totals = spark.read.schema("n long, day date").parquet(counts).where(F.col("day") <= F.lit(day))
    n, before = totals.agg(F.sum("n"), F.max(F.when(F.col("day") < F.lit(day), F.col("day")))).first()
    if before is not None:
        today = forest.merge_samples(today, spark.read.schema(today.schema).parquet(f"{root}/sample/day={before}"))
    today.write.mode("overwrite").parquet(f"{root}/sample/day={day}")
    model = forest.fit_sample(spark.read.schema(today.schema).parquet(f"{root}/sample/day={day}"), n)
    model.save(f"{root}/model")
    return model


def iforest_daily_refit(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Scores of all ballots by the model refitted day by day, and by one fitted once on all days."""
    root = scratch_path(spark, "iforest_daily_refit", unique=True)
    rows = _replace_days(with_vote_day(features(spark, source_dir).dropna(subset=FEATURE_COLUMNS)), f"{root}/rows")
    # One entry per calendar day.
    for (day,) in sorted(rows.select("vote_day").distinct().collect()):
        refit_with_day(rows.where(F.col("vote_day") == F.lit(day)), root, day, seed)
    if rows.isEmpty():
        return rows.select("vote_id", F.lit(0.0).alias("raw_daily"), F.lit(0.0).alias("raw_at_once"))
    daily, at_once = IsolationForestModel.load(f"{root}/model"), fit_forest(rows, seed)
    return rows.select("vote_id", daily.raw_score_column(rows).alias("raw_daily"), at_once.raw_score_column(rows).alias("raw_at_once"))
