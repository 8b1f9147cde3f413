"""Stored summaries answer like the ballots and scores that they were made from."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotspark.operators import summaries as operators
from ballotspark.plans import outliers, summaries
from ballotspark.sources.tables import read_source
from tests.conftest import data_root


def test_periods_from_hourly_summaries(spark, sf001, tmp_path):
    votes, areas = read_source(spark, sf001, "votes"), read_source(spark, sf001, "areas")
    path = str(tmp_path / "hours")
    half = F.xxhash64("vote_id", "user_id") % 2 == 0
    for batch, rows in enumerate([votes.where(half), votes.where(~half | half.isNull())]):
        summaries.add_hourly_summary(rows, path, batch)
        summaries.add_hourly_summary(rows, path, batch)
    found = operators.area_summary_by_period(spark.read.parquet(path), areas, summaries.PERIODS).collect()
    assert len(found) == 3 * areas.count()
    for start, end in summaries.PERIODS:
        time = lambda value: F.lit(str(value)).cast("timestamp_ntz")
        exact = votes.where((F.col("vote_time") >= time(start)) & (F.col("vote_time") < time(end))).groupBy("area_id").agg(
            F.count("*").alias("n"), F.count_if("is_valid").alias("yes"), F.count_if(~F.col("is_valid")).alias("no"), F.countDistinct("user_id").alias("voters"))
        expected = {r.area_id: r for r in exact.collect()}
        own, close = [r for r in found if (r.period_start, r.period_end) == (start, end)], 0
        for r in own:
            e = expected.get(r.area_id)
            assert (r.votes, r.valid_votes, r.invalid_votes, r.unflagged_votes) == ((e.n, e.yes, e.no, e.n - e.yes - e.no) if e else (0, 0, 0, 0))
            voters = e.voters if e else 0
            close += abs(r.voters_estimate - voters) <= 0.05 * voters
            assert voters < 1_000 or abs(r.voters_estimate - voters) <= 0.1 * voters
        assert close >= 0.95 * len(own)


def test_daily_cut_offs(spark, sf001, tmp_path):
    rows = summaries.with_vote_day(outliers.features(spark, sf001))
    model = outliers.fit_forest(rows)
    all_at_once = summaries.score_days(model, rows, str(tmp_path / "once")).persist()
    values = {}
    for r in all_at_once.collect():
        values.setdefault((r.vote_day, r.offset), []).append(r.raw_score)
        assert r.anomaly == (r.raw_score < r.offset) and r.anomaly_score == r.raw_score - r.offset
    so_far = np.empty(0)
    assert len(values) == len({day for day, _ in values}) > 10
    for (day, offset), scores in sorted(values.items()):
        so_far = np.sort(np.concatenate((so_far, scores)))
        low, high = np.searchsorted(so_far, offset, "left") + 1, np.searchsorted(so_far, offset, "right")
        wanted, room = np.ceil(0.05 * len(so_far)), 0.001 * len(so_far)
        assert low <= high and low - room <= wanted <= high + room
    # Day by day, earlier cut-offs stay the same.
    first = sorted(values)[:2]
    for day, offset in first:
        own = summaries.score_days(model, rows.where(F.col("vote_day") == day), str(tmp_path / "daily"))
        assert [r.offset for r in own.select("offset").distinct().collect()] == [offset]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_model_refitted_daily_scores_like_one_fitted_at_once(spark, name):
    folder = os.path.join(data_root(), name)
    scores = summaries.iforest_daily_refit(spark, folder).persist()
    assert scores.count() == outliers.features(spark, folder).count() > 0
    assert scores.where("raw_daily <=> raw_at_once and raw_daily is not null").count() == scores.count()
