"""Properties of the distributed Isolation Forest."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ballotspark.plans import outliers

COLS = ["a", "b", "c"]


def frame(spark, rows):
    return spark.createDataFrame(rows, "a double, b double, c double")


@pytest.fixture(scope="module")
def clustered(spark):
    rng = np.random.default_rng(7)
    near = rng.normal(0, 1, size=(1000, 3))
    far = rng.normal(0, 1, size=(10, 3)) + 100
    rows = [tuple(map(float, r)) for r in np.vstack([near, far])]
    return frame(spark, rows).withColumn("far", F.col("a") > 50)


def test_scores_on_dirty_tables_obey_the_laws(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    scored = outliers.iforest_scores(spark, folder)
    rows = scored.count()
    flagged = scored.where("anomaly").count()
    assert flagged <= int(0.05 * (rows - 1)) + 1
    per_point = scored.groupBy("vote_area_id", "user_area_id", "vote_time").agg(
        F.countDistinct("raw_score").alias("n"))
    assert per_point.where("n > 1").count() == 0
    assert rows == outliers.features(spark, folder).count()


def test_new_ballots_score_like_equal_fitted_rows(spark, sf001):
    new = outliers.score_new_votes(spark, sf001)
    fitted = outliers.iforest_scores(spark, sf001)
    keys = ["vote_area_id", "user_area_id", "vote_time"]
    pairs = new.alias("n").join(fitted.alias("f").dropDuplicates(keys), keys).select(
        F.col("n.anomaly_score").alias("a"), F.col("f.anomaly_score").alias("b"))
    rows = pairs.collect()
    assert rows and all(r.a == r.b for r in rows)
