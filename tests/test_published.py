"""Jobs that write their tables return what they wrote; values that once slipped through checks."""

import os

import pytest

from ballotspark.functions import is_uuid, seeded_uuid
from ballotspark.plans import audits, outliers, published, results
from ballotspark.sources import schemas
from ballotspark.sources.tables import scratch_path
from ballotspark.streaming import jobs

PLAIN = {
    "election_results": results, "invalid_votes_report": audits, "area_summary": audits, "apply_changes": audits,
    "compact_changes": audits, "invalid_changes": audits, "quarantine_bad_votes": audits,
}


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_written_table_holds_the_result(spark, sf0001, name):
    table = getattr(published, name)(spark, sf0001)
    assert all("/ballotspark/" in f for f in table.inputFiles())
    plain = getattr(PLAIN[name], name)(spark, sf0001)
    assert table.columns == plain.columns
    assert sorted(map(repr, table.collect())) == sorted(map(repr, plain.collect()))


def test_outlier_job_saves_its_model(spark, sf0001):
    table = published.detect_vote_outliers(spark, sf0001)
    root = os.path.dirname(os.path.dirname(table.inputFiles()[0].replace("file://", "")))
    assert os.path.isdir(f"{root}/model") and table.count() > 0


def test_uuid_ends_with_its_last_digit(spark):
    good = "00000000-0000-4000-8000-000000000000"
    df = spark.createDataFrame([(good,), (good + "\n",)], "u string")
    assert [r[0] for r in df.select(is_uuid("u")).collect()] == [True, False]


def test_seeded_uuids_tell_null_keys_apart(spark):
    df = spark.createDataFrame([(7, None), (None, 7)], "a long, b long")
    assert df.select(seeded_uuid(1, "t", "a", "b").alias("u")).distinct().count() == 2


@pytest.mark.parametrize("rewrite", [True, False])
def test_first_batch_without_ballot_ids_changes_nothing(spark, sf0001, rewrite):
    root = scratch_path(spark, "null_batch", unique=True)
    row = (1, "u", None, None, None, None, None, None, None)
    feed = spark.createDataFrame([row], schemas.VOTE_CHANGES)
    feed.write.parquet(f"{root}/feed")
    votes = spark.read.schema(schemas.VOTES).parquet(f"{sf0001}/votes.parquet").limit(20)
    stream = spark.readStream.schema(schemas.VOTE_CHANGES).parquet(f"{root}/feed")
    query = jobs.start_stream_apply_changes(stream, f"{root}/state", f"{root}/checkpoint", snapshot=votes if rewrite else None)
    query.awaitTermination()
    assert jobs.current_votes(spark, votes, f"{root}/state").count() == votes.distinct().count()
