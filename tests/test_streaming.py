"""Streams equal batch, also after a stop and a restart from the checkpoint."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ballotspark.operators import ballots, changes, monitoring, tally
from ballotspark.plans.outliers import fit_forest
from ballotspark.sources import schemas
from ballotspark.sources.tables import read_source
from ballotspark.streaming import jobs
from ballotspark.streaming.sources import run_available, table_stream
from tests.oracle import assert_same


def split(df, folder, name, parts, salt="split"):
    """Write ``df`` as ``parts`` Parquet files, staged next to ``folder/name.parquet``."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    bucket = F.pmod(F.xxhash64(F.lit(salt), *df.columns), F.lit(parts))
    paths = []
    for i in range(parts):
        stage = os.path.join(folder, f"stage-{name}-{i:02d}")
        df.where(bucket == i).coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"{name}-{salt}-{i:02d}.parquet")
        shutil.move(os.path.join(stage, part), path)
        paths.append(path)
    return target, paths


def publish(paths, target):
    for p in paths:
        destination = os.path.join(target, os.path.basename(p))
        assert not os.path.exists(destination), destination
        shutil.move(p, destination)


@pytest.fixture(scope="module")
def source(spark, sf001):
    return {n: read_source(spark, sf001, n) for n in ("votes", "vote_changes", "users", "candidates", "areas")}


def test_results_stream_resumes(spark, source, tmp_path):
    target, paths = split(source["votes"], str(tmp_path), "votes", 4)
    publish(paths[:2], target)
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "results")
    stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
    run_available(jobs.start_stream_results(stream, source["candidates"], out, ckpt))
    partial = spark.read.parquet(out).count()
    assert partial > 0
    publish(paths[2:], target)
    stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
    run_available(jobs.start_stream_results(stream, source["candidates"], out, ckpt))
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, tally.election_results(source["votes"], source["candidates"]).collect()))
    assert got == want


def test_apply_changes_stream_out_of_order_with_restart(spark, source, tmp_path):
    feed = source["vote_changes"]
    # Files are cut by a hash, not by lsn, and 50 changes are delivered twice.
    target, paths = split(feed.unionByName(feed.limit(50)), str(tmp_path), "vote_changes", 5)
    publish(paths[:3], target)
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream = table_stream(spark, str(tmp_path), "vote_changes", max_files_per_trigger=1)
    run_available(jobs.start_stream_apply_changes(stream, root, ckpt))
    publish(paths[3:], target)
    stream = table_stream(spark, str(tmp_path), "vote_changes", max_files_per_trigger=1)
    run_available(jobs.start_stream_apply_changes(stream, root, ckpt))
    got = sorted(map(tuple, jobs.current_votes(spark, source["votes"], root).collect()), key=repr)
    want = sorted(map(tuple, changes.apply_changes(source["votes"], feed).collect()), key=repr)
    assert got == want


def test_area_summary_stream(spark, source, tmp_path):
    target, paths = split(source["votes"], str(tmp_path), "votes", 3)
    publish(paths, target)
    stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
    root = str(tmp_path / "state")
    run_available(jobs.start_stream_area_summary(stream, source["areas"], root, str(tmp_path / "ckpt")))
    got = sorted(map(tuple, spark.read.parquet(f"{root}/summary").collect()))
    want = sorted(map(tuple, monitoring.area_summary(source["votes"], source["areas"]).collect()))
    assert got == want


def test_dedupe_stream_passes_each_ballot_once(spark, source, tmp_path):
    votes = source["votes"]
    target, paths = split(votes.unionByName(votes.limit(300)), str(tmp_path), "votes", 4)
    publish(paths, target)
    stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
    run_available(jobs.start_stream_dedupe_votes(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt")))
    out = spark.read.schema(schemas.VOTES).parquet(str(tmp_path / "sink"))
    ids = [r.vote_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.vote_id for r in votes.where("vote_id is not null").collect()}


def test_materialised_apply_changes_with_restart(spark, source, tmp_path):
    feed = source["vote_changes"]
    target, paths = split(feed, str(tmp_path), "vote_changes", 4, salt="materialised")
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for chunk in (paths[:1], paths[1:]):
        publish(chunk, target)
        stream = table_stream(spark, str(tmp_path), "vote_changes", max_files_per_trigger=1)
        run_available(jobs.start_stream_apply_changes(stream, root, ckpt, snapshot=source["votes"]))
    got = sorted(map(tuple, jobs.current_votes(spark, source["votes"], root).collect()), key=repr)
    want = sorted(map(tuple, changes.apply_changes(source["votes"], feed).collect()), key=repr)
    assert got == want


def test_invalid_votes_stream_writes_each_row_once_across_restart(spark, source, tmp_path):
    target, paths = split(source["votes"], str(tmp_path), "votes", 4, salt="invalid")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for chunk in (paths[:2], paths[2:]):
        publish(chunk, target)
        stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
        run_available(jobs.start_stream_invalid_votes(stream, sink, ckpt))
    got = sorted(map(tuple, spark.read.schema(schemas.ANALYZED_ANOMALIES).parquet(sink).collect()), key=repr)
    want = sorted(map(tuple, ballots.invalid_votes(source["votes"]).collect()), key=repr)
    assert got == want


def test_vote_rates_stream_equals_batch(spark, source, tmp_path):
    target, paths = split(source["votes"], str(tmp_path), "votes", 3, salt="rates")
    publish(paths, target)
    stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
    run_available(jobs.start_stream_vote_rates(stream, str(tmp_path / "flags"), str(tmp_path / "ckpt")))
    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    got = rounded(spark.read.parquet(str(tmp_path / "flags")).collect())
    want = rounded(monitoring.vote_rate_anomalies(source["votes"]).collect())
    assert got == want


def test_area_summary_stream_resumes_with_its_state(spark, source, tmp_path):
    votes = source["votes"]
    # Replayed copies land in later files, so voters seen before the restart must be remembered.
    target, paths = split(votes.unionByName(votes.limit(400)), str(tmp_path), "votes", 4, salt="restart")
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for chunk in (paths[:2], paths[2:]):
        publish(chunk, target)
        stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
        run_available(jobs.start_stream_area_summary(stream, source["areas"], root, ckpt))
    got = sorted(map(tuple, spark.read.parquet(f"{root}/summary").collect()))
    want = sorted(map(tuple, monitoring.area_summary(votes.unionByName(votes.limit(400)), source["areas"]).collect()))
    assert got == want


def test_dedupe_stream_remembers_ids_across_restart(spark, source, tmp_path):
    votes = source["votes"]
    target, originals = split(votes, str(tmp_path), "votes", 2, salt="first")
    # Replays of already-seen ballots arrive after the restart.
    _, replays = split(votes.limit(500), str(tmp_path / "later"), "votes", 2, salt="replay")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for files in (originals, replays):
        publish(files, target)
        stream = table_stream(spark, str(tmp_path), "votes", max_files_per_trigger=1)
        run_available(jobs.start_stream_dedupe_votes(stream, sink, ckpt))
    ids = [r.vote_id for r in spark.read.schema(schemas.VOTES).parquet(sink).collect()]
    assert len(ids) == len(set(ids)) == votes.where("vote_id is not null").select("vote_id").distinct().count()


def test_second_ballot_is_revealed_in_its_own_batch(spark, tmp_path):
    first = [("a", "v1", 1), ("b", "v2", 1), ("a", "v1", 1), ("a", "v1", 2), ("c", "v3", None), (None, "v4", 1), ("d", None, 1), ("e", "v8", 1), ("e", "v9", 1)]
    second = [("a", "v5", 1), ("b", "v2", 1), ("c", "v3", 4)]
    third = [("a", "v5", 1), ("a", "v6", 1), ("b", "v7", 1)]
    time = F.lit("2026-11-03 10:00:00.123456").cast("timestamp_ntz")
    target, seen = tmp_path / "votes.parquet", []
    for number, rows in enumerate([first, second, third]):
        # Each batch is a run of its own from the checkpoint, as after a stop.
        batch = spark.createDataFrame(rows, "user_id string, vote_id string, candidate_id long").select(
            "vote_id", "user_id", "candidate_id", F.lit(1).cast("long").alias("area_id"), time.alias("vote_time"), F.lit(None).cast("boolean").alias("is_valid"))
        batch.coalesce(1).write.mode("append").parquet(str(target))
        run_available(jobs.start_stream_repeat_voters(table_stream(spark, str(tmp_path), "votes"), str(tmp_path / "held"), str(tmp_path / "ckpt")))
        found = spark.read.schema(schemas.VOTES).parquet(str(tmp_path / "held"))
        assert found.where(F.col("vote_time") != time).count() == 0
        seen.append(sorted((r.user_id, r.vote_id, r.candidate_id) for r in found.collect()))
    repeats = [("e", "v8", 1), ("e", "v9", 1)]
    assert seen[0] == repeats
    assert seen[1] == [("a", "v1", 1), ("a", "v1", 2), ("a", "v5", 1), *repeats]
    assert seen[2] == [("a", "v1", 1), ("a", "v1", 2), ("a", "v5", 1), ("a", "v6", 1), ("b", "v2", 1), ("b", "v7", 1), *repeats]


def test_voters_of_one_ballot_need_no_keyed_state(spark, tmp_path):
    votes = spark.range(20_000).select(
        F.concat(F.lit("v"), "id").alias("vote_id"), F.concat(F.lit("u"), F.greatest("id", F.lit(3))).alias("user_id"), *[F.lit(None).cast(t).alias(c) for c, t in
        {"candidate_id": "long", "area_id": "long", "vote_time": "timestamp_ntz", "is_valid": "boolean"}.items()])
    votes.write.parquet(str(tmp_path / "votes.parquet"))
    query = jobs.start_stream_repeat_voters(table_stream(spark, str(tmp_path), "votes"), str(tmp_path / "held"), str(tmp_path / "ckpt"))
    run_available(query)
    assert sorted(r.vote_id for r in spark.read.parquet(str(tmp_path / "held")).collect()) == ["v0", "v1", "v2", "v3"]
    assert not query.lastProgress["stateOperators"]


def test_rate_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path, sf0001):
    start = dt.datetime(2026, 10, 24)
    votes = read_source(spark, sf0001, "votes")
    shares = monitoring.usual_shares(votes, start).persist()
    # The last days arrive first, so that ballots of the first days are late.
    day = F.dayofyear("vote_time") % 3
    for i, part in enumerate((2, 0, 1)):
        votes.where(day == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "votes.parquet"))
        run_available(jobs.start_stream_rate_alerts(table_stream(spark, str(tmp_path), "votes"), shares, str(tmp_path / "state"), str(tmp_path / "ckpt"), start))
        last = spark.read.parquet(str(tmp_path / "state" / "totals" / f"batch={i}"))
        assert last.where("hour_start < newest - INTERVAL 73 HOURS").count() == 0
    assert spark.read.parquet(str(tmp_path / "state" / "late")).count() > 0
    assert_same(jobs.rate_alerts_so_far(spark, str(tmp_path / "state"), shares), monitoring.RATE_ALERTS_SQL.replace("2026-11-03", "2026-10-24"), sf0001)
