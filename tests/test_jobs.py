"""Sink behaviour of the jobs: appends add, replacements replace, reruns do not duplicate."""

import os

import pytest
from pyspark.sql import functions as F

from ballotspark import cli
from ballotspark.operators import tally
from ballotspark.operators.integrity import check_repeat_outliers
from ballotspark.plans import audits, night, outliers, results
from ballotspark.sources import schemas
from ballotspark.sources.tables import read_source


@pytest.fixture(scope="module")
def src(sf0001):
    return sf0001


def test_results_job_appends(spark, src, tmp_path):
    path = str(tmp_path / "results")
    first = results.run_election_results(spark, src, path).count()
    results.run_election_results(spark, src, path)
    stored = spark.read.schema(schemas.RESULTS).parquet(path)
    assert stored.count() == 2 * first
    assert [f.name for f in stored.schema.fields] == [f.name for f in schemas.RESULTS.fields]


def test_invalid_report_job_appends(spark, src, tmp_path):
    path = str(tmp_path / "analyzed")
    n = audits.run_invalid_votes_report(spark, src, path).count()
    assert spark.read.parquet(path).count() == n
    assert spark.read.parquet(path).select("reason").distinct().collect()[0][0] == "Flagged as an invalid vote"


def test_ingest_rerun_replaces(spark, src, tmp_path):
    target = str(tmp_path / "typed")
    counts = {r.table_name: r for r in audits.run_ingest(spark, src, target).collect()}
    audits.run_ingest(spark, src, target)
    for table, r in counts.items():
        assert r.rows_written + r.rows_quarantined + r.rows_collapsed == r.rows_read
        kept = read_source(spark, target, table)
        assert kept.count() == r.rows_written
    typed_votes = read_source(spark, target, "votes")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "vote_time")
    assert typed_votes.where(F.pmod(micros, F.lit(1000)) != 0).count() == 0


def test_partition_by_day_rerun_and_pruning(spark, src, tmp_path):
    path = str(tmp_path / "by_day")
    audits.run_partition_votes_by_day(spark, src, path)
    table = audits.run_partition_votes_by_day(spark, src, path)
    votes = read_source(spark, src, "votes")
    assert table.count() == votes.count()
    day = table.where("vote_date is not null").select("vote_date").first()[0]
    one_day = audits.read_partitioned_votes(spark, path).where(F.col("vote_date") == F.lit(day))
    assert one_day.count() == votes.where(F.to_date("vote_time") == F.lit(day)).count()
    assert os.path.isdir(os.path.join(path, f"vote_date={day}"))


def test_incremental_batch_applied_twice_counts_once(spark, src, tmp_path):
    votes, candidates = read_source(spark, src, "votes"), read_source(spark, src, "candidates")
    path = str(tmp_path / "totals")
    results.fold_batch(votes.where("vote_time < timestamp_ntz'2026-11-01 00:00:00'"), candidates, path, "a")
    later = votes.where("vote_time >= timestamp_ntz'2026-11-01 00:00:00'")
    results.fold_batch(later, candidates, path, "b")
    results.fold_batch(later, candidates, path, "b")
    got = sorted(map(tuple, results.stored_totals(spark, path, candidates).collect()))
    want = sorted(map(tuple, tally.candidate_totals(votes.where("vote_time is not null"), candidates).collect()))
    assert got == want


def test_outlier_job_saves_and_appends(spark, src, tmp_path):
    model, sink = str(tmp_path / "model"), str(tmp_path / "detected")
    flagged = outliers.run_detect_vote_outliers(spark, src, model, sink).count()
    outliers.run_detect_vote_outliers(spark, src, model, sink)
    assert spark.read.parquet(sink).count() == 2 * flagged
    assert spark.read.parquet(f"{model}/trees").select("tree").distinct().count() == 100


def test_election_night_runs_every_step(spark, src, tmp_path):
    out = str(tmp_path / "night")
    report = {r.step: r.rows_written for r in night.run_election_night(spark, src, out).collect()}
    assert list(report) == ["ingest", "results", "invalid_votes", "outliers", "area_summary"]
    # The summary covers the ingested areas: rows breaking a rule were quarantined.
    assert report["area_summary"] == read_source(spark, f"{out}/typed", "areas").count()


def test_strict_ingest_raises_on_broken_rows(spark, src, tmp_path):
    with pytest.raises(audits.IntegrityError, match="areas"):
        audits.run_ingest(spark, src, str(tmp_path / "strict"), strict=True)


def test_repeat_outliers_audit(spark):
    # Made-up flagged rows for the test.
    detected = spark.createDataFrame(
        [("v1", "u1", 1, 1, 0, True, -0.1), ("v2", "u1", 2, 1, 0, True, -0.2), ("v3", "u2", 1, 1, 0, True, -0.1),
         ("v4", None, 1, 1, 0, True, -0.1), ("v5", None, 1, 1, 0, True, -0.1)], schemas.DETECTED_ANOMALIES)
    assert [tuple(r) for r in check_repeat_outliers(detected).collect()] == [("u1", 2)]


def test_replacing_sinks_rerun_to_the_same_table(spark, src, tmp_path):
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for _ in range(2):
        audits.run_quarantine_bad_votes(spark, src, clean, quarantine)
    checked = audits.quarantine_bad_votes(spark, src)
    assert spark.read.parquet(quarantine).count() == checked.count()
    distinct_rows = read_source(spark, src, "votes").dropDuplicates().count()
    assert spark.read.parquet(clean).count() + checked.count() == distinct_rows

    applied, bad = str(tmp_path / "applied"), str(tmp_path / "bad")
    for _ in range(2):
        audits.run_invalid_changes(spark, src, applied, bad)
    feed = read_source(spark, src, "vote_changes")
    assert spark.read.parquet(applied).count() + spark.read.parquet(bad).count() == feed.dropDuplicates(["lsn"]).count()

    log = str(tmp_path / "log")
    for _ in range(2):
        audits.run_compact_changes(spark, src, log)
    assert spark.read.parquet(log).count() == audits.compact_changes(spark, src).count()

    current = str(tmp_path / "current")
    first = sorted(map(tuple, audits.run_apply_changes(spark, src, current).collect()), key=repr)
    second = sorted(map(tuple, audits.run_apply_changes(spark, src, current).collect()), key=repr)
    assert first == second

    summary = str(tmp_path / "summary")
    for _ in range(2):
        audits.run_area_summary(spark, src, summary)
    assert spark.read.parquet(summary).count() == read_source(spark, src, "areas").count()


def test_command_line_runs_a_job(spark, src, tmp_path):
    out = str(tmp_path / "results")
    cli.run("results", spark, src, out)
    assert spark.read.parquet(out).count() == results.election_results(spark, src).count()
    with pytest.raises(ValueError):
        cli.run("unknown", spark, src, out)
