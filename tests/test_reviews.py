"""Ballot histories, canvass causes, audit samples and successive ballots, beyond their reference SQL."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotspark.operators import changes, conduct, history, races
from ballotspark.operators.succession import with_next
from ballotspark.sources.schemas import VOTE_COLUMNS
from ballotspark.sources.tables import read_source
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def tables(spark, folder, *names):
    return [read_source(spark, folder, name) for name in names]


def test_history_gives_the_state_after_any_change(spark, folder):
    votes, feed = tables(spark, folder, "votes", "vote_changes")
    versions = history.ballot_history(votes, feed, ranges=7).persist()
    for lsn in [0, *[row.lsn for row in feed.select("lsn").orderBy("lsn").collect()][:: max(1, feed.count() // 3)]]:
        open_then = (F.col("from_lsn").isNull() | (F.col("from_lsn") <= lsn)) & (F.col("to_lsn").isNull() | (F.col("to_lsn") > lsn))
        expected = changes.apply_changes(votes, feed.where(F.col("lsn") <= lsn))
        found = versions.where(open_then).select(*VOTE_COLUMNS)
        assert Counter(found.collect()) == Counter(expected.collect())


def test_canvass_causes_add_up(spark, folder):
    rows = history.canvass_reconciliation(*tables(spark, folder, "votes", "vote_changes", "candidates")).collect()
    assert rows
    for r in rows:
        assert r.final_votes == r.night_votes - r.deleted - r.invalidated - r.moved - r.repeats + r.added + r.corrected


def test_each_cause(spark):
    vote = "vote_id string, user_id string, candidate_id long, area_id long, vote_time timestamp_ntz, is_valid boolean"
    night = [("same", 1, True), ("gone", 1, True), ("void", 1, True), ("void2", 1, True), ("moved", 1, True), ("nowhere", 1, True), ("twice", 1, True), ("twice", 1, True), ("mended", 1, False), ("lost", 9, True)]
    feed = [("gone", "d", None, None), ("void", "u", 1, False), ("void2", "u", 2, None), ("moved", "u", 2, True), ("nowhere", "u", None, True), ("mended", "u", 1, True), ("new", "c", 2, True), (None, "c", 1, True)]
    votes = spark.createDataFrame([(v, "u", c, 1, None, ok) for v, c, ok in night], vote)
    changed = spark.createDataFrame([(i, op, None, v, "u", c, 1, None, ok) for i, (v, op, c, ok) in enumerate(feed)], "lsn long, op string, changed_at timestamp_ntz, " + vote)
    candidates = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, "C", 1)], "candidate_id long, name string, area_id long")
    found = {r.candidate_id: tuple(r)[3:] for r in history.canvass_reconciliation(votes, changed, candidates).collect()}
    assert found == {1: (8, 1, 2, 2, 1, 0, 1, 3), 2: (0, 0, 0, 0, 0, 1, 1, 2)}


def test_audit_draws_the_exact_number_per_race(spark, folder):
    votes, candidates = tables(spark, folder, "votes", "candidates")
    drawn = races.risk_limiting_audit(votes, candidates, buckets=64).persist()
    sizes = drawn.groupBy("area_id", "ballots", "margin", "sample_size").agg(F.count("*").alias("n"))
    assert sizes.where("n <> sample_size").count() == 0
    assert_same(sizes.drop("n"), races.AUDIT_SIZES_SQL, folder)
    known = {tuple(r) for r in duck(folder).execute("SELECT vote_id, candidate_id FROM votes WHERE is_valid").fetchall()}
    pairs = [(r.vote_id, r.candidate_id) for r in drawn.collect()]
    assert len(set(pairs)) == len(pairs) and set(pairs) <= known
    again = races.risk_limiting_audit(votes.union(votes).repartition(13), candidates, buckets=1_000)
    assert Counter(drawn.collect()) == Counter(again.collect())
    assert Counter(drawn.collect()) != Counter(races.risk_limiting_audit(votes, candidates, seed=1).collect())


def test_audit_draws_ballots_alike(spark):
    # 400 ballots of one race, drawn with 40 seeds.
    votes = spark.range(400).select(F.col("id").cast("string").alias("vote_id"), F.when(F.col("id") < 300, 1).otherwise(2).cast("long").alias("candidate_id"), F.lit(True).alias("is_valid"))
    candidates = spark.createDataFrame([(1, 1), (2, 1)], "candidate_id long, area_id long")
    size = 14  # ceil(2.2 * ln(20) * 400 / 200)
    times = Counter()
    for seed in range(40):
        drawn = [r.vote_id for r in races.risk_limiting_audit(votes, candidates, seed=seed).collect()]
        assert len(drawn) == size
        times.update(int(v) // 100 for v in drawn)
    expected = 40 * size / 4
    assert all(abs(times[part] - expected) < 4 * (expected * 0.75) ** 0.5 for part in range(4))


def test_next_rows_cross_ranges_and_split_a_frequent_key(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"), (F.col("id") * 7 % 5_003).alias("at"))
    found = with_next(rows, "key", ["at"], ["at"], ranges=20)
    by_key = {}
    for key, at in sorted(map(tuple, rows.collect())):
        by_key.setdefault(key, []).append(at)
    expected = {(key, at, following) for key, ats in by_key.items() for at, following in zip(ats, [*ats[1:], None])}
    assert {(r.key, r.at, r.next and r.next.at) for r in found.collect()} == expected


def test_travel_of_a_very_frequent_voter(spark, folder):
    votes, users, areas = tables(spark, folder, "votes", "users", "areas")
    voter = users.where("user_id is not null").first().user_id
    hot = votes.withColumn("user_id", F.when(F.xxhash64("vote_id") % 3 == 0, F.lit(voter)).otherwise(F.col("user_id")))
    one, many = (conduct.impossible_travel(hot, users, areas, ranges=n) for n in (1, 16))
    assert one.where(F.col("user_id") == voter).count() > 10
    assert Counter(one.collect()) == Counter(many.collect())


def test_lead_stays_while_the_highest_total_is_shared(spark):
    # One race: 1 leads, 2 draws level and passes within one moment, then both gain at once and 3 ties late.
    cast = [(1, 0), (2, 1), (1, 2), (2, 3), (2, 3), (1, 4), (1, 5), (2, 5), (3, 5), (2, 6), (1, 6), (1, 7)]
    votes = spark.createDataFrame([(f"v{i}", c, t) for i, (c, t) in enumerate(cast)], "vote_id string, candidate_id long, t long").select(
        "vote_id", "candidate_id", F.timestamp_add("MINUTE", F.col("t"), F.lit("2026-11-03 08:00:00").cast("timestamp_ntz")).alias("vote_time"), F.lit(True).alias("is_valid"))
    candidates = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, "C", 1)], "candidate_id long, name string, area_id long")
    for ranges in (1, 5):
        found = sorted((r.lead_time.minute, r.candidate_id, r.total_votes, r.previous_id) for r in races.lead_changes(votes, candidates, ranges).collect())
        assert found == [(0, 1, 1, None), (3, 2, 3, 1), (7, 1, 6, 2)]


def test_multi_account_voters_with_missing_and_repeated_values(spark):
    # Made-up accounts: u1 and u2 share an address, u3 has it too but never voted, u4 has two addresses.
    users = [("u1", " Ann@x.org"), ("u1", " Ann@x.org"), ("u2", "ann@X.org "), ("u3", "ann@x.org"), ("u4", "bob@x.org"), ("u4", "eve@x.org"), ("u5", "eve@x.org"),
             ("u6", None), ("u7", None), ("u8", " "), ("u9", ""), (None, "bob@x.org"), ("u10", "once@x.org"), ("u10", "once@x.org")]
    votes = [("v1", "u1", True), ("v1", "u1", True), ("v1", "u2", False), ("v2", "u2", None), ("v3", "u2", False), ("v3", "u2", True), (None, "u3", True),
             ("v4", "u4", None), ("v5", "u5", False), ("v6", "u6", True), ("v7", "u7", True), ("v8", "u8", True), ("v9", "u9", True), ("v10", None, True), ("v11", "u10", True)]
    found = conduct.multi_account_voters(spark.createDataFrame(users, "user_id string, email string"), spark.createDataFrame(votes, "vote_id string, user_id string, is_valid boolean"))
    assert sorted(map(tuple, found.collect())) == [("ann@x.org", ["u1", "u2"], 3, 2), ("eve@x.org", ["u4", "u5"], 2, 0)]
    assert conduct.multi_account_voters(spark.createDataFrame([], "user_id string, email string"), spark.createDataFrame(votes, "vote_id string, user_id string, is_valid boolean")).count() == 0
