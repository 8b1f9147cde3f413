"""A small hand-checked election with ties, NULLs and orphans."""

import datetime as dt

import pytest

from ballotspark.operators import ballots, integrity, tally
from ballotspark.sources import schemas


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def election(spark):
    candidates = spark.createDataFrame(
        [(1, "Ada", 1), (2, "Bo", 2), (3, "Cy", 3), (4, "Di", 1), (5, "Ed", 2)], schemas.CANDIDATES)
    areas = spark.createDataFrame([(1, "North", None, None), (2, "South", None, None), (3, "East", None, None)],
                                  schemas.AREAS)
    users = spark.createDataFrame(
        [(u, "F", "L", f"{u}@example.com", a, ts("2020-01-01 00:00:00"))
         for u, a in [("u1", 1), ("u2", 1), ("u3", 2), ("u4", 2), ("u5", 3), ("u6", 3), ("u7", 1), ("u8", 2)]],
        schemas.USERS)
    votes = spark.createDataFrame([
        ("v01", "u1", 1, 1, ts("2025-01-15 12:00:00.000"), True),
        ("v02", "u2", 1, 1, ts("2025-01-15 12:00:00.999"), True),
        ("v03", "u3", 2, 2, ts("2025-01-15 12:01:00"), True),
        ("v04", "u4", 2, 2, ts("2025-01-15 12:02:00"), True),
        ("v05", "u5", 3, 3, ts("2025-01-15 12:03:00"), True),
        (None, "u6", 3, 3, ts("2025-01-15 12:04:00"), True),
        ("v07", "u1", 4, 2, ts("2025-01-15 03:15:00"), False),
        ("v08", "u7", 1, 1, ts("2025-01-15 12:05:00"), None),
        ("v09", "u9", 99, 1, ts("2025-01-15 12:06:00"), True),
        ("v10", None, 2, 3, ts("2025-01-15 12:07:00"), False),
        ("v11", None, None, 1, ts("2025-01-15 12:08:00"), True),
    ], schemas.VOTES)
    return {"votes": votes, "users": users, "candidates": candidates, "areas": areas}


def test_results_tie_then_gap(election):
    got = sorted(tuple(r) for r in tally.election_results(election["votes"], election["candidates"]).collect())
    assert got == [(1, "Ada", 2, 1, 1), (2, "Bo", 2, 2, 1), (3, "Cy", 1, 3, 3)]


def test_invalid_report_trusts_the_flag(election):
    got = ballots.invalid_votes(election["votes"]).collect()
    assert sorted(r.vote_id for r in got) == ["v07", "v10"]
    assert {r.reason for r in got} == {"Flagged as an invalid vote"}


def test_join_to_voters_drops_unknown_and_null(election):
    got = ballots.votes_with_voters(election["votes"], election["users"]).collect()
    assert len(got) == 8
    assert not {r.vote_id for r in got} & {"v09", "v10", "v11"}


def test_epoch_seconds_floor(election):
    feats = {r.vote_id: r.vote_time for r in ballots.vote_features(election["votes"], election["users"]).collect()}
    assert feats["v01"] == feats["v02"] == 1736942400


def test_primary_key_audit_flags_null(election):
    got = [tuple(r) for r in integrity.check_primary_keys(election).collect()]
    assert got == [("votes", None, 1)]


def test_repeat_voters_ignore_null(election):
    got = [tuple(r) for r in integrity.check_repeat_voters(election["votes"]).collect()]
    assert got == [("u1", 2)]


def test_foreign_keys_only_real_orphans(election):
    got = sorted(tuple(r) for r in integrity.check_foreign_keys(election).collect())
    assert got == [("votes.candidate_id->candidates", "99", 1), ("votes.user_id->users", "u9", 1)]


def test_reasons_of_invalid_ballots(election):
    got = {r.vote_id: r.reason for r in ballots.invalid_vote_reasons(election["votes"], election["users"]).collect()}
    assert got == {"v07": "wrong_area_and_time", "v10": "no_voter"}


def test_certified_first_eligible_ballot_counts(spark, election):
    extra = spark.createDataFrame([
        # u8's earliest ballot names an unknown candidate, so the later one counts.
        ("v20", "u8", 99, 2, ts("2025-01-15 09:00:00"), True),
        ("v21", "u8", 5, 2, ts("2025-01-15 10:00:00"), True),
        # v22 is carried by two different rows, so neither counts.
        ("v22", "u5", 5, 3, ts("2025-01-15 08:00:00"), True),
        ("v22", "u5", 5, 3, ts("2025-01-15 08:00:01"), True),
    ], schemas.VOTES)
    votes = election["votes"].unionByName(extra)
    got = {r.candidate_id: r.total_votes
           for r in tally.certified_results(votes, election["users"], election["candidates"]).collect()}
    # u1 counts once (v07 is invalid); u5 keeps v05; u8 keeps v21.
    assert got == {1: 2, 2: 2, 3: 1, 5: 1}
