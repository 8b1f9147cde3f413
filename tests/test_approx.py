"""Error bounds of the approximate dashboards and leaderboard against exact answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotspark.operators import monitoring
from ballotspark.sources.tables import read_source


@pytest.fixture(scope="module")
def votes(spark, sf001):
    return read_source(spark, sf001, "votes")


def test_distinct_voters_within_bounds(votes):
    est = {r.area_id: (r.voters_estimate, r.ballots) for r in monitoring.approx_distinct_voters_by_area(votes).collect()}
    exact = {r.area_id: (r.v, r.n) for r in votes.where("area_id is not null").groupBy("area_id").agg(
        F.countDistinct("user_id").alias("v"), F.count("*").alias("n")).collect()}
    assert set(est) == set(exact)
    within = [abs(est[a][0] - exact[a][0]) <= 0.05 * exact[a][0] for a in exact]
    assert sum(within) >= 0.95 * len(exact)
    assert all(est[a][1] == exact[a][1] for a in exact)


def test_quartiles_rank_error(votes):
    got = monitoring.approx_vote_time_quantiles(votes).collect()
    times = votes.where("area_id is not null and vote_time is not null").groupBy("area_id").agg(
        F.sort_array(F.collect_list("vote_time")).alias("t")).collect()
    by_area = {r.area_id: r.t for r in times}
    for r in got:
        t = by_area[r.area_id]
        n = len(t)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(t) if x == v]
            target = int(np.ceil(q * n))
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_candidates_bounds(votes):
    k = 10
    got = monitoring.approx_top_candidates(votes.repartition(6), k=k).collect()
    counted = votes.where("is_valid = true and candidate_id is not null")
    n = counted.count()
    exact = {r.candidate_id: r["count"] for r in counted.groupBy("candidate_id").count().collect()}
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert len(got) == k
    assert all(abs(r.votes_estimate - exact[r.candidate_id]) <= 0.001 * n for r in got)
    must = {c for c, v in exact.items() if v > kth + 0.002 * n}
    assert must <= {r.candidate_id for r in got}
