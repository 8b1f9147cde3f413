"""Each area's race: how its lead changed, which ballots to recheck by hand, and whether disputed ones could change the winner."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions import uniform
from ballotspark.functions.columns import epoch_micros
from ballotspark.operators.succession import with_next
from ballotspark.sources.tables import stored

#: Ballots to draw per unit of 1 / margin, for each factor of e by which the risk is lowered.
BALLOTS_PER_MARGIN = 2.2
RISK_LIMIT = 0.05


def standings(totals: DataFrame) -> DataFrame:
    """Per area the leader (smallest candidate_id on a tie), the two highest totals and their difference.

    ``totals`` has one row per candidate: area_id, candidate_id, total.
    """
    best = Window.partitionBy("area_id").orderBy(F.desc("total"), "candidate_id")
    return (
        totals.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2).groupBy("area_id")
        .agg(F.min_by("candidate_id", "place").alias("leader_id"), F.max("total").alias("leader_votes"),
             F.coalesce(F.max(F.when(F.col("place") == 2, F.col("total"))), F.lit(0).cast("long")).alias("runner_up_votes"))
        .withColumn("margin", F.col("leader_votes") - F.col("runner_up_votes"))
    )


def risk_limiting_audit(votes: DataFrame, candidates: DataFrame, risk: float = RISK_LIMIT, seed: int = 42, buckets: int = 1 << 14) -> DataFrame:
    """Valid ballots drawn for a recount by hand, so many per race that a wrong winner stays unnoticed with at most ``risk``.

    A race has the valid ballots for the candidates of one area, each pair of vote_id and candidate_id once.  Of them
    ceil(2.2 * ln(1 / risk) * ballots / margin) are drawn, all of them where the margin is 0 or that number exceeds them.

    Every ballot gets a random number from its own values.  A histogram per area finds the bucket in which
    the sample ends, and only the ballots of that bucket are ranked.
    """
    distinct = votes.where(F.col("is_valid") & F.col("vote_id").isNotNull()).select("vote_id", "candidate_id").dropDuplicates()
    races = candidates.select("candidate_id", "area_id").where(F.col("area_id").isNotNull())
    draw = uniform(seed, "audit", "vote_id", "candidate_id")
    ballots = stored(distinct.join(races, "candidate_id").withColumn("_draw", draw).withColumn("_bucket", F.floor(F.col("_draw") * buckets)), "race_ballots")

    histogram = ballots.groupBy("area_id", "_bucket", "candidate_id").agg(F.count(F.lit(1)).alias("n"))
    totals = histogram.groupBy("area_id", "candidate_id").agg(F.sum("n").alias("total"))
    sizes = totals.groupBy("area_id").agg(F.sum("total").alias("ballots")).join(standings(totals).select("area_id", "margin"), "area_id")
    wanted = F.ceil(F.lit(BALLOTS_PER_MARGIN * math.log(1 / risk)) * F.col("ballots") / F.col("margin"))
    sizes = sizes.withColumn("sample_size", F.when(F.col("margin") == 0, F.col("ballots")).otherwise(F.least(wanted, "ballots")))

    so_far = F.sum("n").over(Window.partitionBy("area_id").orderBy("_bucket"))
    below = histogram.groupBy("area_id", "_bucket").agg(F.sum("n").alias("n")).withColumn("_before", so_far - F.col("n"))
    last = (
        below.join(sizes, "area_id").where(F.col("_before") < F.col("sample_size"))
        .groupBy("area_id", "ballots", "margin", "sample_size").agg(F.max(F.struct("_bucket", "_before")).alias("_last"))
    )
    placed = ballots.join(last, "area_id")
    columns = ["area_id", "vote_id", "candidate_id", "ballots", "margin", "sample_size"]
    order = Window.partitionBy("area_id").orderBy("_draw", "vote_id", "candidate_id")
    partly = placed.where(F.col("_bucket") == F.col("_last._bucket")).withColumn("_rank", F.row_number().over(order))
    return (
        placed.where(F.col("_bucket") < F.col("_last._bucket")).select(*columns)
        .unionByName(partly.where(F.col("_rank") <= F.col("sample_size") - F.col("_last._before")).select(*columns))
    )


AUDIT_SIZES_SQL = """
WITH b AS (
  SELECT DISTINCT v.vote_id, v.candidate_id, c.area_id FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
  WHERE v.is_valid AND v.vote_id IS NOT NULL AND c.area_id IS NOT NULL
),
t AS (SELECT area_id, candidate_id, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT area_id, sum(n)::BIGINT AS ballots, list_sort(list(n), 'DESC') AS ns FROM t GROUP BY area_id),
m AS (SELECT area_id, ballots, (ns[1] - coalesce(ns[2], 0))::BIGINT AS margin FROM r)
SELECT area_id, ballots, margin,
  CASE WHEN margin = 0 THEN ballots ELSE least(ballots, ceil(2.2 * ln(20) * ballots / margin)::BIGINT) END AS sample_size
FROM m
"""


def contested_races(votes: DataFrame, users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per area, the leader's margin and how many of the leader's ballots are disputed.

    Valid ballots for known candidates count as they stand.  A ballot is disputed when its voter is NULL, is not
    registered, or has another counted ballot.  A race is at risk when the leader has at least ``margin`` disputed ones.
    """
    counted = votes.where(F.col("is_valid") & F.col("vote_id").isNotNull()).select("user_id", "candidate_id").join(candidates, "candidate_id", "left_semi")
    # A voter with one counted ballot keeps its candidate here; all others are disputed, however many there are.
    single = (
        counted.where(F.col("user_id").isNotNull()).groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("candidate_id").alias("candidate_id")).where(F.col("n") == 1)
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    undisputed = single.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("undisputed"))
    totals = (
        counted.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("total"))
        .join(candidates.select("candidate_id", "area_id").where(F.col("area_id").isNotNull()), "candidate_id")
    )
    leaders = standings(totals).join(undisputed, F.col("leader_id") == F.col("candidate_id"), "left")
    disputed = F.col("leader_votes") - F.coalesce("undisputed", F.lit(0))
    return leaders.select("area_id", "leader_id", "leader_votes", "runner_up_votes", "margin", disputed.alias("leader_disputed"), (disputed >= F.col("margin")).alias("at_risk"))


CONTESTED_RACES_SQL = """
WITH b AS (
  SELECT v.user_id, c.candidate_id, c.area_id, count(*) OVER (PARTITION BY v.user_id) AS of_voter
  FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id WHERE v.is_valid AND v.vote_id IS NOT NULL
),
t AS (
  SELECT area_id, candidate_id, count(*) AS total,
    count(*) FILTER (user_id IS NULL OR of_voter > 1 OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS disputed
  FROM b WHERE area_id IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER w AS place, coalesce(lead(total) OVER w, 0) AS second FROM t
  WINDOW w AS (PARTITION BY area_id ORDER BY total DESC, candidate_id)
)
SELECT area_id, candidate_id, total, second, total - second, disputed, disputed >= total - second FROM r WHERE place = 1
"""


def lead_changes(votes: DataFrame, candidates: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every moment at which another candidate took the lead of an area's race, the first leader included.

    Valid ballots for known candidates count as they stand, those of one vote_time together.  The leader has
    more votes than every other candidate; while the highest total is shared, the last leader stays.

    A candidate who takes the lead is the first to reach some total, and alone in doing so.  So the candidates' running
    totals are grouped by area and total, which spreads a large race over all tasks.  Running totals are counted
    by minute first, so that a candidate with very many ballots is spread too.
    """
    races = candidates.select("candidate_id", "area_id").where(F.col("area_id").isNotNull())
    cast = (
        votes.where(F.col("is_valid") & F.col("vote_id").isNotNull() & F.col("vote_time").isNotNull())
        .select("candidate_id", "vote_time", F.floor(epoch_micros("vote_time") / 60_000_000).alias("_minute")).join(races, "candidate_id")
    )
    so_far = F.sum("n").over(Window.partitionBy("candidate_id").orderBy("_minute"))
    minutes = cast.groupBy("candidate_id", "_minute").agg(F.count(F.lit(1)).alias("n")).select("candidate_id", "_minute", (so_far - F.col("n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("candidate_id", "_minute").orderBy("vote_time"))
    running = cast.join(minutes, ["candidate_id", "_minute"]).withColumn("total_votes", F.col("_before") + within)

    first = F.min(F.struct("vote_time", "candidate_id"))
    first_by_largest_id = F.min(F.struct("vote_time", (-F.col("candidate_id")).alias("minus_id")))
    reached = running.groupBy("area_id", "total_votes").agg(first.alias("first"), (first["candidate_id"] == -first_by_largest_id["minus_id"]).alias("alone"))
    leaders = (
        reached.groupBy("area_id", F.col("first.vote_time").alias("lead_time"))
        .agg(F.max(F.struct("total_votes", F.col("first.candidate_id").alias("candidate_id"), "alone")).alias("top"))
        .where("top.alone").select("area_id", "lead_time", "top.candidate_id", "top.total_votes", (-F.col("top.total_votes")).alias("_back"))
    )
    # In descending order of totals, the next row is the leader before.
    changed = with_next(leaders, "area_id", ["_back"], ["candidate_id"], ranges).withColumn("previous_id", F.col("next.candidate_id"))
    return (
        changed.where(~F.col("previous_id").eqNullSafe(F.col("candidate_id"))).join(candidates.select("candidate_id", "name"), "candidate_id")
        .select("area_id", "lead_time", "candidate_id", "name", "total_votes", "previous_id")
    )


LEAD_CHANGES_SQL = """
WITH b AS (
  SELECT c.area_id, c.candidate_id, v.vote_time FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
  WHERE v.is_valid AND v.vote_id IS NOT NULL AND v.vote_time IS NOT NULL AND c.area_id IS NOT NULL
),
t AS (
  SELECT m.area_id, m.vote_time, b.candidate_id, count(*) AS total
  FROM (SELECT DISTINCT area_id, vote_time FROM b) m JOIN b ON b.area_id = m.area_id AND b.vote_time <= m.vote_time GROUP BY ALL
),
top AS (SELECT *, max(total) OVER w AS highest FROM t WINDOW w AS (PARTITION BY area_id, vote_time)),
l AS (
  SELECT area_id, vote_time, min(candidate_id) AS candidate_id, min(total) AS total FROM top WHERE total = highest
  GROUP BY area_id, vote_time HAVING count(*) = 1
),
p AS (SELECT *, lag(candidate_id) OVER (PARTITION BY area_id ORDER BY vote_time) AS previous_id FROM l)
SELECT p.area_id, p.vote_time, p.candidate_id, c.name, p.total, p.previous_id
FROM p JOIN candidates c ON p.candidate_id = c.candidate_id WHERE p.previous_id IS DISTINCT FROM p.candidate_id
"""
