"""Counting ballots: ranked results, per-area races, roll-ups and running totals.

A ballot *counts* when its flag is true, its vote_id is set and its candidate
exists; repeated rows and repeat voters count as they stand.  Every tally first
collapses the fact table to one row per candidate with a partial (map-side) and
final hash aggregate, so the shuffle carries at most one row per candidate per
task whatever the size of ``votes`` and however skewed a popular candidate is.
Only then is the small per-candidate table joined to ``candidates`` and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_ballots(votes: DataFrame) -> DataFrame:
    """Rows with a true flag, a vote id and a candidate id (existence checked later)."""
    return votes.where(
        (F.col("is_valid") == F.lit(True)) & F.col("vote_id").isNotNull() & F.col("candidate_id").isNotNull()
    )


def counts_by_candidate(votes: DataFrame) -> DataFrame:
    """candidate_id, total_votes over counted rows, before checking the candidate exists."""
    return counted_ballots(votes).groupBy("candidate_id").agg(F.count(F.lit(1)).alias("total_votes"))


def candidate_totals(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Valid votes per existing candidate, with the candidate's name and area; no ranking."""
    cands = candidates.select("candidate_id", "name", "area_id")
    return counts_by_candidate(votes).join(cands, "candidate_id", "inner").select(
        "candidate_id", "name", "area_id", "total_votes"
    )


def rank_totals(totals: DataFrame) -> DataFrame:
    """Add candidate_rank: 1 + the number of candidates with strictly more votes.

    The window has no partition key on purpose: it ranks one row per candidate,
    a table bounded by the candidate list and not by the number of ballots.
    """
    w = Window.orderBy(F.col("total_votes").desc())
    return totals.withColumn("candidate_rank", F.rank().over(w).cast("long")).select(
        "candidate_id", "name", "total_votes", "area_id", "candidate_rank"
    )


def election_results(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ranked tally over all candidates at once (ties share a rank, then a gap)."""
    return rank_totals(candidate_totals(votes, candidates))


ELECTION_RESULTS_SQL = """
WITH totals AS (
  SELECT v.candidate_id, count(*) AS total_votes
  FROM votes v
  WHERE v.is_valid AND v.vote_id IS NOT NULL
  GROUP BY v.candidate_id
)
SELECT c.candidate_id, c.name, t.total_votes, c.area_id,
       rank() OVER (ORDER BY t.total_votes DESC) AS candidate_rank
FROM totals t JOIN candidates c ON t.candidate_id = c.candidate_id
"""

CANDIDATE_TOTALS_SQL = """
SELECT c.candidate_id, c.name, c.area_id, count(*) AS total_votes
FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
WHERE v.is_valid AND v.vote_id IS NOT NULL
GROUP BY c.candidate_id, c.name, c.area_id
"""


def top_candidates(votes: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Candidates ranked k or better; ties at the boundary can give more than k rows.

    The rank is computed over one row per candidate, so the filter runs on a
    table bounded by the candidate list.
    """
    return election_results(votes, candidates).where(F.col("candidate_rank") <= int(k))


TOP_CANDIDATES_SQL = "SELECT * FROM (" + ELECTION_RESULTS_SQL.strip() + ") WHERE candidate_rank <= 10"


def certified_results(votes: DataFrame, users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ranked tally counting each ballot once and each registered voter once.

    1. One aggregate keyed by vote_id takes the smallest and largest whole row:
       when they are equal the id is carried by exactly one distinct row
       (exact repeats collapse), otherwise the id is ambiguous and dropped.
       Memory per key is two rows, so a hot vote_id cannot overflow a task.
    2. Eligible ballots are semi-joined to the candidate list and to the voter
       roll on the exact user_id, so a voter's first ballot is chosen among
       eligible ballots only.
    3. Each voter keeps the earliest ballot (then the smallest vote_id) with a
       per-user min-aggregate; the join output is already partitioned by
       user_id, so this needs no second shuffle.
    """
    row = F.struct(*[F.col(c) for c in ("user_id", "candidate_id", "area_id", "vote_time", "is_valid")])
    by_id = (
        votes.where(F.col("vote_id").isNotNull())
        .groupBy("vote_id")
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("vote_id", "lo.*")
    )
    eligible = by_id.where(
        (F.col("is_valid") == F.lit(True))
        & F.col("vote_time").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("candidate_id").isNotNull()
    )
    registered = (
        eligible.join(candidates.select("candidate_id"), "candidate_id", "left_semi")
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    first = (
        registered.groupBy("user_id")
        .agg(F.min(F.struct("vote_time", "vote_id", "candidate_id")).alias("first"))
        .select(F.col("first.vote_id").alias("vote_id"), F.col("first.candidate_id").alias("candidate_id"),
                F.lit(True).alias("is_valid"))
    )
    return election_results(first, candidates)


CERTIFIED_RESULTS_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM votes WHERE vote_id IS NOT NULL),
single AS (
  SELECT * FROM distinct_rows
  WHERE vote_id IN (SELECT vote_id FROM distinct_rows GROUP BY vote_id HAVING count(*) = 1)
),
eligible AS (
  SELECT * FROM single
  WHERE is_valid AND vote_time IS NOT NULL
    AND user_id IN (SELECT user_id FROM users)
    AND candidate_id IN (SELECT candidate_id FROM candidates)
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY vote_time, vote_id) AS rn FROM eligible
),
totals AS (SELECT candidate_id, count(*) AS total_votes FROM kept WHERE rn = 1 GROUP BY candidate_id)
SELECT c.candidate_id, c.name, t.total_votes, c.area_id,
       rank() OVER (ORDER BY t.total_votes DESC) AS candidate_rank
FROM totals t JOIN candidates c USING (candidate_id)
"""


def _area_totals(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    return candidate_totals(votes, candidates).where(F.col("area_id").isNotNull())


def area_winners(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """The leading candidate or candidates of each area, with the number of leaders."""
    area = Window.partitionBy("area_id")
    return (
        _area_totals(votes, candidates)
        .withColumn("top", F.max("total_votes").over(area))
        .where(F.col("total_votes") == F.col("top"))
        .withColumn("winners", F.count(F.lit(1)).over(area))
        .select("area_id", "candidate_id", "name", "total_votes", "winners")
    )


AREA_WINNERS_SQL = """
WITH t AS (
  SELECT c.candidate_id, c.name, c.area_id, count(*) AS total_votes
  FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
  WHERE v.is_valid AND v.vote_id IS NOT NULL AND c.area_id IS NOT NULL
  GROUP BY c.candidate_id, c.name, c.area_id
), leaders AS (
  SELECT * FROM t WHERE total_votes = (SELECT max(total_votes) FROM t t2 WHERE t2.area_id = t.area_id)
)
SELECT area_id, candidate_id, name, total_votes,
       count(*) OVER (PARTITION BY area_id) AS winners
FROM leaders
"""


def candidate_vote_share(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate's share of the counted votes won by all candidates of its area."""
    area = Window.partitionBy("area_id")
    return (
        _area_totals(votes, candidates)
        .withColumn("area_votes", F.sum("total_votes").over(area).cast("long"))
        .withColumn("share", F.col("total_votes") / F.col("area_votes"))
        .select("candidate_id", "area_id", "total_votes", "area_votes", "share")
    )


CANDIDATE_VOTE_SHARE_SQL = """
WITH t AS (
  SELECT c.candidate_id, c.area_id, count(*) AS total_votes
  FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
  WHERE v.is_valid AND v.vote_id IS NOT NULL AND c.area_id IS NOT NULL
  GROUP BY c.candidate_id, c.area_id
)
SELECT candidate_id, area_id, total_votes,
       CAST(sum(total_votes) OVER (PARTITION BY area_id) AS BIGINT) AS area_votes,
       total_votes / sum(total_votes) OVER (PARTITION BY area_id) AS share
FROM t
"""


def area_margins(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Leader's votes minus the runner-up's in every area with votes."""
    ordered = Window.partitionBy("area_id").orderBy(F.col("total_votes").desc(), F.col("candidate_id"))
    ranked = _area_totals(votes, candidates).withColumn("pos", F.row_number().over(ordered))
    return (
        ranked.groupBy("area_id")
        .agg(
            F.max(F.when(F.col("pos") == 1, F.col("total_votes"))).alias("leader_votes"),
            F.coalesce(F.max(F.when(F.col("pos") == 2, F.col("total_votes"))), F.lit(0)).cast("long").alias("runner_up_votes"),
            F.count(F.lit(1)).alias("candidates_with_votes"),
        )
        .withColumn("margin", F.col("leader_votes") - F.col("runner_up_votes"))
        .select("area_id", "leader_votes", "runner_up_votes", "margin", "candidates_with_votes")
    )


AREA_MARGINS_SQL = """
WITH t AS (
  SELECT c.candidate_id, c.area_id, count(*) AS total_votes
  FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
  WHERE v.is_valid AND v.vote_id IS NOT NULL AND c.area_id IS NOT NULL
  GROUP BY c.candidate_id, c.area_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY total_votes DESC, candidate_id) AS pos FROM t
)
SELECT area_id,
       max(CASE WHEN pos = 1 THEN total_votes END) AS leader_votes,
       CAST(coalesce(max(CASE WHEN pos = 2 THEN total_votes END), 0) AS BIGINT) AS runner_up_votes,
       max(CASE WHEN pos = 1 THEN total_votes END)
         - coalesce(max(CASE WHEN pos = 2 THEN total_votes END), 0) AS margin,
       count(*) AS candidates_with_votes
FROM r GROUP BY area_id
"""


def results_rollup(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate rows, area subtotals (NULL area included) and a national total.

    The roll-up runs over the per-candidate totals, not over ballots, so its
    grouping-set expansion touches one row per candidate.
    """
    totals = candidate_totals(votes, candidates)
    rolled = totals.rollup("area_id", "candidate_id").agg(
        F.sum("total_votes").cast("long").alias("total_votes"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "candidate").when(F.col("gid") == 1, "area").otherwise("total")
    return rolled.select(level.alias("level"), "area_id", "candidate_id", "total_votes")


RESULTS_ROLLUP_SQL = """
WITH t AS (
  SELECT c.candidate_id, c.area_id, count(*) AS total_votes
  FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
  WHERE v.is_valid AND v.vote_id IS NOT NULL
  GROUP BY c.candidate_id, c.area_id
)
SELECT 'candidate' AS level, area_id, candidate_id, total_votes FROM t
UNION ALL
SELECT 'area', area_id, NULL, CAST(sum(total_votes) AS BIGINT) FROM t GROUP BY area_id
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(total_votes) AS BIGINT) FROM t
"""


def candidate_daily_totals(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Counted votes per candidate and calendar date, with the running total per candidate."""
    daily = (
        counted_ballots(votes)
        .where(F.col("vote_time").isNotNull())
        .groupBy("candidate_id", F.to_date("vote_time").alias("vote_date"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .join(candidates.select("candidate_id"), "candidate_id", "left_semi")
    )
    running = Window.partitionBy("candidate_id").orderBy("vote_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_votes", F.sum("votes").over(running).cast("long")).select(
        "candidate_id", "vote_date", "votes", "running_votes"
    )


CANDIDATE_DAILY_TOTALS_SQL = """
WITH d AS (
  SELECT v.candidate_id, CAST(v.vote_time AS DATE) AS vote_date, count(*) AS votes
  FROM votes v
  WHERE v.is_valid AND v.vote_id IS NOT NULL AND v.vote_time IS NOT NULL
    AND v.candidate_id IN (SELECT candidate_id FROM candidates)
  GROUP BY 1, 2
)
SELECT candidate_id, vote_date, votes,
       CAST(sum(votes) OVER (PARTITION BY candidate_id ORDER BY vote_date) AS BIGINT) AS running_votes
FROM d
"""


def with_candidate(totals: DataFrame, candidates: DataFrame) -> DataFrame:
    return totals.join(candidates.select("candidate_id", "name", "area_id"), "candidate_id").select(
        "candidate_id", "name", "area_id", "total_votes"
    )


INCREMENTAL_RESULTS_SQL = """
SELECT c.candidate_id, c.name, c.area_id, count(*) AS total_votes
FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
WHERE v.is_valid AND v.vote_id IS NOT NULL AND v.vote_time IS NOT NULL
GROUP BY c.candidate_id, c.name, c.area_id
"""


RESULTS_AFTER_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vote_id ORDER BY lsn DESC) AS rn FROM ch) WHERE rn = 1
),
cur AS (
  SELECT DISTINCT vote_id, user_id, candidate_id, area_id, vote_time, is_valid FROM votes
  WHERE vote_id IS NOT NULL AND vote_id NOT IN (SELECT vote_id FROM latest)
  UNION ALL
  SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid FROM latest WHERE op IN ('c', 'u')
),
totals AS (SELECT candidate_id, count(*) AS total_votes FROM cur WHERE is_valid GROUP BY candidate_id)
SELECT c.candidate_id, c.name, t.total_votes, c.area_id,
       rank() OVER (ORDER BY t.total_votes DESC) AS candidate_rank
FROM totals t JOIN candidates c ON t.candidate_id = c.candidate_id
"""
