"""Per-ballot selections and the ballot-to-voter join.

``voters`` collapses the voter roll to one row per user_id (rows sharing an id
are copies); it plans as an aggregate with a map-side partial step, so a hot
id is reduced before the shuffle.  The ballot-to-voter join is a shuffle join
of two large tables on user_id.  It reads the collapsed roll from a stored table
(``voter_roll``), because adaptive execution splits the ballots of a very
frequent voter only where nothing but the join follows the shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.functions import epoch_seconds, is_off_hours
from ballotspark.sources.schemas import VOTE_COLUMNS
from ballotspark.sources.tables import stored

INVALID_REASON = "Flagged as an invalid vote"


def voters(users: DataFrame) -> DataFrame:
    """One row per user_id with the home area: user_id, area_id."""
    return users.select("user_id", "area_id").where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])


def voter_roll(users: DataFrame, column: str = "area_id") -> DataFrame:
    """One row per user_id with one more column, stored so that joins with ballots can split hot voters."""
    roll = users.select("user_id", column).where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
    return stored(roll, "voter_roll")


def valid_votes(votes: DataFrame) -> DataFrame:
    """Ballots whose validity flag is true (NULL flags are not valid)."""
    return votes.where(F.col("is_valid") == F.lit(True)).select(*VOTE_COLUMNS)


REPEAT_VOTERS_SQL = """
SELECT DISTINCT * FROM votes WHERE vote_id IS NOT NULL AND user_id IN (
  SELECT user_id FROM votes WHERE vote_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT vote_id) > 1)
"""


VALID_VOTES_SQL = "SELECT * FROM votes WHERE is_valid"


def invalid_votes(votes: DataFrame, reason: str = INVALID_REASON) -> DataFrame:
    """Ballots already flagged invalid, with a constant reason; nothing is detected here."""
    return votes.where(F.col("is_valid") == F.lit(False)).select(*VOTE_COLUMNS, F.lit(reason).alias("reason"))


INVALID_VOTES_REPORT_SQL = "SELECT *, 'Flagged as an invalid vote' AS reason FROM votes WHERE NOT is_valid"


def votes_with_voters(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Attach each ballot to its voter's home area; unknown and NULL voters drop out."""
    home = voter_roll(users).withColumnRenamed("area_id", "user_area_id")
    return votes.join(home, "user_id", "inner").select(
        "vote_id", "user_id", "candidate_id", F.col("area_id").alias("vote_area_id"),
        "vote_time", "is_valid", "user_area_id",
    )


VOTES_WITH_VOTERS_SQL = """
SELECT v.vote_id, v.user_id, v.candidate_id, v.area_id AS vote_area_id, v.vote_time, v.is_valid,
       u.area_id AS user_area_id
FROM votes v JOIN (SELECT DISTINCT user_id, area_id FROM users) u ON v.user_id = u.user_id
"""


FEATURE_COLUMNS = ["vote_area_id", "user_area_id", "vote_time"]


def vote_features(votes: DataFrame, users: DataFrame) -> DataFrame:
    """The outlier model's features per joined ballot: ballot area, home area and vote
    time in floored epoch seconds.  NULL inputs give NULL features; rows are kept."""
    return votes_with_voters(votes, users).select(
        "vote_id", "user_id", "vote_area_id", "user_area_id", epoch_seconds("vote_time").alias("vote_time"),
    )


VOTE_FEATURES_SQL = """
SELECT v.vote_id, v.user_id, v.area_id AS vote_area_id, u.area_id AS user_area_id,
       CAST(floor(epoch_us(v.vote_time) / 1000000) AS BIGINT) AS vote_time
FROM votes v JOIN (SELECT DISTINCT user_id, area_id FROM users) u ON v.user_id = u.user_id
"""


def model_rows(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Joined ballots with all three features present, plus the flag: the rows the
    outlier model is fitted on and scores."""
    joined = votes_with_voters(votes, users)
    return joined.select(
        "vote_id", "user_id", "is_valid", "vote_area_id", "user_area_id",
        epoch_seconds("vote_time").alias("vote_time"),
    ).where(F.col("vote_area_id").isNotNull() & F.col("user_area_id").isNotNull() & F.col("vote_time").isNotNull())


def first_vote_per_voter(votes: DataFrame) -> DataFrame:
    """Each voter's first ballot: earliest time, then smallest vote_id, then false < true < NULL
    flag, then smallest candidate and area (NULL last).

    A per-user minimum over a struct ordered by those keys keeps one row of
    state per voter, so a voter with millions of ballots is no harder than one.
    """
    flag_order = F.when(F.col("is_valid") == F.lit(False), 0).when(F.col("is_valid") == F.lit(True), 1).otherwise(2)
    key = F.struct(
        F.col("vote_time"), F.col("vote_id"), flag_order.alias("f"),
        F.col("candidate_id").isNull().alias("cn"), F.col("candidate_id"),
        F.col("area_id").isNull().alias("an"), F.col("area_id"),
        F.col("is_valid"),
    )
    return (
        votes.where(F.col("user_id").isNotNull() & F.col("vote_id").isNotNull() & F.col("vote_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min(key).alias("k"))
        .select(
            F.col("k.vote_id").alias("vote_id"), "user_id", F.col("k.candidate_id").alias("candidate_id"),
            F.col("k.area_id").alias("area_id"), F.col("k.vote_time").alias("vote_time"),
            F.col("k.is_valid").alias("is_valid"),
        )
    )


FIRST_VOTE_PER_VOTER_SQL = """
SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY vote_time, vote_id,
             CASE WHEN is_valid = false THEN 0 WHEN is_valid THEN 1 ELSE 2 END,
             candidate_id NULLS LAST, area_id NULLS LAST) AS rn
  FROM votes WHERE user_id IS NOT NULL AND vote_id IS NOT NULL AND vote_time IS NOT NULL
) WHERE rn = 1
"""


def cross_area_votes(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Ballots cast outside the voter's home area (both areas known), whatever the flag."""
    return votes_with_voters(votes, users).where(
        F.col("vote_area_id").isNotNull() & F.col("user_area_id").isNotNull()
        & (F.col("vote_area_id") != F.col("user_area_id"))
    ).select("vote_id", "user_id", "vote_area_id", "user_area_id", "is_valid")


CROSS_AREA_VOTES_SQL = """
SELECT v.vote_id, v.user_id, v.area_id AS vote_area_id, u.area_id AS user_area_id, v.is_valid
FROM votes v JOIN (SELECT DISTINCT user_id, area_id FROM users) u ON v.user_id = u.user_id
WHERE v.area_id <> u.area_id
"""


def off_hours_votes(votes: DataFrame) -> DataFrame:
    """Ballots cast in [02:00, 05:00) UTC, whatever the flag."""
    return votes.where(is_off_hours("vote_time")).select(*VOTE_COLUMNS)


OFF_HOURS_VOTES_SQL = """
SELECT * FROM votes
WHERE vote_time IS NOT NULL AND hour(vote_time) >= 2 AND hour(vote_time) < 5
"""


def invalid_vote_reasons(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Explain each invalid ballot: wrong area, off-hours time, both, neither, or no voter."""
    home = voter_roll(users).select("user_id", F.col("area_id").alias("home_area_id"), F.lit(True).alias("known"))
    flagged = votes.where(F.col("is_valid") == F.lit(False))
    joined = flagged.join(home, "user_id", "left")
    wrong_area = (
        F.col("area_id").isNotNull() & F.col("home_area_id").isNotNull() & (F.col("area_id") != F.col("home_area_id"))
    )
    off = F.coalesce(is_off_hours("vote_time"), F.lit(False))
    reason = (
        F.when(F.col("known").isNull(), "no_voter")
        .when(wrong_area & off, "wrong_area_and_time")
        .when(wrong_area, "wrong_area")
        .when(off, "off_hours")
        .otherwise("unexplained")
    )
    return joined.select("vote_id", "user_id", reason.alias("reason"))


INVALID_VOTE_REASONS_SQL = """
WITH u AS (SELECT DISTINCT user_id, area_id FROM users),
j AS (
  SELECT v.vote_id, v.user_id, v.area_id, v.vote_time, u.user_id AS known, u.area_id AS home
  FROM votes v LEFT JOIN u ON v.user_id = u.user_id WHERE v.is_valid = false
)
SELECT vote_id, user_id,
  CASE WHEN known IS NULL THEN 'no_voter'
       WHEN coalesce(area_id <> home, false) AND coalesce(hour(vote_time) BETWEEN 2 AND 4, false) THEN 'wrong_area_and_time'
       WHEN coalesce(area_id <> home, false) THEN 'wrong_area'
       WHEN coalesce(hour(vote_time) BETWEEN 2 AND 4, false) THEN 'off_hours'
       ELSE 'unexplained' END AS reason
FROM j
"""


def registered_after_vote(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct ballots whose voter registered strictly after the ballot was cast."""
    reg = voter_roll(users, "created_at")
    return (
        votes.select("vote_id", "user_id", "vote_time")
        .join(reg, "user_id", "inner")
        .where(F.col("created_at") > F.col("vote_time"))
        .select("vote_id", "user_id", "vote_time", "created_at")
        .dropDuplicates()
    )


REGISTERED_AFTER_VOTE_SQL = """
SELECT DISTINCT v.vote_id, v.user_id, v.vote_time, u.created_at
FROM votes v JOIN (SELECT DISTINCT user_id, created_at FROM users) u ON v.user_id = u.user_id
WHERE u.created_at > v.vote_time
"""


def candidate_area_mismatch(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ballots cast in one area for a candidate standing in another (both areas known).

    ``candidates`` is a fixed-size dimension; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    cands = candidates.select("candidate_id", F.col("area_id").alias("candidate_area_id"))
    return (
        votes.join(cands, "candidate_id", "inner")
        .where(F.col("area_id").isNotNull() & F.col("candidate_area_id").isNotNull()
               & (F.col("area_id") != F.col("candidate_area_id")))
        .select("vote_id", "candidate_id", F.col("area_id").alias("vote_area_id"), "candidate_area_id", "is_valid")
    )


CANDIDATE_AREA_MISMATCH_SQL = """
SELECT v.vote_id, v.candidate_id, v.area_id AS vote_area_id, c.area_id AS candidate_area_id, v.is_valid
FROM votes v JOIN candidates c ON v.candidate_id = c.candidate_id
WHERE v.area_id <> c.area_id
"""


def non_voters(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Registered voters whose exact user_id is on no ballot (anti join)."""
    cast = votes.select("user_id").where(F.col("user_id").isNotNull())
    return voters(users).join(cast, "user_id", "left_anti").select("user_id", "area_id")


NON_VOTERS_SQL = """
SELECT DISTINCT user_id, area_id FROM users u
WHERE NOT EXISTS (SELECT 1 FROM votes v WHERE v.user_id = u.user_id)
"""
