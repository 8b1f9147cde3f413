"""What became of each ballot after election night: its versions, and the causes behind changed totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.operators.changes import UPSERT_OPS, distinct_changes, latest_changes, merge_latest
from ballotspark.operators.succession import with_next
from ballotspark.sources.schemas import VOTE_COLUMNS
from ballotspark.sources.tables import stored


def ballot_history(votes: DataFrame, changes: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every version of every ballot with the changes that began and ended it.

    The distinct snapshot rows are first versions (``from_lsn`` NULL); each insert or update adds one.  The
    ballot's next change ends a version, a delete included; ``to_lsn`` is NULL while there is none.  So the ballots
    as they stood after change L are the rows with from_lsn NULL or <= L and to_lsn NULL or > L.
    Rows without a vote_id are left out.  ``ranges`` sets how many parts the changes are sorted into.
    """
    recorded = distinct_changes(changes).where(F.col("vote_id").isNotNull())
    later = (
        with_next(recorded, "vote_id", ["lsn"], ["lsn", "changed_at"], ranges)
        .where(F.col("op").isin(*UPSERT_OPS))
        .select(*VOTE_COLUMNS, F.col("lsn").alias("from_lsn"), F.col("next.lsn").alias("to_lsn"),
                F.col("changed_at").alias("valid_from"), F.col("next.changed_at").alias("valid_to"))
    )
    earliest = recorded.groupBy("vote_id").agg(F.min(F.struct("lsn", "changed_at")).alias("next"))
    first = (
        votes.where(F.col("vote_id").isNotNull()).select(*VOTE_COLUMNS).dropDuplicates()
        .join(earliest, "vote_id", "left")
        .select(*VOTE_COLUMNS, F.lit(None).cast("long").alias("from_lsn"), F.col("next.lsn").alias("to_lsn"),
                F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("next.changed_at").alias("valid_to"))
    )
    return first.unionByName(later)


BALLOT_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL),
steps AS (
  SELECT *, lead(lsn) OVER w AS to_lsn, lead(changed_at) OVER w AS valid_to FROM ch
  WINDOW w AS (PARTITION BY vote_id ORDER BY lsn)
),
earliest AS (SELECT vote_id, min(lsn) AS to_lsn, arg_min(changed_at, lsn) AS valid_to FROM ch GROUP BY vote_id)
SELECT v.vote_id, v.user_id, v.candidate_id, v.area_id, v.vote_time, v.is_valid,
       NULL AS from_lsn, e.to_lsn, NULL AS valid_from, e.valid_to
FROM (SELECT DISTINCT * FROM votes WHERE vote_id IS NOT NULL) v LEFT JOIN earliest e ON v.vote_id = e.vote_id
UNION ALL
SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid, lsn, to_lsn, changed_at, valid_to
FROM steps WHERE op IN ('c', 'u')
"""


def canvass_reconciliation(votes: DataFrame, changes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate, how the valid ballots counted on election night became the final ones.

    Night and final ballots are compared per vote_id and candidate, and every ballot too many or too few gets one
    cause, so that final_votes = night_votes - deleted - invalidated - moved - repeats + added + corrected.
    The highest-lsn change of a ballot decides; exact repeats of ballots without a change collapse in the final count.
    """
    latest = stored(latest_changes(changes), "latest_changes")

    def counted(ballots: DataFrame, name: str) -> DataFrame:
        found = ballots.where(F.col("is_valid") & F.col("vote_id").isNotNull()).join(candidates, "candidate_id", "left_semi")
        count = F.count(F.lit(1))
        return found.groupBy("vote_id", "candidate_id").agg(*[(count if name == n else F.lit(0).cast("long")).alias(n) for n in ("night", "final")])

    both = counted(votes, "night").unionByName(counted(merge_latest(votes, latest), "final"))
    both = both.groupBy("vote_id", "candidate_id").agg(F.sum("night").alias("night"), F.sum("final").alias("final"))
    last = latest.select("vote_id", "op", F.col("is_valid").alias("last_valid"), F.col("candidate_id").alias("last_candidate"))
    on_night = votes.select("vote_id").where(F.col("vote_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    cause = (
        F.when(F.col("final") > F.col("night"), F.when(F.col("known"), "corrected").otherwise("added"))
        .when(F.col("op") == "d", "deleted")
        .when(F.col("op").isNotNull() & ~F.coalesce("last_valid", F.lit(False)), "invalidated")
        .when(F.col("op").isNotNull() & ~F.coalesce(F.col("last_candidate") == F.col("candidate_id"), F.lit(False)), "moved")
        .otherwise("repeats")
    )
    explained = both.join(last, "vote_id", "left").join(on_night, "vote_id", "left").withColumn("cause", cause)
    surplus = lambda name: F.sum(F.when(F.col("cause") == name, F.abs(F.col("night") - F.col("final"))).otherwise(0)).alias(name)
    causes = ["deleted", "invalidated", "moved", "repeats", "added", "corrected"]
    totals = explained.groupBy("candidate_id").agg(F.sum("night").alias("night_votes"), *map(surplus, causes), F.sum("final").alias("final_votes"))
    return totals.join(candidates, "candidate_id").select("candidate_id", "name", "area_id", "night_votes", *causes, "final_votes")


CANVASS_RECONCILIATION_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL),
latest AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY lsn DESC) = 1),
state AS (
  SELECT DISTINCT * FROM votes WHERE vote_id IS NOT NULL AND vote_id NOT IN (SELECT vote_id FROM latest)
  UNION ALL SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid FROM latest WHERE op <> 'd'
),
counted AS (
  SELECT vote_id, candidate_id, 1 AS night, 0 AS final FROM votes WHERE is_valid AND vote_id IS NOT NULL
  UNION ALL SELECT vote_id, candidate_id, 0, 1 FROM state WHERE is_valid
),
diff AS (
  SELECT vote_id, candidate_id, sum(night) AS night, sum(final) AS final, sum(night) - sum(final) AS gone
  FROM counted WHERE candidate_id IN (SELECT candidate_id FROM candidates) GROUP BY ALL
),
tagged AS (
  SELECT d.*, CASE
    WHEN gone < 0 AND d.vote_id IN (SELECT vote_id FROM votes WHERE vote_id IS NOT NULL) THEN 'corrected'
    WHEN gone < 0 THEN 'added'
    WHEN l.op = 'd' THEN 'deleted'
    WHEN l.op IS NOT NULL AND l.is_valid IS NOT TRUE THEN 'invalidated'
    WHEN l.op IS NOT NULL AND l.candidate_id IS DISTINCT FROM d.candidate_id THEN 'moved'
    ELSE 'repeats' END AS cause
  FROM diff d LEFT JOIN latest l ON d.vote_id = l.vote_id
)
SELECT c.candidate_id, c.name, c.area_id, sum(night)::BIGINT,
  coalesce(sum(gone) FILTER (cause = 'deleted'), 0)::BIGINT, coalesce(sum(gone) FILTER (cause = 'invalidated'), 0)::BIGINT,
  coalesce(sum(gone) FILTER (cause = 'moved'), 0)::BIGINT, coalesce(sum(gone) FILTER (cause = 'repeats'), 0)::BIGINT,
  coalesce(-sum(gone) FILTER (cause = 'added'), 0)::BIGINT, coalesce(-sum(gone) FILTER (cause = 'corrected'), 0)::BIGINT,
  sum(final)::BIGINT
FROM tagged t JOIN candidates c ON t.candidate_id = c.candidate_id GROUP BY c.candidate_id, c.name, c.area_id
"""
