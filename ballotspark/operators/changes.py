"""Applying the vote change feed (inserts, updates, deletes ordered by lsn).

The latest change per ballot is a per-vote_id maximum over a struct that
starts with lsn: one row of state per key, computed with a partial aggregate
before the shuffle, and indifferent to redelivered copies (a copy has the same
lsn and values) and to arrival order.  ``changed_at`` never decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.sources.schemas import VOTE_COLUMNS

CHANGE_COLUMNS = ["lsn", "op", "changed_at", *VOTE_COLUMNS]
UPSERT_OPS = ("c", "u")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Highest-lsn change per non-NULL vote_id, all change columns."""
    rest = [c for c in CHANGE_COLUMNS if c not in ("lsn", "vote_id")]
    return (
        changes.where(F.col("vote_id").isNotNull())
        .groupBy("vote_id")
        .agg(F.max(F.struct("lsn", *rest)).alias("c"))
        .select(F.col("c.lsn").alias("lsn"), F.col("c.op").alias("op"), F.col("c.changed_at").alias("changed_at"),
                "vote_id", *[F.col(f"c.{x}").alias(x) for x in VOTE_COLUMNS if x != "vote_id"])
    )


def merge_latest(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Ballots after applying the latest change per vote_id to a snapshot.

    Untouched snapshot rows survive an anti join, then exact repeats collapse;
    the anti join already hash-partitions by vote_id, so the de-duplication
    that follows needs no further shuffle.
    """
    untouched = (
        snapshot.where(F.col("vote_id").isNotNull())
        .join(latest.select("vote_id"), "vote_id", "left_anti")
        .select(*VOTE_COLUMNS)
        .dropDuplicates()
    )
    upserts = latest.where(F.col("op").isin(*UPSERT_OPS)).select(*VOTE_COLUMNS)
    return untouched.unionByName(upserts)


def apply_changes(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every ballot after all recorded changes."""
    return merge_latest(votes, latest_changes(changes))


def snapshot_as_of(votes: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """State of every ballot replaying only changes committed at or before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    bound = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return merge_latest(votes, latest_changes(changes.where(F.col("changed_at") <= bound)))


APPLY_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vote_id ORDER BY lsn DESC) AS rn FROM ch) WHERE rn = 1
)
SELECT DISTINCT vote_id, user_id, candidate_id, area_id, vote_time, is_valid FROM votes
WHERE vote_id IS NOT NULL AND vote_id NOT IN (SELECT vote_id FROM latest)
UNION ALL
SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid FROM latest WHERE op IN ('c', 'u')
"""

SNAPSHOT_AS_OF_SQL = APPLY_CHANGES_SQL.replace(
    "WHERE vote_id IS NOT NULL)",
    "WHERE vote_id IS NOT NULL AND changed_at <= TIMESTAMP '2026-11-06 00:00:00')",
    1,
)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per lsn (redelivered copies carry the same values)."""
    return changes.dropDuplicates(["lsn"])


def _known_ids(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """vote_ids present in the snapshot or inserted anywhere in the feed."""
    inserted = changes.where((F.col("op") == "c") & F.col("vote_id").isNotNull()).select("vote_id")
    return votes.select("vote_id").where(F.col("vote_id").isNotNull()).unionByName(inserted).distinct()


def invalid_changes(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """Change records that cannot be applied cleanly, with the first reason that applies."""
    ch = distinct_changes(changes).select("lsn", "op", "vote_id")
    known = _known_ids(votes, changes).withColumn("_known", F.lit(True))
    in_votes = votes.select("vote_id").where(F.col("vote_id").isNotNull()).distinct().withColumn("_snap", F.lit(True))
    tagged = ch.join(known, "vote_id", "left").join(in_votes, "vote_id", "left")
    reason = (
        F.when(F.col("vote_id").isNull(), "null_key")
        .when(~F.col("op").isin("c", "u", "d"), "unknown_op")
        .when(F.col("op").isin("u", "d") & F.col("_known").isNull(), "unknown_key")
        .when((F.col("op") == "c") & F.col("_snap").isNotNull(), "duplicate_insert")
    )
    return tagged.select("lsn", "op", "vote_id", reason.alias("reason")).where(F.col("reason").isNotNull())


INVALID_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT lsn, op, vote_id FROM vote_changes),
known AS (
  SELECT vote_id FROM votes WHERE vote_id IS NOT NULL
  UNION SELECT vote_id FROM vote_changes WHERE op = 'c' AND vote_id IS NOT NULL
),
r AS (
  SELECT lsn, op, vote_id,
    CASE WHEN vote_id IS NULL THEN 'null_key'
         WHEN op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
         WHEN op IN ('u', 'd') AND vote_id NOT IN (SELECT vote_id FROM known) THEN 'unknown_key'
         WHEN op = 'c' AND vote_id IN (SELECT vote_id FROM votes WHERE vote_id IS NOT NULL) THEN 'duplicate_insert'
    END AS reason
  FROM ch
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def compact_changes(changes: DataFrame) -> DataFrame:
    """Latest change per vote_id (deletes kept as tombstones) and its number of distinct lsns."""
    ch = changes.where(F.col("vote_id").isNotNull())
    counts = ch.groupBy("vote_id", "lsn").agg(F.lit(1).alias("_one")).groupBy("vote_id").agg(
        F.count(F.lit(1)).alias("changes")
    )
    return latest_changes(ch).join(counts, "vote_id").select(*CHANGE_COLUMNS, "changes")


COMPACT_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL)
SELECT lsn, op, changed_at, vote_id, user_id, candidate_id, area_id, vote_time, is_valid, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY vote_id ORDER BY lsn DESC) AS rn,
         count(*) OVER (PARTITION BY vote_id) AS changes
  FROM ch
) WHERE rn = 1
"""


def orphan_change_rate(votes: DataFrame, changes: DataFrame) -> DataFrame:
    """Per commit date: changes, orphaned updates/deletes, and their share."""
    ch = distinct_changes(changes).where(F.col("vote_id").isNotNull())
    known = _known_ids(votes, changes).withColumn("_known", F.lit(True))
    tagged = ch.join(known, "vote_id", "left")
    orphan = F.col("op").isin("u", "d") & F.col("_known").isNull()
    return (
        tagged.groupBy(F.to_date("changed_at").alias("change_date"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count(F.when(orphan, 1)).alias("orphaned"))
        .withColumn("orphan_share", F.col("orphaned") / F.col("changes"))
    )


ORPHAN_CHANGE_RATE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL),
known AS (
  SELECT vote_id FROM votes WHERE vote_id IS NOT NULL
  UNION SELECT vote_id FROM vote_changes WHERE op = 'c' AND vote_id IS NOT NULL
)
SELECT CAST(changed_at AS DATE) AS change_date, count(*) AS changes,
       count(*) FILTER (WHERE op IN ('u', 'd') AND vote_id NOT IN (SELECT vote_id FROM known)) AS orphaned,
       count(*) FILTER (WHERE op IN ('u', 'd') AND vote_id NOT IN (SELECT vote_id FROM known)) / count(*)
         AS orphan_share
FROM ch GROUP BY 1
"""


def validity_flips(votes: DataFrame, changes: DataFrame, span: int = 4096) -> DataFrame:
    """Ballots whose validity flag changed through recorded changes.

    A ballot's history is its snapshot flag (when all its votes rows agree),
    then the flags of its inserts and updates in lsn order, up to its first
    delete.  ``flips`` counts adjacent differing values once NULLs are skipped;
    first_valid and last_valid are the first and last non-NULL values, and
    last_lsn is the highest lsn among the ballot's changes.  One row per
    ballot with at least one flip.

    The ordered pass runs in two levels so that no task holds a whole history:
    flips inside each range of ``span`` consecutive lsn values of a ballot,
    then flips where one range meets the next, over one row per range.
    """
    ch = distinct_changes(changes).where(F.col("vote_id").isNotNull())
    first_delete = ch.where(F.col("op") == "d").groupBy("vote_id").agg(F.min("lsn").alias("_del"))
    from_changes = (
        ch.where(F.col("op").isin(*UPSERT_OPS))
        .join(first_delete, "vote_id", "left")
        .where(F.col("_del").isNull() | (F.col("lsn") < F.col("_del")))
        .select("vote_id", F.lit(1).alias("_kind"), "lsn", "is_valid")
    )
    snapshot = (
        votes.where(F.col("vote_id").isNotNull())
        .groupBy("vote_id")
        .agg(F.min("is_valid").alias("_lo"), F.max("is_valid").alias("_hi"),
             F.count("is_valid").alias("_nn"), F.count(F.lit(1)).alias("_n"))
        .where((F.col("_nn") == F.col("_n")) & (F.col("_lo") == F.col("_hi")))
        .select("vote_id", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("lsn"),
                F.col("_lo").alias("is_valid"))
    )
    history = from_changes.unionByName(snapshot).where(F.col("is_valid").isNotNull()).withColumn(
        "_bucket", F.when(F.col("_kind") == 1, F.floor(F.col("lsn") / F.lit(span))))
    # Level 1: flips inside each (ballot, lsn range); a range holds at most `span` changes.
    in_bucket = Window.partitionBy("vote_id", "_bucket").orderBy("_kind", "lsn")
    buckets = (
        history.withColumn("_prev", F.lag("is_valid").over(in_bucket))
        .groupBy("vote_id", "_bucket")
        .agg(
            F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("is_valid")), 1)).alias("_inner"),
            F.min(F.struct("_kind", "lsn", "is_valid")).alias("_first"),
            F.max(F.struct("_kind", "lsn", "is_valid")).alias("_last"),
        )
    )
    # Level 2: flips where one range ends and the next begins, over the ballot's ranges only
    # (the snapshot's NULL range sorts first).
    across = Window.partitionBy("vote_id").orderBy(F.col("_bucket").asc_nulls_first())
    per_ballot = (
        buckets.withColumn("_before", F.lag(F.col("_last.is_valid")).over(across))
        .groupBy("vote_id")
        .agg(
            (F.sum("_inner") + F.count(F.when(F.col("_before").isNotNull()
                                              & (F.col("_before") != F.col("_first.is_valid")), 1)))
            .cast("long").alias("flips"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
    )
    last_lsn = ch.groupBy("vote_id").agg(F.max("lsn").alias("last_lsn"))
    return (
        per_ballot.where(F.col("flips") >= 1)
        .join(last_lsn, "vote_id", "left")
        .select("vote_id", "flips", F.col("_first.is_valid").alias("first_valid"),
                F.col("_last.is_valid").alias("last_valid"), "last_lsn")
    )


VALIDITY_FLIPS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM vote_changes WHERE vote_id IS NOT NULL),
del AS (SELECT vote_id, min(lsn) AS d FROM ch WHERE op = 'd' GROUP BY vote_id),
snap AS (
  SELECT vote_id, min(is_valid) AS is_valid FROM votes WHERE vote_id IS NOT NULL GROUP BY vote_id
  HAVING count(is_valid) = count(*) AND min(is_valid) = max(is_valid)
),
hist AS (
  SELECT vote_id, 0 AS kind, CAST(NULL AS BIGINT) AS lsn, is_valid FROM snap
  UNION ALL
  SELECT c.vote_id, 1, c.lsn, c.is_valid FROM ch c LEFT JOIN del ON c.vote_id = del.vote_id
  WHERE c.op IN ('c', 'u') AND (del.d IS NULL OR c.lsn < del.d)
),
steps AS (
  SELECT *, lag(is_valid) OVER (PARTITION BY vote_id ORDER BY kind, lsn) AS prev,
         row_number() OVER (PARTITION BY vote_id ORDER BY kind, lsn) AS pos
  FROM hist WHERE is_valid IS NOT NULL
),
agg AS (
  SELECT vote_id, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> is_valid) AS flips,
         arg_min(is_valid, pos) AS first_valid, arg_max(is_valid, pos) AS last_valid
  FROM steps GROUP BY vote_id
)
SELECT a.vote_id, a.flips, a.first_valid, a.last_valid, (SELECT max(lsn) FROM ch WHERE ch.vote_id = a.vote_id) AS last_lsn
FROM agg a WHERE a.flips >= 1
"""
