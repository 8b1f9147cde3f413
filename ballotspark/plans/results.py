"""Result jobs: the ranked tally, area races, roll-ups and incremental totals."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.operators import changes as ch
from ballotspark.operators import tally
from ballotspark.sources import schemas
from ballotspark.sources.tables import conform, cut_lineage, read_source, register_sources, scratch_path, write_table

log = logging.getLogger(__name__)

# Ballots cast before this instant form the stored totals in the incremental job.
ELECTION_DAY = dt.datetime(2026, 11, 3)


def _vc(spark, source_dir):
    return read_source(spark, source_dir, "votes"), read_source(spark, source_dir, "candidates")


def election_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked tally of valid ballots over all candidates."""
    return tally.election_results(*_vc(spark, source_dir))


def run_election_results(spark: SparkSession, source_dir: str, results_path: str) -> DataFrame:
    """Compute the ranked tally and append it to the results table; report and raise failures."""
    try:
        result = cut_lineage(conform(election_results(spark, source_dir), schemas.RESULTS))
        write_table(result, results_path, mode="append")
        log.info("results appended to %s", results_path)
        return result
    except Exception:
        log.exception("results job failed")
        raise


# The ranked tally in Spark SQL, over the views registered by ``register_sources``.
ELECTION_RESULTS_SPARK_SQL = """
WITH tally AS (
  SELECT candidate_id, count(*) AS total_votes
  FROM votes
  WHERE is_valid AND vote_id IS NOT NULL AND candidate_id IS NOT NULL
  GROUP BY candidate_id
)
SELECT candidate_id, name, total_votes, area_id,
       CAST(rank() OVER (ORDER BY total_votes DESC) AS BIGINT) AS candidate_rank
FROM tally JOIN candidates USING (candidate_id)
"""


def election_results_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ranked tally written as SQL over typed views; ballots are
    counted per candidate before candidates are joined and ranked."""
    register_sources(spark, source_dir, ("votes", "candidates"))
    return spark.sql(ELECTION_RESULTS_SPARK_SQL)


def candidate_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return tally.candidate_totals(*_vc(spark, source_dir))


def top_candidates(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return tally.top_candidates(*_vc(spark, source_dir), k=k)


def certified_results(spark: SparkSession, source_dir: str) -> DataFrame:
    votes, candidates = _vc(spark, source_dir)
    return tally.certified_results(votes, read_source(spark, source_dir, "users"), candidates)


def area_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    return tally.area_winners(*_vc(spark, source_dir))


def candidate_vote_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return tally.candidate_vote_share(*_vc(spark, source_dir))


def area_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    return tally.area_margins(*_vc(spark, source_dir))


def results_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return tally.results_rollup(*_vc(spark, source_dir))


def candidate_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return tally.candidate_daily_totals(*_vc(spark, source_dir))


def results_after_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked results over the ballots as they stand after all recorded changes."""
    votes, candidates = _vc(spark, source_dir)
    current = ch.apply_changes(votes, read_source(spark, source_dir, "vote_changes"))
    return tally.election_results(current, candidates)


def fold_batch(batch_votes: DataFrame, candidates: DataFrame, totals_path: str, batch_id: str) -> None:
    """Merge one batch's per-candidate counts into the stored totals table.

    The table holds counts per batch in a ``batch_id`` partition; writing a
    batch replaces only its own partition, so re-applying a batch can never
    count it twice, and current totals add up counts, never ballots.
    """
    counts = (
        tally.counts_by_candidate(batch_votes)
        .join(candidates.select("candidate_id"), "candidate_id", "left_semi")
        .withColumn("batch_id", F.lit(batch_id))
    )
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(totals_path))


def stored_totals(spark: SparkSession, totals_path: str, candidates: DataFrame) -> DataFrame:
    """Current per-candidate totals from the stored per-batch counts."""
    per_batch = spark.read.parquet(totals_path)
    totals = per_batch.groupBy("candidate_id").agg(F.sum("total_votes").cast("long").alias("total_votes"))
    return tally.with_candidate(totals, candidates)


def incremental_results(spark: SparkSession, source_dir: str, cutoff: dt.datetime = ELECTION_DAY) -> DataFrame:
    """Totals kept for ballots before ``cutoff``, then the later batch folded in (twice, to show
    that re-applying a batch changes nothing)."""
    votes, candidates = _vc(spark, source_dir)
    bound = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    path = scratch_path(spark, "incremental_results", unique=True)
    fold_batch(votes.where(F.col("vote_time") < bound), candidates, path, "before")
    after = votes.where(F.col("vote_time") >= bound)
    fold_batch(after, candidates, path, "after")
    fold_batch(after, candidates, path, "after")
    return stored_totals(spark, path, candidates)
