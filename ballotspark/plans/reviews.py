"""Jobs for the canvass after election night: ballot versions, changed totals, races and voters to look into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotspark.operators import conduct, history, races
from ballotspark.sources.tables import read_source, scratch_path, write_table


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, name) for name in names]


def run_ballot_history(spark: SparkSession, source_dir: str, sink_path: str) -> DataFrame:
    """Replace the history table with every version of every ballot; returns the written table."""
    versions = history.ballot_history(*_tables(spark, source_dir, "votes", "vote_changes"))
    write_table(versions, sink_path, mode="overwrite")
    return spark.read.schema(versions.schema).parquet(sink_path)


def ballot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ballots' versions to a fresh history table."""
    return run_ballot_history(spark, source_dir, scratch_path(spark, "ballot_history", unique=True))


def canvass_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.canvass_reconciliation(*_tables(spark, source_dir, "votes", "vote_changes", "candidates"))


def risk_limiting_audit(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return races.risk_limiting_audit(*_tables(spark, source_dir, "votes", "candidates"), seed=seed)


def contested_races(spark: SparkSession, source_dir: str) -> DataFrame:
    return races.contested_races(*_tables(spark, source_dir, "votes", "users", "candidates"))


def lead_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return races.lead_changes(*_tables(spark, source_dir, "votes", "candidates"))


def impossible_travel(spark: SparkSession, source_dir: str, max_speed: float = conduct.MAX_SPEED_KMH) -> DataFrame:
    return conduct.impossible_travel(*_tables(spark, source_dir, "votes", "users", "areas"), max_speed=max_speed)


def multi_account_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    return conduct.multi_account_voters(*_tables(spark, source_dir, "users", "votes"))
