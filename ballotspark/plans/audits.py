"""Audit, ballot-listing, change-feed and dashboard jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotspark.functions import truncate_to_millisecond
from ballotspark.operators import ballots, changes, integrity, monitoring
from ballotspark.sources import schemas
from ballotspark.sources.tables import conform, cut_lineage, read_source, scratch_path, table_path, write_table

log = logging.getLogger(__name__)

SOURCE_TABLES = ("areas", "candidates", "users", "votes")


def _t(spark, source_dir, *names):
    return [read_source(spark, source_dir, n) for n in names]


def _tables(spark, source_dir, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}


# Ballot listings ---------------------------------------------------------

def valid_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.valid_votes(*_t(spark, source_dir, "votes"))


def invalid_votes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ballots already flagged invalid, with the fixed reason."""
    return ballots.invalid_votes(*_t(spark, source_dir, "votes"))


def run_invalid_votes_report(spark: SparkSession, source_dir: str, sink_path: str) -> DataFrame:
    """Append the invalid-ballot report to the analyzed_anomalies table; report and raise failures."""
    try:
        report = cut_lineage(conform(invalid_votes_report(spark, source_dir), schemas.ANALYZED_ANOMALIES))
        write_table(report, sink_path, mode="append")
        log.info("invalid-ballot report appended to %s", sink_path)
        return report
    except Exception:
        log.exception("invalid-ballot report failed")
        raise


def votes_with_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.votes_with_voters(*_t(spark, source_dir, "votes", "users"))


def vote_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.vote_features(*_t(spark, source_dir, "votes", "users"))


def first_vote_per_voter(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.first_vote_per_voter(*_t(spark, source_dir, "votes"))


def cross_area_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.cross_area_votes(*_t(spark, source_dir, "votes", "users"))


def off_hours_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.off_hours_votes(*_t(spark, source_dir, "votes"))


def invalid_vote_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.invalid_vote_reasons(*_t(spark, source_dir, "votes", "users"))


def registered_after_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.registered_after_vote(*_t(spark, source_dir, "votes", "users"))


def candidate_area_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.candidate_area_mismatch(*_t(spark, source_dir, "votes", "candidates"))


def non_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ballots.non_voters(*_t(spark, source_dir, "users", "votes"))


# Integrity ---------------------------------------------------------------

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_primary_keys(_tables(spark, source_dir))


def check_unique_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_unique_emails(*_t(spark, source_dir, "users"))


def check_repeat_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_repeat_voters(*_t(spark, source_dir, "votes"))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_tables(spark, source_dir))


def duplicate_vote_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.duplicate_vote_rows(*_t(spark, source_dir, "votes"))


def conflicting_vote_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.conflicting_vote_ids(*_t(spark, source_dir, "votes"))


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.duplicate_accounts(*_t(spark, source_dir, "users"))


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that break the declared types; coordinates are read in the file's own type, which may be wider."""
    tables = _tables(spark, source_dir, (*SOURCE_TABLES, "vote_changes"))
    tables["areas"] = spark.read.parquet(table_path(source_dir, "areas"))
    return integrity.conform_schema(tables)


def quarantine_bad_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined ballot rows with the first rule each breaks."""
    checked = integrity.quarantine_bad_votes(*_t(spark, source_dir, "votes", "users", "candidates", "areas"))
    return checked.where(F.col("reason").isNotNull())


def run_quarantine_bad_votes(spark: SparkSession, source_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write clean ballots to the typed votes table and quarantined ones with their reason."""
    checked = integrity.quarantine_bad_votes(*_t(spark, source_dir, "votes", "users", "candidates", "areas"))
    checked = cut_lineage(checked)
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), clean_path, mode="overwrite")
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_path, mode="overwrite")


class IntegrityError(ValueError):
    """Raised by a strict ingestion when source rows break a declared rule."""


def run_ingest(spark: SparkSession, source_dir: str, target_dir: str, strict: bool = False) -> DataFrame:
    """Read each source with its declared schema, enforce keys and limits, and write
    ``<target>/<table>.parquet`` (kept rows, timestamps at millisecond
    precision), so the target is itself a source folder, and
    ``<target>/quarantine/<table>.parquet`` (broken rows with their rule).  A
    rerun replaces both.  Returns the per-table counts.  With ``strict`` the
    job raises :class:`IntegrityError` before writing anything when a row
    breaks a rule, as the database's constraints would.
    """
    stats = []
    for table in SOURCE_TABLES:
        source = read_source(spark, source_dir, table)
        classified = cut_lineage(integrity.classify_source(source, table))
        if strict:
            broken = classified.where(F.col("rule").isNotNull()).groupBy("rule").count().collect()
            if broken:
                raise IntegrityError(f"{table}: " + ", ".join(f"{r['count']} rows break {r['rule']}" for r in broken))
        cols = [f.name for f in schemas.SOURCES[table].fields]
        typed = [
            truncate_to_millisecond(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp_ntz"
            else F.col(f.name)
            for f in schemas.SOURCES[table].fields
        ]
        write_table(classified.where(F.col("rule").isNull()).select(*typed), table_path(target_dir, table),
                    mode="overwrite")
        write_table(classified.where(F.col("rule").isNotNull()).select(*cols, "rule"),
                    table_path(f"{target_dir}/quarantine", table), mode="overwrite")
        stats.append(integrity.ingest_counts(classified, table))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def ingest_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingestion into a fresh folder under the shared folder; return the counts."""
    target = scratch_path(spark, "ingest", unique=True)
    return run_ingest(spark, source_dir, target)


# Change feed ---------------------------------------------------------------

def apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.apply_changes(*_t(spark, source_dir, "votes", "vote_changes"))


def run_apply_changes(spark: SparkSession, source_dir: str, current_path: str) -> DataFrame:
    """Write the merged ballots as the new current votes table (a rerun gives the same table)."""
    merged = apply_changes(spark, source_dir)
    write_table(merged, current_path, mode="overwrite")
    return spark.read.schema(schemas.VOTES).parquet(current_path)


SNAPSHOT_DEFAULT = dt.datetime(2026, 11, 6)


def snapshot_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = SNAPSHOT_DEFAULT) -> DataFrame:
    return changes.snapshot_as_of(*_t(spark, source_dir, "votes", "vote_changes"), as_of)


def invalid_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.invalid_changes(*_t(spark, source_dir, "votes", "vote_changes"))


def run_invalid_changes(spark: SparkSession, source_dir: str, applied_path: str, quarantine_path: str) -> None:
    """Write unusable change records apart from the ones that can be applied."""
    votes, feed = _t(spark, source_dir, "votes", "vote_changes")
    bad = changes.invalid_changes(votes, feed)
    write_table(bad, quarantine_path, mode="overwrite")
    good = changes.distinct_changes(feed).join(bad.select("lsn"), "lsn", "left_anti")
    write_table(good, applied_path, mode="overwrite")


def compact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.compact_changes(*_t(spark, source_dir, "vote_changes"))


def run_compact_changes(spark: SparkSession, source_dir: str, log_path: str) -> None:
    """Replace the compacted change-log table."""
    write_table(compact_changes(spark, source_dir), log_path, mode="overwrite")


def orphan_change_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.orphan_change_rate(*_t(spark, source_dir, "votes", "vote_changes"))


def validity_flips(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.validity_flips(*_t(spark, source_dir, "votes", "vote_changes"))


# Dashboards ----------------------------------------------------------------

def area_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.area_summary(*_t(spark, source_dir, "votes", "areas"))


def run_area_summary(spark: SparkSession, source_dir: str, summary_path: str) -> DataFrame:
    """Overwrite the dashboard summary table."""
    write_table(area_summary(spark, source_dir), summary_path, mode="overwrite")
    return spark.read.parquet(summary_path)


def invalid_rate_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.invalid_rate_by_area(*_t(spark, source_dir, "votes"))


def turnout_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.turnout_by_area(*_t(spark, source_dir, "users", "votes", "areas"))


def turnout_by_registration_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.turnout_by_registration_year(*_t(spark, source_dir, "users", "votes"))


def votes_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.votes_per_hour(*_t(spark, source_dir, "votes"))


def cumulative_turnout_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.cumulative_turnout_curve(*_t(spark, source_dir, "votes"))


def vote_distance_km(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.vote_distance_km(*_t(spark, source_dir, "votes", "users", "areas"))


def vote_rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.vote_rate_anomalies(*_t(spark, source_dir, "votes"))


def approx_distinct_voters_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.approx_distinct_voters_by_area(*_t(spark, source_dir, "votes"))


def approx_vote_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.approx_vote_time_quantiles(*_t(spark, source_dir, "votes"))


def approx_top_candidates(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return monitoring.approx_top_candidates(*_t(spark, source_dir, "votes"), k=k)


def run_partition_votes_by_day(spark: SparkSession, source_dir: str, table_path: str) -> DataFrame:
    """Rewrite ballots partitioned by vote_date (NULL times in the NULL partition); replaces the table."""
    votes = read_source(spark, source_dir, "votes")
    dated = votes.withColumn("vote_date", F.to_date("vote_time"))
    write_table(dated, table_path, mode="overwrite", partition_by=["vote_date"])
    return read_partitioned_votes(spark, table_path)


def read_partitioned_votes(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType([*schemas.VOTES.fields, T.StructField("vote_date", T.DateType())])
    return spark.read.schema(schema).parquet(table_path)


def partition_votes_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_partition_votes_by_day(spark, source_dir, scratch_path(spark, "votes_by_day", unique=True))
