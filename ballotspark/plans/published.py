"""Jobs that write their tables: each runs into fresh tables under the shared folder and
returns the written table, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotspark.operators import integrity
from ballotspark.plans import audits, outliers, results
from ballotspark.sources import schemas
from ballotspark.sources.tables import read_source, scratch_path


def election_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the ranked tally to the results table."""
    path = scratch_path(spark, "results", unique=True)
    results.run_election_results(spark, source_dir, path)
    return spark.read.schema(schemas.RESULTS).parquet(path)


def invalid_votes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append ballots flagged invalid to the analyzed_anomalies table."""
    path = scratch_path(spark, "analyzed_anomalies", unique=True)
    audits.run_invalid_votes_report(spark, source_dir, path)
    return spark.read.schema(schemas.ANALYZED_ANOMALIES).parquet(path)


def detect_vote_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save the outlier model and append flagged ballots to the detected_anomalies table."""
    root = scratch_path(spark, "vote_outliers", unique=True)
    outliers.run_detect_vote_outliers(spark, source_dir, f"{root}/model", f"{root}/detected_anomalies")
    return spark.read.schema(schemas.DETECTED_ANOMALIES).parquet(f"{root}/detected_anomalies")


def area_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the dashboard's summary table."""
    return audits.run_area_summary(spark, source_dir, scratch_path(spark, "area_summary", unique=True))


def apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged ballots as the new current votes table."""
    return audits.run_apply_changes(spark, source_dir, scratch_path(spark, "current_votes", unique=True))


def compact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the compacted change log."""
    path = scratch_path(spark, "compacted_changes", unique=True)
    audits.run_compact_changes(spark, source_dir, path)
    return spark.read.parquet(path)


def invalid_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write unusable changes apart from those that can be applied; return the unusable ones."""
    root = scratch_path(spark, "checked_changes", unique=True)
    audits.run_invalid_changes(spark, source_dir, f"{root}/applied", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def quarantine_bad_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean ballots and quarantined ones with their reason; return the quarantined ones."""
    root = scratch_path(spark, "checked_votes", unique=True)
    audits.run_quarantine_bad_votes(spark, source_dir, f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def check_output_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the results, invalid-ballot and outlier tables, then list their values that no source row has."""
    tables = {name: read_source(spark, source_dir, name) for name in ("votes", "candidates", "areas")}
    tables["results"] = election_results(spark, source_dir)
    tables["analyzed_anomalies"] = invalid_votes_report(spark, source_dir)
    tables["detected_anomalies"] = detect_vote_outliers(spark, source_dir)
    return integrity.check_foreign_keys(tables, integrity.OUTPUT_REFERENCES)
