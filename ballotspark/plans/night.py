"""The election-night batch: every main job over one input folder, in order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.plans import audits, outliers, results
from ballotspark.sources.tables import scratch_path

log = logging.getLogger(__name__)



def run_election_night(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Ingest and type the sources, then rank results, report invalid ballots, detect
    outliers and refresh the area summary, all reading the ingested tables.

    Output folders under ``output_dir``: ``typed`` (a source folder of the
    kept rows, with ``typed/quarantine``), ``results``, ``analyzed_anomalies``,
    ``model``, ``detected_anomalies`` and ``area_summary``.  Returns one row
    per step with the number of rows it wrote.  Any failure is logged and
    raised; later steps do not run.
    """
    typed = f"{output_dir}/typed"
    report = []
    try:
        counts = audits.run_ingest(spark, source_dir, typed)
        report.append(("ingest", counts.agg(F.sum("rows_written")).first()[0]))
        report.append(("results", results.run_election_results(spark, typed, f"{output_dir}/results").count()))
        report.append(("invalid_votes", audits.run_invalid_votes_report(
            spark, typed, f"{output_dir}/analyzed_anomalies").count()))
        report.append(("outliers", outliers.run_detect_vote_outliers(
            spark, typed, f"{output_dir}/model", f"{output_dir}/detected_anomalies").count()))
        report.append(("area_summary", audits.run_area_summary(
            spark, typed, f"{output_dir}/area_summary").count()))
    except Exception:
        log.exception("election-night batch failed after steps %s", [r[0] for r in report])
        raise
    return spark.createDataFrame(report, "step string, rows_written long")


def election_night_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_election_night(spark, source_dir, scratch_path(spark, "election_night", unique=True))
