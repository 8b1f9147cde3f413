"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files ballotspark.zip \
        ballotspark/cli.py night SOURCE OUTPUT

or ``python -m ballotspark.cli <job> SOURCE OUTPUT`` with a local session.  Jobs:

- ``night``: ingest, results, invalid-ballot report, outliers and area summary (OUTPUT is a folder)
- ``results``: append the ranked tally to OUTPUT
- ``invalid-votes``: append the invalid-ballot report to OUTPUT
- ``outliers``: fit and save the model to OUTPUT/model, append flagged ballots to OUTPUT/detected_anomalies
- ``ingest``: typed copies and quarantine under OUTPUT (``--strict`` raises on broken rows)
- ``area-summary``: overwrite the dashboard summary at OUTPUT
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from ballotspark.plans import audits, night, outliers, results

JOBS = ("night", "results", "invalid-votes", "outliers", "ingest", "area-summary")


def run(job: str, spark: SparkSession, source: str, output: str, strict: bool = False):
    if job == "night":
        return night.run_election_night(spark, source, output)
    if job == "results":
        return results.run_election_results(spark, source, output)
    if job == "invalid-votes":
        return audits.run_invalid_votes_report(spark, source, output)
    if job == "outliers":
        return outliers.run_detect_vote_outliers(spark, source, f"{output}/model", f"{output}/detected_anomalies")
    if job == "ingest":
        return audits.run_ingest(spark, source, output, strict=strict)
    if job == "area-summary":
        return audits.run_area_summary(spark, source, output)
    raise ValueError(f"unknown job {job!r}; choose one of {', '.join(JOBS)}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ballotspark", description="Run an election analytics batch job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source", help="folder holding areas, candidates, users, votes (and vote_changes) as Parquet")
    parser.add_argument("output", help="sink path or folder for the job's output")
    parser.add_argument("--strict", action="store_true", help="ingest: raise when a row breaks a declared rule")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the cluster names none")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    builder = SparkSession.builder.appName(f"ballotspark-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    outcome = run(args.job, spark, args.source, args.output, strict=args.strict)
    outcome.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
