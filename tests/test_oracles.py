"""Every query with reference SQL returns exactly what DuckDB returns on the same tables.

Runs over sf0.01 and over the dirty copy of the tables (NULLs, repeated rows,
repeated keys) when it is present.
"""

import os

import pytest

from ballotspark.operators import ballots, changes, conduct, history, integrity, monitoring, races, tally
from ballotspark.plans import audits, results, reviews
from ballotspark.streaming import jobs as streams
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (results.election_results, tally.ELECTION_RESULTS_SQL),
    (results.election_results_sql, tally.ELECTION_RESULTS_SQL),
    (results.candidate_totals, tally.CANDIDATE_TOTALS_SQL),
    (results.top_candidates, tally.TOP_CANDIDATES_SQL),
    (results.certified_results, tally.CERTIFIED_RESULTS_SQL),
    (results.area_winners, tally.AREA_WINNERS_SQL),
    (results.candidate_vote_share, tally.CANDIDATE_VOTE_SHARE_SQL),
    (results.area_margins, tally.AREA_MARGINS_SQL),
    (results.results_rollup, tally.RESULTS_ROLLUP_SQL),
    (results.candidate_daily_totals, tally.CANDIDATE_DAILY_TOTALS_SQL),
    (results.incremental_results, tally.INCREMENTAL_RESULTS_SQL),
    (audits.valid_votes, ballots.VALID_VOTES_SQL),
    (audits.invalid_votes_report, ballots.INVALID_VOTES_REPORT_SQL),
    (audits.votes_with_voters, ballots.VOTES_WITH_VOTERS_SQL),
    (audits.vote_features, ballots.VOTE_FEATURES_SQL),
    (audits.first_vote_per_voter, ballots.FIRST_VOTE_PER_VOTER_SQL),
    (audits.cross_area_votes, ballots.CROSS_AREA_VOTES_SQL),
    (audits.off_hours_votes, ballots.OFF_HOURS_VOTES_SQL),
    (audits.invalid_vote_reasons, ballots.INVALID_VOTE_REASONS_SQL),
    (audits.registered_after_vote, ballots.REGISTERED_AFTER_VOTE_SQL),
    (audits.candidate_area_mismatch, ballots.CANDIDATE_AREA_MISMATCH_SQL),
    (audits.non_voters, ballots.NON_VOTERS_SQL),
    (audits.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    (audits.check_unique_emails, integrity.CHECK_UNIQUE_EMAILS_SQL),
    (audits.check_repeat_voters, integrity.CHECK_REPEAT_VOTERS_SQL),
    (audits.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (audits.duplicate_vote_rows, integrity.DUPLICATE_VOTE_ROWS_SQL),
    (audits.conflicting_vote_ids, integrity.CONFLICTING_VOTE_IDS_SQL),
    (audits.duplicate_accounts, integrity.DUPLICATE_ACCOUNTS_SQL),
    (audits.conform_schema, integrity.CONFORM_SCHEMA_SQL),
    (audits.quarantine_bad_votes, integrity.QUARANTINE_BAD_VOTES_SQL),
    (audits.ingest_source_tables, integrity.INGEST_COUNTS_SQL),
    (audits.apply_changes, changes.APPLY_CHANGES_SQL),
    (audits.snapshot_as_of, changes.SNAPSHOT_AS_OF_SQL),
    (audits.invalid_changes, changes.INVALID_CHANGES_SQL),
    (audits.compact_changes, changes.COMPACT_CHANGES_SQL),
    (audits.orphan_change_rate, changes.ORPHAN_CHANGE_RATE_SQL),
    (audits.validity_flips, changes.VALIDITY_FLIPS_SQL),
    (audits.area_summary, monitoring.AREA_SUMMARY_SQL),
    (audits.invalid_rate_by_area, monitoring.INVALID_RATE_BY_AREA_SQL),
    (audits.turnout_by_area, monitoring.TURNOUT_BY_AREA_SQL),
    (audits.turnout_by_registration_year, monitoring.TURNOUT_BY_REGISTRATION_YEAR_SQL),
    (audits.votes_per_hour, monitoring.VOTES_PER_HOUR_SQL),
    (audits.cumulative_turnout_curve, monitoring.CUMULATIVE_TURNOUT_CURVE_SQL),
    (audits.vote_distance_km, monitoring.VOTE_DISTANCE_KM_SQL),
    (audits.vote_rate_anomalies, monitoring.VOTE_RATE_ANOMALIES_SQL),
    (results.results_after_changes, tally.RESULTS_AFTER_CHANGES_SQL),
    (reviews.ballot_history, history.BALLOT_HISTORY_SQL),
    (reviews.canvass_reconciliation, history.CANVASS_RECONCILIATION_SQL),
    (reviews.lead_changes, races.LEAD_CHANGES_SQL),
    (streams.stream_rate_alerts, monitoring.RATE_ALERTS_SQL),
    (reviews.contested_races, races.CONTESTED_RACES_SQL),
    (reviews.impossible_travel, conduct.IMPOSSIBLE_TRAVEL_SQL),
    (reviews.multi_account_voters, conduct.MULTI_ACCOUNT_VOTERS_SQL),
    (streams.stream_results, tally.ELECTION_RESULTS_SQL),
    (streams.stream_invalid_votes, ballots.INVALID_VOTES_REPORT_SQL),
    (streams.stream_apply_changes, changes.APPLY_CHANGES_SQL),
    (streams.stream_repeat_voters, ballots.REPEAT_VOTERS_SQL),
    (streams.stream_area_summary, monitoring.AREA_SUMMARY_SQL),
    (streams.stream_vote_rates, monitoring.VOTE_RATE_ANOMALIES_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    assert_same(query(spark, path), sql, path)


TIME_CASES = [
    (results.candidate_daily_totals, tally.CANDIDATE_DAILY_TOTALS_SQL),
    (audits.votes_per_hour, monitoring.VOTES_PER_HOUR_SQL),
    (audits.vote_features, ballots.VOTE_FEATURES_SQL),
    (audits.off_hours_votes, ballots.OFF_HOURS_VOTES_SQL),
    (audits.snapshot_as_of, changes.SNAPSHOT_AS_OF_SQL),
]


@pytest.mark.parametrize("query,sql", TIME_CASES, ids=[q.__name__ for q, _ in TIME_CASES])
def test_results_do_not_depend_on_session_time_zone(spark, query, sql):
    path = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(query(spark, path), sql, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
