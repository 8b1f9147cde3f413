"""The physical plans keep filters at the scan, aggregate before shuffling, and stay in the JVM."""

import contextlib
import io
import re

import pytest

from ballotspark.operators import integrity
from ballotspark.plans import audits, outliers, results, reviews


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def results_plan(spark, sf001):
    return plan_of(results.election_results(spark, sf001))


def test_validity_filter_reaches_the_scan(results_plan):
    assert "PushedFilters: [IsNotNull(is_valid), EqualTo(is_valid,true)" in results_plan


def test_only_needed_columns_are_read(results_plan):
    assert "ReadSchema: struct<vote_id:string,candidate_id:bigint,is_valid:boolean>" in results_plan


def test_partial_aggregation_before_exchange(results_plan):
    assert "partial_count" in results_plan


def test_no_python_in_the_tally_or_report(spark, sf001, results_plan):
    report = plan_of(audits.invalid_votes_report(spark, sf001))
    for p in (results_plan, report):
        assert "Python" not in p and "ArrowEval" not in p


def test_invalid_report_is_a_single_narrow_stage(spark, sf001):
    report = plan_of(audits.invalid_votes_report(spark, sf001))
    assert "Exchange" not in report
    assert "PushedFilters: [IsNotNull(is_valid), Not(EqualTo(is_valid,true))]" in report


def test_forest_scoring_is_arrow_batched(spark, sf0001):
    plan = plan_of(outliers.iforest_scores(spark, sf0001))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_accounts_and_ballots_are_read_once_to_find_multi_account_voters(spark, sf0001):
    plan = plan_of(reviews.multi_account_voters(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 2


def test_accounts_are_shuffled_once_to_find_shared_addresses(spark, sf0001):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(audits.duplicate_accounts(spark, sf0001)), re.M)) == 1


def test_duplicate_accounts_with_missing_and_repeated_values(spark):
    # Made-up accounts with copies, missing values and addresses that differ in case and spaces.
    users = [("u2", " Ann@x.org"), ("u2", " Ann@x.org"), ("u1", "ann@X.org "), ("u3", "bob@x.org"), ("u3", "bob@x.org"), (None, "bob@x.org"), ("u4", None), ("u5", None), ("u6", " "), ("u7", "")]
    found = integrity.duplicate_accounts(spark.createDataFrame(users, "user_id string, email string"))
    assert [tuple(r) for r in found.collect()] == [("ann@x.org", 2, ["u1", "u2"])]
    assert integrity.duplicate_accounts(spark.createDataFrame([], "user_id string, email string")).count() == 0
