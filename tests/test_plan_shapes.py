"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from statline.plans import ingest_jobs, report_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ingest_has_one_shuffle_and_no_python(no_aqe, data_root):
    plan = _plan(ingest_jobs.career_ingest_rows(no_aqe, f"{data_root}/sf0.01"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "hashpartitioning(request_id" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # The scan reads only the columns the ingest needs.
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "retry_after" not in scan and "error" not in scan


def test_per_request_checks_reuse_the_partitioning(no_aqe, data_root):
    plan = _plan(ingest_jobs.validate_duplicate_keys(no_aqe, f"{data_root}/sf0.01"))
    # One exchange per endpoint (the final-reply window); the key counts and the
    # first-five ranking run on that partitioning without another shuffle.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_no_row_carries_all_keys_of_its_reply(no_aqe, data_root):
    # A window would copy a collected set to each row, so a reply's cost would grow with the square of its rows.
    assert "collect_set" not in _plan(ingest_jobs.career_ingest_rows(no_aqe, f"{data_root}/sf0.01"))


def test_hot_player_meets_only_partial_aggregates(no_aqe, data_root):
    plan = _plan(ingest_jobs.latest_career_rows_job(no_aqe, f"{data_root}/sf0.01"))
    assert "partial_max" in plan
    assert not re.search(r"Window \[.*requested_player_id", plan)


def test_top_k_per_league_limits_before_the_shuffle(no_aqe, data_root):
    plan = _plan(report_jobs.top_scorers_per_league(no_aqe, f"{data_root}/sf0.01"))
    exchange = plan.index("Exchange hashpartitioning(league_id")
    assert "WindowGroupLimit" in plan[exchange:]


def test_reports_aggregate_before_joining(no_aqe, data_root):
    plan = _plan(report_jobs.current_team_career_summary(no_aqe, f"{data_root}/sf0.01"))
    assert plan.count("partial_sum") >= 2
    scan = [line for line in plan.split("\n") if "career_totals_regular_season" in line
            and "FileScan" in line][0]
    assert "fg_pct" not in scan
