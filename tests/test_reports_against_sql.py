"""Reports, checks and constraints agree with independent SQL run in DuckDB."""

import pytest

from statline.operators import report_sql
from statline.plans import report_jobs, write_jobs
from tests.conftest import duck_rows, rows_of

CASES = [
    ("players_without_career_totals", report_jobs.players_without_career_totals,
     report_sql.PLAYERS_WITHOUT_CAREER_TOTALS),
    ("data_quality_summary", report_jobs.data_quality_summary, report_sql.DATA_QUALITY_SUMMARY),
    ("career_totals_by_league", report_jobs.career_totals_by_league,
     report_sql.CAREER_TOTALS_BY_LEAGUE),
    ("stat_formula_consistency", report_jobs.stat_formula_consistency,
     report_sql.STAT_FORMULA_CONSISTENCY),
    ("check_duplicate_keys", report_jobs.check_duplicate_keys, report_sql.CHECK_DUPLICATE_KEYS),
    ("check_null_keys", report_jobs.check_null_keys, report_sql.CHECK_NULL_KEYS),
    ("check_relationship", report_jobs.check_relationship, report_sql.CHECK_RELATIONSHIP),
    ("orphan_rows", report_jobs.orphan_rows, report_sql.ORPHAN_ROWS),
    ("sink_constraints", report_jobs.sink_constraints, report_sql.SINK_CONSTRAINTS),
    ("sink_typed_write", write_jobs.sink_typed_write, report_sql.PLAYERS_AS_DECLARED),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(job(spark, data_dir)) == duck_rows(sql, data_dir)


def test_sorted_reports_keep_their_order(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = report_jobs.career_team_id_distribution(spark, data_dir).collect()
    keys = [(-r["career_total_rows"], r["team_id"] is None, r["team_id"] or 0) for r in rows]
    assert keys == sorted(keys)
    rows = report_jobs.current_team_career_summary(spark, data_dir).collect()
    counts = [r["player_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    names = [r["display_first_last"]
             for r in report_jobs.players_without_career_totals(spark, data_dir).collect()]
    assert names == sorted(names, key=lambda s: (s is None, s or ""))


def test_approximate_summary_is_close(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = dict(rows_of(report_jobs.data_quality_summary(spark, data_dir)))
    approx = dict(rows_of(report_jobs.approx_data_quality_summary(spark, data_dir)))
    assert exact.keys() == approx.keys()
    for metric, value in exact.items():
        if "distinct" in metric:
            assert abs(approx[metric] - value) <= 0.02 * value
        else:
            assert approx[metric] == value


def test_suite_gate_names_every_failed_check(spark, data_root):
    from statline.operators.quality import CheckFailed, raise_on_failures
    from statline.plans.report_jobs import check_suite
    suite = check_suite(spark, f"{data_root}/sf0.01")
    failed = [r["name"] for r in suite.collect() if not r["passed"]]
    if not failed:
        raise_on_failures(suite)
        return
    with pytest.raises(CheckFailed) as caught:
        raise_on_failures(suite)
    assert all(name in str(caught.value) for name in failed)
