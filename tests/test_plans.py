"""Plan shapes that matter at scale: top-n per group is limited inside each task before the
shuffle, filters and column pruning reach the Parquet scan, and the latest version per record
is an aggregate rather than a ranking window."""

from tablesense.plans import model_log_jobs as L
from tablesense.plans import screening_jobs as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_limited_per_task(spark, sf001):
    for df in (S.top_values(spark, sf001), L.recommendations(spark, sf001), L.sigma_anomalies(spark, sf001),
               S.issue_numeric_as_text(spark, sf001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(L.sigma_anomalies(spark, sf001))
    assert "(task#" in plan and "= regression)" in plan
    joint = _plan(S.joint_risk_count(spark, sf001))
    scan = [line for line in joint.splitlines() if "FileScan parquet" in line][0]
    assert "glucose" in scan and "bmi" in scan and "clinic_note" not in scan


def test_latest_version_is_an_aggregate(spark, sf001):
    plan = _plan(S.current_screenings(spark, sf001))
    assert "max_by" in plan and "Window" not in plan
