"""Model-log jobs against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from compare import compare
from tablesense.plans import model_log_jobs as L
from tablesense.plans import model_log_sql as R

CASES = [
    (L.r2_by_run_target, R.R2_BY_RUN_TARGET_SQL),
    (L.accuracy_by_run_target, R.ACCURACY_BY_RUN_TARGET_SQL),
    (L.run_summary, R.RUN_SUMMARY_SQL),
    (L.smoothed_confidence, R.SMOOTHED_CONFIDENCE_SQL),
    (L.confidence_history_compaction, R.CONFIDENCE_HISTORY_COMPACTION_SQL),
    (L.drift_from_memory, R.DRIFT_FROM_MEMORY_SQL),
    (L.alert_counts, R.ALERT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    ok, why = compare(job(spark, base), sql, base)
    assert ok, why
