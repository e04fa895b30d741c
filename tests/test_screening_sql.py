"""Screening jobs against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from compare import compare
from tablesense.plans import screening_jobs as S
from tablesense.plans import screening_sql as R

CASES = [
    (S.table_shape, R.TABLE_SHAPE_SQL),
    (S.current_screenings, R.CURRENT_SCREENINGS_SQL),
    (S.column_profile, R.COLUMN_PROFILE_SQL),
    (S.top_values, R.TOP_VALUES_SQL),
    (S.missing_summary, R.MISSING_SUMMARY_SQL),
    (S.describe_numeric, R.DESCRIBE_NUMERIC_SQL),
    (S.describe_text, R.DESCRIBE_TEXT_SQL),
    (S.head_preview, R.HEAD_PREVIEW_SQL),
    (S.missing_rank_top15, R.MISSING_RANK_TOP15_SQL),
    (S.correlation_matrix, R.CORRELATION_MATRIX_SQL),
    (S.histogram_bins, R.HISTOGRAM_BINS_SQL),
    (S.issue_missing_values, R.ISSUE_MISSING_VALUES_SQL),
    (S.issue_constant_columns, R.ISSUE_CONSTANT_COLUMNS_SQL),
    (S.issue_duplicate_rows, R.ISSUE_DUPLICATE_ROWS_SQL),
    (S.iqr_outliers, R.IQR_OUTLIERS_SQL),
    (S.outlier_counts, R.OUTLIER_COUNTS_SQL),
    (S.issue_high_cardinality, R.ISSUE_HIGH_CARDINALITY_SQL),
    (S.issue_numeric_as_text, R.ISSUE_NUMERIC_AS_TEXT_SQL),
    (S.quality_score, R.QUALITY_SCORE_SQL),
    (S.data_health, R.DATA_HEALTH_SQL),
    (S.dedup_exact_rows, R.DEDUP_EXACT_ROWS_SQL),
    (S.drop_null_target, R.DROP_NULL_TARGET_SQL),
    (S.clean_note_text, R.CLEAN_NOTE_TEXT_SQL),
    (S.ascii_only_notes, R.ASCII_ONLY_NOTES_SQL),
    (S.insight_counts, R.INSIGHT_COUNTS_SQL),
    (S.joint_risk_count, R.JOINT_RISK_COUNT_SQL),
    (S.variability_insights, R.VARIABILITY_INSIGHTS_SQL),
    (S.global_kpis, R.GLOBAL_KPIS_SQL),
    (S.population_risk_score, R.POPULATION_RISK_SCORE_SQL),
    (S.weighted_clinical_risk, R.WEIGHTED_CLINICAL_RISK_SQL),
    (S.threshold_overlay, R.THRESHOLD_OVERLAY_SQL),
    (S.kpis_by_site, R.KPIS_BY_SITE_SQL),
    (S.quality_by_site, R.QUALITY_BY_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    ok, why = compare(job(spark, base), sql, base)
    assert ok, why
