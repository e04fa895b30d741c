"""More jobs against DuckDB reference SQL: coercion, fill, labels, KPIs, text, questions,
recommendations."""

import pytest

from compare import compare
from tablesense.plans import model_log_jobs as L
from tablesense.plans import model_log_sql as LS
from tablesense.plans import screening_jobs as S
from tablesense.plans import screening_sql as SS
from tablesense.plans import text_jobs as T
from tablesense.plans import text_sql as TS

CASES = [
    (S.type_coercion, SS.TYPE_COERCION_SQL, None),
    (S.fill_unknown, SS.FILL_UNKNOWN_SQL, None),
    (S.hash_split, SS.HASH_SPLIT_SQL, None),
    (S.performance_labels, SS.PERFORMANCE_LABELS_SQL, None),
    (S.advice_vs_mean, SS.ADVICE_VS_MEAN_SQL, None),
    (S.kpi_feature_stats, SS.KPI_FEATURE_STATS_SQL, None),
    (T.note_vocabulary, TS.NOTE_VOCABULARY_SQL, None),
    (T.tfidf_note_terms, TS.TFIDF_NOTE_TERMS_SQL, None),
    (T.question_column, TS.QUESTION_COLUMN_SQL, None),
    (T.question_intent, TS.QUESTION_INTENT_SQL, None),
    (L.recommendations, LS.RECOMMENDATIONS_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql, cols):
    base = request.getfixturevalue(which)
    df = job(spark, base)
    ok, why = compare(df.select(*cols) if cols else df, sql, base)
    assert ok, why


CASES2 = [
    (S.issue_list, SS.ISSUE_LIST_SQL),
    (S.insight_report, SS.INSIGHT_REPORT_SQL),
    (S.kpis_by_region_month, SS.KPIS_BY_REGION_MONTH_SQL),
    (L.drift_by_ingest_day, SS.DRIFT_BY_INGEST_DAY_SQL),
    (L.memory_update_drift, SS.MEMORY_UPDATE_DRIFT_SQL),
    (T.blank_text_columns, SS.BLANK_TEXT_COLUMNS_SQL),
    (L.sigma_anomalies, LS.SIGMA_ANOMALIES_SQL),
    (L.scenario_analysis, LS.SCENARIO_ANALYSIS_SQL),
    (L.export_flat_predictions, LS.EXPORT_FLAT_PREDICTIONS_SQL),
    (L.industry_adaptation, LS.INDUSTRY_ADAPTATION_SQL),
    (L.export_flat_recommendations, LS.EXPORT_FLAT_RECOMMENDATIONS_SQL),
    (S.ml_readiness, SS.ML_READINESS_SQL),
    (S.select_targets, SS.SELECT_TARGETS_SQL),
    (S.kpis_by_triage, SS.KPIS_BY_TRIAGE_SQL),
    (S.patient_trends, SS.PATIENT_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES2, ids=[c[0].__name__ for c in CASES2])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_more_jobs_match_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    ok, why = compare(job(spark, base), sql, base)
    assert ok, why
