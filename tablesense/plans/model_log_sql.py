"""Reference SQL (DuckDB dialect) for the model-log jobs whose result is fully determined.

Statements read the stored tables as views named after them (``model_runs``,
``model_predictions``, ``drift_memory``); the tests compare the jobs against them.
"""

R2_BY_RUN_TARGET_SQL = """
WITH p AS (SELECT run_id, target, prediction_num AS p, actual_num AS a FROM model_predictions
           WHERE task = 'regression' AND prediction_num IS NOT NULL AND actual_num IS NOT NULL
             AND NOT isnan(prediction_num) AND NOT isnan(actual_num)),
m AS (SELECT run_id, target, avg(a) AS ma FROM p GROUP BY ALL),
s AS (SELECT p.run_id, p.target, count(*) AS n, sum((a - p) * (a - p)) AS res, sum((a - ma) * (a - ma)) AS tot
      FROM p JOIN m USING (run_id, target) GROUP BY ALL)
SELECT run_id, target, n::BIGINT AS n, CASE WHEN n >= 2 AND tot <> 0 THEN 1 - res / tot END AS r2 FROM s
"""

ACCURACY_BY_RUN_TARGET_SQL = """
SELECT run_id, target, count(*)::BIGINT AS n,
  count(*) FILTER (WHERE prediction_str = actual_str)::BIGINT AS hits,
  (count(*) FILTER (WHERE prediction_str = actual_str))::DOUBLE / count(*) AS accuracy
FROM model_predictions WHERE task = 'classification' AND actual_str IS NOT NULL GROUP BY ALL
"""

RUN_SUMMARY_SQL = """
SELECT run_id, min(run_ts) AS run_ts, count(DISTINCT target)::INTEGER AS total_targets,
  count(*) FILTER (WHERE error IS NULL)::INTEGER AS total_models,
  count(*) FILTER (WHERE error IS NOT NULL)::INTEGER AS failed,
  bool_or(lower(target) LIKE '%diabetes%' OR lower(target) LIKE '%glucose%' OR lower(target) LIKE '%bmi%')
    AS clinical_mode
FROM model_runs GROUP BY run_id
"""

SMOOTHED_CONFIDENCE_SQL = """
SELECT run_id, target, run_ts, coalesce(confidence, 1.0) AS confidence,
  round(avg(coalesce(confidence, 1.0)) OVER (PARTITION BY target ORDER BY run_ts, run_id
        ROWS BETWEEN 49 PRECEDING AND CURRENT ROW), 4) AS smoothed
FROM model_runs
"""

CONFIDENCE_HISTORY_COMPACTION_SQL = """
WITH r AS (SELECT target, run_id, run_ts, coalesce(confidence, 1.0) AS confidence,
           row_number() OVER (PARTITION BY target ORDER BY run_ts DESC, run_id DESC) AS rn FROM model_runs),
k AS (SELECT *, count(*) OVER (PARTITION BY target) AS n FROM r WHERE rn <= 50)
SELECT target, (n - rn + 1)::INTEGER AS position, run_id, run_ts, confidence FROM k
"""

DRIFT_FROM_MEMORY_SQL = """
WITH p AS (SELECT snapshot_id, column_name, run_ts, mean, std,
  lag(mean) OVER (PARTITION BY column_name ORDER BY run_ts, snapshot_id) AS pm,
  lag(std) OVER (PARTITION BY column_name ORDER BY run_ts, snapshot_id) AS ps,
  row_number() OVER (PARTITION BY column_name ORDER BY run_ts, snapshot_id) AS rn FROM drift_memory),
s AS (SELECT snapshot_id, column_name, run_ts, CASE WHEN rn = 1 THEN mean ELSE pm END AS prev_mean,
  round(abs(mean - CASE WHEN rn = 1 THEN mean ELSE pm END)
        / (abs(coalesce(CASE WHEN rn = 1 THEN std ELSE ps END, 0)) + 0.000001), 4) AS drift_score FROM p)
SELECT *, CASE WHEN drift_score > 1.5 THEN 'High' WHEN drift_score > 0.8 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM s
"""

_VALUES = """
WITH e AS (SELECT DISTINCT run_id, target FROM model_runs WHERE error IS NOT NULL),
v AS (SELECT p.run_id, p.target, p.idx, p.prediction_num AS value FROM model_predictions p
      ANTI JOIN e ON p.run_id = e.run_id AND p.target = e.target
      WHERE p.task = 'regression' AND p.prediction_num IS NOT NULL AND NOT isnan(p.prediction_num)),
m AS (SELECT run_id, target, avg(value) AS mean, stddev_pop(value) AS std FROM v GROUP BY ALL)
"""

ALERT_COUNTS_SQL = _VALUES + """
, c AS (SELECT v.run_id, v.target,
  count(*) FILTER (WHERE std > 0 AND value < mean - 2 * std) AS lo,
  count(*) FILTER (WHERE std > 0 AND value > mean + 2 * std) AS hi FROM v JOIN m USING (run_id, target) GROUP BY ALL)
SELECT m.run_id, m.target, mean, std, least(lo, 50)::INTEGER AS low_count, least(hi, 50)::INTEGER AS high_count,
  CASE WHEN std = 0 THEN 'Stable predictions' WHEN least(lo, 50) + least(hi, 50) > 0
       THEN 'Clinical review recommended' ELSE 'Thresholds OK' END AS signal
FROM m JOIN c USING (run_id, target)
"""

RECOMMENDATIONS_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY run_id, target ORDER BY idx) AS rn FROM model_predictions),
ok AS (SELECT * FROM model_runs WHERE error IS NULL),
m AS (SELECT ok.run_id, ok.target, ok.task, p.idx, p.prediction_num AS pn, p.prediction_str AS ps
      FROM ok JOIN p ON ok.run_id = p.run_id AND ok.target = p.target WHERE p.rn <= 1000),
b AS (SELECT run_id, target, idx,
  CASE WHEN task = 'regression' THEN 'regression' WHEN task = 'classification' THEN 'classification'
       ELSE 'other' END AS kind,
  CASE WHEN task = 'regression' THEN CASE WHEN isnan(pn) THEN 'NaN' ELSE pn::VARCHAR END ELSE ps END AS prediction,
  CASE WHEN task = 'regression' THEN CASE WHEN pn IS NULL THEN 'Unknown' WHEN pn < 0.3 THEN 'Low'
         WHEN pn < 0.7 THEN 'Medium' ELSE 'High' END
       WHEN task = 'classification' THEN CASE WHEN lower(ps) LIKE '%diabetes%' OR lower(ps) IN ('1', 'yes', 'positive')
         THEN 'High' WHEN lower(ps) IN ('0', 'no', 'negative') THEN 'Low' ELSE 'Unknown' END
       ELSE 'Unknown' END AS risk_level FROM m),
lone AS (SELECT run_id, target, NULL::BIGINT AS idx, CASE WHEN error IS NOT NULL THEN 'error' ELSE 'empty' END AS kind,
           NULL::VARCHAR AS prediction, 'Unknown' AS risk_level
         FROM model_runs r WHERE error IS NOT NULL
           OR NOT EXISTS (SELECT 1 FROM model_predictions q WHERE q.run_id = r.run_id AND q.target = r.target)),
a AS (SELECT * FROM b UNION ALL SELECT * FROM lone)
SELECT run_id, target, idx, prediction, risk_level,
  CASE WHEN risk_level IN ('Low', 'Medium', 'High') THEN risk_level END AS category,
  CASE WHEN kind = 'regression' AND risk_level = 'Low' THEN 'The predicted value is in the lowest band; routine checks are enough'
       WHEN kind = 'regression' AND risk_level = 'Medium' THEN 'The predicted value is in the middle band; measure again at the next visit'
       WHEN kind = 'regression' AND risk_level = 'High' THEN 'The predicted value is in the top band; have a clinician examine the patient'
       WHEN kind = 'regression' THEN 'The model gave no number for this record'
       WHEN kind = 'classification' AND risk_level = 'High' THEN 'The label says diabetes; confirm it with a laboratory test'
       WHEN kind = 'classification' AND risk_level = 'Low' THEN 'The label rules diabetes out; nothing further is due'
       WHEN kind = 'classification' THEN 'The label can be read neither as positive nor as negative'
       WHEN kind = 'error' THEN 'Training failed for this target, so there is nothing to advise on'
       WHEN kind = 'empty' THEN 'This run logged no predictions for the target'
       ELSE 'Advice exists only for regression and classification' END AS recommendation
FROM a
"""

SIGMA_ANOMALIES_SQL = _VALUES + """
, f AS (SELECT v.run_id, v.target, v.idx, v.value,
  CASE WHEN value < mean - 2 * std THEN 'LOW_DEVIATION' WHEN value > mean + 2 * std THEN 'HIGH_DEVIATION' END AS type
  FROM v JOIN m USING (run_id, target) WHERE std > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, target, type ORDER BY idx) AS rn FROM f WHERE type IS NOT NULL)
SELECT run_id, target, type, idx, value FROM r WHERE rn <= 50
"""

SCENARIO_ANALYSIS_SQL = _VALUES + f"""
, md AS (SELECT run_id, target, median(value) AS most_likely FROM v GROUP BY ALL),
rec AS ({RECOMMENDATIONS_SQL}),
fr AS (SELECT run_id, target, list(risk_level ORDER BY rn) AS first_risk_levels FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, target ORDER BY idx NULLS FIRST) AS rn FROM rec) WHERE rn <= 5
  GROUP BY ALL)
SELECT m.run_id, m.target, mean, std, mean + 1.5 * std AS best_case, mean - 1.5 * std AS worst_case, most_likely,
  CASE WHEN std / (abs(mean) + 0.000001) > 0.5 THEN 'High volatility'
       WHEN std / (abs(mean) + 0.000001) > 0.2 THEN 'Medium volatility' ELSE 'Stable' END AS volatility,
  coalesce(first_risk_levels, []) AS first_risk_levels
FROM m JOIN md USING (run_id, target) LEFT JOIN fr USING (run_id, target)
"""

EXPORT_FLAT_PREDICTIONS_SQL = """
WITH ok AS (SELECT run_id, target, best_model FROM model_runs WHERE error IS NULL),
j AS (SELECT p.*, ok.best_model FROM model_predictions p JOIN ok ON p.run_id = ok.run_id AND p.target = ok.target)
SELECT run_id, target,
  (row_number() OVER (PARTITION BY run_id, target ORDER BY idx NULLS FIRST, prediction_num NULLS FIRST,
                      prediction_str NULLS FIRST) - 1)::BIGINT AS "index",
  idx, CASE WHEN task = 'regression' THEN CASE WHEN isnan(prediction_num) THEN 'NaN' ELSE prediction_num::VARCHAR END
            ELSE prediction_str END AS prediction_value, task AS task_type, best_model AS model
FROM j
"""

INDUSTRY_ADAPTATION_SQL = f"""
SELECT run_id, target, idx, risk_level, category,
  CASE lower(category) WHEN 'low' THEN 'Order glucose and HbA1c assessment'
    WHEN 'medium' THEN 'Schedule follow-up and lifestyle intervention'
    WHEN 'high' THEN 'Continue standard monitoring protocol' END AS clinical_action,
  CASE lower(category) WHEN 'low' THEN 'Take a blood sample now and discuss the values with the patient'
    WHEN 'medium' THEN 'Book another visit and talk about diet and exercise'
    WHEN 'high' THEN 'Keep to the usual interval between visits' ELSE recommendation END AS recommendation
FROM ({RECOMMENDATIONS_SQL})
"""

EXPORT_FLAT_RECOMMENDATIONS_SQL = f"""
SELECT run_id, target,
  (row_number() OVER (PARTITION BY run_id, target ORDER BY idx NULLS FIRST, prediction NULLS FIRST) - 1)::BIGINT
  AS "index",
  prediction, risk_level AS risk_category,
  coalesce(CASE lower(category) WHEN 'low' THEN 'Order glucose and HbA1c assessment'
    WHEN 'medium' THEN 'Schedule follow-up and lifestyle intervention'
    WHEN 'high' THEN 'Continue standard monitoring protocol' END, recommendation) AS clinical_action
FROM ({RECOMMENDATIONS_SQL})
"""
