"""Reference SQL (DuckDB dialect) for the screening jobs whose result is fully determined.

Each statement reads the stored tables as views named after them (``screenings``,
``sites``) and states the expected result independently of the Spark plan; the tests
compare the jobs against them. NaN is folded to NULL where the job treats it as missing.
"""

from __future__ import annotations

from tablesense.sources.tables import SCREENING_COLUMNS

_TYPES = {
    "record_id": "bigint", "patient_id": "bigint", "site_id": "bigint", "visit_date": "string",
    "ingest_ts": "timestamp_ntz", "glucose": "double", "bmi": "double", "bloodpressure": "double", "age": "string",
    "insulin": "double", "pregnancies": "int", "skin": "double", "diabetes_status": "string", "triage": "string",
    "clinic_note": "string", "scan_path": "string", "device_fw": "string", "record_source": "string",
}
_NUMERIC = [c for c in SCREENING_COLUMNS if _TYPES[c] in ("bigint", "int", "double")]
_STRING = [c for c in SCREENING_COLUMNS if _TYPES[c] == "string"]


def _v(c: str) -> str:
    """The value with NaN folded to NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if _TYPES[c] == "double" else c


_CLEAN = "SELECT " + ", ".join(f"{_v(c)} AS {c}" for c in SCREENING_COLUMNS) + " FROM screenings"

TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS row_count, 18::INTEGER AS column_count FROM screenings"

CURRENT_SCREENINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingest_ts DESC) AS rn FROM screenings)
WHERE rn = 1
"""

COLUMN_PROFILE_SQL = f"WITH s AS ({_CLEAN})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {i + 1}::INTEGER AS ordinal, '{_TYPES[c]}' AS data_type,
  (count(*) - count({c}))::BIGINT AS null_count,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) - count({c}))::DOUBLE / count(*) END AS null_share,
  count(DISTINCT {c})::BIGINT AS distinct_count,
  {f'avg({c}::DOUBLE)' if c in _NUMERIC else 'NULL::DOUBLE'} AS mean,
  {f'stddev_samp({c}::DOUBLE)' if c in _NUMERIC else 'NULL::DOUBLE'} AS std,
  {f'min({c}::DOUBLE)' if c in _NUMERIC else 'NULL::DOUBLE'} AS min,
  {f'max({c}::DOUBLE)' if c in _NUMERIC else 'NULL::DOUBLE'} AS max,
  {f'coalesce(stddev_samp({c}::DOUBLE) = 0, false)' if c in _NUMERIC else 'NULL::BOOLEAN'} AS zero_variance,
  {f'count(DISTINCT {c}) > 50' if c in _STRING else 'false'} AS high_cardinality
FROM s""" for i, c in enumerate(SCREENING_COLUMNS))

TOP_VALUES_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM screenings WHERE {c} IS NOT NULL" for c in _STRING) + """
), c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, rank::INTEGER AS rank, value, n::BIGINT AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, encode(value)) AS rank FROM c)
WHERE rank <= 3
"""

MISSING_SUMMARY_SQL = f"""
WITH s AS ({_CLEAN})
SELECT ({' + '.join(f'(count(*) - count({c}))' for c in SCREENING_COLUMNS)})::BIGINT AS total_nulls,
  (count(*) * 18)::BIGINT AS total_cells,
  CASE WHEN count(*) = 0 THEN NULL ELSE
    ({' + '.join(f'(count(*) - count({c}))' for c in SCREENING_COLUMNS)})::DOUBLE / (count(*) * 18) END AS missing_rate
FROM s
"""

DESCRIBE_NUMERIC_SQL = f"WITH s AS ({_CLEAN})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
  stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min,
  quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
  quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM s""" for c in _NUMERIC)

DESCRIBE_TEXT_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM screenings" for c in _STRING) + """
), c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, encode(value)) AS r
      FROM c),
a AS (SELECT column_name, count(value)::BIGINT AS count, count(DISTINCT value)::BIGINT AS "unique" FROM v GROUP BY 1)
SELECT a.column_name, a.count, a."unique", t.value AS top, t.n::BIGINT AS freq
FROM a LEFT JOIN t ON a.column_name = t.column_name AND t.r = 1
"""

HEAD_PREVIEW_SQL = "SELECT * FROM screenings ORDER BY record_id, ingest_ts LIMIT 5"

MISSING_RANK_TOP15_SQL = "WITH s AS (" + _CLEAN + "), m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0::DOUBLE * (count(*) - count({c})) / count(*) AS missing_pct FROM s"
    for c in SCREENING_COLUMNS) + """)
SELECT rank::INTEGER AS rank, column_name, missing_pct FROM (
  SELECT *, row_number() OVER (ORDER BY missing_pct DESC, column_name) AS rank FROM m) WHERE rank <= 15
"""

CORRELATION_MATRIX_SQL = f"WITH s AS ({_CLEAN})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN isnan(corr({a}::DOUBLE, {b}::DOUBLE)) THEN NULL ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS corr "
    f"FROM s" for a in _NUMERIC for b in _NUMERIC)

_BIO = [c for c in _NUMERIC if any(k in c for k in ("glucose", "bmi", "bloodpressure", "age", "insulin"))]

HISTOGRAM_BINS_SQL = "WITH s AS (" + _CLEAN + "), v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM s WHERE {c} IS NOT NULL" for c in _BIO) + """),
r AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY 1),
w AS (SELECT column_name, lo, (hi - lo) / 30.0 AS w FROM r),
b AS (SELECT v.column_name, least(floor((x - lo) / w), 29)::INTEGER AS bin FROM v JOIN w USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, w, range::INTEGER AS bin FROM w, range(0, 30))
SELECT g.column_name, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""

ISSUE_MISSING_VALUES_SQL = "WITH s AS (" + _CLEAN + "), m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS missing, "
    f"(count(*) - count({c}))::DOUBLE / count(*) AS share FROM s" for c in SCREENING_COLUMNS) + """)
SELECT column_name, missing, share, CASE WHEN share > 0.2 THEN 'High' ELSE 'Medium' END AS severity
FROM m WHERE missing > 0
"""

ISSUE_CONSTANT_COLUMNS_SQL = "WITH s AS (" + _CLEAN + "), m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS k "
    f"FROM s" for c in SCREENING_COLUMNS) + """)
SELECT column_name, 'Medium' AS severity FROM m WHERE k <= 1
"""

ISSUE_DUPLICATE_ROWS_SQL = """
WITH n AS (SELECT count(*) AS rows FROM screenings), d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM screenings))
SELECT (rows - d)::BIGINT AS duplicates, (rows - d)::DOUBLE / rows AS share,
  CASE WHEN (rows - d)::DOUBLE / rows > 0.1 THEN 'High' ELSE 'Medium' END AS severity
FROM n, d WHERE rows > d
"""


def _iqr_sql(skip_zero: bool) -> str:
    parts = []
    for c in _NUMERIC:
        parts.append(f"""SELECT '{c}' AS column_name, q1, q3, n,
  (SELECT count(*) FROM s WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3, count(*) AS n FROM s)""")
    cond = "outliers > 0" + (" AND q3 <> q1" if skip_zero else "")
    return (f"WITH s AS ({_CLEAN}), o AS (\n" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT column_name, q1, q3, outliers::BIGINT AS outliers, outliers::DOUBLE / n AS share, "
            "CASE WHEN outliers::DOUBLE / n > 0.05 THEN 'High' ELSE 'Medium' END AS severity "
            f"FROM o WHERE {cond}")


IQR_OUTLIERS_SQL = _iqr_sql(True)
OUTLIER_COUNTS_SQL = "SELECT column_name, outliers FROM (" + _iqr_sql(False) + ")"

ISSUE_HIGH_CARDINALITY_SQL = "WITH m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS u, count(*) AS n FROM screenings"
    for c in _STRING) + """)
SELECT column_name, u AS "unique", 'Medium' AS severity FROM m WHERE u::DOUBLE / greatest(1, n) > 0.5 AND u > 50
"""

_NUMBER_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

ISSUE_NUMERIC_AS_TEXT_SQL = "WITH f AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg(CASE WHEN regexp_matches(v, '{_NUMBER_RE}') THEN 1.0 ELSE 0.0 END) AS sh
FROM (SELECT {c} AS v FROM screenings WHERE {c} IS NOT NULL ORDER BY record_id, ingest_ts LIMIT 50)
HAVING count(*) > 0""" for c in _STRING) + """)
SELECT column_name, sh::DOUBLE AS numeric_share, 'High' AS severity FROM f WHERE sh > 0.8
"""

_HEALTH = f"""
WITH s AS ({_CLEAN}),
a AS (SELECT count(*) AS rows, ({' + '.join(f'(count(*) - count({c}))' for c in SCREENING_COLUMNS)}) AS nulls,
  ({' + '.join(f'CASE WHEN count(DISTINCT {c}) <= 1 THEN 1 ELSE 0 END' for c in SCREENING_COLUMNS)}) AS consts
  FROM s),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM screenings)),
r AS (SELECT rows, nulls::DOUBLE / greatest(rows * 18, 1) AS mr, (rows - d)::DOUBLE / greatest(rows, 1) AS dr,
  rows - d AS dup, consts FROM a, d)
"""

QUALITY_SCORE_SQL = _HEALTH + """
, p AS (SELECT *, greatest(0, least(100, trunc(100.0
   - CASE WHEN mr > 0.2 THEN 50.0 WHEN mr > 0.1 THEN 30.0 ELSE 100.0 * mr END
   - CASE WHEN dr > 0.1 THEN 30.0 ELSE 100.0 * dr END - 5.0 * consts)))::INTEGER AS score FROM r)
SELECT score, CASE WHEN score >= 85 THEN 'Low' WHEN score >= 60 THEN 'Medium' ELSE 'High' END AS risk_level,
  round(mr, 4) AS missing_ratio, round(dr, 4) AS duplicate_ratio, consts::INTEGER AS constant_features,
  rows::BIGINT AS total_rows, CASE WHEN mr > 0.1 THEN 'High' ELSE 'Low' END AS missing_risk,
  CASE WHEN dr > 0.05 THEN 'High' ELSE 'Low' END AS duplicate_risk,
  CASE WHEN consts > 0 THEN 'High' ELSE 'Low' END AS irrelevance_risk, 'Low' AS feature_gap FROM p
"""

DATA_HEALTH_SQL = _HEALTH + """
SELECT round(mr, 4) AS missing_rate, round(dr, 4) AS duplicate_rate, round(1 - mr, 4) AS completeness,
  dup::BIGINT AS duplicate_rows, consts::INTEGER AS constant_columns, (mr > 0.1 OR dr > 0.05) AS at_risk FROM r
"""

DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM screenings"

DROP_NULL_TARGET_SQL = (
    "SELECT record_id, ingest_ts, diabetes_status FROM screenings WHERE diabetes_status IS NOT NULL")

CLEAN_NOTE_TEXT_SQL = (
    r"SELECT record_id, ingest_ts, regexp_replace(lower(clinic_note), '[^a-z\s]', '', 'g') AS clean_note "
    "FROM screenings")

ASCII_ONLY_NOTES_SQL = (
    r"SELECT record_id, ingest_ts, coalesce(regexp_replace(clinic_note, '[^\x00-\x7F]', '', 'g'), 'None') "
    "AS ascii_note FROM screenings")

INSIGHT_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'glucose' AS column_name, 'elevated_glucose' AS rule, 140.0::DOUBLE AS threshold,
         count(*) FILTER (WHERE glucose > 140 AND NOT isnan(glucose))::BIGINT AS count FROM screenings
  UNION ALL SELECT 'glucose', 'critical_glucose', 180.0, count(*) FILTER (WHERE glucose > 180 AND NOT isnan(glucose))
  FROM screenings
  UNION ALL SELECT 'bmi', 'overweight', 25.0, count(*) FILTER (WHERE bmi > 25 AND NOT isnan(bmi)) FROM screenings
  UNION ALL SELECT 'bmi', 'obese', 30.0, count(*) FILTER (WHERE bmi > 30 AND NOT isnan(bmi)) FROM screenings
  UNION ALL SELECT 'bloodpressure', 'high_bp', 140.0,
    count(*) FILTER (WHERE bloodpressure > 140 AND NOT isnan(bloodpressure)) FROM screenings)
WHERE count > 0
"""

JOINT_RISK_COUNT_SQL = """
SELECT count(*) FILTER (WHERE glucose > 140 AND NOT isnan(glucose) AND bmi > 30 AND NOT isnan(bmi))::BIGINT AS count
FROM screenings
"""

VARIABILITY_INSIGHTS_SQL = "WITH s AS (" + _CLEAN + "), m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std FROM s"
    for c in _NUMERIC) + """)
SELECT column_name, std / mean AS cv FROM m WHERE mean <> 0 AND std IS NOT NULL AND std / mean > 0.5
"""

# Coerced numeric age: plain decimal text only, as the type coercion reads it.
_AGE = f"CASE WHEN regexp_matches(age, '{_NUMBER_RE}') THEN TRY_CAST(trim(age, ' \t\n\r') AS DOUBLE) END"
_G = "CASE WHEN isnan(glucose) THEN NULL ELSE glucose END"
_B = "CASE WHEN isnan(bmi) THEN NULL ELSE bmi END"

GLOBAL_KPIS_SQL = f"""
SELECT avg({_G}) AS avg_glucose, avg(CASE WHEN {_G} > 140 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hyperglycemia_rate,
  avg(CASE WHEN {_G} > 180 THEN 1.0 ELSE 0.0 END)::DOUBLE AS severe_hyperglycemia_rate, avg({_B}) AS avg_bmi,
  avg(CASE WHEN {_B} > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS obesity_rate,
  avg(CASE WHEN {_B} > 35 THEN 1.0 ELSE 0.0 END)::DOUBLE AS severe_obesity_rate, avg({_AGE}) AS avg_age
FROM screenings
"""

POPULATION_RISK_SCORE_SQL = f"""
WITH k AS (SELECT avg(CASE WHEN {_G} > 140 THEN 1.0 ELSE 0.0 END)::DOUBLE AS h,
  avg(CASE WHEN {_G} > 180 THEN 1.0 ELSE 0.0 END)::DOUBLE AS sh,
  avg(CASE WHEN {_B} > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS ob FROM screenings),
s AS (SELECT least(100.0, round(40 * h + 60 * sh + 30 * ob, 2)) AS risk_score FROM k)
SELECT risk_score, CASE WHEN risk_score < 30 THEN 'Low Risk' WHEN risk_score < 60 THEN 'Moderate Risk'
  ELSE 'High Risk' END AS risk_level FROM s
"""

WEIGHTED_CLINICAL_RISK_SQL = f"""
WITH k AS (SELECT avg(CASE WHEN {_G} > 140 THEN 1.0 ELSE 0.0 END)::DOUBLE AS glucose_risk,
  avg(CASE WHEN {_B} > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS bmi_risk,
  avg(CASE WHEN {_AGE} > 50 THEN 1.0 ELSE 0.0 END)::DOUBLE AS age_risk FROM screenings)
SELECT *, 0.5 * glucose_risk + 0.3 * bmi_risk + 0.2 * age_risk AS risk_score,
  CASE WHEN 0.5 * glucose_risk + 0.3 * bmi_risk + 0.2 * age_risk > 0.6 THEN 'High'
       WHEN 0.5 * glucose_risk + 0.3 * bmi_risk + 0.2 * age_risk > 0.3 THEN 'Medium' ELSE 'Low' END AS level FROM k
"""

THRESHOLD_OVERLAY_SQL = f"""
WITH s AS (SELECT {_G} AS glucose, {_B} AS bmi,
  CASE WHEN isnan(bloodpressure) THEN NULL ELSE bloodpressure END AS bloodpressure, {_AGE} AS age FROM screenings)
SELECT 'glucose' AS column_name, 'glucose' AS keyword, 140.0::DOUBLE AS threshold, count(glucose)::BIGINT AS non_null,
  count(*) FILTER (WHERE glucose > 140)::BIGINT AS rows_above,
  count(*) FILTER (WHERE glucose > 140)::DOUBLE / nullif(count(glucose), 0) AS share_above FROM s
UNION ALL SELECT 'bmi', 'bmi', 30.0, count(bmi), count(*) FILTER (WHERE bmi > 30),
  count(*) FILTER (WHERE bmi > 30)::DOUBLE / nullif(count(bmi), 0) FROM s
UNION ALL SELECT 'bloodpressure', 'bloodpressure', 140.0, count(bloodpressure),
  count(*) FILTER (WHERE bloodpressure > 140),
  count(*) FILTER (WHERE bloodpressure > 140)::DOUBLE / nullif(count(bloodpressure), 0) FROM s
UNION ALL SELECT 'age', 'age', 50.0, count(age), count(*) FILTER (WHERE age > 50),
  count(*) FILTER (WHERE age > 50)::DOUBLE / nullif(count(age), 0) FROM s
"""

KPIS_BY_SITE_SQL = f"""
WITH c AS ({CURRENT_SCREENINGS_SQL}),
k AS (SELECT site_id, count(*)::BIGINT AS visits, avg({_G}) AS avg_glucose,
  avg(CASE WHEN {_G} > 140 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hyperglycemia_rate,
  avg(CASE WHEN {_G} > 180 THEN 1.0 ELSE 0.0 END)::DOUBLE AS severe_hyperglycemia_rate, avg({_B}) AS avg_bmi,
  avg(CASE WHEN {_B} > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS obesity_rate, avg({_AGE}) AS avg_age
  FROM c GROUP BY site_id),
r AS (SELECT *, least(100.0, round(40 * hyperglycemia_rate + 60 * severe_hyperglycemia_rate + 30 * obesity_rate, 2))
  AS risk_score FROM k)
SELECT r.site_id, site_name, region, sector, visits, avg_glucose, hyperglycemia_rate, severe_hyperglycemia_rate,
  avg_bmi, obesity_rate, avg_age, risk_score,
  CASE WHEN risk_score < 30 THEN 'Low Risk' WHEN risk_score < 60 THEN 'Moderate Risk' ELSE 'High Risk' END
  AS risk_level
FROM r LEFT JOIN sites s ON r.site_id = s.site_id
"""

QUALITY_BY_SITE_SQL = f"""
WITH s AS ({_CLEAN}),
a AS (SELECT site_id, count(*) AS rows, ({' + '.join(f'(count(*) - count({c}))' for c in SCREENING_COLUMNS)}) AS nulls
  FROM s GROUP BY site_id),
d AS (SELECT site_id, count(*) AS d FROM (SELECT DISTINCT * FROM screenings) GROUP BY site_id),
r AS (SELECT a.site_id, rows, nulls::DOUBLE / greatest(rows * 18, 1) AS mr, (rows - d)::DOUBLE / greatest(rows, 1) AS dr,
  rows - d AS dup FROM a JOIN d USING (site_id))
SELECT r.site_id, site_name, rows::BIGINT AS rows, round(mr, 4) AS missing_rate, round(dr, 4) AS duplicate_rate,
  round(1 - mr, 4) AS completeness, dup::BIGINT AS duplicate_rows, (mr > 0.1 OR dr > 0.05) AS at_risk
FROM r LEFT JOIN sites USING (site_id)
"""

_DATE = ("coalesce(try_strptime(trim(visit_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(visit_date), '%Y-%m-%d'), "
         "try_strptime(trim(visit_date), '%d/%m/%Y'))")

# On the screening table the coercion turns visit_date into a timestamp and age into a number.
TYPE_COERCION_SQL = f"""
SELECT record_id, patient_id, site_id, {_DATE} AS visit_date, ingest_ts, glucose, bmi, bloodpressure, {_AGE} AS age,
  insulin, pregnancies, skin, diabetes_status, triage, clinic_note, scan_path, device_fw, record_source
FROM screenings
"""

_FILL_NUM = ("patient_id", "glucose", "bmi", "bloodpressure", "age", "insulin", "pregnancies", "skin")

FILL_UNKNOWN_SQL = "WITH c AS (SELECT record_id, patient_id::DOUBLE AS patient_id, site_id, visit_date, ingest_ts, " \
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("glucose", "bmi", "bloodpressure")) \
    + f", age, CASE WHEN isnan(insulin) THEN NULL ELSE insulin END AS insulin, pregnancies::DOUBLE AS pregnancies, " \
    "CASE WHEN isnan(skin) THEN NULL ELSE skin END AS skin, diabetes_status, triage, clinic_note, scan_path, device_fw, " \
    f"record_source FROM ({TYPE_COERCION_SQL}))\n" \
    "SELECT record_id, " + ", ".join(
        f"coalesce({c}, avg({c}) OVER ())::DOUBLE AS {c}" if c in _FILL_NUM else c
        for c in ("patient_id", "site_id", "visit_date", "ingest_ts", "glucose", "bmi", "bloodpressure", "age",
                  "insulin", "pregnancies", "skin")) + ", " + ", ".join(
        f"coalesce({c}, 'Unknown') AS {c}" for c in ("diabetes_status", "triage", "clinic_note", "scan_path",
                                                      "device_fw", "record_source")) + " FROM c"

HASH_SPLIT_SQL = """
SELECT DISTINCT record_id, CASE WHEN substr(md5(record_id::VARCHAR), 1, 2) < '33' THEN 'test' ELSE 'train' END AS split
FROM screenings
"""

PERFORMANCE_LABELS_SQL = f"""
WITH c AS ({CURRENT_SCREENINGS_SQL}), g AS (SELECT record_id, {_G} AS glucose FROM c),
m AS (SELECT avg(glucose) AS m FROM g)
SELECT record_id, glucose, CASE WHEN glucose < 0.8 * m THEN 'Needs Support' WHEN glucose > 1.2 * m THEN 'Excelling'
  ELSE 'Average' END AS label FROM g, m
"""

ADVICE_VS_MEAN_SQL = f"""
WITH c AS ({CURRENT_SCREENINGS_SQL}),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT record_id, '{col}' AS column_name, "
    f"{'CASE WHEN isnan(' + col + ') THEN NULL ELSE ' + col + ' END' if col != 'pregnancies' else col}::DOUBLE AS value "
    f"FROM c" for col in ("glucose", "bmi", "bloodpressure", "insulin", "pregnancies", "skin")) + """),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
m AS (SELECT column_name, avg(value) AS column_mean FROM v GROUP BY 1)
SELECT record_id, column_name, value, column_mean, CASE WHEN value < 0.8 * column_mean THEN 'Needs support'
  WHEN value > 1.2 * column_mean THEN 'Excelling' ELSE 'Average' END AS advice FROM v JOIN m USING (column_name)
"""

KPI_FEATURE_STATS_SQL = f"WITH s AS (SELECT {_G} AS glucose, {_B} AS bmi, " \
    "CASE WHEN isnan(bloodpressure) THEN NULL ELSE bloodpressure END AS bloodpressure, " \
    f"{_AGE} AS age, CASE WHEN isnan(insulin) THEN NULL ELSE insulin END AS insulin, " \
    "pregnancies::DOUBLE AS pregnancies, CASE WHEN isnan(skin) THEN NULL ELSE skin END AS skin FROM screenings)\n" \
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, mean, std, mn AS min, mx AS max,
  CASE WHEN mean <> 0 THEN coalesce(std > 0.5 * mean, false) ELSE false END AS high_variability,
  (SELECT count(*) FROM s WHERE {c} > mean + 2 * std)::DOUBLE / nullif(nn, 0) AS outlier_rate
FROM (SELECT avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS mn, max({c}) AS mx, count({c}) AS nn FROM s)"""
        for c in ("glucose", "bmi", "bloodpressure", "age", "insulin", "pregnancies", "skin"))

_ORD = "CASE column_name " + " ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(SCREENING_COLUMNS)) + " END"

ISSUE_LIST_SQL = f"""
WITH f AS (
  SELECT 1 AS chk, {_ORD} AS ord, column_name, 'Missing Values' AS issue_type, missing::BIGINT AS affected, severity
  FROM ({ISSUE_MISSING_VALUES_SQL})
  UNION ALL SELECT 2, {_ORD}, column_name, 'Constant Column', NULL::BIGINT, severity FROM ({ISSUE_CONSTANT_COLUMNS_SQL})
  UNION ALL SELECT 3, 0, 'All', 'Duplicate Rows', duplicates, severity FROM ({ISSUE_DUPLICATE_ROWS_SQL})
  UNION ALL SELECT 4, {_ORD}, column_name, 'Outliers', outliers, severity FROM ({IQR_OUTLIERS_SQL})
  UNION ALL SELECT 5, {_ORD}, column_name, 'High Cardinality', "unique", severity FROM ({ISSUE_HIGH_CARDINALITY_SQL})
  UNION ALL SELECT 6, {_ORD}, column_name, 'Numeric Stored as Text', NULL::BIGINT, severity
  FROM ({ISSUE_NUMERIC_AS_TEXT_SQL})),
n AS (SELECT count(*) AS n FROM screenings),
s AS (SELECT * FROM f WHERE (SELECT n FROM n) > 0
      UNION ALL SELECT 0, 0, 'All', CASE WHEN (SELECT n FROM n) = 0 THEN 'Empty Dataset' ELSE 'No issues detected' END,
        NULL::BIGINT, CASE WHEN (SELECT n FROM n) = 0 THEN 'Critical' ELSE 'None' END
      WHERE (SELECT n FROM n) = 0 OR NOT EXISTS (SELECT 1 FROM f))
SELECT row_number() OVER (ORDER BY chk, ord, column_name)::INTEGER AS issue_no, column_name, issue_type, affected,
  severity FROM s
"""

INSIGHT_REPORT_SQL = f"""
WITH s AS ({_CLEAN}),
miss AS (SELECT 0 AS ord, 0 AS sub, 'missing' AS kind, NULL::VARCHAR AS column_name,
  ({' + '.join(f'(count(*) - count({c}))' for c in SCREENING_COLUMNS)})::BIGINT AS value FROM s),
th AS (SELECT {_ORD} AS ord, CASE rule WHEN 'elevated_glucose' THEN 0 WHEN 'critical_glucose' THEN 1
  WHEN 'overweight' THEN 2 WHEN 'obese' THEN 3 ELSE 4 END AS sub, rule AS kind, column_name, count AS value
  FROM ({INSIGHT_COUNTS_SQL})),
var AS (SELECT {_ORD} AS ord, 99 AS sub, 'variability' AS kind, column_name, NULL::BIGINT AS value
  FROM ({VARIABILITY_INSIGHTS_SQL})),
jr AS (SELECT 1000000 AS ord, 0 AS sub, 'joint_risk' AS kind, NULL::VARCHAR AS column_name, count AS value
  FROM ({JOINT_RISK_COUNT_SQL}) WHERE count > 0),
a AS (SELECT * FROM miss UNION ALL SELECT * FROM th UNION ALL SELECT * FROM var UNION ALL SELECT * FROM jr),
b AS (SELECT * FROM a UNION ALL SELECT 1000001, 0, 'low_anomaly', NULL, NULL WHERE (SELECT count(*) FROM a) <= 2)
SELECT row_number() OVER (ORDER BY ord, sub)::INTEGER AS insight_no, kind, column_name, value FROM b
"""

KPIS_BY_REGION_MONTH_SQL = f"""
WITH c AS ({CURRENT_SCREENINGS_SQL}),
j AS (SELECT s.region, date_trunc('month', {_DATE})::DATE AS month, {_G} AS g, {_B} AS b
      FROM c JOIN sites s ON c.site_id = s.site_id WHERE {_DATE} IS NOT NULL),
k AS (SELECT region, month, count(*)::BIGINT AS visits,
  avg(CASE WHEN g > 140 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hyperglycemia_rate,
  avg(CASE WHEN g > 180 THEN 1.0 ELSE 0.0 END)::DOUBLE AS severe_hyperglycemia_rate,
  avg(CASE WHEN b > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS obesity_rate FROM j GROUP BY ALL),
r AS (SELECT *, least(100.0, round(40 * hyperglycemia_rate + 60 * severe_hyperglycemia_rate + 30 * obesity_rate, 2))
  AS risk_score FROM k)
SELECT *, CASE WHEN risk_score < 30 THEN 'Low Risk' WHEN risk_score < 60 THEN 'Moderate Risk' ELSE 'High Risk' END
  AS risk_level FROM r
"""

_DRIFT_COLS = ("glucose", "bmi", "bloodpressure", "age", "insulin", "pregnancies", "skin")


def _long_clinical(source: str, extra: str) -> str:
    parts = []
    for c in _DRIFT_COLS:
        x = _AGE if c == "age" else (f"{c}::DOUBLE" if c == "pregnancies" else
                                     f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END")
        parts.append(f"SELECT {extra}'{c}' AS column_name, {x} AS x FROM {source}")
    return "\nUNION ALL\n".join(parts)


DRIFT_BY_INGEST_DAY_SQL = "WITH l AS (" + _long_clinical("screenings", "ingest_ts::DATE AS batch, ") + """),
m AS (SELECT batch, column_name, avg(x) AS mean, stddev_samp(x) AS std FROM l GROUP BY ALL HAVING count(x) > 0),
p AS (SELECT *, lag(mean) OVER (PARTITION BY column_name ORDER BY batch) AS pm,
  lag(std) OVER (PARTITION BY column_name ORDER BY batch) AS ps FROM m),
s AS (SELECT batch, column_name, mean, std,
  CASE WHEN pm IS NULL THEN 0.0 ELSE round(abs(mean - pm) / (abs(coalesce(ps, 0)) + 0.000001), 4) END AS drift_score
  FROM p)
SELECT *, CASE WHEN drift_score > 1.5 THEN 'High' WHEN drift_score > 0.8 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM s
"""

MEMORY_UPDATE_DRIFT_SQL = f"WITH c AS ({CURRENT_SCREENINGS_SQL}), l AS (" + _long_clinical("c", "") + """),
m AS (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std FROM l GROUP BY 1),
lm AS (SELECT column_name, arg_max({'m': mean, 's': std}, (run_ts, snapshot_id)) AS r, count(*) AS k
  FROM drift_memory GROUP BY 1),
last AS (SELECT column_name, r.m AS pm, r.s AS ps, k FROM lm),
j AS (SELECT m.column_name, mean, std, CASE WHEN k IS NULL THEN mean ELSE pm END AS prev_mean,
  CASE WHEN k IS NULL THEN std ELSE ps END AS prev_std FROM m LEFT JOIN last USING (column_name)),
s AS (SELECT *, round(abs(mean - prev_mean) / (abs(coalesce(prev_std, 0)) + 0.000001), 4) AS drift_score FROM j)
SELECT *, CASE WHEN drift_score > 1.5 THEN 'High' WHEN drift_score > 0.8 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM s
"""

BLANK_TEXT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_matches({c}, '[^ \\t\\n\\r]'))::BIGINT "
    f"AS non_blank_rows, count(*) FILTER (WHERE regexp_matches({c}, '[^ \\t\\n\\r]')) = 0 AS blank FROM screenings"
    for c in _STRING)

ML_READINESS_SQL = f"""
WITH s AS ({_CLEAN}),
a AS (SELECT ({' + '.join(f'(count(*) - count({c}))' for c in SCREENING_COLUMNS)})::DOUBLE / nullif(count(*) * 18, 0)
        AS mr,
  ({' + '.join(f'CASE WHEN count(DISTINCT {c}) <= 1 THEN 1 ELSE 0 END' for c in SCREENING_COLUMNS)}) AS cc,
  ({' + '.join(f'CASE WHEN count(DISTINCT {c}) > 50 THEN 1 ELSE 0 END' for c in _STRING)}) AS hc FROM s),
b AS (SELECT *, round(least(100.0, greatest(0.0, 100.0 - 40.0 * coalesce(mr, 0) - 5.0 * cc - 3.0 * hc)), 2) AS score
  FROM a)
SELECT score, cc::INTEGER AS constant_columns, hc::INTEGER AS high_cardinality_columns,
  CASE WHEN score >= 80 THEN 'Ready' WHEN score >= 60 THEN 'Moderate' ELSE 'Poor' END AS status,
  CASE WHEN mr < 0.05 AND score >= 80 THEN 'Excellent' WHEN score >= 60 THEN 'Good' ELSE 'Poor' END AS health FROM b
"""

# After coercion the numeric columns are these, in schema order; diabetes_status is the label.
_NUMERICAL = ("record_id", "patient_id", "site_id", "glucose", "bmi", "bloodpressure", "age", "insulin",
              "pregnancies", "skin")
_TEXTUAL = ("triage", "clinic_note", "scan_path", "device_fw", "record_source")
_ORDER = {c: i for i, c in enumerate(SCREENING_COLUMNS)}

SELECT_TARGETS_SQL = f"WITH t AS ({TYPE_COERCION_SQL}), d AS (\n" + "\nUNION ALL\n".join(
    [f"SELECT 'numerical' AS kind, '{c}' AS column_name, {_ORDER[c]} AS ord, "
     f"count(DISTINCT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c} END) AS nd FROM t" for c in _NUMERICAL]
    + [f"SELECT 'categorical', '{c}', {_ORDER[c]}, count(DISTINCT {c}) FROM t" for c in _TEXTUAL]) + """),
c AS (SELECT * FROM d WHERE (kind = 'numerical' AND nd > 5) OR (kind = 'categorical' AND nd BETWEEN 2 AND 20))
SELECT kind, rank::INTEGER AS rank, column_name FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY ord) AS rank FROM c) WHERE rank <= 3
"""

KPIS_BY_TRIAGE_SQL = f"""
WITH c AS ({CURRENT_SCREENINGS_SQL}),
k AS (SELECT lower(trim(triage, ' \t\r\n')) AS triage, count(*)::BIGINT AS visits, avg({_G}) AS avg_glucose,
  avg(CASE WHEN {_G} > 140 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hyperglycemia_rate,
  avg(CASE WHEN {_G} > 180 THEN 1.0 ELSE 0.0 END)::DOUBLE AS severe_hyperglycemia_rate, avg({_B}) AS avg_bmi,
  avg(CASE WHEN {_B} > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS obesity_rate,
  avg(CASE WHEN {_B} > 35 THEN 1.0 ELSE 0.0 END)::DOUBLE AS severe_obesity_rate, avg({_AGE}) AS avg_age
  FROM c GROUP BY 1),
r AS (SELECT *, least(100.0, round(40 * hyperglycemia_rate + 60 * severe_hyperglycemia_rate + 30 * obesity_rate, 2))
  AS risk_score FROM k)
SELECT *, CASE WHEN risk_score < 30 THEN 'Low Risk' WHEN risk_score < 60 THEN 'Moderate Risk' ELSE 'High Risk' END
  AS risk_level FROM r
"""

PATIENT_TRENDS_SQL = f"""
WITH c AS (SELECT patient_id, record_id, {_DATE} AS day, {_B} AS b,
    CASE WHEN isnan(glucose) OR glucose IN (0, 999) THEN NULL ELSE glucose END AS g FROM ({CURRENT_SCREENINGS_SQL})),
p AS (SELECT patient_id, count(*)::BIGINT AS visits, min(day)::DATE AS first_visit, max(day)::DATE AS last_visit,
    list(g ORDER BY day, record_id) FILTER (g IS NOT NULL) AS gs, list(b ORDER BY day, record_id) FILTER (b IS NOT NULL) AS bs
  FROM c WHERE day IS NOT NULL AND patient_id <> 2999999999999 GROUP BY patient_id HAVING count(*) >= 2)
SELECT patient_id, visits, first_visit, last_visit, gs[1] AS first_glucose, gs[-1] AS last_glucose,
  CASE WHEN len(gs) >= 2 THEN gs[-1] - gs[1] END AS glucose_change,
  CASE WHEN len(bs) >= 2 THEN bs[-1] - bs[1] END AS bmi_change,
  CASE WHEN len(gs) >= 2 THEN CASE WHEN gs[1] <= 140 AND gs[-1] > 140 THEN 'worsened'
    WHEN gs[1] > 140 AND gs[-1] <= 140 THEN 'improved' ELSE 'unchanged' END END AS trend
FROM p
"""

_LABEL = """CASE WHEN lower(trim(diabetes_status, ' \t\r\n')) IN ('1', 'yes', 'positive', 'diabetes', 'diabetic', 'sick')
    THEN 'positive' WHEN lower(trim(diabetes_status, ' \t\r\n')) IN
    ('0', 'no', 'negative', 'non-diabetic', 'nondiabetic', 'healthy') THEN 'negative' END"""


def _last(value: str) -> str:
    return f"(list({value} ORDER BY day NULLS FIRST, record_id) FILTER ({value} IS NOT NULL))[-1]"


PATIENT_REGISTER_SQL = f"""
WITH c AS (SELECT patient_id, record_id, {_DATE} AS day, {_B} AS b, {_AGE} AS a, {_LABEL} AS label,
    CASE WHEN isnan(glucose) OR glucose IN (0, 999) THEN NULL ELSE glucose END AS g,
    CASE WHEN NOT isnan(bloodpressure) THEN bloodpressure END AS p, CASE WHEN NOT isnan(insulin) THEN insulin END AS i
  FROM ({CURRENT_SCREENINGS_SQL}) WHERE patient_id <> 2999999999999),
r AS (SELECT patient_id, count(*)::BIGINT AS visits, max(day)::DATE AS last_visit, {_last("g")} AS glucose,
    {_last("b")} AS bmi, {_last("p")} AS bloodpressure, {_last("a")} AS age, {_last("i")} AS insulin,
    {_last("label")} AS diagnosis FROM c GROUP BY patient_id)
SELECT *, list_filter([CASE WHEN glucose > 140 THEN 'glucose' END, CASE WHEN bmi > 30 THEN 'bmi' END,
  CASE WHEN bloodpressure > 140 THEN 'bloodpressure' END, CASE WHEN age > 50 THEN 'age' END], lambda x: x IS NOT NULL) AS risks
FROM r
"""

VISIT_INCONSISTENCIES_SQL = f"""
WITH c AS (SELECT record_id, patient_id, site_id, ({_DATE})::DATE AS visit_day, ingest_ts::DATE AS arrival,
    {_LABEL} AS label FROM ({CURRENT_SCREENINGS_SQL})),
f AS (
  SELECT record_id, 'unknown_site' AS reason FROM c WHERE site_id NOT IN (SELECT site_id FROM sites)
  UNION ALL SELECT record_id, 'site_closed' FROM c JOIN sites USING (site_id)
    WHERE visit_day < opened_ts::DATE OR visit_day > closed_ts::DATE
  UNION ALL SELECT record_id, 'arrived_early' FROM c WHERE visit_day > arrival
  UNION ALL SELECT DISTINCT a.record_id, 'opposite_labels' FROM c a JOIN c b USING (patient_id, visit_day)
    WHERE a.label <> b.label AND patient_id <> 2999999999999)
SELECT record_id, reason, patient_id, site_id, visit_day FROM f JOIN c USING (record_id)
"""
