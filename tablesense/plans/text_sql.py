"""Reference SQL (DuckDB dialect) for the text and question jobs.

On the screening table the text columns are triage, clinic_note, scan_path, device_fw and
record_source (diabetes_status is the detected label, visit_date and age are coerced away).
"""

from tablesense.plans.screening_sql import CURRENT_SCREENINGS_SQL

_TEXT = ("triage", "clinic_note", "scan_path", "device_fw", "record_source")

_TF = f"WITH c AS ({CURRENT_SCREENINGS_SQL}), l AS (\n" + "\nUNION ALL\n".join(
    f"SELECT record_id, '{col}' AS column_name, coalesce({col}, '') AS text FROM c" for col in _TEXT) + r"""),
t AS (SELECT record_id, column_name, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM l),
tf AS (SELECT record_id, column_name, term, count(*) AS tf FROM t GROUP BY ALL),
tot AS (SELECT column_name, term, sum(tf) AS corpus_count, count(*) AS doc_freq FROM tf GROUP BY ALL),
v AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY corpus_count DESC, term) AS rank FROM tot),
vocab AS (SELECT * FROM v WHERE rank <= 50)
"""

NOTE_VOCABULARY_SQL = _TF + """
SELECT column_name, rank::INTEGER AS rank, term, corpus_count::BIGINT AS corpus_count, doc_freq::BIGINT AS doc_freq
FROM vocab
"""

TFIDF_NOTE_TERMS_SQL = _TF + """,
n AS (SELECT count(*) AS n FROM c),
w AS (SELECT tf.record_id, tf.column_name, tf.term, tf.tf * (ln((1 + n) / (1 + doc_freq)) + 1) AS w
      FROM tf JOIN vocab USING (column_name, term), n),
z AS (SELECT *, sqrt(sum(w * w) OVER (PARTITION BY record_id, column_name)) AS norm FROM w)
SELECT record_id, column_name, term, column_name || '_' || term AS feature, w / norm AS weight FROM z WHERE w / norm > 0
"""

_Q = r"trim(lower(question), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

_COLUMNS = ("record_id", "patient_id", "site_id", "visit_date", "ingest_ts", "glucose", "bmi", "bloodpressure", "age",
            "insulin", "pregnancies", "skin", "diabetes_status", "triage", "clinic_note", "scan_path", "device_fw",
            "record_source")

QUESTION_COLUMN_SQL = "WITH cols AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', {i + 1})" for i, c in enumerate(_COLUMNS)) + f""") AS t(column_name, ordinal)),
q AS (SELECT question_id, {_Q} AS q FROM questions),
m AS (SELECT question_id, column_name, CASE WHEN lower(column_name) = q THEN 0 ELSE 1 END AS r, ordinal FROM q, cols
      WHERE lower(column_name) = q
         OR contains(replace(q, ' ', ''), replace(replace(lower(column_name), '_', ''), ' ', ''))
         OR contains(replace(replace(lower(column_name), '_', ''), ' ', ''), replace(q, ' ', '')))
SELECT q.question_id, arg_min(m.column_name, m.r * 1000 + m.ordinal) AS column_name
FROM q LEFT JOIN m ON q.question_id = m.question_id GROUP BY q.question_id
"""

QUESTION_INTENT_SQL = f"""
WITH q AS (SELECT question_id, {_Q} AS q FROM questions), c AS ({QUESTION_COLUMN_SQL})
SELECT q.question_id, CASE
  WHEN contains(q, 'rows') OR contains(q, 'row count') THEN 'info'
  WHEN contains(q, 'columns') THEN 'columns'
  WHEN contains(q, 'summary') OR contains(q, 'describe') THEN 'summary'
  WHEN contains(q, 'head') THEN 'head'
  WHEN contains(q, 'quality') OR contains(q, 'good') THEN 'quality'
  WHEN contains(q, 'missing') OR contains(q, 'null') THEN 'missing'
  WHEN contains(q, 'correlation') THEN 'correlation'
  WHEN contains(q, 'outlier') THEN 'outliers'
  WHEN c.column_name IS NOT NULL THEN 'column_info'
  ELSE 'fallback' END AS intent
FROM q JOIN c ON q.question_id = c.question_id
"""
