"""Open outcomes, and what cleaning did to the issue list."""

from tablesense.operators.clean import fill_unknown
from tablesense.operators.open_cases import predict_open_cases
from tablesense.plans import model_jobs, screening_jobs

COLUMNS = ("record_id long, patient_id long, glucose double, bmi double, bloodpressure double, age double, insulin double, "
           "pregnancies int, skin double, diabetes_status string, triage string")


def test_open_cases_beat_the_majority(spark, sf001):
    rows = model_jobs.predict_open_cases(spark, sf001).collect()
    assert rows and all(r.accuracy > r.majority_share and 0 <= r.probability <= 1 for r in rows)
    assert all((r.prediction == "positive") == (r.probability > 0.5) for r in rows)


def test_too_few_labels_predict_nothing(spark):
    """Measures made up for the test."""
    row = lambda i, status: (i, i, 100.0 + i, None, None, None, None, None, None, status, None)
    few = spark.createDataFrame([row(1, " YES\n"), row(2, "healthy"), row(3, None), row(4, "pending")], COLUMNS)
    rows = predict_open_cases(few).collect()
    assert {r.record_id for r in rows} == {3, 4}
    assert all(r.probability is r.prediction is r.risk_level is r.accuracy is None for r in rows)
    many = spark.createDataFrame([row(i, ("yes", "no", None)[i % 3]) for i in range(90)], COLUMNS)
    assert all(r.prediction for r in predict_open_cases(many).collect())    # columns without any value are left out


def test_cleaning_leaves_no_duplicates_or_constant_columns(spark, odd_dir):
    rows = screening_jobs.issues_clean(spark, odd_dir).collect()
    left = [r for r in rows if r.issue_no is not None]
    assert sorted(r.issue_no for r in left) == list(range(1, len(left) + 1))
    assert not {r.issue_type for r in left} & {"Duplicate Rows", "Constant Column"}
    assert {r.column_name for r in left if r.issue_type == "Missing Values"} <= {"visit_date", "ingest_ts"}
    raw = screening_jobs.issue_list(spark, odd_dir).collect()
    assert {(r.column_name, r.issue_type) for r in raw} == {(r.column_name, r.issue_type) for r in rows if r.outcome != "new"}


def test_filled_types_do_not_depend_on_the_rows(spark):
    rows = [(1, 2, "a"), (2, None, None)]
    for part in (rows, rows[:1], []):
        filled = fill_unknown(spark.createDataFrame(part, "record_id long, pregnancies int, triage string"))
        assert filled.dtypes == [("record_id", "bigint"), ("pregnancies", "double"), ("triage", "string")]
        assert filled.where("pregnancies is null or triage is null").count() == 0
