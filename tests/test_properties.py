"""Property checks for jobs without a single exact answer: approximate profiles stay within
their error bounds, and trained models clear their quality floors."""

import pytest
from pyspark.sql import functions as F

from tablesense.plans import model_jobs as MJ
from tablesense.plans import screening_jobs as S


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r["column_name"]: r["distinct_count"] for r in S.column_profile(spark, sf001).collect()}
    approx = {r["column_name"]: r["distinct_estimate"] for r in S.approx_column_profile(spark, sf001).collect()}
    for c, n in exact.items():
        err = abs(approx[c] - n)
        assert err <= 1 if n < 20 else err <= 0.05 * n, (c, n, approx[c])


def test_approx_quartiles_within_rank_bound(spark, sf001):
    rows = S.approx_iqr_outliers(spark, sf001).collect()
    df = S.screenings(spark, sf001)
    for r in rows:
        x = F.nanvl(F.col(r["column_name"]).cast("double"), F.lit(None).cast("double"))
        vals = sorted(v[0] for v in df.select(x).where(x.isNotNull()).collect())
        n = len(vals)
        for q, v in ((0.25, r["q1"]), (0.75, r["q3"])):
            ranks = [i for i, y in enumerate(vals) if y == v]
            assert ranks, (r["column_name"], v)
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.001 * n + 1
        lo, hi = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["outliers"] == sum(1 for y in vals if y < lo or y > hi)


@pytest.mark.parametrize("job", ["fit_forest_classifier", "fit_logistic_classifier"])
def test_diabetes_classifier_beats_majority(spark, sf001, job):
    out = getattr(MJ, job)(spark, sf001).collect()
    row = [r for r in out if r.asDict().get("target", "diabetes_status") == "diabetes_status"][0]
    cur = MJ.model_table(spark, sf001).where(F.col("diabetes_status").isNotNull())
    test = cur.where(F.substring(F.md5(F.col("record_id").cast("string")), 1, 2) < "33")
    counts = [r["count"] for r in test.groupBy("diabetes_status").count().collect()]
    assert row["accuracy"] > max(counts) / sum(counts)


def test_glucose_forest_and_importance(spark, sf001):
    r2 = {r["target"]: r["r2"] for r in MJ.fit_forest_regressor(spark, sf001).collect()}
    assert r2["glucose"] > 0
    top = [r["feature"] for r in MJ.forest_feature_importance(spark, sf001).orderBy("rank").collect()]
    assert "glucose" in top[:3]


def test_cleaned_corpus_tfidf_properties(spark, sf001):
    import math
    import re as _re

    from tablesense.operators.text import english_stop_words
    from tablesense.plans import text_jobs as T

    rows = T.tfidf_cleaned_corpus(spark, sf001).collect()
    terms = {r["term"] for r in rows}
    assert 0 < len(terms) <= 1000
    assert not terms & set(english_stop_words())
    assert all(_re.fullmatch(r"[a-z]{2,}", t) for t in terms)
    norms = {}
    for r in rows:
        norms[r["record_id"]] = norms.get(r["record_id"], 0.0) + r["weight"] ** 2
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in norms.values())
