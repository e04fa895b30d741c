"""Grouped issue list per chunk against the issue list of each chunk alone, and the autofix
log against a pandas computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from tablesense.functions.exprs import clean_nan
from tablesense.operators import clean as C
from tablesense.operators import quality as Q
from tablesense.plans import screening_jobs as S


def test_issues_by_chunk_equals_each_chunk_alone(spark, sf001):
    got = S.issues_by_chunk(spark, sf001, chunk_rows=3000).collect()
    df = S.screenings(spark, sf001)
    ordered = df.orderBy("record_id", "ingest_ts").collect()
    n = len(ordered)
    chunks = sorted({r["chunk_id"] for r in got})
    assert chunks == list(range(math.ceil(n / 3000)))
    for k in chunks:
        part = spark.createDataFrame(ordered[k * 3000:(k + 1) * 3000], df.schema)
        expect = Q.issue_list(part).collect()
        mine = [r for r in got if r["chunk_id"] == k]
        cols = ["issue_no", "column_name", "issue_type", "affected", "severity"]
        ok, why = rows_equal([{c: r[c] for c in cols} for r in mine], [tuple(r[c] for c in cols) for r in expect], cols)
        assert ok, (k, why)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_autofix_log_matches_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    coerced = S.coerced(spark, base)
    pdf = clean_nan(coerced).toPandas()
    types = dict(coerced.dtypes)
    expect = []
    keep = []
    for c in pdf.columns:
        nulls = int(pdf[c].isna().sum())
        share = nulls / len(pdf) if len(pdf) else 0.0
        if nulls == 0:
            keep.append(c)
        elif share > 0.2:
            expect.append((1, c, "drop_missing", share))
        else:
            keep.append(c)
            if types[c] in ("bigint", "int", "double"):
                mean = float(pdf[c].astype("float64").mean())
                pdf[c] = pdf[c].astype("float64").fillna(mean)
                expect.append((1, c, "impute_mean", mean))
            elif types[c].startswith("timestamp"):
                expect.append((1, c, "skip_impute", None))
            else:
                pdf[c] = pdf[c].fillna("N/A")
                expect.append((1, c, "impute_na", None))
    filled = pdf[keep]
    deduped = filled.drop_duplicates()
    expect.append((2, "*", "drop_duplicates", float(len(filled) - len(deduped))))
    for c in deduped.columns:
        if deduped[c].nunique(dropna=True) <= 1:
            expect.append((3, c, "drop_constant", None))
    got = C.autofix(coerced).log
    ok, why = rows_equal(got.collect(), expect, got.columns)
    assert ok, why
