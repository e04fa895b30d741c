"""Correlations and duplicate counts against pandas and known tables."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablesense.functions.comoments import batch_moments, merged_moments
from tablesense.operators.profile import correlation_matrix
from tablesense.operators.quality import row_counts

def test_correlations_match_pairwise_deletion(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 40)) + rng.normal(size=(3000, 1))
    x[:, 1] = x[:, 1] * 1e-3 + 1e9               # a small spread around a large mean
    x[:, 2] = 0.1                                # constant
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 3] = np.where(np.isnan(x[:, 4]), 5.0, np.nan)     # never present together with column 4
    x[:, 5] = np.where(np.isnan(x[:, 6]), x[:, 5], 0.3)    # constant where column 6 is present
    table = pd.DataFrame(x, columns=[f"c {i}" for i in range(40)])
    df = spark.createDataFrame(table).repartition(7)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df).collect()}
    expected = table.corr(min_periods=2)
    assert len(got) == 1600
    unknown = [("c 2", "c 7"), ("c 2", "c 2"), ("c 3", "c 4"), ("c 5", "c 6"), ("c 6", "c 5"), ("c 3", "c 3")]
    assert [got[pair] for pair in unknown] == [None] * len(unknown)
    for (a, b), r in got.items():
        if not {a, b} & {"c 2", "c 3"} and (a, b) not in unknown:
            assert abs(r - expected.loc[a, b]) < (1e-3 if "c 1" in (a, b) else 1e-9), (a, b)


def test_infinite_values_leave_other_pairs_alone(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, math.inf), (3.0, 7.0, 2.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df).collect()}
    assert got["a", "c"] is None and got["c", "c"] is None
    assert abs(got["a", "b"] - np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]) < 1e-12


def test_moments_merge_in_any_split():
    x = np.random.default_rng(2).normal(100, 3, size=(500, 4))
    x[::7, 2] = np.nan
    whole = batch_moments(x)
    for cut in (1, 7, 250, 499):
        assert np.allclose(merged_moments(batch_moments(x[:cut]), batch_moments(x[cut:])), whole, rtol=1e-9)


def test_duplicate_counts_survive_equal_fingerprints(spark):
    rows = [("a", None, 1.0), ("a", None, 1.0), (None, "a", 1.0), ("b", "x", math.nan), ("b", "x", math.nan),
            ("b", "x", None), ("b", "y", 0.0), ("b", "y", -0.0), (None, "a", 2.0), ("c", "z", 3.0)]
    df = spark.createDataFrame(rows, "site string, note string, x double")

    def same_for_all(frame):
        return F.lit(1)

    def by_length(frame):
        return F.length(F.coalesce("note", F.lit("")))

    for options in ({}, {"fingerprint": same_for_all}, {"fingerprint": by_length}):
        assert [tuple(r) for r in row_counts(df, **options).collect()] == [(10, 7)]
        by_site = {r["site"]: (r["rows"], r["distinct_rows"]) for r in row_counts(df, ["site"], **options).collect()}
        assert by_site == {"a": (2, 1), None: (2, 2), "b": (5, 3), "c": (1, 1)}
