"""Self-critic and impact estimate against a pandas computation of the same rules."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tablesense.plans import model_log_jobs as L


def _critic_expected(spark, base):
    cleaned = L.cleaned_screenings(spark, base).toPandas()
    for c in cleaned.columns:
        if cleaned[c].dtype.kind == "f":
            cleaned[c] = cleaned[c].where(~np.isnan(cleaned[c]))
    n = len(cleaned)
    data_points, data_flags = 0, 0
    if n < 50:
        data_points, data_flags = data_points + 2, data_flags + 1
    share = cleaned.isna().mean().mean() if n else 0.0
    if share > 0.1:
        data_points, data_flags = data_points + 2, data_flags + 1
    elif share > 0:
        data_points, data_flags = data_points + 1, data_flags + 1
    if n - len(cleaned.drop_duplicates()) > 10:
        data_points, data_flags = data_points + 2, data_flags + 1
    if any(cleaned[c].nunique(dropna=True) <= 1 for c in cleaned.columns):
        data_points, data_flags = data_points + 1, data_flags + 1

    runs = pd.read_parquet(os.path.join(base, "model_runs.parquet"))
    preds = pd.read_parquet(os.path.join(base, "model_predictions.parquet"))
    errors = set(map(tuple, runs[runs["error"].notna()][["run_id", "target"]].values))
    reg = preds[(preds["task"] == "regression") & preds["prediction_num"].notna()].copy()
    reg = reg[~np.isnan(reg["prediction_num"])]
    reg = reg[[(a, b) not in errors for a, b in zip(reg["run_id"], reg["target"])]]
    spread = reg.groupby(["run_id", "target"])["prediction_num"].agg(["count", lambda s: s.std(ddof=0)])
    spread.columns = ["n", "sd"]
    out = {}
    for run_id, group in runs.groupby("run_id"):
        points, flags = data_points, data_flags
        for _, r in group.iterrows():
            if r["error"] is not None and not (isinstance(r["error"], float) and math.isnan(r["error"])):
                points, flags = points + 3, flags + 1
                continue
            metric = 0.0 if pd.isna(r["score"]) else r["score"]
            if metric < 0.6:
                points, flags = points + 2, flags + 1
            elif metric < 0.75:
                points, flags = points + 1, flags + 1
            key = (r["run_id"], r["target"])
            if key in spread.index and spread.loc[key, "n"] >= 2 and spread.loc[key, "sd"] > 1.0:
                points, flags = points + 1, flags + 1
        trust = "low" if points >= 6 else "medium" if points >= 3 else "high"
        out[run_id] = (points, flags, trust, trust == "low")
    return out, runs, reg


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_self_critic_and_impact(spark, request, which):
    base = request.getfixturevalue(which)
    expect, runs, reg = _critic_expected(spark, base)
    got = {r["run_id"]: (r["risk_score"], r["flag_count"], r["trust_level"], r["blocked"])
           for r in L.self_critic_by_run(spark, base).collect()}
    assert got == expect

    impact = {(r["run_id"], r["target"]): r for r in L.impact_estimate(spark, base).collect()}
    ok_runs = runs[(runs["task"] == "regression") & runs["error"].isna()]
    expected_keys = set()
    for _, r in ok_runs.iterrows():
        vals = reg[(reg["run_id"] == r["run_id"]) & (reg["target"] == r["target"])]["prediction_num"]
        if len(vals) == 0:
            continue
        expected_keys.add((r["run_id"], r["target"]))
        avg, std = vals.mean(), vals.std(ddof=0)
        conf = 0.5 if pd.isna(r["score"]) or r["score"] == 0 else r["score"]
        flags = expect[r["run_id"]][1]
        mult = 1.0 if flags == 0 else 0.85 if flags <= 3 else 0.7
        revenue = avg * 1000 * conf * mult
        cost = avg * 500 * (1 + std / (avg + 1)) * (1 - conf)
        g = impact[(r["run_id"], r["target"])]
        assert math.isclose(g["avg_prediction"], avg, rel_tol=1e-9)
        assert abs(g["revenue"] - round(revenue, 2)) <= 0.011 and abs(g["cost"] - round(cost, 2)) <= 0.011
        assert g["favourable"] == (revenue > cost)
        assert g["risk_level"] == ("Low" if conf >= 0.8 else "Medium" if conf >= 0.6 else "High")
    assert set(impact) == expected_keys
