"""The prediction/recommendation report join against a pandas pairing of the same rows."""

import pandas as pd
import pytest

from tablesense.plans import model_log_jobs as L


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_join_pairs_rows(spark, request, which):
    base = request.getfixturevalue(which)
    flat = L.export_flat_predictions(spark, base).toPandas()
    recs = L.recommendations(spark, base).toPandas()
    got = L.report_join(spark, base).toPandas()
    assert len(got) == len(flat)
    recs = recs[recs["idx"].notna()].copy()
    key = ["run_id", "target", "idx"]
    flat["_k"] = flat.sort_values("prediction_value", na_position="first").groupby(key, dropna=False).cumcount()
    recs["_k"] = recs.sort_values("prediction", na_position="first").groupby(key, dropna=False).cumcount()
    expect = flat.merge(recs[key + ["_k", "risk_level", "recommendation"]], on=key + ["_k"], how="left")
    cols = ["run_id", "target", "idx", "prediction_value", "model", "risk_level", "recommendation"]

    def norm(d):
        return sorted(tuple("<na>" if pd.isna(v) else v for v in row) for row in d[cols].itertuples(index=False))

    assert norm(got) == norm(expect)
