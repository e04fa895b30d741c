"""The boosted regressor explains part of the glucose values it hasn't seen."""

from tablesense.plans import model_jobs


def test_boosted_regressor_beats_the_mean(spark, sf001):
    found = {r["target"]: r["r2"] for r in model_jobs.fit_boosted_regressor(spark, sf001).collect()}
    assert found["glucose"] > 0
