"""Prediction of the diabetes outcome of screenings without a conclusive label."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import clean_nan
from tablesense.operators.models import classification_features, estimator, feature_stages, split_frame

POSITIVE = ("1", "yes", "positive", "diabetes", "diabetic", "sick")
NEGATIVE = ("0", "no", "negative", "non-diabetic", "nondiabetic", "healthy")


def outcome(status: Column) -> Column:
    """``positive``, ``negative`` or, for anything else, ``open``."""
    word = F.lower(F.btrim(status.cast("string"), F.lit(" \t\r\n")))
    return F.when(word.isin(*POSITIVE), "positive").when(word.isin(*NEGATIVE), "negative").otherwise("open")


def predict_open_cases(current: DataFrame, min_rows: int = 20) -> DataFrame:
    """One row per record with an open outcome: its probability of being positive, with a band.

    A forest learns from the labelled records of the training set; ``accuracy`` is that on the
    labelled hold-out records and ``majority_share`` what always guessing their commoner label
    would reach. With fewer than ``min_rows`` training records, or only one label among them,
    nothing is predicted and those columns are null.
    """
    numeric, classes = classification_features("diabetes_status")
    rows = split_frame(clean_nan(current).select(
        "record_id", "patient_id", *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.col(c).cast("string").alias(c) for c in classes], outcome(F.col("diabetes_status")).alias("outcome")))
    labelled = rows.where("outcome <> 'open'").withColumn("label", (F.col("outcome") == "positive").cast("double"))
    counts = {(r["split"], r["outcome"]): r for r in labelled.groupBy("split", "outcome").agg(
        F.count("*").alias("n"), *[F.count(c).alias(c) for c in numeric]).collect()}
    size = lambda split: [counts[split, o]["n"] if (split, o) in counts else 0 for o in ("positive", "negative")]
    share = max(size("test")) / sum(size("test")) if sum(size("test")) else None
    accuracy, scored = None, rows.where("outcome = 'open'").withColumn("probability", F.lit(None).cast("double"))
    if sum(size("train")) >= min_rows and min(size("train")):
        filled = [c for c in numeric if any(r[c] for (split, _), r in counts.items() if split == "train")]
        model = Pipeline(stages=[*feature_stages(filled, classes)[0], estimator("RandomForestClassifier")]) \
            .fit(labelled.where("split = 'train'"))
        score = lambda part: model.transform(part).withColumn("probability", vector_to_array("probability")[1])
        right = (F.col("probability") > 0.5) == (F.col("label") == 1)
        accuracy = score(labelled.where("split = 'test'")).agg(F.avg(right.cast("double"))).first()[0]
        scored = score(rows.where("outcome = 'open'"))
    p = F.col("probability")
    return scored.select(
        "record_id", "patient_id", "probability",
        F.when(p > 0.5, "positive").when(p.isNotNull(), "negative").alias("prediction"),
        F.when(p < 0.3, "Low").when(p < 0.7, "Medium").when(p.isNotNull(), "High").alias("risk_level"),
        F.lit(accuracy).cast("double").alias("accuracy"), F.lit(share).cast("double").alias("majority_share"))
