"""Model jobs on the current, coerced screening table: candidate training, single-model fits,
feature importances and contributions, and the text-plus-numbers classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesense import sinks
from tablesense.operators import clean as C
from tablesense.operators import explain as EX
from tablesense.operators import models as MD
from tablesense.operators.records import performance_labels
from tablesense.session import scratch_path, stored
from tablesense.sources.tables import current_screenings, materialized, read_table

LINEAR_FEATURES = ("bmi", "bloodpressure", "age", "insulin", "pregnancies", "skin")
BEST_MODEL_TARGETS = (("glucose", "regression"), ("bmi", "regression"), ("bloodpressure", "regression"),
                      ("diabetes_status", "classification"), ("triage", "classification"))


def model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current screenings after type coercion, materialised once for the model jobs."""
    return C.coerce_types(materialized(current_screenings(read_table(spark, base_dir, "screenings"))))[0]


def train_best_models(spark, base_dir, out_dir: str | None = None):
    """One model row per target: the best candidate by hold-out score. The models table and the
    hold-out predictions per target and record are written under ``out_dir`` (else a new
    folder in the checkpoint directory)."""
    df = model_table(spark, base_dir)
    rows, preds = MD.train_best(df, BEST_MODEL_TARGETS)
    models = spark.createDataFrame(rows, "target string, task string, best_model string, score double, "
                                         "train_rows bigint, error string")
    out_dir = out_dir or scratch_path(spark, "models")
    sinks.write_parquet(models, f"{out_dir}/models")
    if preds:
        allp = preds[0]
        for p in preds[1:]:
            allp = allp.unionByName(p)
        sinks.write_parquet(allp, f"{out_dir}/holdout_predictions")
    return models


def _fit_each(spark, base_dir, targets, model_name):
    df = model_table(spark, base_dir)
    out = []
    for target, task in targets:
        num, cat = MD.features_of(target, task)
        out.append(MD.fit(df, target, task, model_name, num, cat))
    return out


def fit_forest_regressor(spark, base_dir):
    """Hold-out R² of a 50-tree random forest for glucose, BMI and blood pressure."""
    res = _fit_each(spark, base_dir, BEST_MODEL_TARGETS[:3], "RandomForest")
    return spark.createDataFrame([(r.target, r.score, r.train_rows, r.test_rows) for r in res],
                                 "target string, r2 double, train_rows bigint, test_rows bigint")


def fit_boosted_regressor(spark, base_dir):
    """Hold-out R² of 50-round gradient-boosted trees for glucose, BMI and blood pressure."""
    res = _fit_each(spark, base_dir, BEST_MODEL_TARGETS[:3], "GradientBoosting")
    return spark.createDataFrame([(r.target, r.score, r.train_rows, r.test_rows) for r in res],
                                 "target string, r2 double, train_rows bigint, test_rows bigint")


def fit_forest_classifier(spark, base_dir):
    """Hold-out accuracy of a 100-tree forest for the diabetes label and triage."""
    res = _fit_each(spark, base_dir, BEST_MODEL_TARGETS[3:], "RandomForestClassifier")
    return spark.createDataFrame([(r.target, r.score, r.classes, r.train_rows, r.test_rows, r.error) for r in res],
                                 "target string, accuracy double, classes int, train_rows bigint, test_rows bigint, "
                                 "error string")


def fit_logistic_classifier(spark, base_dir):
    """Hold-out accuracy of a logistic regression of the diabetes label, with samples."""
    df = model_table(spark, base_dir)
    res = MD.fit(df, "diabetes_status", "classification", "LogisticRegression", list(MD.CLINICAL_NUMERIC), [],
                 min_rows=10)
    sample = []
    if res.predictions is not None:
        sample = [r["predicted"] for r in res.predictions.orderBy("record_id").limit(5).collect()]
    return spark.createDataFrame([(res.score, res.train_rows, res.test_rows, sample, res.error)],
                                 "accuracy double, train_rows bigint, test_rows bigint, sample array<string>, "
                                 "error string")


def _linear(spark, base_dir):
    df = model_table(spark, base_dir)
    data = MD.model_input(df, "glucose", list(LINEAR_FEATURES), [], task="regression")
    res = MD.fit(df, "glucose", "regression", "LinearRegression", list(LINEAR_FEATURES), [], data=data)
    return data, res


def fit_linear_regression(spark, base_dir, model_dir: str | None = None):
    """Least-squares glucose model: one row per term with the hold-out R²; the fitted
    pipeline is saved under ``model_dir`` for scoring."""
    data, res = _linear(spark, base_dir)
    model_dir = model_dir or scratch_path(spark, "glucose-linear-model")
    if res.model is not None:
        res.model.write().overwrite().save(model_dir)
    terms = MD.linear_terms(res, res.numeric) if res.model is not None else []
    return spark.createDataFrame([(t, c, res.score, res.train_rows, res.test_rows) for t, c in terms],
                                 "term string, coefficient double, r2 double, train_rows bigint, test_rows bigint")


def _linear_contributions(spark, base_dir) -> DataFrame:
    data, res = _linear(spark, base_dir)
    if res.model is None:
        return spark.createDataFrame([], "record_id bigint, feature string, value double, contribution double")
    terms = dict(MD.linear_terms(res, res.numeric))
    means = MD.training_means(res, res.numeric)
    return MD.contributions(data, terms, means)


def linear_feature_importance(spark, base_dir, top: int = 10):
    """Features of the glucose linear model ranked by mean absolute contribution."""
    from pyspark.sql import Window

    c = _linear_contributions(spark, base_dir)
    imp = c.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "rank", "feature", "importance")


def linear_row_contributions(spark, base_dir, rows: int = 5):
    """Per-feature contributions of the glucose linear model for the first records."""
    c = _linear_contributions(spark, base_dir)
    first = c.select("record_id").distinct().orderBy("record_id").limit(rows)
    return c.join(first, "record_id").select("record_id", "feature", "value", "contribution")


def forest_feature_importance(spark, base_dir, top: int = 10):
    """Input columns ranked by the diabetes-label forest's own importance."""
    num, cat = MD.classification_features("diabetes_status")
    res = MD.fit(model_table(spark, base_dir), "diabetes_status", "classification", "RandomForestClassifier", num, cat)
    imp = sorted(MD.forest_importance(res, res.numeric, cat) if res.model is not None else [], key=lambda x: (-x[1], x[0]))[:top]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(imp)],
                                 "rank int, feature string, importance double")


def hybrid_text_classifier(spark, base_dir, out_dir: str | None = None):
    """Glucose performance label from clinic-note TF-IDF plus the other numeric columns."""
    numeric = ["bmi", "bloodpressure", "insulin", "pregnancies", "skin"]
    used = read_table(spark, base_dir, "screenings").select("record_id", "ingest_ts", "glucose", "clinic_note", *numeric)
    cur = stored(current_screenings(used), "current")
    labels = performance_labels(cur).select("record_id", F.col("label").alias("perf_label"))
    df = stored(cur.join(labels, "record_id"), "labelled-notes")        # training and scoring read it several times
    (n_train, n_test, acc, err), pred = MD.hybrid_text_classifier(df, "clinic_note", "perf_label", numeric)
    out_dir = out_dir or scratch_path(spark, "hybrid-text-classifier")
    if pred is not None:
        sinks.write_parquet(pred, f"{out_dir}/holdout_predictions")
    return spark.createDataFrame([(n_train, n_test, acc, err)],
                                 "train_rows bigint, test_rows bigint, accuracy double, error string")


def model_features(spark, base_dir):
    """The model feature matrix in long form: (record_id, feature, value), numeric columns
    imputed with their means and categorical columns one-hot (non-zero entries only)."""
    df = model_table(spark, base_dir)
    num, cat = list(MD.CLINICAL_NUMERIC), list(MD.CLINICAL_LABELS)
    known = df.agg(*MD.values(num)).first()
    num = [c for c in num if known[f"_has_{c}"]]
    data = df.select("record_id", *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                                    for c in num], *[F.col(c).cast("string").alias(c) for c in cat])
    stages, _ = MD.feature_stages(num, cat)
    from pyspark.ml import Pipeline

    fitted = Pipeline(stages=stages[:-1]).fit(data)
    out = fitted.transform(data)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_imp_{c}").alias("value")) for c in num])
    parts = out.select("record_id", F.explode(pairs.cast("array<struct<feature:string,value:double>>")).alias("e")).select("record_id", "e.feature", "e.value")
    for c in cat:
        labels = [st for st in fitted.stages if getattr(st, "getOutputCol", lambda: "")() == f"_idx_{c}"][0].labels
        lab = F.array(*[F.lit(x) for x in labels])
        idx = F.col(f"_idx_{c}").cast("int")
        one = out.where(idx < len(labels)).select(
            "record_id", F.concat(F.lit(f"{c}="), F.element_at(lab, idx + 1)).alias("feature"),
            F.lit(1.0).alias("value"))
        parts = parts.unionByName(one)
    return parts


def explained_predictions(spark, base_dir, out_dir: str | None = None):
    """Every held-out prediction of the best models with what each feature contributed to it,
    written as a table under ``out_dir`` (else a new folder in the checkpoint directory)."""
    df = model_table(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "explained-predictions")
    sinks.write_parquet(EX.explained_predictions(df, MD.best_models(df, BEST_MODEL_TARGETS)), out_dir)
    return spark.read.parquet(out_dir)


def permutation_importance(spark, base_dir):
    """How far the held-out score of each best model falls when one feature's values are exchanged."""
    df = model_table(spark, base_dir)
    return EX.permutation_importance(df, MD.best_models(df, BEST_MODEL_TARGETS))


def predict_open_cases(spark, base_dir, out_dir: str | None = None):
    """Predicted outcome and risk band of every current screening without a conclusive label,
    written as a table under ``out_dir`` (else a new folder in the checkpoint directory)."""
    from tablesense.operators.open_cases import predict_open_cases as predict

    out_dir = out_dir or scratch_path(spark, "open-cases")
    sinks.write_parquet(predict(model_table(spark, base_dir)), out_dir)
    return spark.read.parquet(out_dir)
