"""Jobs over the model log (``model_runs``, ``model_predictions``) and the drift memory:
recommendations, anomaly and scenario reports, critic and decisions, run memory, exports.

Jobs that write files take an ``out_dir``; without one they write under a fresh folder in
the session's checkpoint directory (``spark.checkpoint.dir``), a shared file system on a
cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesense import sinks
from tablesense.operators import clean as C
from tablesense.operators import critic as CR
from tablesense.operators import decisions as DE
from tablesense.operators import export as X
from tablesense.operators import kpi as K
from tablesense.operators import memory as M
from tablesense.operators import postprocess as PP
from tablesense.operators import recommend as R
from tablesense.session import scratch_path, stored
from tablesense.sources.tables import current_screenings, read_table


def _runs(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "model_runs")


def _preds(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "model_predictions")


def _recs(spark, base_dir) -> DataFrame:
    return R.recommendations(_runs(spark, base_dir), _preds(spark, base_dir))


def recommendations(spark, base_dir):
    """Risk levels and advice per logged run, target and predicted record."""
    return _recs(spark, base_dir)


def industry_adaptation(spark, base_dir, industry: str = "diabetes"):
    """Recommendation rows reworded for an industry (clinical wording for health)."""
    return R.industry_adaptation(_recs(spark, base_dir), industry)


def sigma_anomalies(spark, base_dir):
    """Logged regression predictions beyond two standard deviations, first fifty per side."""
    return PP.sigma_anomalies(_runs(spark, base_dir), _preds(spark, base_dir))


def alert_counts(spark, base_dir):
    """Per run and target: prediction moments, deviation counts and a review signal."""
    return PP.alert_counts(_runs(spark, base_dir), _preds(spark, base_dir))


def scenario_analysis(spark, base_dir):
    """Best, worst and most likely outcome per run and target, volatility and first advice."""
    return PP.scenario_analysis(_runs(spark, base_dir), _preds(spark, base_dir), _recs(spark, base_dir))


def r2_by_run_target(spark, base_dir):
    """R² of every logged regression run and target, recomputed from its predictions."""
    return PP.r2_by_run_target(_preds(spark, base_dir))


def accuracy_by_run_target(spark, base_dir):
    """Accuracy of every logged classification run and target, recomputed."""
    return PP.accuracy_by_run_target(_preds(spark, base_dir))


def cleaned_screenings(spark, base_dir) -> DataFrame:
    """Screenings after type coercion, automatic cleaning and the final fill."""
    coerced = C.coerce_types(read_table(spark, base_dir, "screenings"))[0]
    return C.fill_unknown(C.autofix(coerced).cleaned)


def self_critic_by_run(spark, base_dir):
    """Trust of each logged run from data-quality and model risk points."""
    return CR.self_critic_by_run(_runs(spark, base_dir), _preds(spark, base_dir), cleaned_screenings(spark, base_dir))


def impact_estimate(spark, base_dir):
    """Revenue, cost and net impact per regression model row, scaled by the run's critic flags."""
    runs, preds = _runs(spark, base_dir), _preds(spark, base_dir)
    critic = CR.self_critic_by_run(runs, preds, cleaned_screenings(spark, base_dir))
    return PP.impact_estimate(runs, preds, critic)


def clinical_decisions(spark, base_dir):
    """Decision rows per run from its critic verdict, the population KPIs of the coerced
    screenings and the run's model scores."""
    runs, preds = _runs(spark, base_dir), _preds(spark, base_dir)
    critic = CR.self_critic_by_run(runs, preds, cleaned_screenings(spark, base_dir))
    kpis = K.global_kpis(C.coerce_types(read_table(spark, base_dir, "screenings"))[0])
    return DE.clinical_decisions(preds, critic, kpis)


def smoothed_confidence(spark, base_dir):
    """Mean of the last fifty model confidences per target, at every run."""
    return M.smoothed_confidence(_runs(spark, base_dir))


def drift_from_memory(spark, base_dir):
    """Drift of every saved column statistic against the previous one."""
    return M.drift_from_memory(read_table(spark, base_dir, "drift_memory"))


def confidence_history_compaction(spark, base_dir, out_dir: str | None = None):
    """The compacted history; also stored with an atomic replace under ``out_dir``."""
    hist = M.confidence_history_compaction(_runs(spark, base_dir))
    path = out_dir or scratch_path(spark, "confidence_history")
    sinks.replace_table(hist, path)
    return sinks.read_current(spark, path)


def memory_update_drift(spark, base_dir, out_dir: str | None = None, run_time: dt.datetime | None = None):
    """Drift of the current screenings against the memory: the stored one and what earlier runs
    added under ``out_dir`` (else a new folder in the checkpoint directory). The snapshot of the
    input and the new statistics are added there under the run time, so a rerun of the same run
    replaces them, and the next run is compared with this one."""
    cur = C.coerce_types(current_screenings(read_table(spark, base_dir, "screenings")))[0]
    out_dir = out_dir or scratch_path(spark, "memory")
    run_time = (run_time or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0, tzinfo=None)
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    saved = ["snapshot_id", "column_name", "run_ts", "mean", "std"]
    memory = read_table(spark, base_dir, "drift_memory").withColumn("snapshot_id", F.col("snapshot_id").cast("string")).select(saved)
    earlier = sinks.read_merged(spark, f"{out_dir}/statistics")
    if earlier is not None:
        memory = memory.unionByName(earlier.where(F.col("snapshot_id") != stamp).select(saved))
    drift = stored(M.memory_update_drift(cur, memory), "drift")
    sinks.write_partitions(X.dataset_snapshot(cur, stamp), f"{out_dir}/snapshots", ["snapshot_id"])
    stats = drift.select(F.lit(stamp).alias("snapshot_id"), "column_name", F.lit(run_time).cast("timestamp_ntz").alias("run_ts"),
                         "mean", "std", "row_count")
    sinks.merge_table(stats, f"{out_dir}/statistics", ["snapshot_id", "column_name"])
    return drift.drop("row_count")


def drift_by_ingest_day(spark, base_dir):
    """Day-over-day drift of each clinical column, one batch per ingest day."""
    coerced = C.coerce_types(read_table(spark, base_dir, "screenings"))[0]
    return M.drift_by_batch(coerced.withColumn("batch", F.to_date("ingest_ts")), "batch")


def export_flat_predictions(spark, base_dir, out_dir: str | None = None):
    """Export rows of the predictions, written as CSV (with header) and JSON lines next to a
    run summary CSV under ``out_dir`` (else a new folder in the checkpoint directory)."""
    runs = _runs(spark, base_dir)
    flat = X.flat_predictions(runs, _preds(spark, base_dir))
    out_dir = out_dir or scratch_path(spark, "export-predictions")
    sinks.write_csv(flat, f"{out_dir}/predictions_csv")
    sinks.write_json_lines(flat, f"{out_dir}/predictions_json")
    sinks.write_csv(X.run_summary(runs), f"{out_dir}/run_summary_csv")
    return flat


def export_flat_recommendations(spark, base_dir, out_dir: str | None = None):
    """Export rows of the recommendations with position and clinical action."""
    flat = X.flat_recommendations(_recs(spark, base_dir))
    out_dir = out_dir or scratch_path(spark, "export-recommendations")
    sinks.write_csv(flat, f"{out_dir}/recommendations_csv")
    sinks.write_json_lines(flat, f"{out_dir}/recommendations_json")
    return flat


def run_summary(spark, base_dir, out_dir: str | None = None):
    """Per run: targets modelled, models without error, failures; CSV under ``out_dir``."""
    s = X.run_summary(_runs(spark, base_dir))
    out_dir = out_dir or scratch_path(spark, "run-summary")
    sinks.write_csv(s, f"{out_dir}/run_summary_csv")
    return s


def report_join(spark, base_dir):
    """Each exported prediction with its recommendation, for the per-target report."""
    runs, preds = _runs(spark, base_dir), _preds(spark, base_dir)
    return X.report_join(X.flat_predictions(runs, preds), R.recommendations(runs, preds))


def flatten_report_records(spark, base_dir):
    """Nested report records of the model log as flat underscore-named columns."""
    return X.flatten(X.nested_model_records(_runs(spark, base_dir)))


def dataset_snapshot(spark: SparkSession, base_dir: str, snapshot_id: str | None = None,
                     out_dir: str | None = None):
    """The current screenings stamped with the run time, appended to a store partitioned by
    snapshot id (``out_dir``, else a new folder in the checkpoint directory); a rerun with the
    same id replaces its partition. Returns the stored snapshot."""
    sid = snapshot_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    snap = X.dataset_snapshot(current_screenings(read_table(spark, base_dir, "screenings")), sid)
    out_dir = out_dir or scratch_path(spark, "snapshots")
    sinks.write_partitions(snap, out_dir, ["snapshot_id"])
    stored = spark.read.schema(snap.schema).parquet(out_dir).where(F.col("snapshot_id") == sid)
    return stored.select("snapshot_id", *[c for c in snap.columns if c != "snapshot_id"])
