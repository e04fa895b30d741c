"""End-to-end report jobs and the catalog loader.

``full_analysis_report`` runs the whole chain on the stored tables (coercion, cleaning,
profile, issues, KPIs, models, recommendations, critic, decisions, history, export) and
writes every section as a table; it returns one row per section with its row count and
location. ``report_sections_write`` writes the per-run report sections.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesense import sinks
from tablesense.operators import clean as C
from tablesense.operators import critic as CR
from tablesense.operators import decisions as DE
from tablesense.operators import export as X
from tablesense.operators import kpi as K
from tablesense.operators import memory as M
from tablesense.operators import postprocess as PP
from tablesense.operators import profile as P
from tablesense.operators import quality as Q
from tablesense.operators import recommend as R
from tablesense.operators.models import train_best
from tablesense.plans.model_jobs import BEST_MODEL_TARGETS
from tablesense.session import ensure_checkpoint_dir, scratch_path, stored
from tablesense.sources.tables import current_screenings, materialized, read_table

SECTIONS_SCHEMA = "section string, rows bigint, path string"


#: Predictions of one run that a task writes at most, about.
FILE_RECORDS = 1_000_000


def _write_sections(spark: SparkSession, sections: dict[str, DataFrame], out_dir: str,
                    partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Writes each section and returns its rows and location.

    Rows are counted while they are written; only a store that held partitions before is read again.
    """
    out = []
    for name, df in sections.items():
        path = os.path.join(out_dir, name)
        parts = (partition_by or {}).get(name)
        added = bool(parts) and sinks.exists(spark, path)
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        if parts:
            sinks.write_partitions(counted, path, parts)
        else:
            sinks.write_parquet(counted, path)
        rows = spark.read.schema(df.schema).parquet(path).count() if added else written.get["rows"]
        out.append((name, rows, path))
    return spark.createDataFrame(out, SECTIONS_SCHEMA)


def _together(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Brings the rows of each run together, so that not every task writes a file into every run's folder.

    The runs are dealt over all tasks, and the records of runs with very many predictions over several.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Not the run itself: of a table grouped by run, Spark would drop that repartition and write in one task if it's small.
    run = F.xxhash64("run_id")
    if "idx" not in df.columns:
        return df.repartition(tasks, run)
    large = predictions.groupBy("run_id").agg(F.ceil(F.count(F.lit(1)) / FILE_RECORDS).alias("_files")).where("_files > 1")
    return df.join(F.broadcast(large), "run_id", "left").repartition(
        tasks, run, F.pmod(F.xxhash64("idx"), F.coalesce("_files", F.lit(1)))).select(*df.columns)


def full_analysis_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         train_models: bool = True, run_time: dt.datetime | None = None) -> DataFrame:
    """The whole analysis of the uploaded screening table, written section by section."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or scratch_path(spark, "full-report")
    stamp = (run_time or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    raw = read_table(spark, base_dir, "screenings")
    sites = read_table(spark, base_dir, "sites")
    runs = read_table(spark, base_dir, "model_runs")
    preds = read_table(spark, base_dir, "model_predictions")
    memory = read_table(spark, base_dir, "drift_memory")

    coerced, coercion = C.coerce_types(raw)
    fixed = C.autofix(coerced)
    cleaned = C.fill_unknown(fixed.cleaned)
    # The current table, the recommendations and the verdicts feed several sections and all models: each is computed once.
    current = C.coerce_types(materialized(current_screenings(raw)))[0]
    # The exact column statistics and the row counts feed several sections: computed once,
    # then read back from the checkpoint folder (a few rows; the lineage is cut).
    stats = P.column_stats(raw).checkpoint(eager=True)
    counts = Q.row_counts(raw).checkpoint(eager=True)
    recs = stored(R.recommendations(runs, preds), "recommendations")
    critic = stored(CR.self_critic_by_run(runs, preds, cleaned), "critic")
    kpis = K.global_kpis(coerced)
    sections: dict[str, DataFrame] = {
        "coercion": coercion,
        "autofix_log": fixed.log,
        "profile": P.column_profile(raw, stats=stats),
        "ml_readiness": P.ml_readiness(raw, stats=stats),
        "issues_raw": Q.issue_list(raw, stats=stats, counts=counts),
        "issues_clean": Q.issue_list(cleaned),
        "quality_score": Q.quality_score(raw, stats, counts),
        "data_health": Q.data_health(raw, stats=stats, counts=counts),
        "global_kpis": kpis,
        "risk_score": K.population_risk_score(coerced),
        "kpi_features": K.kpi_feature_stats(coerced),
        "insights": K.insight_report(raw),
        "kpis_by_site": K.kpis_by_site(current, sites),
        "recommendations": recs,
        "clinical_actions": R.industry_adaptation(recs),
        "alerts": PP.alert_counts(runs, preds),
        "scenarios": PP.scenario_analysis(runs, preds, recs),
        "impact": PP.impact_estimate(runs, preds, critic),
        "critic": critic,
        "decisions": DE.clinical_decisions(preds, critic, kpis),
        "smoothed_confidence": M.smoothed_confidence(runs),
        "drift": M.memory_update_drift(current, memory).withColumn("run_stamp", F.lit(stamp)),
        "export_predictions": X.flat_predictions(runs, preds),
        "export_recommendations": X.flat_recommendations(recs),
        "run_summary": X.run_summary(runs),
        "snapshot": X.dataset_snapshot(current, stamp),
    }
    if train_models:
        rows, holdout = train_best(current, BEST_MODEL_TARGETS)
        sections["models"] = spark.createDataFrame(
            rows, "target string, task string, best_model string, score double, train_rows bigint, error string")
    return _write_sections(spark, sections, out_dir, {"snapshot": ["snapshot_id"], "drift": ["run_stamp"]})


def report_sections_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report sections as one folder of tables per run (partitioned by run_id):
    issues, predictions with recommendations, recommendations, insights, governance, summary."""
    out_dir = out_dir or scratch_path(spark, "report-sections")
    raw = read_table(spark, base_dir, "screenings")
    runs = read_table(spark, base_dir, "model_runs")
    preds = read_table(spark, base_dir, "model_predictions")
    recs = R.recommendations(runs, preds)
    coerced = C.coerce_types(raw)[0]
    cleaned = C.fill_unknown(C.autofix(coerced).cleaned)
    critic = CR.self_critic_by_run(runs, preds, cleaned)
    run_ids = runs.select("run_id").distinct()
    # Table-level sections are small (one row per finding); they are repeated in every run folder.

    def per_run(df: DataFrame) -> DataFrame:
        return run_ids.crossJoin(F.broadcast(df))

    sections = {
        "issues": per_run(Q.issue_list(raw)),
        "predictions": X.report_join(X.flat_predictions(runs, preds), recs),
        "recommendations": recs,
        "insights": per_run(K.insight_report(raw)),
        "governance": critic.join(DE.clinical_decisions(preds, critic, K.global_kpis(coerced)), "run_id", "left"),
        "summary": X.run_summary(runs),
    }
    return _write_sections(spark, {name: _together(df, preds) for name, df in sections.items()}, out_dir,
                           {name: ["run_id"] for name in sections})


def database_table_load(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = (
        "drift_memory", "intake_lines", "model_predictions", "model_runs", "questions", "screenings", "sites")
                        ) -> DataFrame:
    """Register the stored tables in the session catalog, list them and read all rows of the
    first one in name order."""
    for name in tables:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    listed = sorted(t.name for t in spark.catalog.listTables() if t.name in tables)
    return spark.table(listed[0])


def read_first_jdbc_table(spark: SparkSession, url: str, properties: dict[str, str], list_query: str,
                          partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                          partitions: int = 8) -> DataFrame:
    """List the tables of a relational database through ``list_query`` (one column of table
    names) and read all rows of the first, split into ``partitions`` range reads when a
    numeric ``partition_column`` and its bounds are given."""
    names = spark.read.jdbc(url, f"({list_query}) AS t", properties=properties).collect()
    first = sorted(r[0] for r in names)[0]
    if partition_column is not None:
        return spark.read.jdbc(url, first, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, first, properties=properties)
