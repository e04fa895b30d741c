"""Structured Streaming: glucose and BMI KPIs per site and visit day, from screenings read as
a stream, where each record counts once with its latest version.

Late rows need no watermark and nothing is dropped for lateness: every micro-batch
(``foreachBatch``) merges its rows into a latest-version store keyed by record and
partitioned by a hash bucket of the record id, and turns the records whose latest version
changed into deltas: the new version's contribution minus the old one's, per
(site, visit day). The deltas update stored sums (visits, glucose sum and count, rows above
the glucose and BMI thresholds), partitioned by a hash of the (site, day) key. A correction
therefore replaces its record's earlier contribution, and a row arriving months late lands
in its visit day. Only touched partitions are read and rewritten.

Sums are not idempotent, so a batch is staged first: the new latest-version buckets and the
new sum partitions are written under ``staging/<batch id>`` and a commit marker is created;
then the staged partitions are copied over the live ones. A batch replayed after a failure
either finds no marker (nothing was applied yet; it is recomputed) or finds the marker and
copies the same staged partitions again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesense import sinks
from tablesense.functions.exprs import above, nan_to_null, parse_visit_date, share_all_rows
from tablesense.session import ensure_checkpoint_dir, scratch_path
from tablesense.sources.files import arriving_files
from tablesense.sources.tables import SCREENING_SCHEMA

BUCKETS = 64
KEY_BUCKETS = 64
SUMS_SCHEMA = "_kb int, site_id bigint, day date, visits long, glucose_sum double, glucose_n long, hyper_n long, " \
              "obese_n long"
SUMS = ("visits", "glucose_sum", "glucose_n", "hyper_n", "obese_n")
#: What the KPIs need of a screening. Nothing else is read or stored.
KEPT_COLUMNS = ["record_id", "site_id", "visit_date", "ingest_ts", "glucose", "bmi"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def site_day_kpis(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Visits, mean glucose and the shares above glucose 140 / BMI 30 per (site, visit day),
    computed directly from latest versions (the batch form of the stream)."""
    rows = latest.withColumn("day", parse_visit_date(F.col("visit_date")).cast("date")).where(
        F.col("day").isNotNull())
    k = rows.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("visits"), F.avg(nan_to_null(F.col("glucose"))).alias("avg_glucose"),
        share_all_rows(above(F.col("glucose"), 140)).alias("hyperglycemia_rate"),
        share_all_rows(above(F.col("bmi"), 30)).alias("obesity_rate"))
    return k.join(sites.select("site_id", "region"), "site_id", "left").select(
        "site_id", "region", "day", F.col("visits").cast("long"), "avg_glucose", "hyperglycemia_rate", "obesity_rate")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Signed per-record contributions to the (site, day) sums."""
    g = nan_to_null(F.col("glucose"))
    day = parse_visit_date(F.col("visit_date")).cast("date")
    return rows.select("site_id", day.alias("day"), F.lit(sign).cast("long").alias("visits"),
                       (F.coalesce(g, F.lit(0.0)) * sign).alias("glucose_sum"),
                       (g.isNotNull().cast("long") * sign).alias("glucose_n"),
                       (above(F.col("glucose"), 140).cast("long") * sign).alias("hyper_n"),
                       (above(F.col("bmi"), 30).cast("long") * sign).alias("obese_n")).where(F.col("day").isNotNull())


def _key_bucket():
    return F.pmod(F.xxhash64(F.col("site_id"), F.col("day")), F.lit(KEY_BUCKETS)).cast("int")


def _stage(batch: DataFrame, latest_path: str, sums_path: str, stage: str) -> None:
    spark = batch.sparkSession
    b = batch.select(*KEPT_COLUMNS).withColumn("_bucket", F.pmod(F.xxhash64("record_id"), F.lit(BUCKETS)).cast("int"))
    touched = [r[0] for r in b.select("_bucket").distinct().collect()]          # at most BUCKETS numbers
    stored = sinks.read_stored(spark, latest_path)
    old = stored.where(F.col("_bucket").isin(touched)).select(*b.columns) if stored is not None else b.limit(0)
    others = [c for c in KEPT_COLUMNS if c != "record_id"]
    version = F.struct(*others)
    # One row per record: its latest version, and the one that counted before this batch.
    merged = old.withColumn("_old", F.lit(True)).unionByName(b.withColumn("_old", F.lit(False))) \
        .groupBy("_bucket", "record_id").agg(F.max_by(version, F.col("ingest_ts")).alias("_r"),
                                             F.first(F.when(F.col("_old"), version), ignorenulls=True).alias("_before")) \
        .select("_bucket", "record_id", *[F.col(f"_r.{c}").alias(c) for c in others], "_before")
    # Each bucket is gathered in one task, which writes it as one file.
    sinks.write_parquet(merged.repartition("_bucket"), os.path.join(stage, "latest"), partition_by=["_bucket"])
    changed = spark.read.schema(merged.schema).parquet(os.path.join(stage, "latest")).where(~F.col("_before").eqNullSafe(version))
    delta = _contributions(changed, 1).unionByName(_contributions(changed.where("_before is not null").select("_before.*"), -1)) \
        .groupBy("site_id", "day").agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("_kb", _key_bucket())
    known = sinks.read_stored(spark, sums_path)
    if known is not None:
        keys = [r[0] for r in delta.select("_kb").distinct().collect()]         # at most KEY_BUCKETS numbers
        delta = known.where(F.col("_kb").isin(keys)).unionByName(delta)
    sums = delta.groupBy("_kb", "site_id", "day").agg(*[F.sum(c).alias(c) for c in SUMS])
    # Groups whose visits fell to zero keep a row, so every touched key bucket is present in
    # the staged data and replaces its live partition; readers skip zero-visit rows.
    sinks.write_parquet(sums.repartition("_kb"), os.path.join(stage, "sums"), partition_by=["_kb"])


def _apply(spark: SparkSession, latest_path: str, sums_path: str, stage: str) -> None:
    """Copies a batch's staged partitions; a batch that changes nothing has staged none."""
    for name, path, key in (("latest", latest_path, "_bucket"), ("sums", sums_path, "_kb")):
        staged = sinks.read_stored(spark, os.path.join(stage, name))
        if staged is not None:
            sinks.write_partitions(staged.drop("_before"), path, [key])


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    latest_path = os.path.join(state_dir, "latest")
    sums_path = os.path.join(state_dir, "sums")
    stage = os.path.join(state_dir, "staging", str(batch_id))
    marker = os.path.join(stage, "_COMMITTED")
    if not _exists(spark, marker):
        _stage(batch, latest_path, sums_path, stage)
        fs, p = _fs(spark, marker)
        fs.create(p, True).close()
    _apply(spark, latest_path, sums_path, stage)


def read_kpis(spark: SparkSession, state_dir: str, sites: DataFrame) -> DataFrame:
    sums_path = os.path.join(state_dir, "sums")
    if not _exists(spark, sums_path):
        return spark.createDataFrame([], "site_id bigint, region string, day date, visits bigint, avg_glucose double, "
                                         "hyperglycemia_rate double, obesity_rate double")
    s = spark.read.schema(SUMS_SCHEMA).parquet(sums_path).where(F.col("visits") > 0)
    return s.join(sites.select("site_id", "region"), "site_id", "left").select(
        "site_id", "region", "day", F.col("visits").cast("long"),
        F.try_divide(F.col("glucose_sum"), F.col("glucose_n").cast("double")).alias("avg_glucose"),
        (F.col("hyper_n") / F.col("visits").cast("double")).alias("hyperglycemia_rate"),
        (F.col("obese_n") / F.col("visits").cast("double")).alias("obesity_rate"))


def stream_site_daily_kpis(spark: SparkSession, source_dir: str, sites: DataFrame, state_dir: str | None = None,
                           checkpoint_dir: str | None = None, file_pattern: str = "screenings*.parquet",
                           files_per_batch: int | None = 1) -> DataFrame:
    """Run the stream over the screening files in ``source_dir``; return the KPI table.

    Without ``files_per_batch``, one batch takes all files that have arrived."""
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or scratch_path(spark, "site-kpi-state")
    checkpoint_dir = checkpoint_dir or os.path.join(state_dir, "_stream_checkpoint")
    stream = arriving_files(spark, source_dir, SCREENING_SCHEMA, file_pattern, files_per_batch).select(*KEPT_COLUMNS)
    query = (stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
             .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir)).start())
    query.awaitTermination()
    return read_kpis(spark, state_dir, sites)
