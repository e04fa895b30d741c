"""Readers for the stored Parquet tables and the current state of the screening table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the screening table, in stored order.
SCREENING_COLUMNS = [
    "record_id", "patient_id", "site_id", "visit_date", "ingest_ts", "glucose", "bmi",
    "bloodpressure", "age", "insulin", "pregnancies", "skin", "diabetes_status", "triage",
    "clinic_note", "scan_path", "device_fw", "record_source",
]

SCREENING_SCHEMA = (
    "record_id bigint, patient_id bigint, site_id bigint, visit_date string, ingest_ts timestamp_ntz, "
    "glucose double, bmi double, bloodpressure double, age string, insulin double, pregnancies int, "
    "skin double, diabetes_status string, triage string, clinic_note string, scan_path string, "
    "device_fw string, record_source string"
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def current_screenings(screenings: DataFrame, key: str = "record_id", version: str = "ingest_ts") -> DataFrame:
    """One row per record: the version with the greatest arrival time.

    Grouped with ``max_by`` rather than a ranking window so that the partial aggregate
    runs before the shuffle: a record (or the walk-in placeholder patient) holding a large
    share of rows is reduced on the map side and never lands whole in one task.
    Rows equal in key and version time are identical copies, so the tie is harmless.
    """
    cols = screenings.columns
    others = [c for c in cols if c != key]
    latest = (
        screenings.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row"))
    )
    return latest.select(F.col(key), *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back with a cut lineage.

    Used where a job runs several actions (a schema decision, a blank-column test, the final
    query) over the same shuffled input, such as the current screening table: the shuffle
    runs once, and a lost executor re-reads the checkpoint instead of recomputing it.
    """
    from tablesense.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
