"""Every version of the screening records, with the time in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.functions.ordering import row_positions
from tablesense.sources.tables import SCREENING_COLUMNS

TIME = "ingest_ts"


def versions(screenings: DataFrame, uploads: DataFrame) -> DataFrame:
    """All rows of the table and of ``uploads`` (as from ``intake_as_screenings``), one per record and time.

    At the same time an upload wins over the table, and the larger ``line_id`` among uploads;
    rows of the table have -1 there.
    """
    return _winners(screenings.select(*SCREENING_COLUMNS, F.lit(-1).cast("long").alias("line_id")).unionByName(
        uploads.select(*SCREENING_COLUMNS, F.col("line_id").cast("long"))))


def _winners(rows: DataFrame) -> DataFrame:
    others = [c for c in SCREENING_COLUMNS if c not in ("record_id", TIME)]
    best = rows.groupBy("record_id", TIME).agg(
        F.max_by(F.struct(*others), "line_id").alias("row"), F.max("line_id").alias("line_id"))
    return best.select(*[c if c not in others else f"row.{c}" for c in SCREENING_COLUMNS], "line_id")


def unseen(arrived: DataFrame, kept: DataFrame) -> DataFrame:
    """The versions that ``kept`` doesn't hold yet, or holds only as one that they win over."""
    known = kept.select(F.col("record_id").alias("_id"), F.col(TIME).alias("_time"), F.col("line_id").alias("_line"))
    return arrived.join(known, F.col("record_id").eqNullSafe(F.col("_id")) & F.col(TIME).eqNullSafe(F.col("_time"))
                        & (F.col("line_id") <= F.col("_line")), "left_anti")


def history(kept: DataFrame) -> DataFrame:
    """Numbers the versions of each record by time and adds ``valid_to``, the time of the next one.

    The next version is found by its number, so a record with very many versions is spread over tasks.
    """
    placed = row_positions(_winners(kept), ["record_id"], [TIME], "_place").withColumn(
        "version", (F.col("_place") + 1).cast("int")).select(*SCREENING_COLUMNS, "version")
    later = placed.select("record_id", (F.col("version") - 1).alias("version"), F.col(TIME).alias("valid_to"))
    return placed.join(later, ["record_id", "version"], "left").select(*SCREENING_COLUMNS, "version", "valid_to")


def state_at(versions_held: DataFrame, time: dt.datetime) -> DataFrame:
    """The screening table as it was at ``time``, from the rows of ``history``."""
    at = F.lit(time).cast("timestamp_ntz")
    return versions_held.where((F.col(TIME) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *SCREENING_COLUMNS)
