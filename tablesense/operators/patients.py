"""Reports that follow patients over their visits, and visits that contradict other data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import nan_to_null
from tablesense.operators.open_cases import outcome
from tablesense.operators.profile import OVERLAY_THRESHOLDS

#: The patient id that all walk-in visits share.
WALK_IN = 2999999999999
#: Glucose readings that a device writes when it measured nothing.
NO_READING = (0.0, 999.0)
HIGH_GLUCOSE = 140.0


def patient_trends(visits: DataFrame) -> DataFrame:
    """First and last readings of every patient with two or more dated visits.

    A single aggregate: the earliest and latest readings are combined in every task before the
    shuffle, so a patient with very many visits costs no more than any other. Visits on the same
    date follow each other by record id. Visits without a date or patient, and those of walk-ins,
    are left out.
    """
    day = F.col("visit_date").try_cast("timestamp_ntz")
    glucose = nan_to_null(F.col("glucose").cast("double"))
    rows = visits.select(
        "patient_id", "record_id", day.alias("day"), F.when(~glucose.isin(*NO_READING), glucose).alias("glucose"),
        nan_to_null(F.col("bmi").cast("double")).alias("bmi")) \
        .where(F.col("day").isNotNull() & (F.col("patient_id") != WALK_IN))

    def when_read(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("day", "record_id"))

    ends = [f(name, when_read(name)).alias(f"{side}_{name}") for name in ("glucose", "bmi")
            for side, f in (("first", F.min_by), ("last", F.max_by))]
    seen = rows.groupBy("patient_id").agg(
        F.count("*").alias("visits"), F.min("day").cast("date").alias("first_visit"), F.max("day").cast("date").alias("last_visit"),
        F.count("glucose").alias("n_glucose"), F.count("bmi").alias("n_bmi"), *ends).where("visits >= 2")
    change = {n: F.when(F.col(f"n_{n}") >= 2, F.col(f"last_{n}") - F.col(f"first_{n}")) for n in ("glucose", "bmi")}
    before, after = F.col("first_glucose") > HIGH_GLUCOSE, F.col("last_glucose") > HIGH_GLUCOSE
    return seen.select(
        "patient_id", "visits", "first_visit", "last_visit", "first_glucose", "last_glucose",
        change["glucose"].alias("glucose_change"), change["bmi"].alias("bmi_change"),
        F.when(F.col("n_glucose") >= 2, F.when(~before & after, "worsened").when(before & ~after, "improved")
               .otherwise("unchanged")).alias("trend"))


def patient_register(visits: DataFrame) -> DataFrame:
    """One row per patient: the latest known measures and diagnosis, and the measures above their threshold.

    Each value is the last known one by visit date (visits without a date come first), then record
    id, so values may come from different visits. One aggregate, combined in every task first.
    Rows without a patient and those of walk-ins are left out.
    """
    measures = ("glucose", "bmi", "bloodpressure", "age", "insulin")
    number = {c: nan_to_null(F.col(c).try_cast("double")) for c in measures}
    number["glucose"] = F.when(~number["glucose"].isin(*NO_READING), number["glucose"])
    label = outcome(F.col("diabetes_status"))
    rows = visits.where(F.col("patient_id") != WALK_IN).select(
        "patient_id", F.struct(F.col("visit_date").try_cast("timestamp_ntz").alias("day"), "record_id").alias("visit"),
        *[c.alias(name) for name, c in number.items()], F.when(label != "open", label).alias("diagnosis"))
    latest = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("visit.day").cast("date").alias("last_visit"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("visit"))).alias(c) for c in (*measures, "diagnosis")])
    limits = dict(OVERLAY_THRESHOLDS)
    risks = [F.when(F.col(c) > limits[c], F.lit(c)) for c in ("glucose", "bmi", "bloodpressure", "age")]
    return latest.withColumn("risks", F.array_compact(F.array(*risks)))


def visit_inconsistencies(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per visit and reason why it contradicts other data.

    ``unknown_site``; ``site_closed`` before the site's first or after its last day;
    ``arrived_early``: the record came in before the day of the visit; ``opposite_labels``:
    the patient has both a positive and a negative diagnosis on that day. A visit without a
    date can only have an unknown site. Walk-ins share an id, so their labels aren't compared.
    """
    rows = visits.select(
        "record_id", "patient_id", "site_id", F.col("visit_date").try_cast("timestamp_ntz").cast("date").alias("visit_day"),
        F.col("ingest_ts").cast("date").alias("arrival"), outcome(F.col("diabetes_status")).alias("label"))
    labelled = rows.where((F.col("label") != "open") & (F.col("patient_id") != WALK_IN) & F.col("visit_day").isNotNull())
    opposed = labelled.groupBy("patient_id", "visit_day").agg(
        F.min("label").alias("one"), F.max("label").alias("other")).where("one <> other").select(
        "patient_id", "visit_day", F.lit(True).alias("opposed"))
    known = sites.select("site_id", F.lit(True).alias("known"), F.col("opened_ts").cast("date").alias("opened"),
                         F.col("closed_ts").cast("date").alias("closed"))
    day = F.col("visit_day")
    reasons = {
        "unknown_site": F.col("known").isNull(),
        "site_closed": (day < F.col("opened")) | (day > F.col("closed")),
        "arrived_early": day > F.col("arrival"),
        "opposite_labels": F.col("opposed") & (F.col("label") != "open"),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(reason)) for reason, applies in reasons.items()]))
    return rows.join(known, "site_id", "left").join(opposed, ["patient_id", "visit_day"], "left").select(
        "record_id", F.explode(found).alias("reason"), "patient_id", "site_id", "visit_day")
