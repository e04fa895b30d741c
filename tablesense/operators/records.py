"""Record-level labels: reproducible hold-out split, performance labels and advice against
column means. Means are one aggregate (a row per column) joined back by broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import clean_nan, lit_str, md5_split, q


def hash_split(df: DataFrame, key: str = "record_id", test_below: str = "33") -> DataFrame:
    """'test' for keys whose md5 hex digest starts below ``test_below`` (about 20 %), else 'train'.

    Depends only on the key, so every run and every partitioning gives the same split.
    """
    return df.select(q(key), md5_split(F.col(q(key)), test_below).alias("split"))


def performance_labels(df: DataFrame, column: str = "glucose", key: str = "record_id") -> DataFrame:
    """'Needs Support' below 0.8 x mean, 'Excelling' above 1.2 x mean, else 'Average'."""
    clean = clean_nan(df.select(q(key), q(column)))
    m = clean.agg(F.avg(F.col(q(column))).alias("_m"))
    x = F.col(q(column))
    label = F.when(x < 0.8 * F.col("_m"), "Needs Support").when(x > 1.2 * F.col("_m"), "Excelling").otherwise(
        "Average")
    return clean.crossJoin(F.broadcast(m)).select(q(key), x.alias(column), label.alias("label"))


ADVICE_COLUMNS = ("glucose", "bmi", "bloodpressure", "insulin", "pregnancies", "skin")


def advice_vs_mean(df: DataFrame, columns: Sequence[str] = ADVICE_COLUMNS, key: str = "record_id") -> DataFrame:
    """Per record and column with a value: the column mean and advice by the 0.8 / 1.2 bands."""
    clean = clean_nan(df)
    args = ", ".join(f"{lit_str(c)}, CAST({q(c)} AS DOUBLE)" for c in columns)
    long = clean.selectExpr(q(key), f"stack({len(columns)}, {args}) AS (column_name, value)").where(
        "value IS NOT NULL")
    means = long.groupBy("column_name").agg(F.avg("value").alias("column_mean"))
    j = long.join(F.broadcast(means), "column_name")
    v, m = F.col("value"), F.col("column_mean")
    advice = F.when(v < 0.8 * m, "Needs support").when(v > 1.2 * m, "Excelling").otherwise("Average")
    return j.select(q(key), "column_name", "value", "column_mean", advice.alias("advice"))
