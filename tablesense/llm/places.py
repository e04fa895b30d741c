"""The place of every row within its group, in an order, whatever the groups' sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesense.session import stored

#: Rows that one task puts in order, beyond the session's number of shuffle partitions.
RANGE_ROWS = 1_000_000


def placed(rows: DataFrame, key: str, order: list[str], place: str = "place", size: str = "size") -> DataFrame:
    """Adds ``place``, from 0 within the rows of the same ``key``, and ``size``, their number.

    Ranges of the order are sorted task by task, so a group with most of the rows is shared by
    many tasks; only the size of each range goes further. Nulls come first; rows alike in all
    columns of ``order`` have their places in any order, which is then fixed. ``key`` isn't null.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS)
    ordered = stored(rows.repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
                     .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)), "ordered")
    ranges = ordered.groupBy(key, "_part").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(key)
    before = F.sum("n").over(group.orderBy("_part")) - F.col("n")
    shift = ranges.select(key, "_part", (before - F.col("first")).alias("_shift"), F.sum("n").over(group).alias(size))
    return ordered.join(shift, [key, "_part"]).withColumn(place, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
