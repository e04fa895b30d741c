"""Comparison of two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import clean_nan, count_if, lit_str, q


def snapshot_changes(before: DataFrame, after: DataFrame, key: str = "record_id") -> DataFrame:
    """What changed between two states of a table with one row per ``key``.

    Returns ``column_name, changed, lost, gained``. For a column, over the records in both:
    values that differ, and among them those missing only after or only before; NaN counts as
    missing. The row ``*`` counts records: changed in any column, only before, only after.
    One join on the key, one row of counts.
    """
    names = [c for c in before.columns if c != key]
    side = lambda df, mark: clean_nan(df).select(
        F.col(q(key)), F.lit(True).alias(f"in_{mark}"), *[F.col(q(c)).alias(f"{mark}_{i}") for i, c in enumerate(names)])
    both = side(before, "a").join(side(after, "b"), key, "full")
    matched = F.col("in_a") & F.col("in_b")
    differs = [matched & ~F.col(f"a_{i}").eqNullSafe(F.col(f"b_{i}")) for i in range(len(names))]
    any_differs = F.lit(False)
    for d in differs:
        any_differs = any_differs | F.coalesce(d, F.lit(False))
    counts = [any_differs, F.col("in_b").isNull(), F.col("in_a").isNull()]
    for i, d in enumerate(differs):
        counts += [d, d & F.col(f"b_{i}").isNull(), d & F.col(f"a_{i}").isNull()]
    wide = both.agg(*[F.coalesce(count_if(c), F.lit(0)).alias(f"n{i}") for i, c in enumerate(counts)])
    rows = ", ".join(f"{lit_str(c)}, n{3 * i}, n{3 * i + 1}, n{3 * i + 2}" for i, c in enumerate(["*", *names]))
    return wide.selectExpr(f"stack({len(names) + 1}, {rows}) AS (column_name, changed, lost, gained)")
