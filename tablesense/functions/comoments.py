"""Means, variances and covariances of all pairs of columns in a single scan.

A task multiplies whole batches of rows as matrices, so the work per pair is a few
multiplications a row, and sends one small row per pair. Batches and tasks are merged through
the differences of their means, which keeps columns with large means and small spreads exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import q

MOMENTS = ("n", "mean_a", "mean_b", "var_a", "var_b", "cov")
PART = ", ".join(f"{name} double" for name in MOMENTS)
ROUNDING = float(np.finfo(float).eps)


def batch_moments(x: np.ndarray) -> np.ndarray:
    """Moments of all pairs of columns of ``x`` (NaN: missing) over the rows that hold both.

    Returns an array (6, columns, columns) in the order of ``MOMENTS``; ``var`` and ``cov`` are
    sums over rows, not averages. A pair that meets an infinite value has NaN as ``cov``.
    """
    there, endless = ~np.isnan(x), np.isinf(x)
    x = np.where(there & ~endless, x, 0.0)
    centre = x.sum(0) / np.maximum(there.sum(0), 1)
    x = np.where(there & ~endless, x - centre, 0.0)
    here = there.astype(float)
    n = here.T @ here
    some = np.maximum(n, 1.0)
    total, squares = x.T @ here, (x * x).T @ here
    var = squares - total * total / some
    var[var <= some * ROUNDING * squares] = 0.0
    cov = x.T @ x - total * total.T / some
    if endless.any():
        met = endless.T.astype(float) @ here
        cov[(met + met.T) > 0] = np.nan
    mean = centre[:, None] + total / some
    return np.stack([n, mean, mean.T, var, var.T, cov])


def merged_moments(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    n = one[0] + two[0]
    share = two[0] / np.maximum(n, 1.0)
    da, db = two[1] - one[1], two[2] - one[2]
    weight = one[0] * share
    return np.stack([n, one[1] + da * share, one[2] + db * share, one[3] + two[3] + da * da * weight,
                     one[4] + two[4] + db * db * weight, one[5] + two[5] + da * db * weight])


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = None
    for batch in batches:
        if batch.num_rows:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            part = batch_moments(x)
            whole = part if whole is None else merged_moments(whole, part)
    if whole is not None:
        a, b = np.triu_indices(whole.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                          *[pa.array(m[a, b]) for m in whole]], ["a", "b", *MOMENTS])


def _merge(one: Column, two: Column) -> Column:
    n = one["n"] + two["n"]
    share = F.when(n > 0, two["n"] / n).otherwise(0.0)
    da, db, weight = two["mean_a"] - one["mean_a"], two["mean_b"] - one["mean_b"], one["n"] * share
    return F.struct(n.alias("n"), (one["mean_a"] + da * share).alias("mean_a"),
                    (one["mean_b"] + db * share).alias("mean_b"),
                    (one["var_a"] + two["var_a"] + da * da * weight).alias("var_a"),
                    (one["var_b"] + two["var_b"] + db * db * weight).alias("var_b"),
                    (one["cov"] + two["cov"] + da * db * weight).alias("cov"))


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``a, b`` (positions in ``columns``, a <= b) and the moments over the rows that hold both.

    Nulls and NaN are missing values. The list that merges a pair holds one short entry a task,
    whatever the number of rows.
    """
    numbers = df.select(*[F.col(q(c)).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = numbers.mapInArrow(_task_moments, f"a int, b int, {PART}")
    zero = F.struct(*[F.lit(0.0).alias(name) for name in MOMENTS])
    merged = parts.groupBy("a", "b").agg(F.collect_list(F.struct(*MOMENTS)).alias("parts")).select(
        "a", "b", F.aggregate("parts", zero, _merge).alias("m"))
    return merged.select("a", "b", "m.*")


def correlation() -> Column:
    """Pearson's coefficient from the columns of ``pair_moments``: null below two rows, for a column whose spread
    is below the rounding of its mean, and where an infinite value took part."""
    def spread(side: str) -> Column:
        rounding = F.col(f"mean_{side}") * F.lit(4 * ROUNDING)
        return F.when(F.col(f"var_{side}") > F.col("n") * rounding * rounding, F.sqrt(f"var_{side}"))

    r = F.col("cov") / spread("a") / spread("b")
    return F.when((F.col("n") > 1) & ~F.isnan("cov"), F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))
