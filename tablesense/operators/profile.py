"""Column profiling: shape, nulls, distinct values, numeric statistics, quartiles,
top values, correlations and histograms.

All aggregates take ``by`` (grouping columns, default none = the whole table). With
``by`` each figure is computed per group in the same pass; the per-site and per-chunk
reports use this. Results are tidy: one row per (group, column) or per (group, column, item).

Cost model. ``column_stats`` is one scan with a single partial/final aggregate (no
shuffle of rows) for counts and moments, plus, for exact distinct counts, one shuffle of
(column, value) pairs that are pre-aggregated on the map side, so a value that fills a
third of the table costs one row per map task. ``approx`` switches distinct counts to
HLL sketches and quartiles to ``percentile_approx`` for inputs where exact answers are
too expensive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesense.functions.comoments import correlation, pair_moments
from tablesense.functions.exprs import (
    FLOAT_TYPES,
    clean_nan,
    is_numeric_type,
    is_string_type,
    lit_str,
    numeric_columns,
    q,
)
from tablesense.functions.quantiles import exact_quantiles


def _by_cols(by: Sequence[str]) -> list:
    return [F.col(q(b)) for b in by]


def value_text(name: str, dtype) -> str:
    """SQL expression: the column's value as exact text (zero signs folded for floats)."""
    if isinstance(dtype, FLOAT_TYPES):
        return f"CASE WHEN {q(name)} = 0 THEN '0.0' ELSE CAST({q(name)} AS STRING) END"
    return f"CAST({q(name)} AS STRING)"


def long_values(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = (),
                keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns to rows ``(*by, *keep, column_name, ordinal, value string)``, nulls and NaN dropped."""
    df = clean_nan(df)
    fields = {f.name: f for f in df.schema.fields}
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, ordinal int, value string")
    ordinal = {c: i + 1 for i, c in enumerate(df.columns)}
    args = ", ".join(f"{lit_str(c)}, {ordinal[c]}, {value_text(c, fields[c].dataType)}" for c in cols)
    extra = [q(b) for b in by] + [q(k) for k in keep if k not in by]
    return df.selectExpr(*extra, f"stack({len(cols)}, {args}) AS (column_name, ordinal, value)").where(
        "value IS NOT NULL")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Count of each distinct non-null value per column: ``(*by, column_name, ordinal, value, count)``."""
    return long_values(df, columns, by).groupBy(*by, "column_name", "ordinal", "value").count()


def column_stats(df: DataFrame, by: Sequence[str] = (), distinct: str = "exact", quartiles: str = "none",
                 accuracy: int = 10000) -> DataFrame:
    """One row per (group, column): rows, non_null, null_count, distinct_count and numeric moments.

    ``distinct``: 'exact', 'approx' (HLL sketch, about 0.8 % error) or 'none'.
    ``quartiles``: 'none', 'exact' (linear interpolation at q*(n-1)) or 'approx'.
    NaN counts as null everywhere. A table without columns has no rows here.
    """
    by = list(by)
    if not set(df.columns) - set(by):
        return column_stats(df.withColumn("_none", F.lit("")), by, distinct, quartiles, accuracy).where(F.lit(False))
    clean = clean_nan(df)
    fields = [f for f in clean.schema.fields if f.name not in by]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(q(f.name))
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if is_numeric_type(f.dataType):
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"_mean{i}"), F.stddev_samp(d).alias(f"_std{i}"),
                     F.min(d).alias(f"_min{i}"), F.max(d).alias(f"_max{i}")]
            if quartiles == "approx":
                aggs.append(F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy).alias(f"_qs{i}"))
        if distinct == "approx":
            # DataSketches HLL, 2^14 buckets: about 0.8 % relative standard error, one
            # binary sketch per column (Spark's HLL++ at this precision is far slower).
            text = F.expr(value_text(f.name, f.dataType))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(text, 14)).alias(f"_nd{i}"))
    wide = clean.groupBy(*_by_cols(by)).agg(*aggs) if by else clean.agg(*aggs)

    ordinal = {c: i + 1 for i, c in enumerate(df.columns)}
    null_d = "CAST(NULL AS DOUBLE)"
    rows = []
    for i, f in enumerate(fields):
        num = is_numeric_type(f.dataType)
        parts = [lit_str(f.name), str(ordinal[f.name]), lit_str(f.dataType.simpleString()),
                 "true" if num else "false", "true" if is_string_type(f.dataType) else "false", f"_nn{i}"]
        parts += [f"_mean{i}", f"_std{i}", f"_min{i}", f"_max{i}"] if num else [null_d] * 4
        if quartiles == "approx":
            parts += ([f"CAST(_qs{i}[0] AS DOUBLE)", f"CAST(_qs{i}[1] AS DOUBLE)", f"CAST(_qs{i}[2] AS DOUBLE)"]
                      if num else [null_d] * 3)
        if distinct == "approx":
            parts.append(f"_nd{i}")
        rows.append(", ".join(parts))
    names = ["column_name", "ordinal", "data_type", "is_numeric", "is_string", "non_null", "mean", "std", "min", "max"]
    if quartiles == "approx":
        names += ["p25", "p50", "p75"]
    if distinct == "approx":
        names.append("distinct_count")
    long = wide.selectExpr(*[q(b) for b in by], "_rows AS rows",
                           f"stack({len(fields)}, {', '.join(rows)}) AS ({', '.join(names)})")
    long = long.withColumn("null_count", F.col("rows") - F.col("non_null"))
    if quartiles == "exact":
        long = long.join(_exact_quartiles(clean, fields, by), [*by, "column_name"], "left")
    if distinct == "exact":
        nd = (value_counts(df, [f.name for f in fields], by)
              .groupBy(*by, "column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
        long = long.join(nd, [*by, "column_name"], "left").withColumn(
            "distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long"))
    elif distinct == "none":
        long = long.withColumn("distinct_count", F.lit(None).cast("long"))
    return long


def _exact_quartiles(clean: DataFrame, fields, by: Sequence[str]) -> DataFrame:
    """Exact quartiles of the numeric columns per group, computed without one task holding a
    whole column (see ``tablesense.functions.quantiles``)."""
    nums = [f.name for f in fields if is_numeric_type(f.dataType)]
    if not nums:
        return clean.sparkSession.createDataFrame(
            [], ", ".join([f"{q(b)} {clean.schema[b].dataType.simpleString()}" for b in by]
                          + ["column_name string", "p25 double", "p50 double", "p75 double"]))
    args = ", ".join(f"{lit_str(c)}, CAST({q(c)} AS DOUBLE)" for c in nums)
    lv = clean.selectExpr(*[q(b) for b in by], f"stack({len(nums)}, {args}) AS (column_name, x)")
    qs = exact_quantiles(lv, [*by, "column_name"], "x", [0.25, 0.5, 0.75])
    return qs.select(*by, "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))


def null_share(stats: DataFrame) -> DataFrame:
    return stats.withColumn("null_share", F.try_divide(F.col("null_count"), F.col("rows").cast("double")))


def column_profile(df: DataFrame, by: Sequence[str] = (), approx: bool = False,
                   stats: DataFrame | None = None) -> DataFrame:
    """Profile every column: nulls, distinct values, numeric statistics, variance and cardinality flags.

    ``stats`` may hold ``column_stats`` computed once and shared by several reports."""
    st = null_share(stats if stats is not None else column_stats(df, by, distinct="approx" if approx else "exact"))
    cols = [*by, "column_name", "ordinal", "data_type", "null_count", "null_share",
            F.col("distinct_count").alias("distinct_estimate" if approx else "distinct_count"),
            "mean", "std", "min", "max",
            F.when(F.col("is_numeric"), F.coalesce(F.col("std") == 0, F.lit(False))).alias("zero_variance"),
            (F.col("is_string") & (F.col("distinct_count") > 50)).alias("high_cardinality")]
    return st.select(*[F.col(c) if isinstance(c, str) else c for c in cols])


def approx_column_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Column profile with HLL-sketch distinct estimates (about 0.8 % relative standard error)."""
    p = column_profile(df, by, approx=True)
    return p.select(*by, "column_name", "null_count", "null_share", "distinct_estimate", "mean", "std", "min",
                    "max", "high_cardinality")


def table_shape(df: DataFrame) -> DataFrame:
    """Rows and columns of the table as stored."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def missing_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total null cells (NaN included), total cells and the overall missing rate."""
    st = column_stats(df, by, distinct="none")
    ncols = len([c for c in df.columns if c not in by])
    out = st.groupBy(*by).agg(F.sum("null_count").alias("total_nulls"), F.first("rows").alias("_rows"))
    return out.select(*by, F.col("total_nulls").cast("long"),
                      (F.col("_rows") * F.lit(ncols)).cast("long").alias("total_cells"),
                      F.try_divide(F.col("total_nulls"), (F.col("_rows") * F.lit(ncols)).cast("double"))
                      .alias("missing_rate"))


def _fixed_width(dtype) -> int:
    name = dtype.typeName()
    return {"byte": 1, "boolean": 1, "short": 2, "integer": 4, "float": 4, "date": 4}.get(
        name, 16 if name == "decimal" else 8)


def table_size_estimate(df: DataFrame) -> DataFrame:
    """Estimated in-memory size: UTF-8 bytes of text plus fixed widths of other types, in megabytes."""
    widths = []
    for f in df.schema.fields:
        c = F.col(q(f.name))
        if is_string_type(f.dataType):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("long"))
        else:
            widths.append(F.lit(_fixed_width(f.dataType)).cast("long"))
    row_bytes = widths[0]
    for w in widths[1:]:
        row_bytes = row_bytes + w
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).select(
        "rows", F.lit(len(df.columns)).alias("columns"), F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.round(F.coalesce("bytes", F.lit(0)) / F.lit(1024.0 * 1024.0), 4).alias("size_mb"))


def ml_readiness(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Readiness score 100 - 40*missing_rate - 5*constant - 3*high-cardinality, with status and health."""
    st = stats if stats is not None else column_stats(df)
    agg = st.agg(
        F.try_divide(F.sum("null_count"), (F.first("rows") * F.count(F.lit(1))).cast("double")).alias("mr"),
        F.sum((F.col("distinct_count") <= 1).cast("int")).alias("constant_columns"),
        F.sum((F.col("is_string") & (F.col("distinct_count") > 50)).cast("int")).alias("high_cardinality_columns"))
    raw = F.lit(100.0) - F.lit(40.0) * F.coalesce("mr", F.lit(0.0)) - F.lit(5.0) * F.col("constant_columns") \
        - F.lit(3.0) * F.col("high_cardinality_columns")
    score = F.round(F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw)), 2)
    out = agg.select(score.alias("score"), F.col("constant_columns").cast("int"),
                     F.col("high_cardinality_columns").cast("int"), "mr")
    return out.select(
        "score", "constant_columns", "high_cardinality_columns",
        F.when(F.col("score") >= 80, "Ready").when(F.col("score") >= 60, "Moderate").otherwise("Poor").alias("status"),
        F.when((F.col("mr") < 0.05) & (F.col("score") >= 80), "Excellent")
        .when(F.col("score") >= 60, "Good").otherwise("Poor").alias("health"))


def describe_numeric(df: DataFrame, by: Sequence[str] = (), approx: bool = False) -> DataFrame:
    """count, mean, std, min, quartiles (linear interpolation) and max of every numeric column."""
    st = column_stats(df, by, distinct="none", quartiles="approx" if approx else "exact")
    return st.where("is_numeric").select(*by, "column_name", F.col("non_null").alias("count"), "mean", "std", "min",
                                         "p25", "p50", "p75", "max")


def top_values(df: DataFrame, k: int = 3, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The k most frequent values of each string column, ties by value in byte order.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a per-partition group
    limit before the shuffle, so only k candidates per column leave each task.
    """
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                      if is_string_type(f.dataType) and f.name not in by]
    vc = value_counts(df, cols, by)
    w = Window.partitionBy(*by, "column_name").orderBy(F.col("count").desc(), F.col("value"))
    return (vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*by, "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long")))


def describe_text(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """count, distinct values, most frequent value and its frequency for each string column."""
    st = column_stats(df, by).where("is_string")
    top = top_values(df, 1, by).select(*by, "column_name", F.col("value").alias("top"), F.col("count").alias("freq"))
    return st.join(top, [*by, "column_name"], "left").select(
        *by, "column_name", F.col("non_null").alias("count"), F.col("distinct_count").alias("unique"), "top", "freq")


def head_preview(df: DataFrame, order: Sequence[str] = ("record_id", "ingest_ts"), n: int = 5) -> DataFrame:
    """The first n rows in key order (a top-n sort, not a full sort)."""
    return df.orderBy(*[F.col(q(c)).asc_nulls_first() for c in order]).limit(n)


def missing_rank(df: DataFrame, k: int = 15) -> DataFrame:
    """Columns ranked by missing percentage (NaN as missing), ties by name; the top k."""
    st = column_stats(df, distinct="none")
    pct = F.lit(100.0) * F.try_divide(F.col("null_count"), F.col("rows").cast("double"))
    ranked = st.select("column_name", pct.alias("missing_pct")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("missing_pct").desc_nulls_last(), F.col("column_name"))))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "column_name", "missing_pct")


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, diagonal included.

    Pairwise deletion: each pair uses the rows where both values are present. Zero
    variance or fewer than two rows give null. All pairs come from one scan.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "col_a string, col_b string, corr double")
    moments = pair_moments(df, cols)
    found = moments.select("a", "b", correlation().alias("corr"))
    both = found.unionByName(found.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "corr"))
    # One row per pair of columns, those without a common row included.
    names = spark.createDataFrame([(i, j, x, y) for i, x in enumerate(cols) for j, y in enumerate(cols)],
                                  "a int, b int, col_a string, col_b string")
    return names.join(both, ["a", "b"], "left").select("col_a", "col_b", "corr")


BIOMARKER_KEYS = ("glucose", "bmi", "bloodpressure", "age", "insulin")


def histogram_bins(df: DataFrame, bins: int = 30, keys: Sequence[str] = BIOMARKER_KEYS,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Equal-width histograms with every bin listed (empty ones with count 0).

    Bin i covers [min + i*w, min + (i+1)*w) with w = (max - min)/bins; the maximum goes
    to the last bin; a constant column spans [v - 0.5, v + 0.5].
    """
    clean = clean_nan(df)
    if columns is None:
        columns = [f.name for f in clean.schema.fields
                   if is_numeric_type(f.dataType) and any(k in f.name.lower() for k in keys)]
    cols = list(columns)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    args = ", ".join(f"{lit_str(c)}, CAST({q(c)} AS DOUBLE)" for c in cols)
    vals = clean.selectExpr(f"stack({len(cols)}, {args}) AS (column_name, x)").where("x IS NOT NULL")
    rng = vals.groupBy("column_name").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    rng = rng.select(
        "column_name",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per column: the range table is bounded by the column count, so broadcast it.
    binned = vals.join(F.broadcast(rng), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").count()
    grid = rng.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


# Reference thresholds for chart overlays, keyed by a substring of the column name.
OVERLAY_THRESHOLDS = (("glucose", 140.0), ("bmi", 30.0), ("bloodpressure", 140.0), ("bp", 140.0), ("age", 50.0))


def threshold_overlay(df: DataFrame, thresholds: Sequence[tuple[str, float]] = OVERLAY_THRESHOLDS) -> DataFrame:
    """Per (numeric column, matching keyword): values above the threshold, non-null values and their share."""
    clean = clean_nan(df)
    pairs = [(f.name, k, t) for f in clean.schema.fields if is_numeric_type(f.dataType)
             for k, t in thresholds if k in f.name.lower()]
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "column_name string, keyword string, threshold double, non_null bigint, "
                                         "rows_above bigint, share_above double")
    aggs = []
    for i, (c, _k, t) in enumerate(pairs):
        x = F.col(q(c)).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.sum((x > F.lit(t)).cast("long")).alias(f"_a{i}")]
    wide = clean.agg(*aggs)
    args = ", ".join(f"{lit_str(c)}, {lit_str(k)}, CAST({t!r} AS DOUBLE), _n{i}, COALESCE(_a{i}, 0)"
                     for i, (c, k, t) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {args}) AS (column_name, keyword, threshold, non_null, rows_above)")
    return long.select("column_name", "keyword", "threshold", F.col("non_null").cast("long"),
                       F.col("rows_above").cast("long"),
                       F.try_divide(F.col("rows_above"), F.col("non_null").cast("double")).alias("share_above"))
