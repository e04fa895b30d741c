"""Data-quality checks and scores: missing values, constant columns, duplicate rows,
IQR outliers, high cardinality, numbers stored as text, the numbered issue list and
the quality / health scores.

Every check reads the shared ``column_stats`` rows or one extra aggregate, and takes
``by`` for a per-group report (per site, per chunk). Duplicates are counted by fingerprints
of 128 bits, which Spark pre-aggregates on the map side before the one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesense.functions.exprs import (
    clean_nan,
    is_number_text,
    is_numeric_type,
    is_string_type,
    lit_str,
    q,
    row_fingerprint,
)
from tablesense.operators.profile import column_stats, long_values
from tablesense.session import stored


def row_counts(df: DataFrame, by: Sequence[str] = (),
               fingerprint: Callable[[DataFrame], Column] = row_fingerprint) -> DataFrame:
    """rows and distinct rows (null equals null, NaN equals NaN) per group.

    Fingerprints are shuffled in place of rows. Only rows whose fingerprint repeats are compared
    as a whole, so different rows with one fingerprint are still told apart.
    """
    by = [q(c) for c in by]
    marked = df.withColumn("_print", F.struct(*by, fingerprint(df).alias("print")))
    # Stored, so that Spark knows the size and broadcasts the fingerprints only while they're few.
    repeated = stored(marked.groupBy("_print").count().where("count > 1"), "repeated-fingerprints")
    compared = marked.join(repeated, "_print", "semi").groupBy(*[q(c) for c in df.columns]).count()
    every = df.groupBy(*by).count()
    # All rows, less those with a repeated fingerprint, plus the different rows among these.
    counts = every.select(*by, F.col("count").alias("rows"), F.col("count").alias("distinct_rows")).union(
        repeated.select(*[f"_print.{c}" for c in by], F.lit(0), -F.col("count"))).union(
        compared.select(*by, F.lit(0), F.lit(1)))
    return counts.groupBy(*by).agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"))


def missing_values(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per column with missing values: count, share of all rows, severity (High above 20 %)."""
    share = F.try_divide(F.col("null_count"), F.col("rows").cast("double"))
    return stats.where(F.col("null_count") > 0).select(
        *by, "column_name", "ordinal", F.col("null_count").alias("missing"), share.alias("share"),
        F.when(share > 0.2, "High").otherwise("Medium").alias("severity"))


def constant_columns_with_nulls(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Columns with at most one value when null (and NaN) counts as a value of its own."""
    n_values = F.col("distinct_count") + F.when(F.col("null_count") > 0, 1).otherwise(0)
    return stats.where(n_values <= 1).select(*by, "column_name", "ordinal", F.lit("Medium").alias("severity"))


def duplicate_rows(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Duplicates = rows - distinct rows, share and severity (High above 10 %); no row when none.

    ``counts`` may hold the output of ``row_counts`` computed once and shared."""
    rc = counts if counts is not None else row_counts(df, by)
    share = F.try_divide((F.col("rows") - F.col("distinct_rows")), F.col("rows").cast("double"))
    return rc.where(F.col("rows") > F.col("distinct_rows")).select(
        *by, (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicates"), share.alias("share"),
        F.when(share > 0.1, "High").otherwise("Medium").alias("severity"))


def iqr_outliers(df: DataFrame, by: Sequence[str] = (), skip_zero_iqr: bool = True, approx: bool = False,
                 accuracy: int = 10000) -> DataFrame:
    """Values outside [q1 - 1.5 iqr, q3 + 1.5 iqr] per numeric column.

    Two passes: one aggregate for the quartiles (exact, or approximate with rank error
    1/accuracy), then one counting pass against the per-group bounds. The bounds table has
    one row per group, so it is broadcast. With ``skip_zero_iqr`` columns whose iqr is 0
    are left out; otherwise every value different from q1 counts.
    """
    by = list(by)
    clean = clean_nan(df)
    cols = [f.name for f in clean.schema.fields if is_numeric_type(f.dataType) and f.name not in by]
    if not cols:
        return iqr_outliers(df.withColumn("_none", F.lit(0.0)), by, skip_zero_iqr, approx, accuracy).where(F.lit(False))
    st = column_stats(df.select(*[q(c) for c in by + cols]), by, distinct="none",
                      quartiles="approx" if approx else "exact", accuracy=accuracy)
    bounds = st.select(*by, "column_name", "ordinal", "rows", F.col("p25").alias("q1"), F.col("p75").alias("q3"))
    bounds = bounds.where(F.col("q1").isNotNull())
    if skip_zero_iqr:
        bounds = bounds.where(F.col("q3") != F.col("q1"))
    bounds = stored(bounds, "quartiles")        # read to count the outliers and again to grade them
    args = ", ".join(f"{lit_str(c)}, CAST({q(c)} AS DOUBLE)" for c in cols)
    vals = clean.selectExpr(*[q(b) for b in by], f"stack({len(cols)}, {args}) AS (column_name, x)").where(
        "x IS NOT NULL")
    b = F.broadcast(bounds) if not by else bounds
    joined = vals.join(b, [*by, "column_name"])
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("x") < F.col("q1") - 1.5 * iqr) | (F.col("x") > F.col("q3") + 1.5 * iqr)
    counts = joined.where(outside).groupBy(*by, "column_name").agg(F.count(F.lit(1)).alias("outliers"))
    out = bounds.join(counts, [*by, "column_name"]).where(F.col("outliers") > 0)
    share = F.try_divide(F.col("outliers"), F.col("rows").cast("double"))
    return out.select(*by, "column_name", "ordinal", "q1", "q3", F.col("outliers").cast("long"), share.alias("share"),
                      F.when(share > 0.05, "High").otherwise("Medium").alias("severity"))


def high_cardinality(stats: DataFrame, by: Sequence[str] = (), min_unique: int = 50,
                     min_share: float = 0.5) -> DataFrame:
    """String columns whose distinct values exceed ``min_unique`` and ``min_share`` of rows."""
    ratio = F.col("distinct_count") / F.greatest(F.col("rows"), F.lit(1)).cast("double")
    return stats.where(F.col("is_string") & (ratio > min_share) & (F.col("distinct_count") > min_unique)).select(
        *by, "column_name", "ordinal", F.col("distinct_count").alias("unique"), F.lit("Medium").alias("severity"))


def numeric_as_text(df: DataFrame, order: Sequence[str] = ("record_id", "ingest_ts"), by: Sequence[str] = (),
                    first_n: int = 50, min_share: float = 0.8) -> DataFrame:
    """String columns whose first ``first_n`` non-null values (in ``order``) are mostly numbers.

    The ``rn <= first_n`` filter over ``row_number`` becomes a per-partition group limit
    before the shuffle, so each task sends at most ``first_n`` rows per column.
    """
    by = list(by)
    cols = [f.name for f in df.schema.fields if is_string_type(f.dataType) and f.name not in by]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, ordinal int, numeric_share double, "
                                                   "severity string")
    keep = [o for o in order if o not in by]
    lv = long_values(df.select(*[q(c) for c in dict.fromkeys(by + keep + cols)]), cols, by, keep)
    w = Window.partitionBy(*by, "column_name").orderBy(*[F.col(q(o)).asc_nulls_first() for o in order])
    first = lv.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= first_n)
    shares = first.groupBy(*by, "column_name", "ordinal").agg(
        F.avg(is_number_text(F.col("value")).cast("double")).alias("numeric_share"))
    return shares.where(F.col("numeric_share") > min_share).select(
        *by, "column_name", "ordinal", "numeric_share", F.lit("High").alias("severity"))


ISSUE_SCHEMA = "issue_no int, column_name string, issue_type string, affected bigint, severity string"


def issue_list(df: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ("record_id", "ingest_ts"),
               stats: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """All findings in check order (missing, constant, duplicates, outliers, cardinality, numeric
    text), by column position within a check, numbered from 1 per group; a status row when a
    group has no findings ('No issues detected')."""
    by = list(by)
    st = stats if stats is not None else stored(column_stats(df, by), "column-stats")     # three checks read them
    parts = [
        missing_values(st, by).select(*by, F.lit(1).alias("check"), "ordinal", "column_name",
                                      F.lit("Missing Values").alias("issue_type"),
                                      F.col("missing").alias("affected"), "severity"),
        constant_columns_with_nulls(st, by).select(*by, F.lit(2).alias("check"), "ordinal", "column_name",
                                                   F.lit("Constant Column").alias("issue_type"),
                                                   F.lit(None).cast("long").alias("affected"), "severity"),
        duplicate_rows(df, by, counts).select(*by, F.lit(3).alias("check"), F.lit(0).alias("ordinal"),
                                      F.lit("All").alias("column_name"), F.lit("Duplicate Rows").alias("issue_type"),
                                      F.col("duplicates").alias("affected"), "severity"),
        iqr_outliers(df, by).select(*by, F.lit(4).alias("check"), "ordinal", "column_name",
                                    F.lit("Outliers").alias("issue_type"), F.col("outliers").alias("affected"),
                                    "severity"),
        high_cardinality(st, by).select(*by, F.lit(5).alias("check"), "ordinal", "column_name",
                                        F.lit("High Cardinality").alias("issue_type"),
                                        F.col("unique").cast("long").alias("affected"), "severity"),
        numeric_as_text(df, order, by).select(*by, F.lit(6).alias("check"), "ordinal", "column_name",
                                              F.lit("Numeric Stored as Text").alias("issue_type"),
                                              F.lit(None).cast("long").alias("affected"), "severity"),
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    found = stored(found, "findings")           # both the list and the test for a status row read them
    if by:
        groups = df.select(*[q(b) for b in by]).distinct()
        status = groups.join(found.select(*by).distinct(), by, "left_anti").select(
            *by, F.lit(0).alias("check"), F.lit(0).alias("ordinal"), F.lit("All").alias("column_name"),
            F.lit("No issues detected").alias("issue_type"), F.lit(None).cast("long").alias("affected"),
            F.lit("None").alias("severity"))
    else:
        n = df.agg(F.count(F.lit(1)).alias("_n"))
        has = found.agg(F.count(F.lit(1)).alias("_f"))
        status = n.crossJoin(has).where("_n = 0 OR _f = 0").select(
            F.lit(0).alias("check"), F.lit(0).alias("ordinal"), F.lit("All").alias("column_name"),
            F.when(F.col("_n") == 0, "Empty Dataset").otherwise("No issues detected").alias("issue_type"),
            F.lit(None).cast("long").alias("affected"),
            F.when(F.col("_n") == 0, "Critical").otherwise("None").alias("severity"))
        # An empty table has no findings other than the status row.
        found = found.crossJoin(n).where("_n > 0").drop("_n")
    allrows = found.unionByName(status)
    w = Window.partitionBy(*by).orderBy("check", "ordinal", "column_name") if by else \
        Window.orderBy("check", "ordinal", "column_name")
    return allrows.withColumn("issue_no", F.row_number().over(w).cast("int")).select(
        *by, "issue_no", "column_name", "issue_type", F.col("affected").cast("long"), "severity")


def resolved_issues(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Two issue lists side by side: what cleaning resolved, what remains and what is new."""
    found = lambda issues: issues.where(~F.col("issue_type").isin("No issues detected", "Empty Dataset"))
    before = found(raw).select("column_name", "issue_type", F.col("affected").alias("affected_raw"),
                               F.col("severity").alias("severity_raw"))
    return found(clean).join(before, ["column_name", "issue_type"], "full").select(
        "column_name", "issue_type", "issue_no", "affected", "severity", "affected_raw", "severity_raw",
        F.when(F.col("issue_no").isNull(), "resolved").when(F.col("severity_raw").isNull(), "new")
        .otherwise("remaining").alias("outcome"))


CLINICAL_KEYS = ("glucose", "bmi", "insulin", "bloodpressure", "age")


def _health_inputs(df: DataFrame, by: Sequence[str], stats: DataFrame | None = None,
                   counts: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Per group: rows, null cells, cells, distinct rows and constant columns.

    ``columns`` are the table's own columns, all by default.
    Grouping columns that belong to the table still count as table columns, so they
    are carried as copies under private names while grouping. For the whole table,
    ``stats`` (``column_stats``) and ``counts`` (``row_counts``) may be passed in when they
    were computed once for several reports.
    """
    by = list(by)
    if not by and stats is not None:
        per = stats.agg(F.first("rows").alias("rows"), F.sum("null_count").alias("null_cells"),
                        F.count(F.lit(1)).alias("ncols"),
                        F.sum((F.col("distinct_count") <= 1).cast("int")).alias("constant_columns"))
        rc = (counts if counts is not None else row_counts(df)).select("distinct_rows")
        return per.crossJoin(rc)
    keys = [f"_g{i}" for i in range(len(by))]
    grouped = df.select(*[F.col(q(b)).alias(k) for b, k in zip(by, keys)], *[q(c) for c in columns or df.columns])
    st = column_stats(grouped, keys)
    per = st.groupBy(*keys).agg(
        F.first("rows").alias("rows"), F.sum("null_count").alias("null_cells"),
        F.count(F.lit(1)).alias("ncols"),
        F.sum((F.col("distinct_count") <= 1).cast("int")).alias("constant_columns"))
    rc = row_counts(df, by).select(*[F.col(q(b)).alias(k) for b, k in zip(by, keys)], "distinct_rows")
    joined = per.join(rc, keys, "left") if by else per.crossJoin(rc)
    return joined.select(*[F.col(k).alias(b) for b, k in zip(by, keys)],
                         *[c for c in joined.columns if c not in keys])


def quality_score(df: DataFrame, stats: DataFrame | None = None, counts: DataFrame | None = None,
                  by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Clinical data-quality score 0-100 with risk level and four risk flags, per group of ``by``.

    ``columns`` are the table's own columns, all by default."""
    clinical = [c for c in columns or df.columns if any(k in c.lower() for k in CLINICAL_KEYS)]
    h = _health_inputs(df, by, stats, counts, columns)
    mr = F.col("null_cells") / F.greatest(F.col("rows") * F.col("ncols"), F.lit(1)).cast("double")
    dr = (F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))) / F.greatest(F.col("rows"), F.lit(1)).cast(
        "double")
    h = h.select("*", mr.alias("mr"), dr.alias("dr"))
    penalty = (F.when(F.col("mr") > 0.2, 50.0).when(F.col("mr") > 0.1, 30.0).otherwise(100.0 * F.col("mr"))
               + F.when(F.col("dr") > 0.1, 30.0).otherwise(100.0 * F.col("dr"))
               + 5.0 * F.col("constant_columns") + F.lit(25.0 if not clinical else 0.0))
    raw = (F.lit(100.0) - penalty).cast("int")
    score = F.least(F.lit(100), F.greatest(F.lit(0), raw))
    out = h.select(score.alias("score"), "*")
    return out.select(
        *by, F.col("score").cast("int"),
        F.when(F.col("score") >= 85, "Low").when(F.col("score") >= 60, "Medium").otherwise("High").alias("risk_level"),
        F.round("mr", 4).alias("missing_ratio"), F.round("dr", 4).alias("duplicate_ratio"),
        F.col("constant_columns").cast("int").alias("constant_features"), F.col("rows").cast("long").alias("total_rows"),
        F.when(F.col("mr") > 0.1, "High").otherwise("Low").alias("missing_risk"),
        F.when(F.col("dr") > 0.05, "High").otherwise("Low").alias("duplicate_risk"),
        F.when(F.col("constant_columns") > 0, "High").otherwise("Low").alias("irrelevance_risk"),
        F.lit("High" if len(clinical) < 2 else "Low").alias("feature_gap"))


def data_health(df: DataFrame, by: Sequence[str] = (), stats: DataFrame | None = None,
                counts: DataFrame | None = None) -> DataFrame:
    """Missing rate, duplicate rate, completeness, duplicate rows, constant columns and a risk flag."""
    by = list(by)
    h = _health_inputs(df, by, stats, counts)
    mr = F.col("null_cells") / F.greatest(F.col("rows") * F.col("ncols"), F.lit(1)).cast("double")
    dup = F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))
    dr = dup / F.greatest(F.col("rows"), F.lit(1)).cast("double")
    return h.select(
        *by, F.col("rows").cast("long").alias("rows"), F.round(mr, 4).alias("missing_rate"),
        F.round(dr, 4).alias("duplicate_rate"), F.round(F.lit(1.0) - mr, 4).alias("completeness"),
        dup.cast("long").alias("duplicate_rows"), F.col("constant_columns").cast("int"),
        ((mr > 0.1) | (dr > 0.05)).alias("at_risk"))
