"""Clinical KPIs, population risk scores and threshold insights.

The clinical rules (keywords, thresholds, weights) are plain data below, so another
rule set can be passed in. Rates over "all rows" keep rows with a missing value in the
denominator and count them as not above the threshold. Every aggregate takes ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import (
    above,
    clean_nan,
    count_if,
    is_numeric_type,
    lit_str,
    nan_to_null,
    q,
    share_all_rows,
)
from tablesense.operators.profile import column_stats

# Columns treated as clinical KPIs, by substring of the lower-case name.
KPI_KEYS = ("glucose", "bmi", "insulin", "bloodpressure", "age", "pregnancies", "skin")

# Insight rules: (name keyword, rule name, threshold); a value strictly above counts.
INSIGHT_RULES = (
    (("glucose",), "elevated_glucose", 140.0),
    (("glucose",), "critical_glucose", 180.0),
    (("bmi",), "overweight", 25.0),
    (("bmi",), "obese", 30.0),
    (("bp", "bloodpressure"), "high_bp", 140.0),
)


def first_column(df: DataFrame, key: str, numeric_only: bool = True) -> str | None:
    for f in df.schema.fields:
        if key in f.name.lower() and (not numeric_only or is_numeric_type(f.dataType)):
            return f.name
    return None


def _num(df: DataFrame, key: str) -> Column:
    c = first_column(df, key)
    return F.col(q(c)).cast("double") if c else F.lit(None).cast("double")


def kpi_feature_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per KPI column: mean, sample std, min, max, variability flag and share above mean + 2 std.

    Two passes: moments, then one counting pass against the per-column bounds (a table of
    one row per column and group).
    """
    by = list(by)
    clean = clean_nan(df)
    nums = [f.name for f in clean.schema.fields if is_numeric_type(f.dataType) and f.name not in by]
    cols = [c for c in nums if any(k in c.lower() for k in KPI_KEYS)] or nums
    st = column_stats(clean.select(*[q(c) for c in by + cols]), by, distinct="none").select(
        *by, "column_name", "ordinal", "non_null", "mean", "std", "min", "max")
    args = ", ".join(f"{lit_str(c)}, CAST({q(c)} AS DOUBLE)" for c in cols)
    vals = clean.selectExpr(*[q(b) for b in by], f"stack({len(cols)}, {args}) AS (column_name, x)").where(
        "x IS NOT NULL")
    bounds = st.select(*by, "column_name", (F.col("mean") + 2 * F.col("std")).alias("_hi"))
    b = F.broadcast(bounds) if not by else bounds
    high = vals.join(b, [*by, "column_name"]).groupBy(*by, "column_name").agg(
        count_if(F.col("x") > F.col("_hi")).alias("_above"))
    out = st.join(high, [*by, "column_name"], "left")
    hv = F.when(F.col("mean") != 0, F.coalesce(F.col("std") > 0.5 * F.col("mean"), F.lit(False))).otherwise(False)
    return out.select(*by, "column_name", "mean", "std", "min", "max", hv.alias("high_variability"),
                      F.try_divide(F.coalesce(F.col("_above"), F.lit(0)), F.col("non_null").cast("double"))
                      .alias("outlier_rate"))


def global_kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average glucose, BMI, age and the shares above glucose 140/180 and BMI 30/35."""
    by = list(by)
    g, b, a = _num(df, "glucose"), _num(df, "bmi"), _num(df, "age")
    aggs = [
        F.count(F.lit(1)).alias("visits"),
        F.avg(nan_to_null(g)).alias("avg_glucose"),
        share_all_rows(above(g, 140)).alias("hyperglycemia_rate"),
        share_all_rows(above(g, 180)).alias("severe_hyperglycemia_rate"),
        F.avg(nan_to_null(b)).alias("avg_bmi"),
        share_all_rows(above(b, 30)).alias("obesity_rate"),
        share_all_rows(above(b, 35)).alias("severe_obesity_rate"),
        F.avg(nan_to_null(a)).alias("avg_age"),
    ]
    return df.groupBy(*[q(c) for c in by]).agg(*aggs) if by else df.agg(*aggs)


def risk_score_expr(hyper: Column, severe: Column, obese: Column) -> Column:
    return F.least(F.lit(100.0), F.round(40.0 * hyper + 60.0 * severe + 30.0 * obese, 2))


def risk_level_expr(score: Column) -> Column:
    return F.when(score < 30, "Low Risk").when(score < 60, "Moderate Risk").otherwise("High Risk")


def population_risk_score(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Risk score min(100, round(40*p140 + 60*p180 + 30*pBMI30, 2)) with a risk level, from ``global_kpis``."""
    k = global_kpis(df, by)
    score = risk_score_expr(F.col("hyperglycemia_rate"), F.col("severe_hyperglycemia_rate"), F.col("obesity_rate"))
    k = k.withColumn("risk_score", score)
    return k.withColumn("risk_level", risk_level_expr(F.col("risk_score")))


def weighted_clinical_risk(df: DataFrame) -> DataFrame:
    """0.5*P(glucose>140) + 0.3*P(bmi>30) + 0.2*P(age>50) over all rows, with a level."""
    parts = []
    for key, t in (("glucose", 140), ("bmi", 30), ("age", 50)):
        c = first_column(df, key)
        parts.append(share_all_rows(above(F.col(q(c)), t)) if c else F.lit(0.0))
    k = df.agg(parts[0].alias("glucose_risk"), parts[1].alias("bmi_risk"), parts[2].alias("age_risk"))
    k = k.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("glucose_risk", "bmi_risk", "age_risk")])
    score = 0.5 * F.col("glucose_risk") + 0.3 * F.col("bmi_risk") + 0.2 * F.col("age_risk")
    k = k.withColumn("risk_score", score)
    return k.withColumn("level", F.when(F.col("risk_score") > 0.6, "High")
                        .when(F.col("risk_score") > 0.3, "Medium").otherwise("Low"))


def _rule_pairs(df: DataFrame, rules=INSIGHT_RULES) -> list[tuple[str, int, str, float, int]]:
    out = []
    for i, f in enumerate(df.schema.fields):
        if not is_numeric_type(f.dataType):
            continue
        for j, (keys, rule, t) in enumerate(rules):
            if any(k in f.name.lower() for k in keys):
                out.append((f.name, i + 1, rule, t, j))
    return out


def insight_counts(df: DataFrame, rules=INSIGHT_RULES) -> DataFrame:
    """Count of values above each clinical threshold, per (numeric column, rule); only counts > 0."""
    pairs = _rule_pairs(df, rules)
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "column_name string, ordinal int, rule_no int, rule string, "
                                         "threshold double, count bigint")
    aggs = [count_if(above(F.col(q(c)), t)).alias(f"_k{i}") for i, (c, _o, _r, t, _j) in enumerate(pairs)]
    wide = df.agg(*aggs)
    args = ", ".join(f"{lit_str(c)}, {o}, {j}, {lit_str(r)}, CAST({t!r} AS DOUBLE), COALESCE(_k{i}, 0)"
                     for i, (c, o, r, t, j) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {args}) AS (column_name, ordinal, rule_no, rule, threshold, count)")
    return long.where(F.col("count") > 0).withColumn("count", F.col("count").cast("long"))


def variability_insights(df: DataFrame) -> DataFrame:
    """Numeric columns whose sample std exceeds half their mean (mean not 0), with cv = std/mean."""
    st = column_stats(df, distinct="none").where("is_numeric")
    cv = F.try_divide(F.col("std"), F.col("mean"))
    return st.where((F.col("mean") != 0) & F.col("std").isNotNull() & (cv > 0.5)).select(
        "column_name", "ordinal", cv.alias("cv"))


def joint_risk_count(df: DataFrame) -> DataFrame:
    """Rows with glucose above 140 and BMI above 30 (null or NaN in either fails)."""
    g, b = first_column(df, "glucose"), first_column(df, "bmi")
    pred = above(F.col(q(g)), 140) & above(F.col(q(b)), 30) if g and b else F.lit(False)
    return df.agg(count_if(pred).alias("count"))


def insight_report(df: DataFrame) -> DataFrame:
    """Numbered insights: missing cells, threshold counts and variability per column in schema
    order, joint risk when present, and a low-anomaly note when at most two insights exist."""
    clean = clean_nan(df)
    nulls = clean.agg(sum(F.count(F.lit(1)) - F.count(F.col(q(c))) for c in clean.columns).alias("value"))
    parts = [nulls.select(F.lit(0).alias("ordinal"), F.lit(0).alias("sub"), F.lit("missing").alias("kind"),
                          F.lit(None).cast("string").alias("column_name"), F.col("value").cast("long"))]
    ic = insight_counts(df)
    parts.append(ic.select("ordinal", F.col("rule_no").alias("sub"), F.col("rule").alias("kind"), "column_name",
                           F.col("count").alias("value")))
    vi = variability_insights(df)
    parts.append(vi.select("ordinal", F.lit(99).alias("sub"), F.lit("variability").alias("kind"), "column_name",
                           F.lit(None).cast("long").alias("value")))
    jr = joint_risk_count(df).where(F.col("count") > 0)
    parts.append(jr.select(F.lit(10 ** 6).alias("ordinal"), F.lit(0).alias("sub"), F.lit("joint_risk").alias("kind"),
                           F.lit(None).cast("string").alias("column_name"), F.col("count").alias("value")))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    n = found.agg(F.count(F.lit(1)).alias("_n"))
    low = n.where("_n <= 2").select(F.lit(10 ** 6 + 1).alias("ordinal"), F.lit(0).alias("sub"),
                                    F.lit("low_anomaly").alias("kind"), F.lit(None).cast("string").alias("column_name"),
                                    F.lit(None).cast("long").alias("value"))
    from pyspark.sql import Window
    allrows = found.unionByName(low)
    return allrows.withColumn("insight_no", F.row_number().over(Window.orderBy("ordinal", "sub")).cast("int")).select(
        "insight_no", "kind", "column_name", "value")


def kpis_by_site(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Global KPIs and population risk per site, with the site's name, region and sector.

    Grouping is a hash aggregate with map-side partial results, so a site holding a large
    share of visits is combined per task before the shuffle. The site table is a small
    dimension joined after the aggregate.
    """
    k = population_risk_score(current, ["site_id"])
    s = sites.select("site_id", "site_name", "region", "sector")
    return k.join(s, "site_id", "left").select(
        "site_id", "site_name", "region", "sector", F.col("visits").cast("long"), "avg_glucose", "hyperglycemia_rate",
        "severe_hyperglycemia_rate", "avg_bmi", "obesity_rate", "avg_age", "risk_score", "risk_level")


def kpis_by_triage(current: DataFrame) -> DataFrame:
    """Global KPIs and population risk per triage class. Case and blanks around it don't matter;
    visits without a class form one of their own."""
    name = F.lower(F.btrim(F.col("triage").cast("string"), F.lit(" \t\r\n")))
    k = population_risk_score(current.withColumn("triage", name), ["triage"])
    return k.select("triage", "visits", "avg_glucose", "hyperglycemia_rate", "severe_hyperglycemia_rate", "avg_bmi",
                    "obesity_rate", "severe_obesity_rate", "avg_age", "risk_score", "risk_level")


def kpis_by_region_month(current: DataFrame, sites: DataFrame, date_column: str = "visit_date") -> DataFrame:
    """Population risk KPIs per (region, visit month) over visits with a known site and date."""
    s = sites.select("site_id", "region")
    joined = current.where(F.col(date_column).isNotNull()).join(s, "site_id").withColumn(
        "month", F.trunc(F.col(date_column).cast("date"), "month"))
    k = population_risk_score(joined, ["region", "month"])
    return k.select("region", "month", F.col("visits").cast("long"), "hyperglycemia_rate", "severe_hyperglycemia_rate",
                    "obesity_rate", "risk_score", "risk_level")
