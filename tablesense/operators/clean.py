"""Typing and cleaning: text-to-timestamp / text-to-number coercion, imputation,
sparse and constant column drops, duplicate removal, and text normalisation.

Operators whose output schema depends on the data (which columns to coerce, drop or
fill) are split in two: one aggregate pass that returns a small plan to the driver
(one row per column, never row data), and a lazy rewrite that applies it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import (
    ascii_only,
    clean_letters,
    clean_nan,
    is_number_text,
    is_numeric_type,
    is_string_type,
    is_timestamp_type,
    parse_visit_date,
    q,
    text_to_number,
)
from tablesense.operators.profile import column_stats
from tablesense.session import stored

DATE_NAME_KEYS = ("date", "time")


@dataclass
class CoercionPlan:
    """Columns to convert: name -> 'timestamp_ntz' or 'double', with the counts behind each choice."""

    targets: dict[str, str]
    rows: int
    parsed: dict[str, int]


def plan_coercion(df: DataFrame) -> CoercionPlan:
    """Decide, in one aggregate pass, which string columns become timestamps or numbers.

    A string column named like a date or time becomes a timestamp when at least one value
    parses; otherwise it becomes a double when the values that read as numbers exceed half
    of all rows (null rows count in the denominator).
    """
    strings = [f.name for f in df.schema.fields if is_string_type(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(strings):
        col = F.col(q(c))
        if any(k in c.lower() for k in DATE_NAME_KEYS):
            aggs.append(F.count(parse_visit_date(col)).alias(f"_d{i}"))
        aggs.append(F.sum(F.coalesce(is_number_text(col), F.lit(False)).cast("long")).alias(f"_n{i}"))
    row = df.agg(*aggs).collect()[0]
    rows = row["_rows"]
    targets, parsed = {}, {}
    for i, c in enumerate(strings):
        dates = row[f"_d{i}"] if f"_d{i}" in row.asDict() else None
        nums = row[f"_n{i}"] or 0
        if dates is not None and dates > 0:
            targets[c], parsed[c] = "timestamp_ntz", dates
        elif nums > rows / 2:
            targets[c], parsed[c] = "double", nums
    logging.getLogger(__name__).info("coercion: %s", ", ".join(f"{c} -> {t}" for c, t in targets.items()) or "none")
    return CoercionPlan(targets, rows, parsed)


def apply_coercion(df: DataFrame, plan: CoercionPlan) -> DataFrame:
    cols = []
    for c in df.columns:
        t = plan.targets.get(c)
        if t == "timestamp_ntz":
            cols.append(parse_visit_date(F.col(q(c))).alias(c))
        elif t == "double":
            cols.append(text_to_number(F.col(q(c))).alias(c))
        else:
            cols.append(F.col(q(c)))
    return df.select(*cols)


def coercion_report(df: DataFrame, plan: CoercionPlan) -> DataFrame:
    """Which columns were coerced, from and to which type, and how many values parsed."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    data = [(c, types[c], t, int(plan.parsed[c]), int(plan.rows)) for c, t in plan.targets.items()]
    return df.sparkSession.createDataFrame(
        data, "column_name string, from_type string, to_type string, parsed bigint, rows bigint")


def coerce_types(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coerced table and the report of coerced columns."""
    plan = plan_coercion(df)
    return apply_coercion(df, plan), coercion_report(df, plan)


def fill_unknown(df: DataFrame, keys: Sequence[str] = ("record_id", "site_id")) -> DataFrame:
    """Fill every null (NaN included): numeric columns with their mean, text with 'Unknown'.

    Numeric columns become double whether or not this input has nulls, as a mean generally is
    not whole. ``keys`` and timestamps are left as they are. One aggregate computes all means.
    """
    clean = clean_nan(df)
    nums = [f.name for f in clean.schema.fields if is_numeric_type(f.dataType) and f.name not in keys]
    means = clean.agg(F.count(F.lit(1)), *[F.avg(F.col(q(c)).cast("double")) for c in nums]).first()[1:]
    filled = {c: F.coalesce(F.col(q(c)).cast("double"), F.lit(m).cast("double")) for c, m in zip(nums, means)}
    for f in clean.schema.fields:
        if is_string_type(f.dataType):
            filled[f.name] = F.coalesce(F.col(q(f.name)), F.lit("Unknown"))
    return clean.select(*[filled.get(c, F.col(q(c))).alias(c) for c in clean.columns])


def fill_constant(df: DataFrame, numeric: float = 0.0, text: str = "") -> DataFrame:
    """Fill nulls with constants: 0 for numbers, empty text for strings (model and text inputs)."""
    clean = clean_nan(df)
    out = []
    for f in clean.schema.fields:
        col = F.col(q(f.name))
        if is_numeric_type(f.dataType):
            out.append(F.coalesce(col, F.lit(numeric).cast(f.dataType)).alias(f.name))
        elif is_string_type(f.dataType):
            out.append(F.coalesce(col, F.lit(text)).alias(f.name))
        else:
            out.append(col)
    return clean.select(*out)


@dataclass
class AutofixResult:
    cleaned: DataFrame
    log: DataFrame
    final_rows: int
    final_columns: int


AUTOFIX_LOG_SCHEMA = "step int, column_name string, action string, value double"


def autofix(df: DataFrame, null_threshold: float = 0.2) -> AutofixResult:
    """Automatic cleaning with an action log.

    1. Per column (schema order), null share over all rows: above ``null_threshold`` the
       column is dropped; otherwise, if it has nulls, numbers are filled with their mean,
       text with 'N/A' and timestamps are left null (logged as skipped).
    2. Exact duplicate rows of the filled table are removed (always logged, with the count).
    3. Remaining columns with at most one distinct non-null value are dropped.
    """
    spark = df.sparkSession
    clean = clean_nan(df)
    st = column_stats(clean, distinct="none").select("column_name", "ordinal", "rows", "null_count", "mean").collect()
    st = sorted(st, key=lambda r: r["ordinal"])
    types = {f.name: f.dataType for f in clean.schema.fields}
    log, keep, fills = [], [], {}
    for r in st:
        c, rows, nulls = r["column_name"], r["rows"], r["null_count"]
        share = nulls / rows if rows else 0.0
        if nulls == 0:
            keep.append(c)
        elif share > null_threshold:
            log.append((1, c, "drop_missing", float(share)))
        else:
            keep.append(c)
            dt = types[c]
            if is_numeric_type(dt):
                fills[c] = ("mean", r["mean"])
                log.append((1, c, "impute_mean", None if r["mean"] is None else float(r["mean"])))
            elif is_timestamp_type(dt):
                log.append((1, c, "skip_impute", None))
            else:
                fills[c] = ("text", "N/A")
                log.append((1, c, "impute_na", None))
    cols = []
    for c in keep:
        col = F.col(q(c))
        if c in fills:
            kind, v = fills[c]
            if kind == "mean":
                cols.append(F.coalesce(col.cast("double"), F.lit(v).cast("double")).alias(c))
            else:
                cols.append(F.coalesce(col, F.lit(v)).alias(c))
        else:
            cols.append(col)
    filled = clean.select(*cols)
    deduped = stored(filled.dropDuplicates(), "deduplicated")   # statistics, callers and writers read it
    st2 = column_stats(deduped, distinct="exact").select("column_name", "ordinal", "rows", "distinct_count").collect()
    st2 = sorted(st2, key=lambda r: r["ordinal"])
    before = st[0]["rows"] if st else filled.count()
    after = st2[0]["rows"] if st2 else deduped.count()
    log.append((2, "*", "drop_duplicates", float(before - after)))
    constant = [r["column_name"] for r in st2 if r["distinct_count"] <= 1]
    for c in constant:
        log.append((3, c, "drop_constant", None))
    final = deduped.drop(*constant)
    log_df = spark.createDataFrame(log, AUTOFIX_LOG_SCHEMA)
    logging.getLogger(__name__).info("autofix final shape: %d rows, %d columns", after, len(final.columns))
    return AutofixResult(final, log_df, int(after), len(final.columns))


def drop_null_target(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is present (empty text counts as present)."""
    return df.where(F.col(q(target)).isNotNull())


def clean_note_text(df: DataFrame, column: str = "clinic_note", out: str = "clean_note") -> DataFrame:
    """Lower-case and keep only a-z and white space (for text features)."""
    return df.withColumn(out, clean_letters(F.col(q(column))))


def ascii_only_text(df: DataFrame, column: str = "clinic_note", out: str = "ascii_note",
                    null_text: str = "None") -> DataFrame:
    """Strip characters above U+007F; null becomes ``null_text`` as a printed report shows it."""
    return df.withColumn(out, F.coalesce(ascii_only(F.col(q(column))), F.lit(null_text)))
