"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Two semantic choices are fixed here once:

* NaN is treated as missing: Spark orders NaN above every number (``NaN > 140`` is true)
  and lets it poison ``avg``; the data sets treat it as an absent value.
* Shares over "all rows" count a null as "not above" (``coalesce(pred, false)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

# A number written as text: optional sign, digits with an optional fraction or a
# leading-dot fraction, optional exponent, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Accepted visit-date layouts, tried in this order after trimming.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_string_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def is_timestamp_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string_type(f.dataType)]


def q(name: str) -> str:
    """Quote a column name for SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def lit_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float column; other columns pass unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOAT_TYPES):
            cols.append(nan_to_null(F.col(q(f.name))).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(q(f.name)))
    return df.select(*cols)


def is_number_text(c: Column) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_PATTERN``); null stays null."""
    return c.rlike(NUMBER_PATTERN)


def text_to_number(c: Column) -> Column:
    """The text's value as double when it is a plain decimal number, else null."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(is_number_text(c), trimmed.try_cast("double"))


def number_text(c: Column) -> Column:
    """A double as its shortest decimal, never with an exponent: 0.0001, not 1.0E-4."""
    text = c.cast("string")
    return F.when(text.contains("E"), F.call_function("format_number", c, F.lit("0.0" + "#" * 339))).otherwise(text)


def parse_visit_date(c: Column) -> Column:
    """Timestamp (without zone) of a date typed in one of ``DATE_FORMATS``; else null."""
    trimmed = F.trim(c)
    parsed = [F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in DATE_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def above(c: Column, threshold: float) -> Column:
    """``c > threshold`` with null and NaN counted as not above."""
    return F.coalesce(nan_to_null(c.cast("double")) > F.lit(float(threshold)), F.lit(False))


def share_all_rows(pred: Column) -> Column:
    """Share of all rows (nulls included in the denominator) for which ``pred`` holds."""
    return F.try_divide(F.sum(F.coalesce(pred, F.lit(False)).cast("long")), F.count(F.lit(1)).cast("double"))


def count_if(pred: Column) -> Column:
    return F.sum(F.coalesce(pred, F.lit(False)).cast("long"))


def level(value: Column, bands: list[tuple[float, str]], default: str, strict: bool = True) -> Column:
    """Map a number to a label: the first band whose bound is exceeded (``>``, or ``>=``)."""
    expr = None
    for bound, label in bands:
        cond = value > F.lit(bound) if strict else value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def drift_score(mean: Column, prev_mean: Column, prev_std: Column) -> Column:
    """``|mean - prev_mean| / (|prev_std| + 1e-6)``, null previous spread as 0, 4 decimals."""
    raw = F.abs(mean - prev_mean) / (F.abs(F.coalesce(prev_std, F.lit(0.0))) + F.lit(0.000001))
    return F.round(raw, 4)


def drift_level(score: Column) -> Column:
    return F.when(score > 1.5, "High").when(score > 0.8, "Medium").otherwise("Low")


def clean_letters(c: Column) -> Column:
    """Lower case, then keep only Latin letters a-z and white space."""
    return F.regexp_replace(F.lower(c), r"[^a-z\s]", "")


def ascii_only(c: Column) -> Column:
    """Remove every character above U+007F."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


# Terms for TF-IDF: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(c: Column) -> Column:
    """Array of lower-cased terms of the text (null text gives an empty array)."""
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(f"({TOKEN_PATTERN})"), 1), F.array().cast("array<string>"))


def md5_split(key: Column, test_below: str = "33") -> Column:
    """'test' when the first two hex digits of md5(decimal key) sort below ``test_below``."""
    h = F.md5(key.cast("string"))
    return F.when(F.substring(h, 1, 2) < F.lit(test_below), F.lit("test")).otherwise(F.lit("train"))


def row_fingerprint(df: DataFrame) -> Column:
    """128 bits that are equal for equal rows: null equals null, NaN equals NaN, 0.0 equals -0.0."""
    # The hash passes over nulls, so which columns are null is hashed too.
    parts = [part for c in df.columns for part in (F.col(q(c)), F.col(q(c)).isNull())]
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *reversed(parts)).alias("b"))


# Characters not allowed in file names on common systems; they and spaces become '_'.
UNSAFE_FILE_NAME_CHARS = r'[<>:"/\\|?*]'


def safe_file_name(c: Column) -> Column:
    """A value made safe to use as a file name (chart or export names per column)."""
    return F.regexp_replace(F.regexp_replace(c.cast("string"), UNSAFE_FILE_NAME_CHARS, "_"), " ", "_")
