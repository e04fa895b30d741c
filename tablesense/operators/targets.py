"""Target detection: which columns hold a diabetes label, and which columns to predict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.functions.exprs import is_numeric_type, is_string_type, is_timestamp_type, q
from tablesense.operators.profile import column_stats

# Name tokens that mark a column as a diabetes label outright.
LABEL_NAME_KEYS = ("diabetes", "diabetic", "diagnosis")
# Name tokens that make a column a label candidate when its values look like labels.
LABEL_CANDIDATE_KEYS = ("outcome", "class", "label", "status")
# Lower-case label values that confirm a candidate column.
LABEL_VOCABULARY = ("0", "1", "yes", "no", "positive", "negative", "diabetes", "diabetic", "non-diabetic",
                    "nondiabetic", "healthy", "sick")


def detect_classification_targets(df: DataFrame) -> DataFrame:
    """Columns holding a diabetes classification label: by name, or by name hint plus values.

    The value test is one aggregate over all candidate columns: does any lower-cased
    value (untrimmed) fall in the label vocabulary.
    """
    spark = df.sparkSession
    rows, candidates = [], []
    for i, f in enumerate(df.schema.fields):
        name = f.name.lower()
        if any(k in name for k in LABEL_NAME_KEYS):
            rows.append((f.name, i + 1, "name"))
        elif any(k in name for k in LABEL_CANDIDATE_KEYS):
            candidates.append((f.name, i + 1))
    if candidates:
        vocab = F.array(*[F.lit(v) for v in LABEL_VOCABULARY])
        aggs = [F.max(F.array_contains(vocab, F.lower(F.col(q(c)).cast("string"))).cast("int")).alias(f"_h{j}")
                for j, (c, _) in enumerate(candidates)]
        hit = df.agg(*aggs).collect()[0]
        rows += [(c, o, "values") for j, (c, o) in enumerate(candidates) if hit[f"_h{j}"] == 1]
    rows.sort(key=lambda r: r[1])
    return spark.createDataFrame(rows, "column_name string, ordinal int, reason string")


def column_roles(df: DataFrame, label_columns: set[str]) -> dict[str, str]:
    """Role per column: numerical, datetime, categorical (detected labels) or text."""
    roles = {}
    for f in df.schema.fields:
        if f.name in label_columns:
            roles[f.name] = "categorical"
        elif is_numeric_type(f.dataType):
            roles[f.name] = "numerical"
        elif is_timestamp_type(f.dataType):
            roles[f.name] = "datetime"
        elif is_string_type(f.dataType):
            roles[f.name] = "text"
        else:
            roles[f.name] = "other"
    return roles


def select_targets(df: DataFrame, max_targets: int = 3) -> DataFrame:
    """Up to ``max_targets`` numerical columns with more than 5 distinct values and text
    columns with 2 to 20 distinct values, first in schema order."""
    labels = {r["column_name"] for r in detect_classification_targets(df).collect()}
    roles = column_roles(df, labels)
    st = column_stats(df).select("column_name", "ordinal", "distinct_count")
    role_df = df.sparkSession.createDataFrame(list(roles.items()), "column_name string, role string")
    cand = st.join(role_df, "column_name").where(
        ((F.col("role") == "numerical") & (F.col("distinct_count") > 5))
        | ((F.col("role") == "text") & F.col("distinct_count").between(2, 20)))
    cand = cand.withColumn("kind", F.when(F.col("role") == "numerical", "numerical").otherwise("categorical"))
    from pyspark.sql import Window
    w = Window.partitionBy("kind").orderBy("ordinal")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_targets).select(
        "kind", F.col("rank").cast("int"), "column_name")
