"""Questions about a table, answered as a batch job over a table of questions.

Each question gets an intent by ordered keyword tests and, failing those, a column of
the table it names. Answers are computed once per intent (and once per column) on the
table and joined to the questions; the answer table is bounded by the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesense.operators import profile as P
from tablesense.operators import quality as Q

# Ordered intent rules: (substrings, intent); the first rule with a matching substring wins.
INTENT_RULES = (
    (("rows", "row count"), "info"),
    (("columns",), "columns"),
    (("summary", "describe"), "summary"),
    (("head",), "head"),
    (("quality", "good"), "quality"),
    (("missing", "null"), "missing"),
    (("correlation",), "correlation"),
    (("outlier",), "outliers"),
)


def normalised(question: Column) -> Column:
    """Lower-cased, with white space trimmed at both ends."""
    return F.regexp_replace(F.lower(question), r"^\s+|\s+$", "")


def question_column(questions: DataFrame, table: DataFrame, id_col: str = "question_id",
                    text_col: str = "question") -> DataFrame:
    """The table column each question names: an exact name match first, else the first column
    (schema order) whose compact name is contained in the compact question or contains it."""
    spark = questions.sparkSession
    cols = spark.createDataFrame([(c, i + 1) for i, c in enumerate(table.columns)], "column_name string, ordinal int")
    qs = questions.select(id_col, normalised(F.col(text_col)).alias("_q"))
    cname = F.lower(F.col("column_name"))
    compact = F.regexp_replace(cname, "[_ ]", "")
    qcompact = F.regexp_replace(F.col("_q"), " ", "")
    exact = cname == F.col("_q")
    partial = F.contains(qcompact, compact) | F.contains(compact, qcompact)
    # The column list is bounded by the schema, so this theta join broadcasts it.
    cand = qs.join(F.broadcast(cols), exact | partial).select(
        id_col, "column_name", F.when(exact, 0).otherwise(1).alias("_rank"), "ordinal")
    best = cand.groupBy(id_col).agg(F.min_by("column_name", F.struct("_rank", "ordinal")).alias("column_name"))
    return questions.select(id_col).join(best, id_col, "left")


def question_intent(questions: DataFrame, table: DataFrame, id_col: str = "question_id",
                    text_col: str = "question") -> DataFrame:
    """Intent per question: the ordered keyword rules, then column_info when a column is named,
    else fallback."""
    qn = normalised(F.col(text_col))
    expr = None
    for keys, intent in INTENT_RULES:
        cond = None
        for k in keys:
            c = qn.contains(k)
            cond = c if cond is None else cond | c
        expr = F.when(cond, intent) if expr is None else expr.when(cond, intent)
    tagged = questions.select(id_col, expr.alias("_rule"))
    cols = question_column(questions, table, id_col, text_col)
    j = tagged.join(cols, id_col, "left")
    intent = F.coalesce(F.col("_rule"), F.when(F.col("column_name").isNotNull(), "column_info"),
                        F.lit("fallback"))
    return j.select(id_col, intent.alias("intent"), "column_name")


def _json_rows(df: DataFrame) -> Column:
    return F.to_json(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns])))


def answers(table: DataFrame) -> DataFrame:
    """One answer (JSON text) per intent and one per column for column insights."""
    spark = table.sparkSession
    st = P.column_stats(table)
    parts = [
        P.table_shape(table).select(F.lit("info").alias("intent"), F.lit(None).cast("string").alias("column_name"),
                                    F.to_json(F.struct(F.col("row_count").alias("rows"),
                                                       F.col("column_count").alias("columns"))).alias("answer")),
        spark.createDataFrame([("columns", None, None)], "intent string, column_name string, answer string")
        .withColumn("answer", F.to_json(F.array(*[F.lit(c) for c in table.columns]))),
    ]
    desc = P.describe_numeric(table)
    parts.append(desc.agg(_json_rows(desc).alias("answer")).select(
        F.lit("summary").alias("intent"), F.lit(None).cast("string").alias("column_name"), "answer"))
    head = P.head_preview(table, [table.columns[0]])
    parts.append(head.agg(_json_rows(head).alias("answer")).select(
        F.lit("head").alias("intent"), F.lit(None).cast("string").alias("column_name"), "answer"))
    health = Q.data_health(table)
    parts.append(health.select(F.lit("quality").alias("intent"), F.lit(None).cast("string").alias("column_name"),
                               F.to_json(F.struct(F.col("missing_rate"), F.col("duplicate_rows").alias("duplicates"),
                                                  F.col("constant_columns"))).alias("answer")))
    miss = st.where(F.col("null_count") > 0).select("column_name", "null_count")
    parts.append(miss.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("column_name", "null_count"))))
                          .alias("answer")).select(F.lit("missing").alias("intent"),
                                                   F.lit(None).cast("string").alias("column_name"), "answer"))
    corr = P.correlation_matrix(table)
    parts.append(corr.agg(_json_rows(corr).alias("answer")).select(
        F.lit("correlation").alias("intent"), F.lit(None).cast("string").alias("column_name"), "answer"))
    out = Q.iqr_outliers(table, skip_zero_iqr=False).select("column_name", "outliers")
    parts.append(out.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("column_name", "outliers"))))
                         .alias("answer")).select(F.lit("outliers").alias("intent"),
                                                  F.lit(None).cast("string").alias("column_name"), "answer"))
    parts.append(st.select(F.lit("column_info").alias("intent"), "column_name", F.to_json(F.struct(
        F.col("data_type").alias("dtype"), F.col("null_count").alias("missing"), F.col("distinct_count").alias("unique"),
        "mean", "std", "min", "max")).alias("answer")))
    parts.append(spark.createDataFrame(
        [("fallback", None, "This question names neither a topic nor a column. Topics are size, columns, missing "
                            "values, quality, summary, correlation and outliers")], "intent string, column_name string, answer string"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp


def answer_questions(questions: DataFrame, table: DataFrame, id_col: str = "question_id",
                     text_col: str = "question") -> DataFrame:
    """Every question with its intent, named column and answer."""
    tagged = question_intent(questions, table, id_col, text_col)
    ans = answers(table)
    general = tagged.where(F.col("intent") != "column_info").join(
        F.broadcast(ans.where(F.col("intent") != "column_info").drop("column_name")), "intent", "left")
    per_col = tagged.where(F.col("intent") == "column_info").join(
        F.broadcast(ans.where(F.col("intent") == "column_info")), ["intent", "column_name"], "left")
    return general.unionByName(per_col).select(id_col, "intent", "column_name", "answer")
