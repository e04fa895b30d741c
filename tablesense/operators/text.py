"""Text features: blank-column test, per-column vocabularies and TF-IDF in long form, and a
TF-IDF over the cleaned, stop-word-free concatenation of all text columns.

TF-IDF is kept long (one row per document, column and term with a non-zero weight) so it
stays sparse at any scale. Term totals are partial aggregates; the vocabulary (top k terms
per column) is bounded by ``k`` times the number of text columns and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesense.functions.exprs import clean_letters, is_string_type, lit_str, q, tokens


def blank_text_columns(df: DataFrame) -> DataFrame:
    """Per string column: rows holding visible text, and whether the column is blank."""
    cols = [f.name for f in df.schema.fields if is_string_type(f.dataType)]
    visible = r"[^ \t\n\r]"
    aggs = [F.sum(F.coalesce(F.col(q(c)).rlike(visible), F.lit(False)).cast("long")).alias(f"_v{i}")
            for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    args = ", ".join(f"{lit_str(c)}, COALESCE(_v{i}, 0)" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {args}) AS (column_name, non_blank_rows)")
    return long.select("column_name", F.col("non_blank_rows").cast("long"), (F.col("non_blank_rows") == 0).alias("blank"))


def long_texts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot text columns to ``(key, column_name, text)``; null becomes empty text."""
    if not columns:
        return df.select(q(key), F.lit("").alias("column_name"), F.lit("").alias("text")).where(F.lit(False))
    args = ", ".join(f"{lit_str(c)}, COALESCE({q(c)}, '')" for c in columns)
    return df.selectExpr(q(key), f"stack({len(columns)}, {args}) AS (column_name, text)")


def vocabulary(texts: DataFrame, k: int, tokenize=tokens, without: Sequence[str] = ()) -> DataFrame:
    """Top-k terms per column by total count, ties by term: (column_name, rank, term, corpus_count, doc_freq).

    Terms in ``without`` don't count.
    A text's terms are put in order within its row, where the first of equal ones stands for
    the document. So each task sends one row per different term, not one per record and term.
    """
    ordered = texts.select("column_name", F.array_sort(tokenize(F.col("text"))).alias("terms"))
    each = F.transform("terms", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get("terms", i - 1))).alias("first")))
    totals = ordered.select("column_name", F.inline(each)).where(~F.col("term").isin(*without)).groupBy("column_name", "term").agg(
        F.count(F.lit(1)).alias("corpus_count"), F.count_if("first").alias("doc_freq"))
    w = Window.partitionBy("column_name").orderBy(F.col("corpus_count").desc(), F.col("term"))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int"), "term", F.col("corpus_count").cast("long"),
        F.col("doc_freq").cast("long"))


def tfidf_weights(texts: DataFrame, vocab: DataFrame, n_docs: int, key: str, tokenize=tokens,
                  docs_per_task: int = 50_000) -> DataFrame:
    """Smooth idf ln((1+n)/(1+df)) + 1, tf*idf, L2-normalised per (key, column) over the vocabulary.

    Only terms of the vocabulary leave their task, and they are shuffled once. The number of
    tasks grows with the documents, so the memory of one doesn't.
    """
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_docs // docs_per_task)
    v = F.broadcast(vocab.select("column_name", "term", "doc_freq", F.lit(n_docs).alias("_n")))
    found = texts.select(key, "column_name", F.explode(tokenize(F.col("text"))).alias("term")).join(v, ["column_name", "term"])
    tf = found.repartition(tasks, q(key), "column_name").groupBy(key, "column_name", "term", "doc_freq", "_n").agg(F.count(F.lit(1)).alias("tf"))
    w = tf.withColumn("_w", F.col("tf") * (F.log((1.0 + F.col("_n")) / (1.0 + F.col("doc_freq"))) + 1.0))
    norm = Window.partitionBy(key, "column_name")
    w = w.withColumn("_norm", F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(norm)))
    return w.select(key, "column_name", "term", (F.col("_w") / F.col("_norm")).alias("weight")).where(
        F.col("weight") > 0)


def non_blank_text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    blank = {r["column_name"]: r["blank"] for r in blank_text_columns(df).collect()}
    return [f.name for f in df.schema.fields if is_string_type(f.dataType) and f.name not in exclude
            and not blank.get(f.name, True)]


def column_tfidf(df: DataFrame, key: str, columns: Sequence[str], k: int = 50) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, weights) of per-column TF-IDF with a top-k vocabulary per column."""
    texts = long_texts(df, key, columns)
    vocab = vocabulary(texts, k)
    weights = tfidf_weights(texts, vocab, df.count(), key).withColumn(
        "feature", F.concat(F.col("column_name"), F.lit("_"), F.col("term")))
    return vocab, weights.select(key, "column_name", "term", "feature", "weight")


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def cleaned_tokens(c):
    """Words of two or more letters of the cleaned text (lower case, a-z only)."""
    return F.coalesce(F.regexp_extract_all(clean_letters(c), F.lit(r"([a-z]{2,})"), 1),
                      F.array().cast("array<string>"))


def cleaned_corpus_tfidf(df: DataFrame, key: str, columns: Sequence[str], k: int = 1000) -> DataFrame:
    """TF-IDF over all text columns of a record joined by spaces, cleaned, without English stop
    words, with the k most frequent terms: ``(key, term, weight)``."""
    joined = df.select(q(key), F.concat_ws(" ", *[F.coalesce(F.col(q(c)), F.lit("")) for c in columns]).alias("text"))
    texts = joined.withColumn("column_name", F.lit("all"))
    vocab = vocabulary(texts, k, cleaned_tokens, english_stop_words())
    return tfidf_weights(texts, vocab, df.count(), key, cleaned_tokens).select(key, "term", "weight")
