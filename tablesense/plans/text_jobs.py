"""Jobs for text features and user questions over the screening table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesense.operators import ask as A
from tablesense.operators import clean as C
from tablesense.operators import targets as T
from tablesense.operators import text as X
from tablesense.sources.tables import current_screenings, materialized, read_table


def _text_input(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Coerced current screenings and their non-blank text columns other than detected labels."""
    cur = C.coerce_types(materialized(current_screenings(read_table(spark, base_dir, "screenings"))))[0]
    labels = {r["column_name"] for r in T.detect_classification_targets(cur).collect()}
    return cur, X.non_blank_text_columns(cur, exclude=labels)


def note_vocabulary(spark, base_dir):
    """Each text column's fifty most frequent terms with corpus count and document frequency."""
    cur, cols = _text_input(spark, base_dir)
    return X.column_tfidf(cur, "record_id", cols, 50)[0]


def tfidf_note_terms(spark, base_dir):
    """Per record and text column, TF-IDF weights of the column's fifty-term vocabulary."""
    cur, cols = _text_input(spark, base_dir)
    return X.column_tfidf(cur, "record_id", cols, 50)[1]


def blank_text_columns(spark, base_dir):
    """Text columns holding no visible text, which text features skip."""
    return X.blank_text_columns(read_table(spark, base_dir, "screenings"))


def tfidf_cleaned_corpus(spark, base_dir):
    """TF-IDF with a 1,000-term vocabulary over all text columns of each current record."""
    cur, cols = _text_input(spark, base_dir)
    return X.cleaned_corpus_tfidf(cur, "record_id", cols, 1000)


def question_intent(spark, base_dir):
    """The answer type each user question asks for."""
    return A.question_intent(read_table(spark, base_dir, "questions"),
                             read_table(spark, base_dir, "screenings")).select("question_id", "intent")


def question_column(spark, base_dir):
    """The screening column each user question names, if any."""
    return A.question_column(read_table(spark, base_dir, "questions"), read_table(spark, base_dir, "screenings"))


def answer_questions(spark, base_dir):
    """Every user question with its intent and its answer as JSON text."""
    return A.answer_questions(read_table(spark, base_dir, "questions"), read_table(spark, base_dir, "screenings"))
