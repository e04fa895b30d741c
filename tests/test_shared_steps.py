"""Jobs that read a table for several results do the costly steps once, in tasks of bounded size."""

from pyspark.sql import functions as F

from tablesense.functions.quantiles import exact_quantiles
from tablesense.operators import text as X
from tablesense.operators.quality import issue_list
from tablesense.plans import model_jobs as MJ


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_quartiles_of_large_groups_do_not_read_the_table_again(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("x"))
    got = exact_quantiles(df, ["g"], "x", [0.5], direct_limit=100)
    assert "Range" not in plan(got)
    assert {r["g"]: r["q0"] for r in got.collect()} == {0: 499.0, 1: 500.0}


def test_issue_list_reads_its_findings_and_counts_rows_only(spark):
    df = spark.range(100).select(F.col("id").alias("record_id"), F.lit(1).alias("ingest_ts"), F.when(F.col("id") < 50, "a").alias("note"))
    got = issue_list(df)
    assert plan(got).count("Range") <= 2
    assert [(r["column_name"], r["issue_type"]) for r in got.orderBy("issue_no").collect()] == \
        [("note", "Missing Values"), ("ingest_ts", "Constant Column")]


def test_tasks_that_weigh_terms_grow_with_the_documents(spark):
    column = F.when(F.col("id") % 2 == 0, "note").otherwise("advice")
    texts = spark.range(200).select("id", column.alias("column_name"), F.lit("thirst and fatigue").alias("text"))
    got = X.tfidf_weights(texts, X.vocabulary(texts, 50), 200, "id", docs_per_task=5)
    assert got.rdd.getNumPartitions() == 40
    assert got.count() == 600


def test_text_classifier_reads_a_stored_table(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(MJ.MD, "hybrid_text_classifier", lambda df, *_: (seen.append(plan(df)), ((0, 0, None, "none"), None))[1])
    MJ.hybrid_text_classifier(spark, sf001)
    assert "Join" not in seen[0] and "Aggregate" not in seen[0]
