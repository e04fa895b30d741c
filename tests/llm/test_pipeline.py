"""The stages from raw documents to sequences, on small tables with odd rows."""

import os

from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_on_stored_documents(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("extra", F.lit(1))
    odd = docs.limit(1).select(*[F.lit(None).cast(kind).alias(c) for c, kind in docs.dtypes])
    copies = docs.where("n_chars > 2000").limit(5)
    docs.unionByName(odd).unionByName(copies).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    toxic = spark.read.parquet(f"{tmp_path}/labels.parquet").where("toxic = 1").select("doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, now = now, stage(spark, now, str(tmp_path)).checkpoint()
        assert now.columns == before.columns and 0 < now.count() <= before.count(), name
        if name == "toxicity":
            # The few labels of this small table teach a short lexicon; accuracy is tested on a larger one.
            assert now.join(toxic, "doc_id").count() < 0.5 * before.join(toxic, "doc_id").count()
        if name == "near_duplicates":
            assert now.where("doc_id is not null").groupBy("text").count().where("count > 1 and length(text) > 0").count() == 0
        if name == "personal_data":
            assert now.count() == before.count() and now.where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9-]+\.[a-z]")).count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    sizes = now.where("length(text) > 0").agg(F.sum(F.length("text"))).first()[0]
    assert packed.agg(F.sum("size")).first()[0] == sizes and packed.groupBy("sequence").agg(F.sum("size").alias("n")).where("n > 4096").count() == 0
