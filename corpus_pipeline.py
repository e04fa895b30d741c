"""From raw documents to training sequences.

Each stage takes the documents that the one before kept and returns documents again; the last
returns the packed sequences. ``run`` applies all stages to a stored table of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesense.llm.near_dup import with_text_groups
from tablesense.llm.packing import pack
from tablesense.llm.private_data import personal_data, redacted
from tablesense.llm.quality_fm import learn_quality, quality_score
from tablesense.llm.toxicity import learn_lexicon, toxic_score
from tablesense.session import stored


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents with a toxicity of 0.5 or more. Null and empty texts stay; repeated rows share a verdict."""
    lexicon = learn_lexicon(docs, _labels(spark, sf_dir))
    return docs.where(toxic_score(lexicon, F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents with a quality below 0.3. Null texts are judged as empty ones; repeated rows share a verdict."""
    model = learn_quality(docs, _labels(spark, sf_dir))
    return docs.where(quality_score(model, F.col("text")) >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal or similar ones; those without an id all stay.

    Documents are told apart by id and text. Texts without a word are equal to no other id's.
    """
    named = with_text_groups(docs.where("doc_id is not null"))
    alone = F.when(F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"), None).otherwise(F.col("doc_id"))
    first = named.groupBy("text_group", alone.alias("alone")).agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    one = named.join(first.distinct(), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    return one.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind. Null and empty texts and all other columns stay as they are."""
    clean = redacted(docs, personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into training sequences. Null and empty texts have no piece; repeated rows are packed each."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
