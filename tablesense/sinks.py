"""Writers: CSV with header, JSON lines, Parquet tables, partitioned snapshot stores and
an atomic replace of a stored table.

Paths come from the caller. Writers never delete a path they were given; replacing a
table writes a new version beside it and then switches a small pointer file.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).option("header", "true").csv(path)
    return path


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Append to a partitioned store, replacing only the partitions present in ``df``.

    With dynamic partition overwrite a rerun of the same snapshot or run id rewrites its
    own partition and leaves every other one as it was: nothing is written twice.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table stored under ``path`` atomically for readers of ``read_current``.

    The rows are written to a new version folder ``path/v-<id>``; only after that write has
    finished is the pointer ``path/_CURRENT`` switched by a rename with overwrite, which is
    atomic on HDFS-like file systems. Readers see either the old or the new version, never a
    mix. Earlier versions stay in place for readers that still use them.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    target = os.path.join(path, version)
    df.write.mode("error").parquet(target)
    fs, _ = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"_CURRENT.{uuid.uuid4().hex}.tmp"))
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    cur = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_CURRENT"))
    # Rename with overwrite swaps the pointer in one step; readers never see it missing.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    src, dst = fs.makeQualified(tmp), fs.makeQualified(cur)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf).rename(src, dst, options)
    return target


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the version of a table that ``replace_table`` last made current."""
    fs, _ = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    cur = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_CURRENT"))
    stream = fs.open(cur)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    version = reader.readLine().strip()
    reader.close()
    return spark.read.parquet(os.path.join(path, version))


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that ``merge_table`` keeps under ``path``, or None before its first rows."""
    return read_current(spark, path) if exists(spark, os.path.join(path, "_CURRENT")) else None


def merge_table(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Adds rows to the table that ``replace_table`` stores under ``path`` and returns the whole.

    Stored rows with the same ``keys`` are replaced, so adding the same rows again changes nothing.
    """
    before = read_merged(df.sparkSession, path)
    if before is not None:
        df = before.join(df.select(*keys), keys, "left_anti").unionByName(df)
    replace_table(df, path)
    return read_current(df.sparkSession, path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored Parquet table, or None if it doesn't exist or no row was ever written to it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return None
        raise
