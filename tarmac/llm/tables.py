"""Intermediate tables in the cluster's shared folder, and reading of the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders written by :func:`stored` in this process, by their last part.
WRITTEN: dict[str, str] = {}
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, or under the warehouse where that is not set."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tarmac/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor. The shuffle files behind the table
    are freed as soon as it is written, for nothing reads them again.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    WRITTEN[path.rsplit("/", 1)[-1]] = path
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(*tables: DataFrame) -> None:
    """Delete tables made by :func:`stored` in this run, once nothing will read them again."""
    for table in tables:
        spark = table.sparkSession
        for folder in {name.split("/")[-2] for name in table.inputFiles()} & WRITTEN.keys():
            path = spark._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(folder))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def named(name: str) -> Column:
    """The column called exactly ``name``, dots and blanks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_key(text: Column) -> list[Column]:
    """Two independent hashes that stand for a text: equal texts have equal keys."""
    return [F.xxhash64(text).alias("text_hash"), F.crc32(text.cast("binary")).alias("text_crc")]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
