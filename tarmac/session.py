"""Session helpers.

Library functions accept the caller's session and never change its settings.
:func:`build_session` is a convenience for scripts: it turns on adaptive query
execution, so Spark re-plans joins and partition counts from runtime sizes
(small sides are broadcast only once their measured size is under the
threshold; skewed shuffle partitions are split).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tarmac", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the deployment must set it to storage
    every executor can reach (HDFS, object store).
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tarmac/{purpose}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, root: str, name: str) -> str:
    """The stable folder of a table that a job keeps for the data under ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tarmac/tables/{name}/{tag}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder under the shared folder and read it back.

    What several later steps read is then worked out once and outlives any executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
