"""Writers for results: Parquet, CSV and JDBC tables.

Every writer is safe to rerun: stored tables and replace-style JDBC writes take the place of earlier ones,
and :func:`append_run` appends a run's rows to a database table exactly once
by replacing any rows an interrupted attempt of the same run left behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMN = "run_id"
# Names the folder that holds the current rows of a stored table.
POINTER = "CURRENT"


def replace_stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the stored table at ``path`` and return it as stored.

    Rows go to a new folder, and a pointer file is moved in place last. Readers therefore see the old
    table until the new one is whole, and keep it if the job stops half-way. Large partitions are
    written by several tasks. Earlier folders stay, for jobs may still be reading them.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{path}/{version}")
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    draft, pointer = hadoop.Path(f"{path}/{version}.pointer"), hadoop.Path(f"{path}/{POINTER}")
    out = draft.getFileSystem(conf).create(draft, True)
    out.write(bytearray(version.encode()))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(draft.toUri(), conf).rename(draft, pointer, overwrite)
    return read_stored(spark, path, df.schema)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table that :func:`replace_stored` last completed at ``path``."""
    version = spark.read.text(f"{path}/{POINTER}").first()[0]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{version}")


def write_csv_new(df: DataFrame, path: str) -> None:
    """Header-less CSV files into a new folder; fails if the folder already exists."""
    df.write.mode("errorifexists").option("header", False).csv(path)


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def _execute(spark, url: str, properties: dict, statements: list[tuple]) -> None:
    """Run statements, each with its text parameters, in one database transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        for sql, *values in statements:
            statement = conn.prepareStatement(sql)
            for i, value in enumerate(values, 1):
                statement.setString(i, value)
            statement.executeUpdate()
            statement.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_run(df: DataFrame, url: str, table: str, run_id: str,
               properties: dict | None = None) -> None:
    """Append ``df`` to ``table`` tagged with ``run_id``, exactly once per run.

    The rows are first written to a staging table of their own; then, in one transaction,
    rows of an earlier attempt with the same ``run_id`` are deleted and the
    staged rows inserted. Rerunning after an interrupted attempt therefore
    leaves the table as one complete run would.
    """
    props = dict(properties or {})
    # A comparable text type for the run tag (some databases store plain strings as CLOB).
    props.setdefault("createTableColumnTypes", f"{RUN_COLUMN} VARCHAR(128)")
    tagged = df.withColumn(RUN_COLUMN, F.lit(run_id))
    stage = f"{table}_{uuid.uuid4().hex[:12]}"
    tagged.write.jdbc(url, stage, mode="overwrite", properties=props)
    # Create the target with the same columns if it does not exist yet.
    tagged.limit(0).write.jdbc(url, table, mode="append", properties=props)
    cols = ", ".join(f'"{c}"' for c in tagged.columns)
    _execute(tagged.sparkSession, url, props, [
        (f'DELETE FROM {table} WHERE "{RUN_COLUMN}" = ?', run_id),
        (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}",),
        (f"DROP TABLE {stage}",),
    ])
