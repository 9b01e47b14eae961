"""Writers. Every write replaces its target as one job commit, so rerunning a
stopped job leaves exactly one copy of each row; partial output of a failed
attempt is never visible because the file committer only publishes on success."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False, rebalance: bool = True) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    With ``dynamic`` only the partitions present in ``df`` are replaced, which is
    how a batch of changed seasons is merged in place.

    With ``partition_by``, ``rebalance`` (the default) adds a rebalance on the
    partition columns before writing: AQE then gives each writing task rows
    of few partition values, splitting large values and merging small ones to
    its advisory size, so every task writes a few full files instead of one
    small file per partition value. It costs one shuffle of the rows written.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_rows(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Replace the partitions of ``table`` that ``rows`` hold, or without ``partition_by`` all of it.

    ``rows`` may be computed from the table: they are staged beside it first.
    After a stop during the replacement, the staged copy is complete, and
    ``finish_replacement`` brings the table to the state it should have had.
    """
    staged = f"{table}_changes/{uuid.uuid4().hex}"
    write_table(rows, staged, partition_by)
    _apply(rows.sparkSession, staged, table, rows.schema, partition_by)
    path, files = _files(rows.sparkSession, staged)
    files.delete(path, True)


def finish_replacement(spark: SparkSession, table: str, schema: T.StructType,
                       partition_by: list[str] | None = None) -> None:
    """Apply a replacement that an earlier run staged but did not finish.

    Call it before reading a table that is about to be changed.
    """
    path, files = _files(spark, f"{table}_changes")
    for found in files.listStatus(path) if files.exists(path) else []:
        staged = found.getPath().toString()
        complete, applied = (_files(spark, f"{staged}/{name}")[0] for name in ("_SUCCESS", "_APPLIED"))
        if files.exists(complete) and not files.exists(applied):
            _apply(spark, staged, table, schema, partition_by)
            files.create(applied).close()


def _apply(spark: SparkSession, staged: str, table: str, schema: T.StructType,
           partition_by: list[str] | None) -> None:
    rows = spark.read.schema(schema).parquet(staged).select(*schema.names)
    write_table(rows, table, partition_by, dynamic=bool(partition_by))


def _files(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop's objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_forecast_csv(forecast: DataFrame, path: str) -> str:
    """Write a forecast as a folder of CSV files with header ``ID,pred``, replacing earlier output."""
    (forecast.select(F.col("id").alias("ID"), F.col("pred"))
     .write.mode("overwrite").option("header", True).csv(path))
    return path
