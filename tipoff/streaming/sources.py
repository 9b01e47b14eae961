"""Streaming readers of the input tables.

A table is read with Spark's file stream source and its declared schema. New
files landing in the table's folder are picked up as new micro-batches, in
the order they arrive; a checkpoint records which files were processed, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import schemas
from tipoff.sources.games import GAME_SOURCES
from tipoff.sources.tables import table_location


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``source_dir`` as a stream.

    The table may be a folder of files (new files are new batches) or a single
    file in ``source_dir``.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = table_location(source_dir, name)
    if _is_dir(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def report_stream(spark: SparkSession, source_dir: str,
                  game_types: tuple[str, ...] = ("regular", "tourney")) -> DataFrame:
    """Game reports of the requested types as one stream, tagged with ``game_type``."""
    frames = [stream_table(spark, source_dir, GAME_SOURCES[t]).withColumn("game_type", F.lit(t))
              for t in game_types]
    return reduce(lambda a, b: a.unionByName(b), frames)
