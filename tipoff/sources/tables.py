"""Readers with declared schemas.

Tables are read by name from a folder holding one Parquet file (or folder)
per table. Supplying the schema skips inference and makes a type change in
the files fail at read time instead of far downstream. Column pruning and
filter pushdown reach the Parquet scan because everything after the read is
declarative.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff import schemas
from tipoff.session import first_line, plain_path


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_location(source_dir, name))


def _column_names(header: str) -> tuple[str, ...]:
    """Names in a header line, without quotes, white space or a byte order mark."""
    return tuple(name.strip(" ") for name in re.sub("[\ufeff\"\r]", "", header).split(","))


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by their columns in order.

    Only the first line of each file is read for this. An empty file has no columns and is left out.
    """
    found: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        header = first_line(spark, file)
        if header is not None:
            found.setdefault(_column_names(header), []).append(plain_path(spark, file))
    return found


def read_csv_table(spark: SparkSession, paths: list[str] | str, name: str,
                   headers: dict[str, str] | None = None) -> DataFrame:
    """Read headered CSV files of one table, aligning columns by header name.

    ``headers`` maps header text to this library's column names (for example
    ``schemas.COMPACT_RESULT_HEADERS``). Files, also those of one folder, may
    order their columns differently: each field is found by its file's own
    header and cast to the declared type (a positional schema would silently swap
    reordered columns). Columns missing from a file and empty fields are null.
    """
    schema = schemas.INPUTS[name]
    text_of = {column: text for text, column in (headers or {}).items()}
    frames = [spark.createDataFrame([], schema)]
    for path in [paths] if isinstance(paths, str) else paths:
        for names, files in _files_by_header(spark, path).items():
            text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
            rows = spark.read.option("header", True).schema(text).csv(files)
            place = {name: i for i, name in reversed([*enumerate(names)])}  # of equal names the first counts
            frames.append(rows.select(*[
                (F.col(f"_{place[name]}") if (name := text_of.get(f.name, f.name)) in place else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_compact_results(spark: SparkSession, paths_by_league: dict[str, str]) -> DataFrame:
    """Pool per-league compact results CSVs (Season, DayNum, WTeamID, ...) into one
    game-report table, tagging each row with its league."""
    frames = []
    for league, path in paths_by_league.items():
        df = read_csv_table(spark, path, "regular_games", schemas.COMPACT_RESULT_HEADERS)
        frames.append(df.withColumn("league", F.lit(league)))
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_seed_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Pool per-league seed CSVs (Season, Seed, TeamID) into one seeds table."""
    return read_csv_table(spark, paths, "seeds", schemas.SEED_HEADERS)
