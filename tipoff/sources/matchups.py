"""Pairs to forecast: ids shaped ``SEASON_TEAMA_TEAMB``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions import matchup_part, matchup_parts_ok
from tipoff.session import table_path
from tipoff.sources.sinks import write_table
from tipoff.sources.tables import read_table


def distinct_matchup_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct matchup id (repeated rows are copies)."""
    return read_table(spark, source_dir, "matchups").select("id").distinct()


def parse_matchups(ids: DataFrame) -> DataFrame:
    """Ids whose first three underscore-separated parts read as integers, split
    into season, team_a and team_b; further parts are ignored."""
    return ids.where(matchup_parts_ok("id")).select(
        "id",
        matchup_part("id", 0).cast("int").alias("season"),
        matchup_part("id", 1).alias("team_a"),
        matchup_part("id", 2).alias("team_b"),
    )


def with_parsed_parts(ids: DataFrame) -> DataFrame:
    """Every id with a ``parsed`` flag and its parts (null where it does not parse)."""
    ok = matchup_parts_ok("id")
    return ids.select(
        "id",
        ok.alias("parsed"),
        F.when(ok, matchup_part("id", 0).cast("int")).alias("season"),
        F.when(ok, matchup_part("id", 1)).alias("team_a"),
        F.when(ok, matchup_part("id", 2)).alias("team_b"),
    )


def load_matchups(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the pairs to forecast, writing parsed pairs and malformed ids.

    Writes ``matchups`` and ``matchups_quarantine`` under ``out_dir`` or the
    work folder and returns the parsed pairs as written.
    """
    base = table_path(spark, "load_matchups", out_dir)
    ids = distinct_matchup_ids(spark, source_dir)
    parsed_path = write_table(parse_matchups(ids), f"{base}/matchups")
    write_table(ids.where(~matchup_parts_ok("id")).withColumn("reason", F.lit("bad_id")),
                f"{base}/matchups_quarantine")
    return spark.read.parquet(parsed_path)


# Reference SQL (DuckDB) for the parsed pairs to forecast.
PARSED_MATCHUPS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM matchups),
parts AS (
    SELECT id, split_part(id, '_', 1) AS p1, split_part(id, '_', 2) AS p2,
           split_part(id, '_', 3) AS p3
    FROM ids
)
SELECT id, CAST(p1 AS INTEGER) AS season, CAST(p2 AS BIGINT) AS team_a,
       CAST(p3 AS BIGINT) AS team_b
FROM parts
WHERE regexp_matches(p1, '^[+-]?[0-9]+$') AND regexp_matches(p2, '^[+-]?[0-9]+$')
  AND regexp_matches(p3, '^[+-]?[0-9]+$')"""
