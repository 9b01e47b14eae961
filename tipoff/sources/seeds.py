"""Tournament seeds: parsing codes and the per-team seed lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions import seed_code, seed_code_ok
from tipoff.functions.columns import SEED_CODE_PATTERN
from tipoff.session import table_path
from tipoff.sources.sinks import write_table
from tipoff.sources.tables import read_table


def raw_seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeds rows, one per (season, team_id); repeated copies of a row collapse."""
    return read_table(spark, source_dir, "seeds").distinct()


def parse_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds whose code parses, split into region, seed number and play-in flag.

    The code is trimmed and upper-cased first, so ``' x08'`` is ``X08``.
    """
    code = seed_code("seed")
    return (
        seeds.where(seed_code_ok("seed"))
        .select(
            "season", "team_id",
            code.alias("seed"),
            F.regexp_extract(code, SEED_CODE_PATTERN, 1).alias("region"),
            F.regexp_extract(code, SEED_CODE_PATTERN, 2).cast("int").alias("seed_num"),
            (F.regexp_extract(code, SEED_CODE_PATTERN, 3) != "").alias("play_in"),
        )
    )


def unparsable_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.where(~seed_code_ok("seed")).withColumn("reason", F.lit("bad_seed_code"))


def load_seeds(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse seed codes, writing parsed seeds and the unparsable rows.

    Writes ``seeds`` and ``seeds_quarantine`` under ``out_dir`` or the work
    folder and returns the parsed seeds as written.
    """
    base = table_path(spark, "load_seeds", out_dir)
    seeds = raw_seeds(spark, source_dir)
    parsed_path = write_table(parse_seeds(seeds), f"{base}/seeds")
    write_table(unparsable_seeds(seeds), f"{base}/seeds_quarantine")
    return spark.read.parquet(parsed_path)


# Reference SQL (DuckDB) for the parsed seeds.
PARSED_SEEDS_SQL = """
WITH codes AS (SELECT DISTINCT season, team_id, upper(trim(seed)) AS seed FROM seeds)
SELECT season, team_id, seed, substr(seed, 1, 1) AS region,
       CAST(substr(seed, 2, 2) AS INTEGER) AS seed_num, length(seed) = 4 AS play_in
FROM codes
WHERE regexp_matches(seed, '^[WXYZ](0[1-9]|1[0-6])[AB]?$')"""
