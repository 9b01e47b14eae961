"""Game reports: validation, quarantine and de-duplication into clean games.

A *report* is one delivered row of ``regular_games`` or ``tourney_games``.
Reports can be bad (missing fields, one team on both sides, scores in the
wrong order, an unknown league) or repeated (the same game delivered twice, or
re-sent later with only its arrival time changed). A *game* is the set of
good reports that agree on the game key; it keeps the values of its earliest
report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions import league_code
from tipoff.session import input_bytes, table_path
from tipoff.sources.sinks import write_table
from tipoff.sources.tables import read_table

# Source table of each game type.
GAME_SOURCES = {"regular": "regular_games", "tourney": "tourney_games"}

# Fields that identify a game within its source table.
GAME_KEY = ["game_type", "season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score"]

# Fields a report must carry to be usable.
REQUIRED_FIELDS = ["season", "day_num", "w_team_id", "l_team_id", "w_score", "l_score"]

CLEAN_COLUMNS = ["game_type", "league", "season", "day_num", "w_team_id", "w_score",
                 "l_team_id", "l_score", "w_loc", "num_ot", "received_at"]

# Quarantine reasons, in the order they are checked.
BAD_REASONS = ["null_field", "same_team", "score_order", "bad_league"]

# Bytes of report files whose games make one partition, about 600,000 reports in Parquet.
GAME_PARTITION_BYTES = 8 * 1024 * 1024

# Placeholder opponent ids: one per league, standing for any outside team.
PLACEHOLDER_TEAM_IDS = (1000000000, 3000000000)


def game_reports(spark: SparkSession, source_dir: str,
                 game_types: tuple[str, ...] = ("regular", "tourney")) -> DataFrame:
    """The raw reports of the requested game types, tagged with ``game_type``."""
    frames = [
        read_table(spark, source_dir, GAME_SOURCES[t]).withColumn("game_type", F.lit(t))
        for t in game_types
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def regular_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_reports(spark, source_dir, ("regular",))


def tourney_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_reports(spark, source_dir, ("tourney",))


def reason_flags(reports: DataFrame) -> dict[str, Column]:
    """One boolean column per reason; every reason is checked on every report."""
    code = league_code("league")
    return {
        "null_field": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_FIELDS]),
        "same_team": F.coalesce(F.col("w_team_id") == F.col("l_team_id"), F.lit(False)),
        "score_order": F.coalesce(F.col("w_score") <= F.col("l_score"), F.lit(False)),
        "bad_league": ~F.coalesce(code.isin("M", "W"), F.lit(False)),
        "odd_league_text": (
            F.coalesce(code.isin("M", "W"), F.lit(False))
            & ~F.coalesce(F.col("league").isin("M", "W"), F.lit(False))
        ),
    }


def is_bad(reports: DataFrame) -> Column:
    flags = reason_flags(reports)
    return reduce(lambda a, b: a | b, [flags[r] for r in BAD_REASONS])


def good_reports(reports: DataFrame) -> DataFrame:
    """Reports that pass validation, league normalised."""
    return reports.where(~is_bad(reports)).withColumn("league", league_code("league"))


def bad_reports(reports: DataFrame) -> DataFrame:
    """Reports that fail validation, with the list of reasons they fail."""
    flags = reason_flags(reports)
    reasons = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in BAD_REASONS]),
        lambda x: x.isNotNull(),
    )
    return reports.where(is_bad(reports)).withColumn("reasons", reasons)


def by_game(reports: DataFrame, *keys: str, read_bytes: int | None = None) -> DataFrame:
    """The reports with all of a game's in one partition, dealt by ``keys`` if given.

    Hardly any game has two reports. Grouping them before the shuffle too would
    drop next to nothing, yet hold every key of an input file in memory. The number
    of partitions follows the size of the files read, so that a partition's games
    need the same memory however many there are; rows that don't come straight from
    files need that size as ``read_bytes``. ``game_type`` is no part of the
    deal: it is often the same on all rows, and Spark would shuffle such a table again.
    """
    spark = reports.sparkSession
    keys = keys or tuple(k for k in GAME_KEY if k != "game_type")
    if read_bytes is None:
        read_bytes = input_bytes(spark, reports.inputFiles())
    parts = read_bytes // GAME_PARTITION_BYTES
    if parts <= spark.sparkContext.defaultParallelism:
        return reports.repartition(*keys)
    return reports.repartition(parts, *keys)


def clean_games(reports: DataFrame, read_bytes: int | None = None) -> DataFrame:
    """One row per distinct game, with the values of its earliest report.

    A single aggregation on the game key: ``min`` of a struct led by
    ``received_at`` picks the earliest report and carries its league, venue
    and overtime along (ties broken by the remaining fields, so the result
    does not depend on row order or partitioning). The game key is nearly
    unique, so no key is hot, see ``by_game``, also for ``read_bytes``.
    """
    first = F.min(F.struct(
        F.col("received_at"), F.col("league"), F.upper(F.col("w_loc")).alias("w_loc"),
        F.col("num_ot"),
    )).alias("first")
    return (
        by_game(good_reports(reports), read_bytes=read_bytes)
        .groupBy(*GAME_KEY)
        .agg(first)
        .select(
            "game_type",
            F.col("first.league").alias("league"),
            "season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score",
            F.col("first.w_loc").alias("w_loc"),
            F.col("first.num_ot").alias("num_ot"),
            F.col("first.received_at").alias("received_at"),
        )
    )


def game_keys(reports: DataFrame) -> DataFrame:
    """Distinct game keys of the good reports: enough for statistics that need
    only scores and teams (a hash aggregate, cheaper than ``clean_games``)."""
    return by_game(good_reports(reports).select(*GAME_KEY)).distinct()


def clean_regular_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_games(regular_reports(spark, source_dir))


def clean_tourney_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_games(tourney_reports(spark, source_dir))


def load_game_results(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both report tables, quarantine bad reports and write clean games.

    Writes ``games`` (partitioned by season) and ``games_quarantine`` (bad
    reports with their reasons) under ``out_dir`` or the work folder, each
    replaced as a whole, so a rerun after a stop leaves no duplicate rows.
    Returns the clean games as written.
    """
    base = table_path(spark, "load_game_results", out_dir)
    reports = game_reports(spark, source_dir)
    games_path = write_table(clean_games(reports), f"{base}/games", partition_by=["season"])
    write_table(bad_reports(reports), f"{base}/games_quarantine", partition_by=["game_type"])
    return spark.read.parquet(games_path).select(*CLEAN_COLUMNS)


# Reference SQL (DuckDB) for the clean games: the same validation and
# earliest-report rule written as a window over the reports. Tests compare the
# Spark job with it; other reference queries build on these common steps.
CLEAN_GAMES_STEPS = """
reports AS (
    SELECT 'regular' AS game_type, * FROM regular_games
    UNION ALL
    SELECT 'tourney' AS game_type, * FROM tourney_games
),
good_reports AS (
    SELECT * REPLACE (upper(trim(league)) AS league, upper(w_loc) AS w_loc)
    FROM reports
    WHERE season IS NOT NULL AND day_num IS NOT NULL AND w_team_id IS NOT NULL
      AND l_team_id IS NOT NULL AND w_score IS NOT NULL AND l_score IS NOT NULL
      AND w_team_id <> l_team_id AND w_score > l_score
      AND upper(trim(league)) IN ('M', 'W')
),
clean_games AS (
    SELECT game_type, league, season, day_num, w_team_id, w_score, l_team_id, l_score,
           w_loc, num_ot, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_type, season, day_num, w_team_id, w_score, l_team_id, l_score
            ORDER BY received_at, league NULLS FIRST, w_loc NULLS FIRST, num_ot NULLS FIRST
        ) AS copy_no
        FROM good_reports
    )
    WHERE copy_no = 1
)"""

CLEAN_GAMES_SQL = f"WITH {CLEAN_GAMES_STEPS}\nSELECT * FROM clean_games"
