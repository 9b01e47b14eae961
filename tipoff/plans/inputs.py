"""The standard intermediate tables, built lazily from a folder of input tables.

Every job starts from these, so validation, de-duplication and feature rules
are written once. Nothing here executes; each returns a lazy DataFrame for
Catalyst to optimise together with the job that uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import pairs, team_stats
from tipoff.sources import games, matchups, seeds
from tipoff.sources.tables import read_table


def regular_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct regular games (key columns), bad reports dropped."""
    return games.game_keys(games.regular_reports(spark, source_dir))


def tourney_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tournament games (key columns), bad reports dropped."""
    return games.game_keys(games.tourney_reports(spark, source_dir))


def team_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win ratio and mean margin per team-season of regular games."""
    return team_stats.team_season_features(regular_games(spark, source_dir))


def training_set(spark: SparkSession, source_dir: str,
                 first_season: int = pairs.FIRST_TRAINING_SEASON) -> DataFrame:
    """The mirrored, labelled tournament training rows."""
    return pairs.tourney_training_set(
        tourney_games(spark, source_dir), seeds.raw_seeds(spark, source_dir),
        team_features(spark, source_dir), first_season)


def parsed_matchups(spark: SparkSession, source_dir: str) -> DataFrame:
    return matchups.parse_matchups(matchups.distinct_matchup_ids(spark, source_dir))


def matchup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine model inputs of every distinct pair to forecast."""
    found = parsed_matchups(spark, source_dir)
    return pairs.matchup_features(found, seeds.raw_seeds(spark, source_dir),
                                  features_of_seasons(spark, source_dir, found))


def games_of_seasons(spark: SparkSession, source_dir: str, rows: DataFrame) -> DataFrame:
    """Distinct regular games of the seasons in ``rows`` only; the filter reaches the scan."""
    wanted = [row["season"] for row in rows.select("season").distinct().collect()]
    return games.game_keys(games.regular_reports(spark, source_dir).where(F.col("season").isin(wanted)))


def features_of_seasons(spark: SparkSession, source_dir: str, rows: DataFrame) -> DataFrame:
    """Team features of the seasons in ``rows``."""
    return team_stats.team_season_features(games_of_seasons(spark, source_dir, rows))


def teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "teams")


def ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows, one per (season, team_id); repeated copies collapse."""
    return read_table(spark, source_dir, "ratings").distinct()


def seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "seasons")


def released(spark: SparkSession, source_dir: str, name: str, earlier: DataFrame) -> DataFrame:
    """The forecast season's rows of a table, and the earlier table's for all other team-seasons."""
    new = read_table(spark, source_dir, f"forecast_{name}").distinct().select(*earlier.columns)
    return new.unionByName(earlier.join(new, ["season", "team_id"], "left_anti").select(*earlier.columns))


def released_seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeds rows, those released for the forecast season first."""
    return released(spark, source_dir, "seeds", seeds.raw_seeds(spark, source_dir))
