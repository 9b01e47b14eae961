"""Per-team, per-season statistics of regular games.

Each game is turned into two side rows (winner and loser) with a generator,
so every statistic comes out of **one** aggregation on (season, team_id): a
partial aggregate on the map side, one shuffle, a final aggregate. The
placeholder opponent plays in a large share of games, but the map-side
partial aggregate folds its rows to one per partition before the shuffle, so
that hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_sides(games: DataFrame, *keep: str) -> DataFrame:
    """Two rows per game: (season, team_id, won, margin) for winner and loser, and columns to ``keep``.

    ``margin`` is ``w_score - l_score``, the same positive number on both rows.
    """
    margin = F.col("w_score") - F.col("l_score")
    sides = F.array(
        F.struct(F.col("w_team_id").alias("team_id"), F.lit(True).alias("won")),
        F.struct(F.col("l_team_id").alias("team_id"), F.lit(False).alias("won")),
    )
    return games.select("season", *keep, margin.alias("margin"), F.inline(sides))


def team_season_record(games: DataFrame) -> DataFrame:
    """Wins, losses and mean winning and losing margins per (season, team_id).

    Means are 0 for a team with no wins (or no losses), as the reference
    statistics fill them.
    """
    won = F.col("won")
    return team_sides(games).groupBy("season", "team_id").agg(
        F.count(F.when(won, 1)).alias("wins"),
        F.count(F.when(~won, 1)).alias("losses"),
        F.coalesce(F.avg(F.when(won, F.col("margin"))), F.lit(0.0)).alias("mean_win_gap"),
        F.coalesce(F.avg(F.when(~won, F.col("margin"))), F.lit(0.0)).alias("mean_loss_gap"),
    )


def team_season_features(games: DataFrame) -> DataFrame:
    """Win ratio and mean signed margin per (season, team_id).

    ``gap_avg`` is the mean of +margin over wins and -margin over losses, which
    equals (wins * mean win gap - losses * mean loss gap) / games.
    """
    signed = F.when(F.col("won"), F.col("margin")).otherwise(-F.col("margin"))
    return team_sides(games).groupBy("season", "team_id").agg(
        (F.count(F.when(F.col("won"), 1)) / F.count(F.lit(1))).alias("win_ratio"),
        F.avg(signed).cast("double").alias("gap_avg"),
    )


def team_game_log(games: DataFrame) -> DataFrame:
    """Every game from each side: opponent, points, margin, result and venue."""
    flip = F.when(F.col("w_loc") == "H", "A").when(F.col("w_loc") == "A", "H").when(
        F.col("w_loc") == "N", "N")
    sides = F.array(
        F.struct(
            F.col("w_team_id").alias("team_id"), F.col("l_team_id").alias("opp_id"),
            F.col("w_score").alias("team_score"), F.col("l_score").alias("opp_score"),
            F.lit(True).alias("won"), F.col("w_loc").alias("loc"),
        ),
        F.struct(
            F.col("l_team_id").alias("team_id"), F.col("w_team_id").alias("opp_id"),
            F.col("l_score").alias("team_score"), F.col("w_score").alias("opp_score"),
            F.lit(False).alias("won"), flip.alias("loc"),
        ),
    )
    return games.select("season", "day_num", F.inline(sides)).select(
        "season", "day_num", "team_id", "opp_id", "team_score", "opp_score",
        (F.col("team_score") - F.col("opp_score")).alias("margin"), "won", "loc",
    )
