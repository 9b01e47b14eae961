"""Declared schemas of every input and of the clean tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

GAME_REPORT = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("day_num", T.IntegerType()),
    T.StructField("w_team_id", T.LongType()),
    T.StructField("w_score", T.IntegerType()),
    T.StructField("l_team_id", T.LongType()),
    T.StructField("l_score", T.IntegerType()),
    T.StructField("w_loc", T.StringType()),
    T.StructField("num_ot", T.IntegerType()),
    T.StructField("league", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SEEDS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("seed", T.StringType()),
    T.StructField("team_id", T.LongType()),
])

MATCHUPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pred", T.DoubleType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("league", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("first_season", T.IntegerType()),
    T.StructField("last_season", T.IntegerType()),
])

RATINGS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

SEASONS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("day_zero", T.DateType()),
    T.StructField("region_w", T.StringType()),
    T.StructField("region_x", T.StringType()),
    T.StructField("region_y", T.StringType()),
    T.StructField("region_z", T.StringType()),
])

INPUTS = {
    "regular_games": GAME_REPORT,
    "tourney_games": GAME_REPORT,
    "seeds": SEEDS,
    "matchups": MATCHUPS,
    "teams": TEAMS,
    "ratings": RATINGS,
    "seasons": SEASONS,
    "forecast_seeds": SEEDS,
    "forecast_ratings": RATINGS,
}

CLEAN_GAME = T.StructType([
    T.StructField("game_type", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("day_num", T.IntegerType()),
    T.StructField("w_team_id", T.LongType()),
    T.StructField("w_score", T.IntegerType()),
    T.StructField("l_team_id", T.LongType()),
    T.StructField("l_score", T.IntegerType()),
    T.StructField("w_loc", T.StringType()),
    T.StructField("num_ot", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

TEAM_FEATURES = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("win_ratio", T.DoubleType()),
    T.StructField("gap_avg", T.DoubleType()),
])

# Column names of compact results files as published by the tournament organiser
# (header text), mapped to this library's names.
COMPACT_RESULT_HEADERS = {
    "Season": "season",
    "DayNum": "day_num",
    "WTeamID": "w_team_id",
    "WScore": "w_score",
    "LTeamID": "l_team_id",
    "LScore": "l_score",
    "WLoc": "w_loc",
    "NumOT": "num_ot",
}

# Header text of seed files, mapped to this library's names.
SEED_HEADERS = {"Season": "season", "Seed": "seed", "TeamID": "team_id"}

# Header text of files of pairs to forecast, mapped to this library's names.
MATCHUP_HEADERS = {"ID": "id", "Pred": "pred"}
