"""Data-quality and descriptive reports over games, seeds, ratings and pairs.

Every report pre-aggregates to the grain it needs (per game key, per
team-season, per season) before any join, so hot keys such as the
placeholder opponent are folded map-side and no join sees raw game rows on
a skewed key. The seasons table has one row per season (a fixed size), so
it is broadcast explicitly.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.functions import league_code, matchup_part, matchup_parts_ok, seed_digits
from tipoff.functions.columns import midnight_micros
from tipoff.plans import inputs
from tipoff.sources import games as game_src
from tipoff.sources import matchups as matchup_src
from tipoff.sources import seeds as seed_src
from tipoff.sources.tables import read_table

# Minimum delay, in hours after midnight of the game date, for a late report.
LATE_HOURS = 72

MICROS_PER_HOUR = 3_600_000_000


def _seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.broadcast(inputs.seasons(spark, source_dir).select("season", "day_zero"))


def game_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean game with its calendar date (day_zero plus day_num days)."""
    keys = game_src.game_keys(game_src.game_reports(spark, source_dir))
    return keys.join(_seasons(spark, source_dir), "season", "left").select(
        *game_src.GAME_KEY, F.date_add("day_zero", F.col("day_num")).alias("game_date"))


def game_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad and repeated reports per game type, season and reason.

    Each report is checked for every reason, so one report can count under
    several. 'repeat' counts good reports beyond the first of their game.

    One scan: reports are aggregated per game key (reason counts and good
    copies), then per game type and season, and the counts are unpivoted to
    one row per reason that occurs.
    """
    reports = game_src.game_reports(spark, source_dir)
    flags = game_src.reason_flags(reports)
    reasons = ["null_field", "same_team", "score_order", "bad_league", "odd_league_text"]
    checked = reports.select(*game_src.GAME_KEY, *[flags[r].alias(r) for r in reasons],
                             (~game_src.is_bad(reports)).alias("good"))
    per_key = game_src.by_game(checked).groupBy(*game_src.GAME_KEY).agg(
        *[F.count_if(r).alias(r) for r in reasons], F.count_if("good").alias("copies"))
    per_season = per_key.groupBy("game_type", "season").agg(
        *[F.sum(r).alias(r) for r in reasons],
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeat"))
    counts = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("reports"))
                       for r in reasons + ["repeat"]])
    return (per_season.select("game_type", "season", F.inline(counts))
            .where(F.col("reports") > 0)
            .select("game_type", "season", "reason", F.col("reports").cast("bigint").alias("reports")))


def _report_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw regular reports with a day and a known season, with their delay in whole hours."""
    reports = read_table(spark, source_dir, "regular_games").where(F.col("day_num").isNotNull())
    delay = F.floor((F.unix_micros("received_at") - midnight_micros(F.date_add("day_zero", F.col("day_num"))))
                    / F.lit(MICROS_PER_HOUR))
    return reports.join(_seasons(spark, source_dir), "season", "inner").withColumn(
        "delay_hours", delay.cast("bigint"))


def late_report_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per league and season: reports, late reports (72 hours or more), largest delay."""
    delays = _report_delays(spark, source_dir)
    return (
        delays.groupBy(league_code("league").alias("league"), "season")
        .agg(F.count(F.lit(1)).alias("reports"),
             F.count(F.when(F.col("delay_hours") >= LATE_HOURS, 1)).alias("late_reports"),
             F.max("delay_hours").alias("max_delay_hours"))
        .withColumn("late_share", F.col("late_reports") / F.col("reports"))
    )


def league_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per league and season: games, teams, mean margin, overtime and venue counts.

    One pass over the clean games: each game becomes two side rows (winner and
    loser) and the game's own counts ride on the winner's row. A first
    aggregate per (league, season, team) folds hot teams map-side; the second,
    per (league, season), sums those and counts the team rows. So the clean
    games (a shuffle and a sort) are computed once, with no self-join.
    """
    games = game_src.clean_regular_games(spark, source_dir)
    winner = F.col("is_winner")
    sides = games.select(
        "league", "season", (F.col("w_score") - F.col("l_score")).alias("margin"), "num_ot", "w_loc",
        F.inline(F.array(
            F.struct(F.col("w_team_id").alias("team_id"), F.lit(True).alias("is_winner")),
            F.struct(F.col("l_team_id").alias("team_id"), F.lit(False).alias("is_winner")))))
    per_team = sides.groupBy("league", "season", "team_id").agg(
        F.count(F.when(winner, 1)).alias("games"),
        F.sum(F.when(winner, F.col("margin").cast("double"))).alias("margin_sum"),
        F.count(F.when(winner & (F.col("num_ot") > 0), 1)).alias("overtime_games"),
        F.count(F.when(winner & (F.col("w_loc") == "H"), 1)).alias("home_wins"),
        F.count(F.when(winner & (F.col("w_loc") == "A"), 1)).alias("away_wins"),
        F.count(F.when(winner & (F.col("w_loc") == "N"), 1)).alias("neutral_games"),
    )
    summary = per_team.groupBy("league", "season").agg(
        F.sum("games").alias("games"), F.count(F.lit(1)).alias("teams"),
        F.sum("margin_sum").alias("margin_sum"),
        *[F.sum(c).alias(c) for c in ("overtime_games", "home_wins", "away_wins", "neutral_games")])
    return summary.select(
        "league", "season", "games", "teams", (F.col("margin_sum") / F.col("games")).alias("mean_margin"),
        "overtime_games", "home_wins", "away_wins", "neutral_games")


def orphan_team_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team ids used by any source table that the teams table does not know."""
    def game_ids(name: str) -> DataFrame:
        return read_table(spark, source_dir, name).select(
            F.lit(name).alias("source"),
            F.explode(F.array_distinct(F.filter(F.array("w_team_id", "l_team_id"),
                                                lambda x: x.isNotNull()))).alias("team_id"))

    matchup_rows = read_table(spark, source_dir, "matchups").where(matchup_parts_ok("id"))
    sources = [
        game_ids("regular_games"),
        game_ids("tourney_games"),
        read_table(spark, source_dir, "seeds").select(F.lit("seeds").alias("source"), "team_id"),
        read_table(spark, source_dir, "ratings").select(F.lit("ratings").alias("source"), "team_id"),
        matchup_rows.select(
            F.lit("matchups").alias("source"),
            F.explode(F.array_distinct(F.array(matchup_part("id", 1), matchup_part("id", 2))))
            .alias("team_id")),
    ]
    used = (reduce(lambda a, b: a.unionByName(b), sources)
            .where(F.col("team_id").isNotNull())
            .groupBy("source", "team_id").agg(F.count(F.lit(1)).alias("rows")))
    known = inputs.teams(spark, source_dir).select("team_id")
    return used.join(known, "team_id", "left_anti").select("source", "team_id", "rows")


def _report_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular reports with both scores, counted per (season, team_id), repeats included."""
    reports = read_table(spark, source_dir, "regular_games").where(
        F.col("w_score").isNotNull() & F.col("l_score").isNotNull())
    return (
        reports.select("season", F.explode(F.array_distinct(F.filter(
            F.array("w_team_id", "l_team_id"), lambda x: x.isNotNull()))).alias("team_id"))
        .groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("games"))
    )


def matchup_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each pair to forecast can be scored."""
    ids = matchup_src.with_parsed_parts(matchup_src.distinct_matchup_ids(spark, source_dir))
    teams = inputs.teams(spark, source_dir).select("team_id", "league")
    counts = _report_counts(spark, source_dir)
    df = ids
    for side in ("a", "b"):
        df = df.join(teams.select(F.col("team_id").alias(f"team_{side}"),
                                  F.col("league").alias(f"league_{side}")), f"team_{side}", "left")
        df = df.join(counts.select("season", F.col("team_id").alias(f"team_{side}"),
                                   F.col("games").alias(f"games_{side}")),
                     ["season", f"team_{side}"], "left")
    ordered = F.coalesce(F.col("team_a") < F.col("team_b"), F.lit(False))
    same = F.coalesce(F.col("league_a") == F.col("league_b"), F.lit(False))
    ga = F.coalesce(F.col("games_a"), F.lit(0)).cast("bigint")
    gb = F.coalesce(F.col("games_b"), F.lit(0)).cast("bigint")
    return df.select(
        "id", "parsed", ordered.alias("ordered"), same.alias("same_league"),
        ga.alias("games_a"), gb.alias("games_b"),
        (F.col("parsed") & same & (ga > 0) & (gb > 0)).alias("ready"),
    )


def tourney_seed_check(spark: SparkSession, source_dir: str, first_season: int = 2016) -> DataFrame:
    """Tournament sides from ``first_season`` on that have no seed for their season."""
    reports = read_table(spark, source_dir, "tourney_games").where(
        F.col("season").isNotNull() & F.col("w_team_id").isNotNull()
        & F.col("l_team_id").isNotNull() & (F.col("season") >= first_season))
    sides = reports.select("season", F.inline(F.array(
        F.struct(F.col("w_team_id").alias("team_id"), F.lit("w").alias("side")),
        F.struct(F.col("l_team_id").alias("team_id"), F.lit("l").alias("side")))))
    counts = sides.groupBy("season", "team_id", "side").agg(F.count(F.lit(1)).alias("reports"))
    seeds = read_table(spark, source_dir, "seeds").select("season", "team_id")
    return counts.join(seeds, ["season", "team_id"], "left_anti").select(
        "season", "team_id", "side", "reports")


def seed_default_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season of the pairs: pairs whose teams get the default seed."""
    pairs = inputs.parsed_matchups(spark, source_dir)
    seeded = seed_src.raw_seeds(spark, source_dir).select("season", "team_id", F.lit(True).alias("s"))
    df = (pairs
          .join(seeded.withColumnsRenamed({"team_id": "team_a", "s": "seeded_a"}), ["season", "team_a"], "left")
          .join(seeded.withColumnsRenamed({"team_id": "team_b", "s": "seeded_b"}), ["season", "team_b"], "left"))
    da, db = F.col("seeded_a").isNull(), F.col("seeded_b").isNull()
    return df.groupBy("season").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(da, 1)).alias("defaulted_a"),
        F.count(F.when(db, 1)).alias("defaulted_b"), F.count(F.when(da & db, 1)).alias("both_defaulted"))


def seeded_tourney_games(spark: SparkSession, source_dir: str, clean: bool = False) -> DataFrame:
    """Distinct tournament games with each side's seed number; unseeded games dropped."""
    reports = game_src.tourney_reports(spark, source_dir)
    games = game_src.clean_games(reports) if clean else game_src.game_keys(reports)
    seeds = seed_src.raw_seeds(spark, source_dir).select(
        "season", "team_id", seed_digits("seed").alias("seed_num")).where(F.col("seed_num").isNotNull())
    return (
        games.join(seeds.withColumnsRenamed({"team_id": "w_team_id", "seed_num": "seed_w"}),
                   ["season", "w_team_id"])
        .join(seeds.withColumnsRenamed({"team_id": "l_team_id", "seed_num": "seed_l"}),
              ["season", "l_team_id"])
    )


def seed_matchup_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament record of each seed-number pairing (better seed = smaller number)."""
    games = seeded_tourney_games(spark, source_dir)
    hi, lo = F.least("seed_w", "seed_l"), F.greatest("seed_w", "seed_l")
    out = games.groupBy(hi.alias("seed_hi"), lo.alias("seed_lo")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("seed_w") < F.col("seed_l"), 1)).alias("better"))
    tie = F.col("seed_hi") == F.col("seed_lo")
    return out.select(
        "seed_hi", "seed_lo", "games",
        F.when(~tie, F.col("better")).alias("better_wins"),
        F.when(~tie, F.col("better") / F.col("games")).alias("better_win_rate"))


def seed_pairing_history(spark: SparkSession, source_dir: str, targets: DataFrame) -> DataFrame:
    """Per league, target season and seed pairing: tournament games of earlier seasons.

    ``targets`` holds a ``season`` column (a few seasons). Games are first
    aggregated per (league, season, pairing), a table bounded by seasons times
    136 pairings; only that small table is fanned out to the target seasons
    after it, so no game row is copied per target. Columns: league, season,
    seed_hi, seed_lo, hist_games and hist_better (games won by seed_hi, the
    smaller seed number).
    """
    games = seeded_tourney_games(spark, source_dir, clean=True)
    per_season = games.groupBy(
        "league", F.col("season").alias("played"),
        F.least("seed_w", "seed_l").alias("seed_hi"), F.greatest("seed_w", "seed_l").alias("seed_lo"),
    ).agg(F.count(F.lit(1)).alias("games"),
          F.count(F.when(F.col("seed_w") < F.col("seed_l"), 1)).alias("better"))
    # one row per target season: bounded by the calendar
    seasons = F.broadcast(targets.select("season").distinct())
    return (
        per_season.join(seasons, F.col("played") < F.col("season"))
        .groupBy("league", "season", "seed_hi", "seed_lo")
        .agg(F.sum("games").alias("hist_games"), F.sum("better").alias("hist_better"))
    )


def upset_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per league and season: tournament games won by the larger seed number."""
    games = seeded_tourney_games(spark, source_dir, clean=True)
    upset = F.col("seed_w") > F.col("seed_l")
    return (
        games.groupBy("league", "season")
        .agg(F.count(F.lit(1)).alias("games"), F.count(F.when(upset, 1)).alias("upsets"),
             F.avg(F.when(upset, F.col("w_score") - F.col("l_score"))).alias("mean_upset_margin"))
        .select("league", "season", "games", "upsets",
                (F.col("upsets") / F.col("games")).alias("upset_rate"), "mean_upset_margin")
    )


def season_margin_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile winning margin per league and season.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches map-side, so a large league-season never gathers in one task.
    With ``accuracy`` 10000 a returned value's rank is within 1/10000 of the
    group's size of the exact rank.
    """
    games = game_src.clean_regular_games(spark, source_dir)
    q = F.percentile_approx(F.col("w_score") - F.col("l_score"), [0.1, 0.5, 0.9], accuracy)
    return games.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("games"), q.alias("q")).select(
        "league", "season", "games", F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"), F.col("q")[2].cast("int").alias("p90"))


def approx_opponent_breadth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and season: games played and distinct opponents.

    Games are dealt by their two teams, so that repeated reports are dropped and the
    games of each pair counted where they lie; only a row per pair is summed by team.
    The count is exact and smaller than a sketch per team would be.
    """
    pair = ["season", "first_team", "second_team"]
    reports = game_src.good_reports(game_src.regular_reports(spark, source_dir)).select(
        "season", F.least("w_team_id", "l_team_id").alias("first_team"),
        F.greatest("w_team_id", "l_team_id").alias("second_team"), "day_num", "w_team_id", "w_score", "l_score")
    meetings = game_src.by_game(reports, *pair).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("games"))
    sides = meetings.select("season", "games", F.explode(F.array("first_team", "second_team")).alias("team_id"))
    return sides.groupBy("season", "team_id").agg(
        F.sum("games").alias("games"), F.count(F.lit(1)).cast("double").alias("opponents_est"))


def rating_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seeded season: seeded team-seasons, those with a usable rating, and rated
    teams that were not seeded."""
    seeds = seed_src.raw_seeds(spark, source_dir).select("season", "team_id", F.lit(True).alias("seeded"))
    rated = inputs.ratings(spark, source_dir).where(F.col("rating").isNotNull()).select(
        "season", "team_id", F.lit(True).alias("rated"))
    both = seeds.join(rated, ["season", "team_id"], "full")
    out = both.groupBy("season").agg(
        F.count(F.when(F.col("seeded"), 1)).alias("seeded"),
        F.count(F.when(F.col("seeded") & F.col("rated"), 1)).alias("rated"),
        F.count(F.when(F.col("seeded").isNull() & F.col("rated"), 1)).alias("unseeded_rated"))
    return out.where(F.col("seeded") > 0).select(
        "season", "seeded", "rated", (F.col("rated") / F.col("seeded")).alias("coverage"),
        "unseeded_rated")


def name_normalizer():
    """Unicode NFC, case folding, trimming and single spaces (Arrow-batched).

    Defined inside, so that it travels with the job and needs no package on the executors.
    """
    @F.pandas_udf(T.StringType())
    def normalized(names: pd.Series) -> pd.Series:
        return (names.str.normalize("NFC").str.casefold().str.strip()
                .str.replace(r"\s+", " ", regex=True))

    return normalized


def rating_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows with an unknown team, or a name that differs from the directory's
    beyond case and spacing."""
    normalized_name = name_normalizer()
    ratings = inputs.ratings(spark, source_dir)
    teams = inputs.teams(spark, source_dir).select(
        "team_id", F.col("team_name").alias("directory_name"))
    joined = ratings.join(teams, "team_id", "left")
    reason = (
        F.when(F.col("directory_name").isNull(), F.lit("unknown_team"))
        # names equal as plain text need no normalising
        .when(F.col("team_name") == F.col("directory_name"), F.lit(None))
        .when(normalized_name("team_name") != normalized_name("directory_name"), F.lit("name_differs"))
    )
    return joined.select(
        "season", "team_id", F.col("team_name").alias("rating_name"), "directory_name",
        reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) for the exact reports; tests compare the Spark jobs
# with them. The approximate reports (quantiles, distinct opponents) and the
# Unicode name check have none.
GAME_DATES_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS}
SELECT g.game_type, g.season, g.day_num, g.w_team_id, g.w_score, g.l_team_id, g.l_score,
       s.day_zero + g.day_num AS game_date
FROM clean_games g LEFT JOIN seasons s ON s.season = g.season"""

GAME_QUALITY_REPORT_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS},
flags AS (
    SELECT game_type, season,
           (season IS NULL OR day_num IS NULL OR w_team_id IS NULL OR l_team_id IS NULL
            OR w_score IS NULL OR l_score IS NULL) AS null_field,
           coalesce(w_team_id = l_team_id, FALSE) AS same_team,
           coalesce(w_score <= l_score, FALSE) AS score_order,
           NOT coalesce(upper(trim(league)) IN ('M', 'W'), FALSE) AS bad_league,
           coalesce(upper(trim(league)) IN ('M', 'W'), FALSE)
             AND NOT coalesce(league IN ('M', 'W'), FALSE) AS odd_league_text
    FROM reports
),
reasons AS (
    SELECT game_type, season, 'null_field' AS reason FROM flags WHERE null_field
    UNION ALL SELECT game_type, season, 'same_team' FROM flags WHERE same_team
    UNION ALL SELECT game_type, season, 'score_order' FROM flags WHERE score_order
    UNION ALL SELECT game_type, season, 'bad_league' FROM flags WHERE bad_league
    UNION ALL SELECT game_type, season, 'odd_league_text' FROM flags WHERE odd_league_text
),
copies AS (
    SELECT game_type, season, count(*) - 1 AS extra
    FROM good_reports
    GROUP BY game_type, season, day_num, w_team_id, w_score, l_team_id, l_score
)
SELECT game_type, season, reason, count(*) AS reports FROM reasons GROUP BY ALL
UNION ALL
SELECT game_type, season, 'repeat', CAST(sum(extra) AS BIGINT) FROM copies WHERE extra > 0
GROUP BY game_type, season"""

REPORT_DELAY_STEPS = """
delays AS (
    SELECT r.*, CAST(floor((epoch_us(r.received_at)
                            - epoch_us(CAST(s.day_zero + r.day_num AS TIMESTAMP)))
                           / 3600000000.0) AS BIGINT) AS delay_hours
    FROM regular_games r JOIN seasons s ON s.season = r.season
    WHERE r.day_num IS NOT NULL
)"""

LATE_REPORT_SUMMARY_SQL = f"""WITH {REPORT_DELAY_STEPS}
SELECT upper(trim(league)) AS league, season, count(*) AS reports,
       count(*) FILTER (WHERE delay_hours >= 72) AS late_reports,
       max(delay_hours) AS max_delay_hours,
       count(*) FILTER (WHERE delay_hours >= 72) / count(*) AS late_share
FROM delays GROUP BY ALL"""

LATE_REPORT_FEED_SQL = f"""WITH {REPORT_DELAY_STEPS}
SELECT season, day_num, w_team_id, l_team_id, received_at, delay_hours
FROM delays WHERE delay_hours >= 72"""

LEAGUE_SEASON_SUMMARY_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS},
regular AS (SELECT * FROM clean_games WHERE game_type = 'regular'),
teams_seen AS (
    SELECT league, season, count(DISTINCT team_id) AS teams
    FROM (SELECT league, season, w_team_id AS team_id FROM regular
          UNION ALL SELECT league, season, l_team_id FROM regular)
    GROUP BY league, season
)
SELECT g.league, g.season, count(*) AS games, any_value(t.teams) AS teams,
       avg(w_score - l_score) AS mean_margin,
       count(*) FILTER (WHERE num_ot > 0) AS overtime_games,
       count(*) FILTER (WHERE w_loc = 'H') AS home_wins,
       count(*) FILTER (WHERE w_loc = 'A') AS away_wins,
       count(*) FILTER (WHERE w_loc = 'N') AS neutral_games
FROM regular g JOIN teams_seen t ON t.league = g.league AND t.season = g.season
GROUP BY g.league, g.season"""

ORPHAN_TEAM_REPORT_SQL = """
WITH used AS (
    SELECT 'regular_games' AS source, team_id FROM (
        SELECT w_team_id AS team_id, w_team_id, l_team_id FROM regular_games
        UNION ALL SELECT l_team_id, w_team_id, l_team_id FROM regular_games
        WHERE l_team_id IS DISTINCT FROM w_team_id)
    UNION ALL
    SELECT 'tourney_games', team_id FROM (
        SELECT w_team_id AS team_id, w_team_id, l_team_id FROM tourney_games
        UNION ALL SELECT l_team_id, w_team_id, l_team_id FROM tourney_games
        WHERE l_team_id IS DISTINCT FROM w_team_id)
    UNION ALL SELECT 'seeds', team_id FROM seeds
    UNION ALL SELECT 'ratings', team_id FROM ratings
    UNION ALL SELECT 'matchups', team_id FROM (
        SELECT CAST(split_part(id, '_', 2) AS BIGINT) AS team_id, id FROM matchups
        WHERE regexp_matches(split_part(id, '_', 1), '^[+-]?[0-9]+$')
          AND regexp_matches(split_part(id, '_', 2), '^[+-]?[0-9]+$')
          AND regexp_matches(split_part(id, '_', 3), '^[+-]?[0-9]+$')
        UNION ALL
        SELECT CAST(split_part(id, '_', 3) AS BIGINT), id FROM matchups
        WHERE regexp_matches(split_part(id, '_', 1), '^[+-]?[0-9]+$')
          AND regexp_matches(split_part(id, '_', 2), '^[+-]?[0-9]+$')
          AND regexp_matches(split_part(id, '_', 3), '^[+-]?[0-9]+$')
          AND split_part(id, '_', 2) <> split_part(id, '_', 3))
)
SELECT source, team_id, count(*) AS rows
FROM used
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams)
GROUP BY source, team_id"""

MATCHUP_READINESS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM matchups),
parsed AS (
    SELECT id,
           regexp_matches(split_part(id, '_', 1), '^[+-]?[0-9]+$')
           AND regexp_matches(split_part(id, '_', 2), '^[+-]?[0-9]+$')
           AND regexp_matches(split_part(id, '_', 3), '^[+-]?[0-9]+$') AS parsed
    FROM ids
),
parts AS (
    SELECT id, parsed,
           CASE WHEN parsed THEN CAST(split_part(id, '_', 1) AS INTEGER) END AS season,
           CASE WHEN parsed THEN CAST(split_part(id, '_', 2) AS BIGINT) END AS team_a,
           CASE WHEN parsed THEN CAST(split_part(id, '_', 3) AS BIGINT) END AS team_b
    FROM parsed
),
counts AS (
    SELECT season, team_id, count(*) AS games FROM (
        SELECT season, w_team_id AS team_id, w_team_id, l_team_id FROM regular_games
        WHERE w_score IS NOT NULL AND l_score IS NOT NULL AND w_team_id IS NOT NULL
        UNION ALL
        SELECT season, l_team_id, w_team_id, l_team_id FROM regular_games
        WHERE w_score IS NOT NULL AND l_score IS NOT NULL AND l_team_id IS NOT NULL
          AND l_team_id IS DISTINCT FROM w_team_id)
    GROUP BY season, team_id
)
SELECT p.id, p.parsed, coalesce(p.team_a < p.team_b, FALSE) AS ordered,
       coalesce(ta.league = tb.league, FALSE) AS same_league,
       coalesce(ca.games, 0) AS games_a, coalesce(cb.games, 0) AS games_b,
       p.parsed AND coalesce(ta.league = tb.league, FALSE)
         AND coalesce(ca.games, 0) > 0 AND coalesce(cb.games, 0) > 0 AS ready
FROM parts p
LEFT JOIN teams ta ON ta.team_id = p.team_a
LEFT JOIN teams tb ON tb.team_id = p.team_b
LEFT JOIN counts ca ON ca.season = p.season AND ca.team_id = p.team_a
LEFT JOIN counts cb ON cb.season = p.season AND cb.team_id = p.team_b"""

TOURNEY_SEED_CHECK_SQL = """
WITH sides AS (
    SELECT season, w_team_id AS team_id, 'w' AS side FROM tourney_games
    WHERE season IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL AND season >= 2016
    UNION ALL
    SELECT season, l_team_id, 'l' FROM tourney_games
    WHERE season IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL AND season >= 2016
)
SELECT season, team_id, side, count(*) AS reports
FROM sides s
WHERE NOT EXISTS (SELECT 1 FROM seeds x WHERE x.season = s.season AND x.team_id = s.team_id)
GROUP BY season, team_id, side"""

SEED_DEFAULT_REPORT_SQL = f"""WITH pairs AS ({matchup_src.PARSED_MATCHUPS_SQL}),
flags AS (
    SELECT p.season,
           NOT EXISTS (SELECT 1 FROM seeds s WHERE s.season = p.season AND s.team_id = p.team_a) AS da,
           NOT EXISTS (SELECT 1 FROM seeds s WHERE s.season = p.season AND s.team_id = p.team_b) AS db
    FROM pairs p
)
SELECT season, count(*) AS pairs, count(*) FILTER (WHERE da) AS defaulted_a,
       count(*) FILTER (WHERE db) AS defaulted_b, count(*) FILTER (WHERE da AND db) AS both_defaulted
FROM flags GROUP BY season"""

SEEDED_TOURNEY_STEPS = f"""{game_src.CLEAN_GAMES_STEPS},
seed_nums AS (
    SELECT DISTINCT season, team_id,
           CAST(nullif(regexp_replace(seed, '[^0-9]', '', 'g'), '') AS INTEGER) AS seed_num
    FROM seeds
),
seeded_games AS (
    SELECT g.*, sw.seed_num AS seed_w, sl.seed_num AS seed_l
    FROM clean_games g
    JOIN seed_nums sw ON sw.season = g.season AND sw.team_id = g.w_team_id
    JOIN seed_nums sl ON sl.season = g.season AND sl.team_id = g.l_team_id
    WHERE g.game_type = 'tourney' AND sw.seed_num IS NOT NULL AND sl.seed_num IS NOT NULL
)"""

SEED_MATCHUP_WIN_RATES_SQL = f"""WITH {SEEDED_TOURNEY_STEPS},
pairings AS (
    SELECT least(seed_w, seed_l) AS seed_hi, greatest(seed_w, seed_l) AS seed_lo,
           count(*) AS games, count(*) FILTER (WHERE seed_w < seed_l) AS better
    FROM seeded_games GROUP BY ALL
)
SELECT seed_hi, seed_lo, games,
       CASE WHEN seed_hi <> seed_lo THEN better END AS better_wins,
       CASE WHEN seed_hi <> seed_lo THEN better / games END AS better_win_rate
FROM pairings"""

UPSET_REPORT_SQL = f"""WITH {SEEDED_TOURNEY_STEPS}
SELECT league, season, count(*) AS games, count(*) FILTER (WHERE seed_w > seed_l) AS upsets,
       count(*) FILTER (WHERE seed_w > seed_l) / count(*) AS upset_rate,
       avg(w_score - l_score) FILTER (WHERE seed_w > seed_l) AS mean_upset_margin
FROM seeded_games GROUP BY league, season"""

RATING_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT season, team_id FROM seeds),
r AS (SELECT DISTINCT season, team_id FROM ratings WHERE rating IS NOT NULL),
per_season AS (
    SELECT season, count(*) AS seeded,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.season = s.season
                                          AND r.team_id = s.team_id)) AS rated
    FROM s GROUP BY season
),
unseeded AS (
    SELECT season, count(*) AS unseeded_rated FROM r
    WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.season = r.season AND s.team_id = r.team_id)
    GROUP BY season
)
SELECT p.season, p.seeded, p.rated, p.rated / p.seeded AS coverage,
       coalesce(u.unseeded_rated, 0) AS unseeded_rated
FROM per_season p LEFT JOIN unseeded u ON u.season = p.season"""
