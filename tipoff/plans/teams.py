"""Team-level jobs: season records and features, game logs, careers, and the
tables the models read (training rows and pair features)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import team_stats
from tipoff.operators.pairs import FEATURES
from tipoff.plans import inputs
from tipoff.session import table_path
from tipoff.sources import games as game_src
from tipoff.sources import seeds as seed_src
from tipoff.sources.sinks import write_table


def team_season_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins, losses and mean winning and losing margins per team and season."""
    return team_stats.team_season_record(inputs.regular_games(spark, source_dir))


def team_season_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Win ratio and mean signed margin per team and season, written partitioned by season."""
    path = write_table(inputs.team_features(spark, source_dir),
                       table_path(spark, "team_season_features", out_dir), ["season"])
    return spark.read.parquet(path).select("season", "team_id", "win_ratio", "gap_avg")


def team_season_features_from_csv(spark: SparkSession, results_by_league: dict[str, str | list[str]],
                                  out_dir: str | None = None) -> DataFrame:
    """Team-season features from per-league compact results CSV files.

    ``results_by_league`` maps a league code to its results files or folders
    (header ``Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT``, in any
    column order). The files are read with the declared schema, each row
    tagged with its league, validated and reduced to distinct games exactly as
    Parquet reports are, and the features are written partitioned by season.
    """
    from tipoff.sources.tables import read_compact_results

    reports = read_compact_results(spark, results_by_league).withColumn("game_type", F.lit("regular"))
    path = write_table(team_stats.team_season_features(game_src.game_keys(reports)),
                       table_path(spark, "team_season_features_from_csv", out_dir), ["season"])
    return spark.read.parquet(path).select("season", "team_id", "win_ratio", "gap_avg")


def team_season_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows by season, then team id (a top-k, not a full sort)."""
    return inputs.team_features(spark, source_dir).orderBy("season", "team_id").limit(n)


def unbeaten_winless_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team-seasons with no losses or no wins, with the zero-filled statistics."""
    record = team_stats.team_season_record(inputs.regular_games(spark, source_dir))
    games = F.col("wins") + F.col("losses")
    return record.where((F.col("losses") == 0) | (F.col("wins") == 0)).select(
        "season", "team_id", "wins", "losses",
        (F.col("wins") / games).alias("win_ratio"),
        ((F.col("wins") * F.col("mean_win_gap") - F.col("losses") * F.col("mean_loss_gap"))
         / games).alias("gap_avg"),
        F.when(F.col("losses") == 0, "unbeaten").otherwise("winless").alias("status"),
    )


def team_game_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every regular game from each side: opponent, points, margin, result, venue."""
    return team_stats.team_game_log(game_src.clean_regular_games(spark, source_dir))


def tourney_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled tournament games from 2016 on, mirrored, with seeds and features."""
    return inputs.training_set(spark, source_dir)


def matchup_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine model inputs of every pair to forecast (default seed when unseeded)."""
    return inputs.matchup_rows(spark, source_dir)


def seeded_team_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seeded team-season with league, name, seed number, features and rating."""
    parsed = seed_src.parse_seeds(seed_src.raw_seeds(spark, source_dir))
    teams = inputs.teams(spark, source_dir).select("team_id", "league", "team_name")
    ratings = inputs.ratings(spark, source_dir).select("season", "team_id", "rating")
    return (
        parsed.join(teams, "team_id", "left")
        .join(inputs.team_features(spark, source_dir), ["season", "team_id"], "left")
        .join(ratings, ["season", "team_id"], "left")
        .select("season", "team_id", "league", "team_name", "seed_num", "win_ratio",
                "gap_avg", "rating")
    )


def seed_line_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and seed number: seeded teams and their mean regular-season features."""
    parsed = seed_src.parse_seeds(seed_src.raw_seeds(spark, source_dir))
    return (
        parsed.join(inputs.team_features(spark, source_dir), ["season", "team_id"], "left")
        .groupBy("season", "seed_num")
        .agg(F.count(F.lit(1)).alias("teams"), F.count("win_ratio").alias("with_features"),
             F.avg("win_ratio").alias("mean_win_ratio"), F.avg("gap_avg").alias("mean_gap_avg"))
    )


def team_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team: seasons played, regular record, seeded seasons, tournament record.

    Games are first counted per (team, season, game type), a table far smaller
    than the games, and only that is combined per team and joined to the
    directory.
    """
    keys = game_src.game_keys(game_src.game_reports(spark, source_dir))
    sides = keys.select(
        "game_type", "season",
        F.inline(F.array(
            F.struct(F.col("w_team_id").alias("team_id"), F.lit(True).alias("won")),
            F.struct(F.col("l_team_id").alias("team_id"), F.lit(False).alias("won")))))
    per_season = sides.groupBy("team_id", "season", "game_type").agg(
        F.count(F.when(F.col("won"), 1)).alias("w"), F.count(F.when(~F.col("won"), 1)).alias("l"))
    regular = F.col("game_type") == "regular"
    per_team = per_season.groupBy("team_id").agg(
        F.count(F.when(regular, 1)).alias("seasons"),
        F.sum(F.when(regular, F.col("w"))).alias("wins"),
        F.sum(F.when(regular, F.col("l"))).alias("losses"),
        F.sum(F.when(~regular, F.col("w"))).alias("tourney_wins"),
        F.sum(F.when(~regular, F.col("l"))).alias("tourney_losses"),
    )
    seeded = (seed_src.parse_seeds(seed_src.raw_seeds(spark, source_dir))
              .groupBy("team_id").agg(F.count(F.lit(1)).alias("seeded_seasons")))
    counts = ["seasons", "wins", "losses", "seeded_seasons", "tourney_wins", "tourney_losses"]
    return (
        inputs.teams(spark, source_dir).select("team_id", "league", "team_name")
        .join(per_team, "team_id", "left")
        .join(seeded, "team_id", "left")
        .select("team_id", "league", "team_name",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def training_set_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and league of team A: rows, wins, rows with a null feature, mean |margin|."""
    rows = inputs.training_set(spark, source_dir)
    any_null = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in FEATURES])
    leagues = inputs.teams(spark, source_dir).select(F.col("team_id").alias("team_a"), "league")
    return (
        rows.join(leagues, "team_a", "left")
        .groupBy("season", "league")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("win_a") == 1, 1)).alias("wins"),
             F.count(F.when(any_null, 1)).alias("null_feature_rows"),
             F.avg(F.abs(F.col("score_diff"))).alias("mean_abs_score_diff"))
    )


# Reference SQL (DuckDB) for the team jobs. Each is a plain restatement of the
# job's rule over the input tables; tests compare the Spark jobs with them.
TEAM_SIDES_STEPS = f"""{game_src.CLEAN_GAMES_STEPS},
team_sides AS (
    SELECT season, w_team_id AS team_id, TRUE AS won, w_score - l_score AS margin
    FROM clean_games WHERE game_type = 'regular'
    UNION ALL
    SELECT season, l_team_id AS team_id, FALSE AS won, w_score - l_score AS margin
    FROM clean_games WHERE game_type = 'regular'
),
team_season_record AS (
    SELECT season, team_id,
           count(*) FILTER (WHERE won) AS wins,
           count(*) FILTER (WHERE NOT won) AS losses,
           coalesce(avg(margin) FILTER (WHERE won), 0) AS mean_win_gap,
           coalesce(avg(margin) FILTER (WHERE NOT won), 0) AS mean_loss_gap
    FROM team_sides GROUP BY season, team_id
),
team_season_features AS (
    SELECT season, team_id,
           count(*) FILTER (WHERE won) / count(*) AS win_ratio,
           avg(CASE WHEN won THEN margin ELSE -margin END) AS gap_avg
    FROM team_sides GROUP BY season, team_id
)"""

TEAM_SEASON_RECORD_SQL = f"WITH {TEAM_SIDES_STEPS}\nSELECT * FROM team_season_record"

TEAM_SEASON_FEATURES_SQL = f"WITH {TEAM_SIDES_STEPS}\nSELECT * FROM team_season_features"

TEAM_SEASON_PREVIEW_SQL = (f"WITH {TEAM_SIDES_STEPS}\n"
                           "SELECT * FROM team_season_features ORDER BY season, team_id LIMIT 5")

UNBEATEN_WINLESS_SQL = f"""WITH {TEAM_SIDES_STEPS}
SELECT season, team_id, wins, losses, wins / (wins + losses) AS win_ratio,
       (wins * mean_win_gap - losses * mean_loss_gap) / (wins + losses) AS gap_avg,
       CASE WHEN losses = 0 THEN 'unbeaten' ELSE 'winless' END AS status
FROM team_season_record WHERE losses = 0 OR wins = 0"""

TEAM_GAME_LOG_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS}
SELECT season, day_num, w_team_id AS team_id, l_team_id AS opp_id, w_score AS team_score,
       l_score AS opp_score, w_score - l_score AS margin, TRUE AS won, w_loc AS loc
FROM clean_games WHERE game_type = 'regular'
UNION ALL
SELECT season, day_num, l_team_id, w_team_id, l_score, w_score, l_score - w_score, FALSE,
       CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END
FROM clean_games WHERE game_type = 'regular'"""

TRAINING_STEPS = f"""{TEAM_SIDES_STEPS},
seed_rows AS (SELECT DISTINCT season, team_id, seed FROM seeds),
tourney AS (
    SELECT g.season, g.day_num, g.w_team_id, g.w_score, g.l_team_id, g.l_score,
           CAST(regexp_replace(sw.seed, '[^0-9]', '', 'g') AS INTEGER) AS seed_w,
           CAST(regexp_replace(sl.seed, '[^0-9]', '', 'g') AS INTEGER) AS seed_l,
           fw.win_ratio AS win_ratio_w, fw.gap_avg AS gap_avg_w,
           fl.win_ratio AS win_ratio_l, fl.gap_avg AS gap_avg_l
    FROM clean_games g
    LEFT JOIN seed_rows sw ON sw.season = g.season AND sw.team_id = g.w_team_id
    LEFT JOIN seed_rows sl ON sl.season = g.season AND sl.team_id = g.l_team_id
    LEFT JOIN team_season_features fw ON fw.season = g.season AND fw.team_id = g.w_team_id
    LEFT JOIN team_season_features fl ON fl.season = g.season AND fl.team_id = g.l_team_id
    WHERE g.game_type = 'tourney' AND g.season >= 2016
),
sided AS (
    SELECT season, day_num, w_team_id AS team_a, l_team_id AS team_b, seed_w AS seed_a,
           seed_l AS seed_b, win_ratio_w AS win_ratio_a, gap_avg_w AS gap_avg_a,
           win_ratio_l AS win_ratio_b, gap_avg_l AS gap_avg_b, w_score AS score_a,
           l_score AS score_b
    FROM tourney
    UNION ALL
    SELECT season, day_num, l_team_id, w_team_id, seed_l, seed_w, win_ratio_l, gap_avg_l,
           win_ratio_w, gap_avg_w, l_score, w_score
    FROM tourney
),
training_set AS (
    SELECT season, day_num, team_a, team_b, seed_a, seed_b, win_ratio_a, gap_avg_a,
           win_ratio_b, gap_avg_b, seed_a - seed_b AS seed_diff,
           win_ratio_a - win_ratio_b AS win_ratio_diff, gap_avg_a - gap_avg_b AS gap_avg_diff,
           score_a, score_b, score_a - score_b AS score_diff,
           CASE WHEN score_a > score_b THEN 1 ELSE 0 END AS win_a
    FROM sided
)"""

TOURNEY_TRAINING_SET_SQL = f"WITH {TRAINING_STEPS}\nSELECT * FROM training_set"

MATCHUP_FEATURES_SQL = f"""WITH {TEAM_SIDES_STEPS},
seed_rows AS (SELECT DISTINCT season, team_id, seed FROM seeds),
ids AS (SELECT DISTINCT id FROM matchups),
pairs AS (
    SELECT id, CAST(split_part(id, '_', 1) AS INTEGER) AS season,
           CAST(split_part(id, '_', 2) AS BIGINT) AS team_a,
           CAST(split_part(id, '_', 3) AS BIGINT) AS team_b
    FROM ids
),
wide AS (
    SELECT p.*,
           CAST(regexp_replace(coalesce(sa.seed, 'W01'), '[^0-9]', '', 'g') AS INTEGER) AS seed_a,
           CAST(regexp_replace(coalesce(sb.seed, 'W01'), '[^0-9]', '', 'g') AS INTEGER) AS seed_b,
           fa.win_ratio AS win_ratio_a, fa.gap_avg AS gap_avg_a,
           fb.win_ratio AS win_ratio_b, fb.gap_avg AS gap_avg_b
    FROM pairs p
    LEFT JOIN seed_rows sa ON sa.season = p.season AND sa.team_id = p.team_a
    LEFT JOIN seed_rows sb ON sb.season = p.season AND sb.team_id = p.team_b
    LEFT JOIN team_season_features fa ON fa.season = p.season AND fa.team_id = p.team_a
    LEFT JOIN team_season_features fb ON fb.season = p.season AND fb.team_id = p.team_b
)
SELECT id, season, team_a, team_b, seed_a, seed_b, win_ratio_a, gap_avg_a, win_ratio_b,
       gap_avg_b, seed_a - seed_b AS seed_diff, win_ratio_a - win_ratio_b AS win_ratio_diff,
       gap_avg_a - gap_avg_b AS gap_avg_diff
FROM wide"""

PARSED_SEED_STEPS = """
parsed_seeds AS (
    SELECT season, team_id, CAST(substr(code, 2, 2) AS INTEGER) AS seed_num
    FROM (SELECT DISTINCT season, team_id, upper(trim(seed)) AS code FROM seeds)
    WHERE regexp_matches(code, '^[WXYZ](0[1-9]|1[0-6])[AB]?$')
)"""

SEEDED_TEAM_PROFILES_SQL = f"""WITH {TEAM_SIDES_STEPS}, {PARSED_SEED_STEPS}
SELECT s.season, s.team_id, t.league, t.team_name, s.seed_num, f.win_ratio, f.gap_avg, r.rating
FROM parsed_seeds s
LEFT JOIN teams t ON t.team_id = s.team_id
LEFT JOIN team_season_features f ON f.season = s.season AND f.team_id = s.team_id
LEFT JOIN (SELECT DISTINCT season, team_id, rating FROM ratings) r
       ON r.season = s.season AND r.team_id = s.team_id"""

SEED_LINE_STRENGTH_SQL = f"""WITH {TEAM_SIDES_STEPS}, {PARSED_SEED_STEPS}
SELECT s.season, s.seed_num, count(*) AS teams, count(f.win_ratio) AS with_features,
       avg(f.win_ratio) AS mean_win_ratio, avg(f.gap_avg) AS mean_gap_avg
FROM parsed_seeds s
LEFT JOIN team_season_features f ON f.season = s.season AND f.team_id = s.team_id
GROUP BY s.season, s.seed_num"""

TEAM_CAREER_SUMMARY_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS}, {PARSED_SEED_STEPS},
sides AS (
    SELECT game_type, season, w_team_id AS team_id, TRUE AS won FROM clean_games
    UNION ALL
    SELECT game_type, season, l_team_id AS team_id, FALSE AS won FROM clean_games
),
per_team AS (
    SELECT team_id,
           count(DISTINCT season) FILTER (WHERE game_type = 'regular') AS seasons,
           count(*) FILTER (WHERE game_type = 'regular' AND won) AS wins,
           count(*) FILTER (WHERE game_type = 'regular' AND NOT won) AS losses,
           count(*) FILTER (WHERE game_type = 'tourney' AND won) AS tourney_wins,
           count(*) FILTER (WHERE game_type = 'tourney' AND NOT won) AS tourney_losses
    FROM sides GROUP BY team_id
),
seeded AS (SELECT team_id, count(*) AS seeded_seasons FROM parsed_seeds GROUP BY team_id)
SELECT t.team_id, t.league, t.team_name, coalesce(p.seasons, 0) AS seasons,
       coalesce(p.wins, 0) AS wins, coalesce(p.losses, 0) AS losses,
       coalesce(s.seeded_seasons, 0) AS seeded_seasons,
       coalesce(p.tourney_wins, 0) AS tourney_wins, coalesce(p.tourney_losses, 0) AS tourney_losses
FROM teams t
LEFT JOIN per_team p ON p.team_id = t.team_id
LEFT JOIN seeded s ON s.team_id = t.team_id"""

TRAINING_SET_PROFILE_SQL = f"""WITH {TRAINING_STEPS}
SELECT r.season, t.league, count(*) AS rows, count(*) FILTER (WHERE win_a = 1) AS wins,
       count(*) FILTER (WHERE seed_a IS NULL OR seed_b IS NULL OR win_ratio_a IS NULL
                        OR gap_avg_a IS NULL OR win_ratio_b IS NULL OR gap_avg_b IS NULL
                        OR seed_diff IS NULL OR win_ratio_diff IS NULL
                        OR gap_avg_diff IS NULL) AS null_feature_rows,
       avg(abs(score_diff)) AS mean_abs_score_diff
FROM training_set r LEFT JOIN teams t ON t.team_id = r.team_a
GROUP BY r.season, t.league"""
