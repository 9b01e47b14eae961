"""The outside power rating as an extra model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.pairs import FEATURES, attach_side, matchup_features
from tipoff.plans import inputs
from tipoff.plans.backtest import SCORE_SCHEMA, _stored, fold_scores, run_backtest
from tipoff.plans.teams import TRAINING_STEPS
from tipoff.plans.forecast import probability_forecast
from tipoff.session import cut_lineage, table_path
from tipoff.sources.sinks import write_forecast_csv

RATING_FEATURES = FEATURES + ("rating_diff",)


def with_ratings(rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Training rows with rating_a, rating_b and rating_diff (null when either is missing)."""
    lookup = ratings.select("season", "team_id", "rating")
    df = attach_side(attach_side(rows, lookup, "team_a", "a"), lookup, "team_b", "b")
    return df.withColumn("rating_diff", F.col("rating_a") - F.col("rating_b"))


def rating_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament training rows with each side's rating and their difference."""
    rows = with_ratings(inputs.training_set(spark, source_dir), inputs.ratings(spark, source_dir))
    return rows.select("season", "day_num", "team_a", "team_b", "seed_diff", "win_ratio_diff",
                       "gap_avg_diff", "rating_a", "rating_b", "rating_diff", "win_a")


def rating_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logistic backtest with rating_diff as a tenth feature, on rows that have it."""
    rows = with_ratings(inputs.training_set(spark, source_dir), inputs.ratings(spark, source_dir))
    kept = cut_lineage(rows.where(F.col("rating_diff").isNotNull()), "rating_rows", ["season"])
    bt = run_backtest(kept, "logistic", RATING_FEATURES)
    return _stored(spark, fold_scores(bt), SCORE_SCHEMA, "rating")


def rating_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast of the models that also use the rating difference, written as CSV.

    Seeds and ratings released for the forecast season go before the earlier
    tables. A pair without both ratings keeps its row with a null forecast.
    """
    rows = with_ratings(inputs.training_set(spark, source_dir), inputs.ratings(spark, source_dir))
    kept = cut_lineage(rows.where(F.col("rating_diff").isNotNull()), "rating_rows", ["season"])
    models = run_backtest(kept, "logistic", RATING_FEATURES).models
    matchups = inputs.parsed_matchups(spark, source_dir)
    pairs = matchup_features(matchups, inputs.released_seeds(spark, source_dir),
                             inputs.features_of_seasons(spark, source_dir, matchups))
    rated = with_ratings(pairs, inputs.released(spark, source_dir, "ratings", inputs.ratings(spark, source_dir)))
    path = write_forecast_csv(probability_forecast(rated, models), table_path(spark, "rating_forecast", out_dir))
    return (spark.read.option("header", True).schema("ID string, pred double").csv(path)
            .select(F.col("ID").alias("id"), "pred"))


# Reference SQL (DuckDB): the training rows with each side's rating.
RATING_TRAINING_SET_SQL = f"""WITH {TRAINING_STEPS},
rated AS (SELECT DISTINCT season, team_id, rating FROM ratings)
SELECT t.season, t.day_num, t.team_a, t.team_b, t.seed_diff, t.win_ratio_diff, t.gap_avg_diff,
       ra.rating AS rating_a, rb.rating AS rating_b, ra.rating - rb.rating AS rating_diff, t.win_a
FROM training_set t
LEFT JOIN rated ra ON ra.season = t.season AND ra.team_id = t.team_a
LEFT JOIN rated rb ON rb.season = t.season AND rb.team_id = t.team_b"""
