"""How far the backtests and the forecast can be trusted: error bars for the
choice of a model, and a forecast corrected by how earlier ones turned out."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import evaluation
from tipoff.operators import models as model_ops
from tipoff.operators.resampling import drawn_means
from tipoff.plans import inputs
from tipoff.plans.backtest import replayed_rows, run_backtest, training_rows
from tipoff.plans.forecast import probability_forecast
from tipoff.session import cut_lineage, table_path
from tipoff.sources.sinks import write_forecast_csv

# Share of draws below and above the interval.
TAIL = 0.025


def backtest_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest scores of the win-probability and the margin model, with an interval for their difference.

    A game's error is the mean over its two rows. The interval holds 95% of the
    differences that come out when games are drawn anew. The row without a season
    has the unweighted means over folds.
    """
    rows = training_rows(spark, source_dir)
    logistic = run_backtest(rows, "logistic")
    margin = run_backtest(rows, "elastic_net", folds=logistic.folds)
    a_won = F.col("score_diff") > 0
    scored = rows.where(F.col("season").isin([f.season for f in logistic.folds])).select(
        F.col("season").alias("fold_season"), "day_num", "win_a",
        F.when(a_won, F.col("team_a")).otherwise(F.col("team_b")).alias("winner"),
        F.when(a_won, F.col("team_b")).otherwise(F.col("team_a")).alias("loser"),
        F.greatest("score_a", "score_b").alias("more"), F.least("score_a", "score_b").alias("less"),
        model_ops.by_season(logistic.models).alias("p"), model_ops.by_season(margin.models).alias("m"))
    scored = evaluation.stretched(evaluation.stretched(scored, "p", ["fold_season"]), "m", ["fold_season"], "q_margin")
    error = lambda q: F.avg(F.pow(F.col("win_a") - F.col(q), 2))
    game = ["fold_season", "day_num", "winner", "loser", "more", "less"]
    games = cut_lineage(scored.groupBy(*game).agg(error("q").alias("logistic"), error("q_margin").alias("elastic_net"))
                        .withColumn("gap", F.col("logistic") - F.col("elastic_net")), "game-errors")
    # a row per fold and draw from here on
    means = cut_lineage(drawn_means(games, "fold_season", "gap", game), "drawn-gaps")
    overall = means.groupBy("draw").agg(F.avg("mean").alias("mean")).select(
        F.lit(None).cast("int").alias("fold_season"), "mean")
    bounds = means.select("fold_season", "mean").unionAll(overall).groupBy("fold_season").agg(
        *(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY mean)").alias(name)
          for share, name in ((TAIL, "diff_low"), (1 - TAIL, "diff_high"))))
    scores = games.groupBy("fold_season").agg(F.count("*").alias("games"), F.avg("logistic").alias("logistic_score"),
                                              F.avg("elastic_net").alias("elastic_net_score"))
    total = scores.agg(F.lit(None).cast("int").alias("fold_season"), F.sum("games").alias("games"),
                       F.avg("logistic_score").alias("logistic_score"), F.avg("elastic_net_score").alias("elastic_net_score"))
    bounds = bounds.withColumnRenamed("fold_season", "of")
    return (scores.unionAll(total).join(bounds, F.col("fold_season").eqNullSafe(F.col("of")))
            .select("fold_season", "games", "logistic_score", "elastic_net_score", "diff_low", "diff_high"))


def calibrated_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast of every pair, corrected by the results of past forecasts and written as CSV.

    The correction is the rising function of the probability that fits past
    results best, for forecasts made before seeds were released. It fails where
    no past tournament could have been forecast.
    """
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    past = replayed_rows(bt).where("unseeded").select("p", F.col("win_a").cast("double").alias("win_a"))
    # both sides of a game count, so chances that add up to 1 get corrections that do; rounding must not part equal ones
    past = cut_lineage(past.withColumn("p", F.round("p", 12)), "past-forecasts")
    if past.isEmpty():
        raise ValueError("no past tournament to correct the forecast by: three seasons of them are needed")
    correction = IsotonicRegression(featuresCol="p", labelCol="win_a", predictionCol="pred").fit(past)
    raw = probability_forecast(inputs.matchup_rows(spark, source_dir), bt.models)
    corrected = cut_lineage(correction.transform(raw.withColumnRenamed("pred", "p")).select(
        "id", F.col("p").alias("raw_pred"), "pred"), "calibrated-forecast")
    write_forecast_csv(corrected, table_path(spark, "calibrated_forecast", out_dir))
    return corrected
