"""Incremental upkeep: merging a later batch of reports into the clean tables
and refreshing only what the batch changed.

Parquet tables have no row-level update, so a merge rewrites only the
partitions (seasons) the batch touches: the merged rows of those seasons are
first staged in a fresh folder (computed from the current table and the
batch), then swapped in with a dynamic partition overwrite that reads only
the staging folder. Running a merge twice, or again after a stop, gives the
same table, because the staged rows are a function of the table and the
batch, and rows already merged are recognised by their key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import schemas
from tipoff.operators import team_stats
from tipoff.operators import pairs as pair_ops
from tipoff.operators.folds import FeatureRange, Fold
from tipoff.operators.models import FoldModel
from tipoff.plans import inputs
from tipoff.plans.backtest import run_backtest, training_rows
from tipoff.plans.forecast import probability_forecast
from tipoff.session import path_exists, scratch_path, table_path
from tipoff.sources import games as game_src
from tipoff.sources import seeds as seed_src
from tipoff.sources.sinks import finish_replacement, replace_rows, write_forecast_csv, write_table


def default_cutoff(spark: SparkSession, source_dir: str, share: float = 0.8) -> datetime:
    """An arrival time splitting the regular reports into an earlier ``share`` and the rest."""
    reports = game_src.regular_reports(spark, source_dir)
    return reports.agg(F.percentile_approx("received_at", share).alias("t")).first()["t"]


def _split(reports: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    t = F.lit(cutoff).cast("timestamp")
    return reports.where(F.col("received_at") < t), reports.where(F.col("received_at") >= t)


# The order that picks a game's row among its reports: earliest arrival first,
# then the remaining fields, as in the clean games rule.
def _report_order() -> F.Column:
    return F.struct("received_at", "league", "w_loc", "num_ot")


def merge_games(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of reports into the clean games table at ``table`` in place.

    Each game keeps the row of its earliest report over the table and the
    batch: new game keys are inserted, and an existing game is replaced only
    when the batch holds an earlier report of it. Bad batch reports are added to
    ``<table>_quarantine``, each once however often a merge is repeated. Only
    the batch's seasons are read, and only seasons with a changed game are
    rewritten; a merge that was stopped is finished by the next one.
    """
    bad = game_src.bad_reports(batch)
    quarantine = f"{table}_quarantine"
    if path_exists(spark, quarantine):
        bad = bad.exceptAll(spark.read.schema(bad.schema).parquet(quarantine).select(*bad.columns))
    staged_bad = write_table(bad, scratch_path(spark, "bad_reports"))
    spark.read.schema(bad.schema).parquet(staged_bad).write.mode("append").parquet(quarantine)

    finish_replacement(spark, table, schemas.CLEAN_GAME, ["season"])
    current = spark.read.schema(schemas.CLEAN_GAME).parquet(table).select(*game_src.CLEAN_COLUMNS)
    current = current.where(F.col("season").isin(_seasons(batch)))
    stored = current.select(*game_src.GAME_KEY, _report_order().alias("_stored"))
    changes = (game_src.clean_games(batch).join(stored, game_src.GAME_KEY, "left")
               .where(F.col("_stored").isNull() | (_report_order() < F.col("_stored")))
               .select(*current.columns))
    staged_changes = write_table(changes, scratch_path(spark, "games_changes"))
    changes = spark.read.schema(schemas.CLEAN_GAME).parquet(staged_changes).select(*current.columns)
    merged = (current.where(F.col("season").isin(_seasons(changes)))
              .join(changes.select(*game_src.GAME_KEY), game_src.GAME_KEY, "left_anti")
              .unionByName(changes))
    replace_rows(merged, table, ["season"])
    return spark.read.schema(schemas.CLEAN_GAME).parquet(table).select(*game_src.CLEAN_COLUMNS)


def _seasons(rows: DataFrame) -> list[int]:
    """The seasons in ``rows``: a few values of the calendar."""
    return [r["season"] for r in rows.select("season").distinct().collect()]


def upsert_game_results(spark: SparkSession, source_dir: str, cutoff=None,
                        out_dir: str | None = None) -> DataFrame:
    """Clean games of the reports before ``cutoff``, then the later reports merged in.

    The result equals the clean games of all reports for every cutoff.
    """
    cutoff = cutoff or default_cutoff(spark, source_dir)
    table = table_path(spark, "upsert_game_results", out_dir) + "/games"
    earlier, later = _split(game_src.game_reports(spark, source_dir), cutoff)
    write_table(game_src.clean_games(earlier), table, ["season"])
    return merge_games(spark, table, later)


def merge_features(spark: SparkSession, table: str, games_table: str, batch: DataFrame) -> DataFrame:
    """Refresh the team-season features at ``table`` for a batch of regular reports.

    ``games_table`` holds the distinct game keys the features were built from.
    Team-seasons with a new game are recomputed from all of their games and
    replace their rows; new team-seasons are inserted; the rest stay as they
    are. Only seasons with a new game are rewritten.
    """
    finish_replacement(spark, table, schemas.TEAM_FEATURES, ["season"])
    keys = game_src.game_keys(batch)
    known = spark.read.schema(keys.schema).parquet(games_table).select(*keys.columns)
    batch_seasons = F.col("season").isin(_seasons(batch))
    staged = write_table(keys.join(known.where(batch_seasons), game_src.GAME_KEY, "left_anti"),
                         scratch_path(spark, "new_games"))
    new_games = spark.read.schema(keys.schema).parquet(staged).select(*keys.columns)
    # Recompute every team of the batch's seasons that has a game in the batch, new or
    # not: a merge that stopped after storing the games is then completed. Seasons are
    # aggregated first, so the join sees one row per team-season.
    touched = team_stats.team_sides(keys).select("season", "team_id").distinct()
    games = known.where(batch_seasons).unionByName(new_games)
    recomputed = team_stats.team_season_features(games).join(touched, ["season", "team_id"], "left_semi")
    current = spark.read.schema(schemas.TEAM_FEATURES).parquet(table).where(batch_seasons)
    kept = current.join(touched, ["season", "team_id"], "left_anti")
    columns = schemas.TEAM_FEATURES.names
    replace_rows(kept.select(*columns).unionByName(recomputed.select(*columns)), table, ["season"])
    new_games.write.mode("append").partitionBy("season").parquet(games_table)
    return spark.read.schema(schemas.TEAM_FEATURES).parquet(table).select(*schemas.TEAM_FEATURES.names)


def _store_features(spark: SparkSession, reports: DataFrame, base: str) -> str:
    """Write the reports' distinct games and team features; returns the path of the games."""
    games = game_src.game_keys(reports)
    path = write_table(games, f"{base}/game_keys", ["season"])
    write_table(team_stats.team_season_features(spark.read.schema(games.schema).parquet(path)),
                f"{base}/features", ["season"])
    return path


def upsert_team_season_features(spark: SparkSession, source_dir: str, cutoff=None,
                                out_dir: str | None = None) -> DataFrame:
    """Features of the reports before ``cutoff``, then refreshed for the later reports.

    The result equals the features of all reports for every cutoff.
    """
    cutoff = cutoff or default_cutoff(spark, source_dir)
    base = table_path(spark, "upsert_team_season_features", out_dir)
    earlier, later = _split(game_src.regular_reports(spark, source_dir), cutoff)
    keys = _store_features(spark, earlier, base)
    return merge_features(spark, f"{base}/features", keys, later)


def store_fold_models(spark: SparkSession, fold_models: list[FoldModel], path: str) -> str:
    """Save fold models (weights, scaling ranges and sizes) as one small table."""
    data = []
    for m in fold_models:
        f = m.fold
        for name, w in zip(m.features, m.coefficients):
            rng = f.ranges[name]
            data.append((f.season, m.kind, name, float(w), rng.lo, rng.hi, f.n_train, f.n_val,
                         f.label_std))
        data.append((f.season, m.kind, "intercept", m.intercept, None, None, f.n_train, f.n_val,
                     f.label_std))
    df = spark.createDataFrame(
        data, "fold_season int, kind string, feature string, coefficient double, lo double, "
              "hi double, n_train bigint, n_val bigint, label_std double")
    return write_table(df, path)


def load_fold_models(spark: SparkSession, path: str,
                     features: tuple[str, ...] = pair_ops.FEATURES) -> list[FoldModel]:
    """Read fold models saved by ``store_fold_models`` (a table of fold-sized rows)."""
    by_fold: dict[int, list] = {}
    for r in spark.read.parquet(path).collect():
        by_fold.setdefault(r["fold_season"], []).append(r)
    out = []
    for season in sorted(by_fold):
        rows = {r["feature"]: r for r in by_fold[season]}
        first = by_fold[season][0]
        fold = Fold(season, first["n_train"], first["n_val"], first["label_std"],
                    {f: FeatureRange(rows[f]["lo"], rows[f]["hi"]) for f in features})
        out.append(FoldModel(fold, first["kind"], tuple(features), rows["intercept"]["coefficient"],
                             tuple(rows[f]["coefficient"] for f in features)))
    return out


def incremental_forecast_refresh(spark: SparkSession, source_dir: str, cutoff=None,
                                 out_dir: str | None = None) -> DataFrame:
    """Forecast from the reports before ``cutoff``, then rescore only the pairs whose
    features changed once the later reports arrive, with the stored fold models.

    The fold models are trained once on all seasons before the forecast season
    and stored with their scaling ranges; refreshing never retrains. Features
    are kept for the seasons of the pairs. The forecast table is a base snapshot
    plus a folder of replaced rows. The result equals the full forecast for every
    cutoff.
    """
    cutoff = cutoff or default_cutoff(spark, source_dir)
    base = table_path(spark, "incremental_forecast_refresh", out_dir)
    model_path = store_fold_models(spark, run_backtest(training_rows(spark, source_dir)).models,
                                   f"{base}/fold_models")
    fold_models = load_fold_models(spark, model_path)

    pairs = inputs.parsed_matchups(spark, source_dir)
    reports = game_src.regular_reports(spark, source_dir).where(F.col("season").isin(_seasons(pairs)))
    earlier, later = _split(reports, cutoff)
    keys = _store_features(spark, earlier, base)
    features_table = f"{base}/features"
    seeds = seed_src.raw_seeds(spark, source_dir)

    def score(pair_rows: DataFrame, features: DataFrame) -> DataFrame:
        rows = pair_ops.matchup_features(pair_rows, seeds, features, require_features=False)
        return probability_forecast(rows, fold_models)

    first = spark.read.schema(schemas.TEAM_FEATURES).parquet(features_table)
    snapshot = write_table(score(pairs, first), f"{base}/forecast")

    old = spark.read.schema(schemas.TEAM_FEATURES).parquet(features_table)
    old_snapshot = write_table(old, scratch_path(spark, "features_before"))
    merge_features(spark, features_table, keys, later)
    new = spark.read.schema(schemas.TEAM_FEATURES).parquet(features_table)
    changed = (new.join(spark.read.schema(schemas.TEAM_FEATURES).parquet(old_snapshot).withColumnsRenamed(
        {"win_ratio": "old_ratio", "gap_avg": "old_gap"}), ["season", "team_id"], "left")
        .where(~F.col("win_ratio").eqNullSafe(F.col("old_ratio"))
               | ~F.col("gap_avg").eqNullSafe(F.col("old_gap")))
        .select("season", "team_id"))
    changed_pairs = (
        pairs.join(changed.withColumnRenamed("team_id", "team_a"), ["season", "team_a"], "left_semi")
        .unionByName(pairs.join(changed.withColumnRenamed("team_id", "team_b"),
                                ["season", "team_b"], "left_semi"))
        .distinct()
    )
    updates_path = f"{base}/forecast_updates"
    write_table(score(changed_pairs, new), updates_path)
    updates = spark.read.parquet(updates_path)
    current = spark.read.parquet(snapshot)
    return (current.join(updates.select("id"), "id", "left_anti").unionByName(updates)
            .select("id", "pred"))


def train_fold_models(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the forecast's fold models and store all that scoring needs.

    ``out_dir`` must be a new folder, so no training can harm models stored
    before. Returns the rows read back: each feature's scaling range and weight
    per fold, and the fold's intercept.
    """
    path = table_path(spark, "train_fold_models", out_dir)
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; store each training in a new folder")
    store_fold_models(spark, run_backtest(training_rows(spark, source_dir)).models, path)
    return spark.read.parquet(path).select("fold_season", "feature", "lo", "hi", "coefficient")


def forecast_with_stored_models(spark: SparkSession, source_dir: str, models_dir: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Score all pairs on the games known now with models stored by ``train_fold_models``.

    Nothing is trained and no tournament game is read, unless ``models_dir`` is
    missing: then a training comes first. Missing or incomplete models fail the
    job. Writes the forecast as CSV with header ``ID,pred``.
    """
    if models_dir is None:
        models_dir = table_path(spark, "train_fold_models")
        train_fold_models(spark, source_dir, models_dir)
    try:
        models = load_fold_models(spark, models_dir)
    except KeyError as missing:
        raise ValueError(f"stored models in {models_dir} lack {missing}") from missing
    if not models:
        raise ValueError(f"no stored models in {models_dir}")
    forecast = probability_forecast(inputs.matchup_rows(spark, source_dir), models)
    path = write_forecast_csv(forecast, table_path(spark, "forecast_with_stored_models", out_dir))
    return (spark.read.option("header", True).schema("ID string, pred double").csv(path)
            .select(F.col("ID").alias("id"), "pred"))
