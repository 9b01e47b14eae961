"""Walk-forward backtests and their diagnostics.

A backtest materialises the training rows once (a Parquet table partitioned by
season in the shared work folder, so each fold reads only its seasons),
computes every fold's ranges in one aggregate, fits one MLlib model per fold,
and scores each fold's held-out season with a single projection. Only
fold-sized summaries reach the driver.

Besides the model backtests there are comparisons (penalty sweep, per-league
scores, separate per-league models), checks of the held-out predictions
(calibration, histograms, seed-pairing history) and of the scaling ranges.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions import clip01, league_code, require_not_null
from tipoff.operators import evaluation, folds as fold_ops
from tipoff.operators import models as model_ops
from tipoff.operators.folds import Fold
from tipoff.operators.models import FoldModel
from tipoff.operators.pairs import DIFF_FEATURES, FEATURES
from tipoff.plans import inputs
from tipoff.session import cut_lineage

log = logging.getLogger(__name__)

# Penalty strengths tried when choosing C for the logistic model.
C_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)

SCORE_SCHEMA = "fold_season int, n_train bigint, n_val bigint, score double, brier_raw double"


@dataclass
class Backtest:
    rows: DataFrame
    folds: list[Fold]
    models: list[FoldModel] = field(default_factory=list)
    kind: str = model_ops.LOGISTIC


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training set, materialised so every fold reads saved rows."""
    return cut_lineage(inputs.training_set(spark, source_dir), "training_set", ["season"])


def _fit_pool() -> ThreadPoolExecutor:
    """One pool for the fits of all backtests of a query."""
    return ThreadPoolExecutor(max_workers=model_ops.FITS_AT_ONCE)


def run_backtest(rows: DataFrame, kind: str = "logistic", features: tuple[str, ...] = FEATURES,
                 c: float = 1.0, alpha: float = 1.0, l1_ratio: float = 0.5,
                 folds: list[Fold] | None = None, pool: ThreadPoolExecutor | None = None) -> Backtest:
    """Fit one model per fold of ``rows``.

    ``kind`` is 'logistic' (win probability, inverse penalty ``c``),
    'elastic_net' (margin, ``alpha`` and ``l1_ratio``) or 'ols' (margin, no
    penalty). Backtests that run at once share the ``pool`` of their fits.
    """
    folds = folds or fold_ops.compute_folds(rows, features)
    if kind == "logistic":
        def fit(f):
            return model_ops.fit_logistic(rows, f, features, c)
    elif kind == "elastic_net":
        def fit(f):
            return model_ops.fit_elastic_net(rows, f, features, alpha, l1_ratio)
    elif kind == "ols":
        def fit(f):
            return model_ops.fit_least_squares(rows, f, features)
    else:
        raise ValueError(f"unknown model kind {kind!r}; use 'logistic', 'elastic_net' or 'ols'")
    fitted = model_ops.fit_folds(fit, folds, pool=pool)
    return Backtest(rows, folds, fitted, model_ops.LOGISTIC if kind == "logistic" else model_ops.LINEAR)


def validation_frame(bt: Backtest, keep: tuple[str, ...] = ("day_num", "team_a", "team_b",
                                                           "win_a", "score_diff")) -> DataFrame:
    """Each fold's validation rows with the raw prediction ``p`` of its model.

    For logistic models ``p`` is the probability that A wins; for margin models
    it is the predicted margin. A null feature fails the job.
    """
    fold_seasons = [m.fold.season for m in bt.models]
    features = bt.models[0].features
    checked = bt.rows.where(F.col("season").isin(fold_seasons)).withColumns(
        {f: require_not_null(f, f"null feature {f} in a validation row") for f in features})
    return checked.select(
        F.col("season").alias("fold_season"), *keep,
        model_ops.by_season(bt.models).alias("p"),
    )


def fold_scores(bt: Backtest) -> DataFrame:
    """Per fold: n_train, n_val, score (stretched) and brier_raw (raw predictions)."""
    val = evaluation.stretched(validation_frame(bt), "p", ["fold_season"])
    raw = "p" if bt.kind == model_ops.LOGISTIC else None
    scores = evaluation.brier_scores(val, ["fold_season"], raw_col=raw)
    sizes = bt.rows.sparkSession.createDataFrame(
        [(f.season, f.n_train) for f in bt.folds], "fold_season int, n_train bigint")
    cols = ["fold_season", "n_train", "n_val", "score"] + (["brier_raw"] if raw else [])
    return scores.join(F.broadcast(sizes), "fold_season").select(*cols)


def _stored(spark: SparkSession, df: DataFrame, schema: str, label: str) -> DataFrame:
    """Collect a fold-sized result, log its mean score and return it as a table."""
    rows = df.orderBy("fold_season").collect()
    if rows:
        mean = sum(r["score"] for r in rows) / len(rows)
        log.info("%s: local CV %.6f over %d folds", label, mean, len(rows))
        print(f"{label}: local CV {mean:.6f} over {len(rows)} folds")
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def logistic_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walk-forward backtest of the win-probability model, one row per fold."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    return _stored(spark, fold_scores(bt), SCORE_SCHEMA, "logistic")


def replayed_rows(bt: Backtest) -> DataFrame:
    """Training rows with the averaged probability ``p`` of all fold models of earlier folds.

    That starts with the third season of the training set. Each row comes twice:
    with its seeds, and with ``unseeded`` as if no seeds were released yet, when
    every team counts as a first seed. ``models`` is the number of models.
    """
    folds = sorted(m.fold.season for m in bt.models)
    rows = bt.rows.where(F.col("season").isin(folds[1:])).withColumns(
        {f: require_not_null(f, f"null feature {f} in a replayed row") for f in FEATURES})
    rows = rows.withColumn("unseeded", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumns({c: F.when(F.col("unseeded"), value).otherwise(F.col(c))
                             for c, value in (("seed_a", 1), ("seed_b", 1), ("seed_diff", 0))})
    earlier = lambda m: F.col("season") > m.fold.season
    probabilities = F.array_compact(F.array(*[F.when(earlier(m), m.prediction()) for m in bt.models]))
    return rows.select("season", "unseeded", "win_a", probabilities.alias("all")).select(
        "season", "unseeded", "win_a", F.size("all").alias("models"),
        (F.aggregate("all", F.lit(0.0), lambda a, b: a + b) / F.size("all")).alias("p"))


def forecast_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The averaged forecast scored on past tournaments, as it stood before each.

    ``brier_default_seed`` is its score while seeds are not released.
    """
    rows = replayed_rows(run_backtest(training_rows(spark, source_dir), "logistic"))
    scored = rows.withColumn("error", F.pow(F.col("win_a") - F.col("p"), 2))
    return scored.groupBy("season").agg(
        F.max("models").cast("bigint").alias("models"), F.count_if(~F.col("unseeded")).alias("n_val"),
        F.avg(F.when(~F.col("unseeded"), F.col("error"))).alias("brier"),
        F.avg(F.when(F.col("unseeded"), F.col("error"))).alias("brier_default_seed"))


def diff_only_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logistic backtest on the three difference features alone."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic", DIFF_FEATURES)
    return _stored(spark, fold_scores(bt), SCORE_SCHEMA, "diff_only")


def elastic_net_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walk-forward backtest of the margin model, margins stretched to probabilities."""
    bt = run_backtest(training_rows(spark, source_dir), "elastic_net")
    return _stored(spark, fold_scores(bt),
                   "fold_season int, n_train bigint, n_val bigint, score double", "elastic_net")


def ols_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The margin backtest with unpenalised least squares."""
    bt = run_backtest(training_rows(spark, source_dir), "ols")
    return _stored(spark, fold_scores(bt),
                   "fold_season int, n_train bigint, n_val bigint, score double", "ols")


def cv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unweighted mean fold score of each model.

    The four backtests share the materialised rows and run concurrently; each
    is its own set of distributed jobs.
    """
    rows = training_rows(spark, source_dir)
    folds = fold_ops.compute_folds(rows)
    specs = (("logistic", "logistic", FEATURES), ("elastic_net", "elastic_net", FEATURES),
             ("diff_only", "logistic", DIFF_FEATURES), ("ols", "ols", FEATURES))

    def mean_score(spec):
        name, kind, feats = spec
        fl = folds if feats == FEATURES else None
        scores = fold_scores(run_backtest(rows, kind, feats, folds=fl, pool=fits)).select("score").collect()
        return name, len(scores), sum(r[0] for r in scores) / len(scores)

    with _fit_pool() as fits, ThreadPoolExecutor(max_workers=len(specs)) as pool:
        out = list(pool.map(mean_score, specs))
    return spark.createDataFrame(out, "model string, folds bigint, mean_score double")


def logistic_c_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic backtest for each C in the grid, plus the mean over folds per C.

    The backtests for the different penalties run concurrently on the same
    materialised rows.
    """
    rows = training_rows(spark, source_dir)
    folds = fold_ops.compute_folds(rows)

    def sweep(c):
        scores = fold_scores(run_backtest(rows, "logistic", c=c, folds=folds, pool=fits)).collect()
        out = [(float(c), r["fold_season"], r["score"], r["brier_raw"]) for r in scores]
        out.append((float(c), None, sum(r["score"] for r in scores) / len(scores),
                    sum(r["brier_raw"] for r in scores) / len(scores)))
        return out

    with _fit_pool() as fits, ThreadPoolExecutor(max_workers=len(C_GRID)) as pool:
        out = [row for rows_c in pool.map(sweep, C_GRID) for row in rows_c]
    return spark.createDataFrame(out, "c double, fold_season int, score double, brier_raw double")


def fold_model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights of each fold's logistic model on the scaled features, plus intercept."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    return model_ops.coefficient_table(bt.models, spark)


def elastic_net_fold_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights of each fold's elastic-net margin model, plus intercept."""
    bt = run_backtest(training_rows(spark, source_dir), "elastic_net")
    return model_ops.coefficient_table(bt.models, spark)


def ols_fold_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights of each fold's least-squares margin model, plus intercept.

    The features are linearly dependent, so these weights are one of many
    that give the same predictions.
    """
    bt = run_backtest(training_rows(spark, source_dir), "ols")
    return model_ops.coefficient_table(bt.models, spark)


def validation_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fold's held-out rows with raw probability p and stretched q."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    val = evaluation.stretched(validation_frame(bt), "p", ["fold_season"], clip=False)
    return val.select("fold_season", "day_num", "team_a", "team_b", "win_a", "score_diff", "p", "q")


def prediction_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fold and actual margin: row count and mean raw probability."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    return validation_frame(bt).groupBy("fold_season", "score_diff").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_pred"))


def validation_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Per fold: counts of raw probabilities in equal bins over their own range."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    hist = evaluation.equal_width_histogram(validation_frame(bt), "p", ["fold_season"], bins)
    return hist.select("fold_season", "bin", "bin_lo", "bin_hi", "rows")


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fold and probability decile: mean prediction against observed win rate."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    return evaluation.calibration(validation_frame(bt), "p", "win_a", ["fold_season"]).select(
        "fold_season", "decile", "rows", "mean_pred", "win_rate", "gap")


# Probabilities are kept this far from 0 and 1 before taking logarithms.
LOG_LOSS_EPS = 1e-15


def log_loss_backtest(spark: SparkSession, source_dir: str, eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Per fold of the logistic backtest: mean log loss of the raw probability p
    and of the stretched q, each clipped to [eps, 1 - eps] first, next to the
    Brier scores of the same rows. The stretch maps each fold's extreme
    predictions to exactly 0 and 1, and one of those on the wrong side costs
    -log(eps), so the stretch can cost much more in log loss than in Brier
    score."""
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    val = evaluation.stretched(validation_frame(bt, ("win_a",)), "p", ["fold_season"])
    y = F.col("win_a").cast("double")

    def loss(c: str) -> Column:
        x = F.least(F.greatest(F.col(c), F.lit(eps)), F.lit(1.0 - eps))
        return -(y * F.log(x) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - x))

    return val.groupBy("fold_season").agg(
        F.count(F.lit(1)).alias("n_val"), F.avg(loss("p")).alias("log_loss"),
        F.avg(loss("q")).alias("log_loss_stretched"),
        F.avg(F.pow(y - F.col("p"), 2)).alias("brier_raw"),
        F.avg(F.pow(y - F.col("q"), 2)).alias("score"))


def brier_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Murphy decomposition of each fold's raw Brier score over probability deciles.

    With the logistic backtest's validation rows binned by decile of the raw
    probability p (as in ``calibration_table``), n_k rows, mean prediction
    p_k and win rate o_k per decile and o the fold's win rate:
    ``reliability`` = sum n_k (p_k - o_k)^2 / n, ``resolution`` =
    sum n_k (o_k - o)^2 / n and ``uncertainty`` = o (1 - o). ``brier_raw`` is
    the plain mean of (win_a - p)^2; it equals reliability - resolution +
    uncertainty up to the spread of p within deciles, reported as
    ``within_bin``.

    Two chained aggregates: per (fold, decile), then per fold from those rows
    (resolution as sum n_k o_k^2 / n - o^2), so no join is needed.
    """
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    val = validation_frame(bt, ("win_a",))
    decile = F.least(F.floor(F.col("p") * 10).cast("int"), F.lit(9))
    y = F.col("win_a").cast("double")
    bins = val.groupBy("fold_season", decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("p_k"), F.avg(y).alias("o_k"),
        F.sum(F.pow(y - F.col("p"), 2)).alias("sq_err"))
    n = F.sum("n")
    o = F.sum(F.col("n") * F.col("o_k")) / n
    folds = bins.groupBy("fold_season").agg(
        n.alias("n_val"), o.alias("win_rate"),
        (F.sum(F.col("sq_err")) / n).alias("brier_raw"),
        (F.sum(F.col("n") * F.pow(F.col("p_k") - F.col("o_k"), 2)) / n).alias("reliability"),
        (F.sum(F.col("n") * F.pow(F.col("o_k"), 2)) / n).alias("o_k_sq"))
    return folds.select(
        "fold_season", "n_val", "brier_raw", "reliability",
        (F.col("o_k_sq") - F.pow(F.col("win_rate"), 2)).alias("resolution"),
        (F.col("win_rate") * (F.lit(1.0) - F.col("win_rate"))).alias("uncertainty"),
        (F.col("brier_raw") - F.col("reliability") + F.col("o_k_sq") - F.pow(F.col("win_rate"), 2)
         - F.col("win_rate") * (F.lit(1.0) - F.col("win_rate"))).alias("within_bin"))


def backtest_by_league(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pooled logistic backtest's fold scores split by the league of team A.

    The stretch uses the whole fold's range, as in the pooled score.
    """
    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    val = evaluation.stretched(validation_frame(bt), "p", ["fold_season"])
    leagues = inputs.teams(spark, source_dir).select(
        F.col("team_id").alias("team_a"), "league")
    return (
        val.join(leagues, "team_a", "left")
        .groupBy("fold_season", "league")
        .agg(F.count(F.lit(1)).alias("n_val"),
             F.avg(F.pow(F.col("win_a") - F.col("q"), 2)).alias("score"),
             F.avg(F.pow(F.col("win_a") - F.col("p"), 2)).alias("brier_raw"))
    )


LEAGUE_SCORE_SCHEMA = ("league string, fold_season int, n_train bigint, n_val bigint, "
                       "score double, brier_raw double, pooled_score double, pooled_brier_raw double")


def league_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Separate walk-forward logistic backtests per league, next to the pooled model.

    Each league (the teams-table league of team A; both sides of a tournament
    game share it) gets its own folds, scaling ranges and models, fitted on
    that league's rows alone. ``pooled_score`` and ``pooled_brier_raw`` score
    the pooled model on the same rows, stretched over the whole fold as in
    ``backtest_by_league``, so the two can be compared fold by fold. Rows whose
    team A is not in the teams table form league null. A league with fewer
    than two seasons has no fold and no rows.

    The training rows are written once, partitioned by league and season, so
    every fit reads only its own partitions. The per-league backtests and the
    pooled one run concurrently; each is its own set of distributed jobs.
    """
    leagues = inputs.teams(spark, source_dir).select(
        F.col("team_id").alias("team_a"), F.col("league"))
    rows = cut_lineage(inputs.training_set(spark, source_dir).join(leagues, "team_a", "left"),
                       "league_training_set", ["league", "season"])
    # one row per league: a handful of values
    names = [r[0] for r in rows.select("league").distinct().collect()]

    def league_rows(league: str | None) -> DataFrame:
        cond = F.col("league").isNull() if league is None else F.col("league") == league
        return rows.where(cond).drop("league")

    def separate(league: str | None) -> list[tuple]:
        part = league_rows(league)
        if len(fold_ops.seasons_present(part)) < 2:
            log.info("league %s has fewer than two seasons; no walk-forward folds", league)
            return []
        scores = fold_scores(run_backtest(part, "logistic", pool=fits)).collect()
        return [(league, r["fold_season"], r["n_train"], r["n_val"], r["score"], r["brier_raw"])
                for r in scores]

    def pooled() -> list[tuple]:
        bt = run_backtest(rows.drop("league"), "logistic", pool=fits)
        val = evaluation.stretched(validation_frame(bt, ("team_a", "win_a")), "p", ["fold_season"])
        by_league = (val.join(leagues, "team_a", "left").groupBy("fold_season", "league")
                     .agg(F.avg(F.pow(F.col("win_a") - F.col("q"), 2)).alias("score"),
                          F.avg(F.pow(F.col("win_a") - F.col("p"), 2)).alias("brier_raw")))
        return [(r["league"], r["fold_season"], r["score"], r["brier_raw"])
                for r in by_league.collect()]

    with _fit_pool() as fits, ThreadPoolExecutor(max_workers=len(names) + 1) as pool:
        pooled_future = pool.submit(pooled)
        separate_rows = [row for part in pool.map(separate, names) for row in part]
        pooled_rows = {(lg, s): (score, raw) for lg, s, score, raw in pooled_future.result()}
    out = [row + pooled_rows.get((row[0], row[1]), (None, None)) for row in separate_rows]
    return spark.createDataFrame(out, LEAGUE_SCORE_SCHEMA)


def seed_pair_validation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pooled backtest's held-out predictions against seed-pairing history.

    Per fold, league (of team A in the teams table) and seed pairing
    (seed_hi <= seed_lo, seed numbers of the two sides): the validation games
    of that pairing, each counted once from the side of the better seed (for
    equal seeds, from the side with the smaller team id); ``mean_pred`` is the
    mean raw probability that the better seed wins and ``win_rate`` the share
    it won; ``hist_games`` and ``hist_win_rate`` are the pairing's tournament
    record in that league over all seasons before the fold. Rates and
    ``mean_pred`` are null for equal seeds; ``gap`` is ``mean_pred - hist_win_rate``.
    """
    from tipoff.plans.reports import seed_pairing_history

    bt = run_backtest(training_rows(spark, source_dir), "logistic")
    leagues = inputs.teams(spark, source_dir).select(
        F.col("team_id").alias("team_a"), league_code("league").alias("league"))
    val = validation_frame(bt, ("team_a", "team_b", "seed_a", "seed_b", "win_a"))
    once = (F.col("seed_a") < F.col("seed_b")) | (
        (F.col("seed_a") == F.col("seed_b")) & (F.col("team_a") < F.col("team_b")))
    tie = F.col("seed_a") == F.col("seed_b")
    per_pairing = (
        val.where(once).join(leagues, "team_a", "left")
        .groupBy("fold_season", "league", F.col("seed_a").alias("seed_hi"),
                 F.col("seed_b").alias("seed_lo"))
        .agg(F.count(F.lit(1)).alias("games"),
             F.avg(F.when(~tie, F.col("p"))).alias("mean_pred"),
             F.avg(F.when(~tie, F.col("win_a").cast("double"))).alias("win_rate"))
    )
    history = seed_pairing_history(
        spark, source_dir, per_pairing.select(F.col("fold_season").alias("season")))
    hist_rate = F.when(F.col("seed_hi") < F.col("seed_lo"),
                       F.col("hist_better") / F.col("hist_games"))
    return (
        per_pairing.join(history.withColumnRenamed("season", "fold_season"),
                         ["fold_season", "league", "seed_hi", "seed_lo"], "left")
        .select("fold_season", "league", "seed_hi", "seed_lo", "games", "mean_pred", "win_rate",
                F.coalesce(F.col("hist_games"), F.lit(0)).cast("bigint").alias("hist_games"),
                hist_rate.alias("hist_win_rate"),
                (F.col("mean_pred") - hist_rate).alias("gap"))
    )


SCALING_CHECK_SCHEMA = ("fold_season int, role string, feature string, rows bigint, below bigint, "
                        "above bigint, min_scaled double, max_scaled double")


def _range_aggs(x: Column, key: str) -> list[Column]:
    """Non-null rows, rows below 0 and above 1, smallest and largest value of ``x``."""
    return [F.count(x).alias(f"n_{key}"), F.count(F.when(x < 0, 1)).alias(f"lt_{key}"),
            F.count(F.when(x > 1, 1)).alias(f"gt_{key}"),
            F.min(x).alias(f"lo_{key}"), F.max(x).alias(f"hi_{key}")]


def _range_row(r, key: str) -> tuple:
    return tuple(r[f"{k}_{key}"] for k in ("n", "lt", "gt", "lo", "hi"))


def scaling_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far held-out and forecast rows fall outside each fold's training range.

    Features are min-max scaled by the fold's training rows and never clipped,
    so a validation row (role 'val', the fold's own season) or a pair to
    forecast (role 'forecast', scaled by every fold's range) can land below 0
    or above 1, where the model extrapolates. One row per (fold_season, role,
    feature): rows (non-null values), below (scaled < 0), above (scaled > 1),
    min_scaled and max_scaled.

    Each role is one aggregate pass over its rows with the fold ranges as
    literals: validation rows are scaled by their own season's fold and
    grouped by season; the pairs are aggregated once for all folds at the same
    time. No row is copied per fold, and only the per-fold summary (folds
    times nine features) reaches the driver.
    """
    rows = training_rows(spark, source_dir)
    folds = fold_ops.compute_folds(rows)
    out = []

    val = rows.where(F.col("season").isin([f.season for f in folds]))
    aggs = []
    for feature in FEATURES:
        expr = None
        for fold in folds:
            cond, branch = F.col("season") == fold.season, fold_ops.scaled(feature, fold.ranges[feature])
            expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
        aggs += _range_aggs(expr, feature)
    # one row per fold season
    for r in val.groupBy("season").agg(*aggs).collect():
        out += [(r["season"], "val", f) + _range_row(r, f) for f in FEATURES]

    pairs = inputs.matchup_rows(spark, source_dir).select(*FEATURES)
    aggs = [a for fold in folds for f in FEATURES
            for a in _range_aggs(fold_ops.scaled(f, fold.ranges[f]), f"{fold.season}_{f}")]
    r = pairs.agg(*aggs).first()
    out += [(fold.season, "forecast", f) + _range_row(r, f"{fold.season}_{f}")
            for fold in folds for f in FEATURES]
    return spark.createDataFrame(out, SCALING_CHECK_SCHEMA)


def seed_baseline_backtest(spark: SparkSession, source_dir: str,
                           slope: float = 0.03) -> DataFrame:
    """A fixed rule p = 0.5 - slope * seed_diff, scored like the backtest, plus a mean row."""
    rows = training_rows(spark, source_dir)
    folds = fold_ops.fold_seasons(rows)
    val = rows.where(F.col("season").isin(folds)).select(
        F.col("season").alias("fold_season"), "win_a",
        clip01(F.lit(0.5) - F.lit(slope) * F.col("seed_diff")).alias("p"))
    scored = evaluation.brier_scores(
        evaluation.stretched(val, "p", ["fold_season"]), ["fold_season"])
    per_fold = scored.select("fold_season", "n_val", "score", "brier_raw")
    overall = per_fold.agg(
        F.lit(None).cast("int").alias("fold_season"), F.sum("n_val").alias("n_val"),
        F.avg("score").alias("score"), F.avg("brier_raw").alias("brier_raw"))
    return per_fold.unionByName(overall)


def fold_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The walk-forward folds: seasons trained on, season validated, row counts."""
    rows = inputs.training_set(spark, source_dir)
    return fold_ops.fold_table(rows, fold_ops.compute_folds(rows))


def fold_feature_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fold and feature: training min and max, row count and label spread."""
    rows = inputs.training_set(spark, source_dir)
    return fold_ops.ranges_table(rows, fold_ops.compute_folds(rows))


def scaled_fold_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fold's training and validation rows, features scaled by the fold's range."""
    rows = training_rows(spark, source_dir)
    folds = fold_ops.compute_folds(rows)
    return fold_ops.scaled_fold_rows(rows, folds).select(
        "fold_season", "role", "season", "day_num", "team_a", "team_b", *FEATURES,
        "win_a", "score_diff")


# Reference SQL (DuckDB) for the fold tables and the model-free baseline, built on
# the training rows; tests compare the Spark jobs with them.
def _fold_steps() -> str:
    from tipoff.plans.teams import TRAINING_STEPS

    ranges = ",\n       ".join(
        f"min(CAST(t.{f} AS DOUBLE)) AS lo_{f}, max(CAST(t.{f} AS DOUBLE)) AS hi_{f}" for f in FEATURES)
    return f"""{TRAINING_STEPS},
seasons_present AS (SELECT DISTINCT season FROM training_set),
folds AS (
    SELECT season AS fold_season FROM seasons_present
    WHERE season > (SELECT min(season) FROM seasons_present)
),
fold_ranges AS (
    SELECT f.fold_season, count(*) AS n, stddev_pop(t.score_diff) AS label_std,
       {ranges}
    FROM folds f JOIN training_set t ON t.season < f.fold_season
    GROUP BY f.fold_season
)"""


FOLD_STEPS = _fold_steps()

FOLD_PLAN_SQL = f"""WITH {FOLD_STEPS}
SELECT f.fold_season,
       (SELECT min(season) FROM seasons_present) AS first_train_season,
       (SELECT max(season) FROM seasons_present s WHERE s.season < f.fold_season) AS last_train_season,
       (SELECT count(*) FROM seasons_present s WHERE s.season < f.fold_season) AS train_seasons,
       (SELECT count(*) FROM training_set t WHERE t.season < f.fold_season) AS n_train,
       (SELECT count(*) FROM training_set t WHERE t.season = f.fold_season) AS n_val
FROM folds f"""

FOLD_FEATURE_RANGES_SQL = f"WITH {FOLD_STEPS}\n" + "\nUNION ALL\n".join(
    f"SELECT fold_season, '{f}' AS feature, lo_{f} AS lo, hi_{f} AS hi, n, label_std FROM fold_ranges"
    for f in FEATURES)

SCALED_FOLD_ROWS_SQL = f"""WITH {FOLD_STEPS}
SELECT r.fold_season, CASE WHEN t.season < r.fold_season THEN 'train' ELSE 'val' END AS role,
       t.season, t.day_num, t.team_a, t.team_b,
       """ + ",\n       ".join(
    f"CASE WHEN r.hi_{f} > r.lo_{f} THEN (t.{f} - r.lo_{f}) / (r.hi_{f} - r.lo_{f}) "
    f"WHEN t.{f} IS NOT NULL THEN 0.0 END AS {f}" for f in FEATURES) + """,
       t.win_a, t.score_diff
FROM fold_ranges r JOIN training_set t ON t.season <= r.fold_season"""

SEED_BASELINE_BACKTEST_SQL = f"""WITH {FOLD_STEPS},
val AS (
    SELECT f.fold_season, t.win_a, greatest(0.0, least(1.0, 0.5 - 0.03 * t.seed_diff)) AS p
    FROM folds f JOIN training_set t ON t.season = f.fold_season
),
bounds AS (SELECT fold_season, min(p) AS lo, max(p) AS hi FROM val GROUP BY fold_season),
scored AS (
    SELECT v.fold_season, v.win_a, v.p,
           greatest(0.0, least(1.0, CASE WHEN b.hi > b.lo THEN (v.p - b.lo) / (b.hi - b.lo)
                                         ELSE 0.5 END)) AS q
    FROM val v JOIN bounds b USING (fold_season)
),
per_fold AS (
    SELECT fold_season, count(*) AS n_val, avg((win_a - q) ^ 2) AS score,
           avg((win_a - p) ^ 2) AS brier_raw
    FROM scored GROUP BY fold_season
)
SELECT * FROM per_fold
UNION ALL
SELECT NULL, CAST(sum(n_val) AS BIGINT), avg(score), avg(brier_raw) FROM per_fold"""
