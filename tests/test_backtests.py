"""Backtests, sweeps, coefficients, diagnostics and the margin forecast against a
brute-force walk-forward backtest written with pandas and the NumPy solvers of
the model parity tests, on the collected small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.test_model_parity import elastic_net_cd, logistic_newton
from tipoff.operators.pairs import DIFF_FEATURES, FEATURES
from tipoff.plans import backtest, inputs, ratings, reports
from tipoff.sources import games

SOURCE = data_dir("sf0.01")


def _scale(frame: pd.DataFrame, train: pd.DataFrame, feats) -> np.ndarray:
    cols = []
    for f in feats:
        lo, hi = float(train[f].min()), float(train[f].max())
        col = frame[f].to_numpy(float)
        cols.append((col - lo) / (hi - lo) if hi > lo else np.zeros_like(col))
    return np.column_stack(cols)


def _stretch(p: np.ndarray) -> np.ndarray:
    lo, hi = p.min(), p.max()
    return np.clip((p - lo) / (hi - lo), 0.0, 1.0) if hi > lo else np.full_like(p, 0.5)


def _fit(kind: str, x: np.ndarray, train: pd.DataFrame, c: float = 1.0):
    if kind == "logistic":
        return logistic_newton(x, train["win_a"].to_numpy(float), c)
    if kind == "elastic_net":
        return elastic_net_cd(x, train["score_diff"].to_numpy(float), 1.0, 0.5)
    a = np.hstack([np.ones((len(x), 1)), x])
    beta = np.linalg.pinv(a) @ train["score_diff"].to_numpy(float)
    return beta[0], beta[1:]


def brute_backtest(rows: pd.DataFrame, kind: str, feats=FEATURES, c: float = 1.0) -> dict:
    """Per fold season: sizes, model, raw predictions, score and brier_raw."""
    out = {}
    seasons = sorted(rows["season"].unique())
    for s in seasons[1:]:
        train, val = rows[rows["season"] < s], rows[rows["season"] == s]
        b, w = _fit(kind, _scale(train, train, feats), train, c)
        z = b + _scale(val, train, feats) @ w
        p = 1.0 / (1.0 + np.exp(-z)) if kind == "logistic" else z
        y = val["win_a"].to_numpy(float)
        out[int(s)] = {"n_train": len(train), "n_val": len(val), "b": b, "w": w, "p": p, "val": val,
                       "train": train, "score": float(np.mean((y - _stretch(p)) ** 2)),
                       "brier_raw": float(np.mean((y - p) ** 2))}
    return out


@pytest.fixture(scope="module")
def rows(spark):
    return inputs.training_set(spark, SOURCE).toPandas()


@pytest.fixture(scope="module")
def brute(rows):
    return {"logistic": brute_backtest(rows, "logistic"),
            "diff_only": brute_backtest(rows, "logistic", DIFF_FEATURES),
            "elastic_net": brute_backtest(rows, "elastic_net"),
            "ols": brute_backtest(rows, "ols")}


def _check_scores(got: pd.DataFrame, want: dict, atol: float, raw: bool) -> None:
    got = got.set_index("fold_season")
    assert sorted(got.index) == sorted(want)
    for s, fold in want.items():
        for size in ("n_train", "n_val"):
            if size in got.columns:
                assert got.loc[s, size] == fold[size]
        assert abs(got.loc[s, "score"] - fold["score"]) < atol
        if raw:
            assert abs(got.loc[s, "brier_raw"] - fold["brier_raw"]) < atol


def test_backtest_scores(spark, brute):
    _check_scores(backtest.logistic_backtest(spark, SOURCE).toPandas(), brute["logistic"], 1e-4, True)
    _check_scores(backtest.diff_only_backtest(spark, SOURCE).toPandas(), brute["diff_only"], 1e-4, True)
    _check_scores(backtest.elastic_net_backtest(spark, SOURCE).toPandas(), brute["elastic_net"],
                  1e-3, False)
    _check_scores(backtest.ols_backtest(spark, SOURCE).toPandas(), brute["ols"], 1e-3, False)


def test_cv_summary(spark, brute):
    got = backtest.cv_summary(spark, SOURCE).toPandas().set_index("model")
    assert sorted(got.index) == sorted(brute)
    for model, folds in brute.items():
        assert got.loc[model, "folds"] == len(folds)
        assert abs(got.loc[model, "mean_score"] - np.mean([f["score"] for f in folds.values()])) < 1e-3


def test_c_sweep(spark, rows):
    got = backtest.logistic_c_sweep(spark, SOURCE).toPandas()
    for c in backtest.C_GRID:
        want = brute_backtest(rows, "logistic", c=c)
        part = got[got["c"] == c]
        _check_scores(part[part["fold_season"].notna()].astype({"fold_season": int}), want, 1e-4, True)
        mean = part[part["fold_season"].isna()]
        assert len(mean) == 1
        assert abs(mean["score"].iloc[0] - np.mean([f["score"] for f in want.values()])) < 1e-4
        assert abs(mean["brier_raw"].iloc[0] - np.mean([f["brier_raw"] for f in want.values()])) < 1e-4


def _weights(table: pd.DataFrame, season: int, feats) -> tuple[float, np.ndarray]:
    part = table[table["fold_season"] == season].set_index("feature")["coefficient"]
    assert sorted(part.index) == sorted(list(feats) + ["intercept"])
    return part["intercept"], part[list(feats)].to_numpy(float)


def test_fold_coefficients(spark, brute):
    logistic = backtest.fold_model_coefficients(spark, SOURCE).toPandas()
    elastic = backtest.elastic_net_fold_coefficients(spark, SOURCE).toPandas()
    ols = backtest.ols_fold_coefficients(spark, SOURCE).toPandas()
    for s, fold in brute["logistic"].items():
        b, w = _weights(logistic, s, FEATURES)
        assert abs(b - fold["b"]) < 1e-3 and np.max(np.abs(w - fold["w"])) < 1e-3
    for s, fold in brute["elastic_net"].items():
        b, w = _weights(elastic, s, FEATURES)
        assert abs(b - fold["b"]) < 1e-3 and np.max(np.abs(w - fold["w"])) < 1e-3
    for s, fold in brute["ols"].items():
        # the features are linearly dependent: compare predictions, not weights
        b, w = _weights(ols, s, FEATURES)
        pred = b + _scale(fold["val"], fold["train"], FEATURES) @ w
        assert np.max(np.abs(pred - fold["p"])) < 1e-3


def test_prediction_vs_margin(spark, brute):
    got = backtest.prediction_vs_margin(spark, SOURCE).toPandas()
    want = pd.concat([pd.DataFrame({"fold_season": s, "score_diff": f["val"]["score_diff"].to_numpy(),
                                    "p": f["p"]}) for s, f in brute["logistic"].items()])
    want = want.groupby(["fold_season", "score_diff"]).agg(rows=("p", "size"), mean_pred=("p", "mean"))
    got = got.set_index(["fold_season", "score_diff"]).sort_index()
    assert list(got.index) == list(want.index)
    assert (got["rows"].to_numpy() == want["rows"].to_numpy()).all()
    assert np.allclose(got["mean_pred"], want["mean_pred"], atol=1e-5)


def _bins(values: np.ndarray, bins: int) -> np.ndarray:
    lo, hi = values.min(), values.max()
    if hi <= lo:
        return np.ones(len(values), dtype=int)
    width = (hi - lo) / bins
    return np.minimum(np.floor((values - lo) / width).astype(int) + 1, bins)


def test_histograms_and_calibration(spark):
    val = backtest.validation_predictions(spark, SOURCE).toPandas()
    hist = backtest.validation_histogram(spark, SOURCE).toPandas()
    calib = backtest.calibration_table(spark, SOURCE).toPandas()
    for s, part in val.groupby("fold_season"):
        p = part["p"].to_numpy(float)
        counts = np.bincount(_bins(p, 20), minlength=21)[1:]
        h = hist[hist["fold_season"] == s].sort_values("bin")
        assert list(h["bin"]) == list(range(1, 21))
        assert list(h["rows"]) == list(counts)
        assert abs(h["bin_lo"].iloc[0] - p.min()) < 1e-12 and abs(h["bin_hi"].iloc[-1] - p.max()) < 1e-9
        decile = np.minimum(np.floor(p * 10).astype(int), 9)
        want = pd.DataFrame({"decile": decile, "p": p, "y": part["win_a"].to_numpy(float)}).groupby(
            "decile").agg(rows=("p", "size"), mean_pred=("p", "mean"), win_rate=("y", "mean"))
        c = calib[calib["fold_season"] == s].set_index("decile").sort_index()
        assert list(c.index) == list(want.index)
        assert list(c["rows"]) == list(want["rows"])
        assert np.allclose(c["mean_pred"], want["mean_pred"], atol=1e-12)
        assert np.allclose(c["gap"], want["win_rate"] - want["mean_pred"], atol=1e-12)


def test_rating_backtest(spark, rows):
    rated = ratings.rating_training_set(spark, SOURCE).select(
        "season", "day_num", "team_a", "team_b", "rating_diff").toPandas()
    kept = rows.merge(rated, on=["season", "day_num", "team_a", "team_b"])
    kept = kept[kept["rating_diff"].notna()]
    want = brute_backtest(kept, "logistic", tuple(FEATURES) + ("rating_diff",))
    _check_scores(ratings.rating_backtest(spark, SOURCE).toPandas(), want, 1e-4, True)


def test_approximate_reports(spark):
    clean = games.clean_regular_games(spark, SOURCE).toPandas()
    clean["margin"] = clean["w_score"] - clean["l_score"]
    quant = reports.season_margin_quantiles(spark, SOURCE).toPandas().set_index(["league", "season"])
    for (league, season), g in clean.groupby(["league", "season"]):
        q = quant.loc[(league, season)]
        margins = np.sort(g["margin"].to_numpy())
        n = len(margins)
        assert q["games"] == n
        assert q["p10"] <= q["p50"] <= q["p90"]
        for col, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            ranks = np.nonzero(margins == q[col])[0]
            assert len(ranks) and np.min(np.abs(ranks - share * n)) <= max(1.0, 0.01 * n)

    sides = pd.concat([
        clean[["season", "w_team_id", "l_team_id"]].set_axis(["season", "team_id", "opp"], axis=1),
        clean[["season", "l_team_id", "w_team_id"]].set_axis(["season", "team_id", "opp"], axis=1)])
    exact = sides.groupby(["season", "team_id"]).agg(games=("opp", "size"), opponents=("opp", "nunique"))
    got = reports.approx_opponent_breadth(spark, SOURCE).toPandas().set_index(["season", "team_id"])
    got = got.sort_index()
    assert list(got.index) == list(exact.index)
    assert (got["games"].to_numpy() == exact["games"].to_numpy()).all()
    assert (np.abs(got["opponents_est"] - exact["opponents"]) <= 0.05 * exact["opponents"]).all()


def test_scaling_range_check(spark, rows):
    got = backtest.scaling_range_check(spark, SOURCE).toPandas().set_index(
        ["fold_season", "role", "feature"])
    pairs = inputs.matchup_rows(spark, SOURCE).toPandas()
    seasons = sorted(rows["season"].unique())
    expected = 0
    for s in seasons[1:]:
        train = rows[rows["season"] < s]
        for role, frame in (("val", rows[rows["season"] == s]), ("forecast", pairs)):
            scaled = _scale(frame, train, FEATURES)
            for j, f in enumerate(FEATURES):
                x = scaled[:, j]
                g = got.loc[(s, role, f)]
                assert g["rows"] == len(x)
                assert g["below"] == int((x < 0).sum()) and g["above"] == int((x > 1).sum())
                assert abs(g["min_scaled"] - x.min()) < 1e-12 and abs(g["max_scaled"] - x.max()) < 1e-12
                expected += 1
    assert len(got) == expected


def test_brier_decomposition(spark):
    val = backtest.validation_predictions(spark, SOURCE).toPandas()
    got = backtest.brier_decomposition(spark, SOURCE).toPandas().set_index("fold_season")
    assert sorted(got.index) == sorted(val["fold_season"].unique())
    for s, part in val.groupby("fold_season"):
        p, y = part["p"].to_numpy(float), part["win_a"].to_numpy(float)
        d = np.minimum(np.floor(p * 10).astype(int), 9)
        o = y.mean()
        rel = sum((d == k).sum() * (p[d == k].mean() - y[d == k].mean()) ** 2 for k in set(d)) / len(p)
        res = sum((d == k).sum() * (y[d == k].mean() - o) ** 2 for k in set(d)) / len(p)
        g = got.loc[s]
        assert g["n_val"] == len(p)
        assert abs(g["brier_raw"] - np.mean((y - p) ** 2)) < 1e-12
        assert abs(g["reliability"] - rel) < 1e-12
        assert abs(g["resolution"] - res) < 1e-12
        assert abs(g["uncertainty"] - o * (1 - o)) < 1e-12
        assert abs(g["brier_raw"] - (g["reliability"] - g["resolution"] + g["uncertainty"]
                                     + g["within_bin"])) < 1e-12


def test_log_loss_backtest(spark, brute):
    got = backtest.log_loss_backtest(spark, SOURCE).toPandas().set_index("fold_season")
    eps = backtest.LOG_LOSS_EPS
    assert sorted(got.index) == sorted(brute["logistic"])
    for s, fold in brute["logistic"].items():
        y = fold["val"]["win_a"].to_numpy(float)

        def loss(x):
            x = np.clip(x, eps, 1 - eps)
            return float(np.mean(-(y * np.log(x) + (1 - y) * np.log(1 - x))))

        g = got.loc[s]
        assert g["n_val"] == fold["n_val"]
        assert abs(g["log_loss"] - loss(fold["p"])) < 1e-4
        assert abs(g["log_loss_stretched"] - loss(_stretch(fold["p"]))) < 1e-3 * max(1.0, loss(_stretch(fold["p"])))
        assert abs(g["brier_raw"] - fold["brier_raw"]) < 1e-4
        assert abs(g["score"] - fold["score"]) < 1e-4
