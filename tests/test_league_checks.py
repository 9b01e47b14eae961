"""The per-league backtest and the seed-pairing check against brute-force
versions written with pandas and NumPy on the collected small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.test_model_parity import logistic_newton
from tipoff.operators.pairs import FEATURES
from tipoff.plans import backtest, inputs
from tipoff.sources import games, seeds

SOURCE = data_dir("sf0.01")


def _stretch(p: np.ndarray) -> np.ndarray:
    lo, hi = p.min(), p.max()
    return np.clip((p - lo) / (hi - lo), 0.0, 1.0) if hi > lo else np.full_like(p, 0.5)


def _scaled(frame: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    out = []
    for f in FEATURES:
        lo, hi = float(train[f].min()), float(train[f].max())
        col = frame[f].to_numpy(float)
        out.append((col - lo) / (hi - lo) if hi > lo else np.zeros_like(col))
    return np.column_stack(out)


@pytest.fixture(scope="module")
def league_rows(spark):
    rows = inputs.training_set(spark, SOURCE).toPandas()
    teams = inputs.teams(spark, SOURCE).select("team_id", "league").toPandas()
    return rows.merge(teams.rename(columns={"team_id": "team_a"}), on="team_a", how="left")


def test_league_backtest_fits_each_league_alone(spark, league_rows):
    got = backtest.league_backtest(spark, SOURCE).toPandas()
    expected = []
    for league, part in league_rows.groupby("league"):
        seasons = sorted(part["season"].unique())
        for s in seasons[1:]:
            train, val = part[part["season"] < s], part[part["season"] == s]
            b, w = logistic_newton(_scaled(train, train), train["win_a"].to_numpy(float), 1.0)
            p = 1.0 / (1.0 + np.exp(-(b + _scaled(val, train) @ w)))
            y = val["win_a"].to_numpy(float)
            expected.append((league, int(s), len(train), len(val),
                             float(np.mean((y - _stretch(p)) ** 2)), float(np.mean((y - p) ** 2))))
    want = pd.DataFrame(expected, columns=["league", "fold_season", "n_train", "n_val",
                                           "score", "brier_raw"])
    merged = want.merge(got, on=["league", "fold_season"], suffixes=("", "_got"), how="outer")
    assert len(merged) == len(want) == len(got)
    assert (merged["n_train"] == merged["n_train_got"]).all()
    assert (merged["n_val"] == merged["n_val_got"]).all()
    assert np.allclose(merged["score"], merged["score_got"], atol=1e-4)
    assert np.allclose(merged["brier_raw"], merged["brier_raw_got"], atol=1e-5)


def test_league_backtest_pooled_columns_equal_split_scores(spark):
    got = backtest.league_backtest(spark, SOURCE).toPandas()
    split = backtest.backtest_by_league(spark, SOURCE).toPandas()
    merged = got.merge(split, on=["fold_season", "league"], suffixes=("", "_split"))
    assert len(merged) == len(got)
    assert np.allclose(merged["pooled_score"], merged["score_split"], atol=1e-9)
    assert np.allclose(merged["pooled_brier_raw"], merged["brier_raw_split"], atol=1e-9)


def test_seed_pair_validation_check_matches_brute_force(spark):
    got = backtest.seed_pair_validation_check(spark, SOURCE).toPandas()
    val = backtest.validation_predictions(spark, SOURCE).toPandas()
    rows = inputs.training_set(spark, SOURCE).select(
        "season", "day_num", "team_a", "team_b", "seed_a", "seed_b").toPandas()
    val = val.merge(rows.rename(columns={"season": "fold_season"}),
                    on=["fold_season", "day_num", "team_a", "team_b"])
    teams = inputs.teams(spark, SOURCE).select("team_id", "league").toPandas()
    teams["league"] = teams["league"].str.strip().str.upper()
    val = val.merge(teams.rename(columns={"team_id": "team_a"}), on="team_a", how="left")
    once = val[(val.seed_a < val.seed_b) | ((val.seed_a == val.seed_b) & (val.team_a < val.team_b))]

    tourney = games.clean_tourney_games(spark, SOURCE).toPandas()
    seed_rows = seeds.raw_seeds(spark, SOURCE).toPandas()
    seed_rows["num"] = pd.to_numeric(seed_rows["seed"].str.replace(r"[^0-9]", "", regex=True),
                                     errors="coerce")
    lookup = {(r.season, r.team_id): r.num for r in seed_rows.itertuples() if not pd.isna(r.num)}

    expected = []
    for (fold, league, hi, lo), g in once.groupby(["fold_season", "league", "seed_a", "seed_b"]):
        tie = hi == lo
        mean_pred = None if tie else g["p"].mean()
        win_rate = None if tie else g["win_a"].mean()
        hist = better = 0
        for t in tourney[(tourney.season < fold) & (tourney.league == league)].itertuples():
            sw, sl = lookup.get((t.season, t.w_team_id)), lookup.get((t.season, t.l_team_id))
            if sw is None or sl is None or (min(sw, sl), max(sw, sl)) != (hi, lo):
                continue
            hist += 1
            better += int(sw < sl)
        rate = None if tie or hist == 0 else better / hist
        expected.append((fold, league, hi, lo, len(g), mean_pred, win_rate, hist, rate))
    want = pd.DataFrame(expected, columns=["fold_season", "league", "seed_hi", "seed_lo", "games",
                                           "mean_pred", "win_rate", "hist_games", "hist_win_rate"])
    merged = want.merge(got, on=["fold_season", "league", "seed_hi", "seed_lo"],
                        suffixes=("", "_got"), how="outer")
    assert len(merged) == len(want) == len(got)
    assert (merged["games"] == merged["games_got"]).all()
    assert (merged["hist_games"] == merged["hist_games_got"]).all()
    for c in ("mean_pred", "win_rate", "hist_win_rate"):
        a, b = merged[c].astype(float), merged[f"{c}_got"].astype(float)
        assert (a.isna() == b.isna()).all()
        assert np.allclose(a.fillna(0), b.fillna(0), atol=1e-9)
