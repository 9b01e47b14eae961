"""Intervals, corrected forecasts and projected seeds against plain calculations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.conftest import data_dir
from tipoff.operators import resampling
from tipoff.plans import backtest, confidence, inputs, seeding
from tipoff.sources.seeds import raw_seeds

SOURCE = data_dir("odd")


def shares(means: np.ndarray, at: float) -> tuple[float, float]:
    """Share of means below and up to a value."""
    return (means < at - 1e-12).mean(), (means <= at + 1e-12).mean()


@pytest.mark.parametrize("cell_rows", [2, 100])
def test_draws_cover_every_possible_one(spark, monkeypatch, cell_rows):
    """Groups so small that all draws can be listed, in one cell or in several."""
    monkeypatch.setattr(resampling, "CELL_ROWS", cell_rows)
    groups = {1: [0.5], 2: [1.0, 4.0], 3: [0.0, 1.0, 10.0, 100.0, 1000.0]}
    rows = spark.createDataFrame([(g, i, v) for g, own in groups.items() for i, v in enumerate(own)],
                                 "of int, n int, v double")
    drawn: dict[int, list[float]] = {g: [] for g in groups}
    for r in resampling.drawn_means(rows, "of", "v", ["n"]).collect():
        drawn[r["of"]].append(r["mean"])
    for group, own in groups.items():
        every = np.array([np.mean(d) for d in itertools.product(own, repeat=len(own))])
        assert len(drawn[group]) == resampling.DRAWS
        for value in np.unique(np.round(every, 9)):
            assert shares(np.array(drawn[group]), value)[1] == pytest.approx(shares(every, value)[1], abs=0.02)


def test_backtest_scores_and_their_interval(spark):
    rows = {r["fold_season"]: r for r in confidence.backtest_confidence(spark, SOURCE).collect()}
    models = {"logistic_score": backtest.logistic_backtest, "elastic_net_score": backtest.elastic_net_backtest}
    for column, job in models.items():
        scores = {r["fold_season"]: (r["n_val"], r["score"]) for r in job(spark, SOURCE).collect()}
        assert {s: (2 * r["games"], pytest.approx(r[column], abs=1e-9)) for s, r in rows.items() if s} == scores
        assert rows[None][column] == pytest.approx(np.mean([score for _, score in scores.values()]), abs=1e-9)
    assert rows[None]["games"] == sum(r["games"] for s, r in rows.items() if s)
    for r in rows.values():
        assert r["diff_low"] <= r["logistic_score"] - r["elastic_net_score"] <= r["diff_high"]


def rising_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising function by the largest-of-smallest means of all stretches."""
    places = np.unique(x)
    sums, counts = (np.array([f(y[x == p]) for p in places], float) for f in (np.sum, len))
    s, n = np.concatenate([[0], np.cumsum(sums)]), np.concatenate([[0], np.cumsum(counts)])
    fit = [max(min((s[j] - s[i]) / (n[j] - n[i]) for j in range(k + 1, len(s))) for i in range(k + 1))
           for k in range(len(places))]
    return places, np.array(fit)


def test_seed_projection(spark):
    features = inputs.team_features(spark, SOURCE).toPandas()
    seeds = raw_seeds(spark, SOURCE).toPandas()
    leagues = {r["team_id"]: r["league"] for r in inputs.teams(spark, SOURCE).collect()}
    season = features.season.max()
    seeds = seeds[seeds.season < season]
    train = features[features.season.isin(seeds.season)]
    y = np.array([t in set(zip(seeds.season, seeds.team_id)) for t in zip(train.season, train.team_id)], float)
    x = train[["win_ratio", "gap_avg"]].to_numpy()
    low, high = x.min(axis=0), x.max(axis=0)
    design = np.column_stack([(x - low) / (high - low), np.ones(len(x))])
    penalty, w = np.diag([1.0, 1.0, 0.0]), np.zeros(3)
    for _ in range(50):  # Newton steps on the penalised log loss
        p = 1 / (1 + np.exp(-design @ w))
        w -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (p - y) + penalty @ w)
    rows = seeding.seed_projection(spark, SOURCE).collect()
    now = features[(features.season == season) & features.team_id.isin(leagues)].set_index("team_id")
    assert {r["team_id"] for r in rows} == set(now.index) and {r["season"] for r in rows} == {season}
    for r in rows:
        scaled = (now.loc[r["team_id"], ["win_ratio", "gap_avg"]].to_numpy(float) - low) / (high - low)
        assert r["seeded_prob"] == pytest.approx(1 / (1 + np.exp(-scaled @ w[:2] - w[2])), abs=1e-4)
    last = seeds[seeds.season == seeds.season.max()]
    for league in ("M", "W"):
        places = sum(leagues.get(t, "").strip().upper() == league for t in last.team_id.unique())
        own = sorted((r for r in rows if r["league"] == league), key=lambda r: (-r["seeded_prob"], r["team_id"]))
        assert [r["projected_seed"] for r in own] == [1 + 16 * i // places if i < places else None
                                                     for i in range(len(own))]
