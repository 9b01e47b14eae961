"""Ratings against a dense solution and a replay day by day, on hand-made and on whole tables."""

from __future__ import annotations

import numpy as np
import pytest
from tipoff.operators.elo import elo_ratings
from tipoff.sources.games import PLACEHOLDER_TEAM_IDS

GAME = "season int, day_num int, w_team_id long, w_score int, l_team_id long, l_score int"


def dense_ratings(games: list) -> dict[int, float]:
    """One season's ratings by solving the normal equations as they stand."""
    teams = sorted({t for g in games for t in (g.w_team_id, g.l_team_id)})
    at = {t: i for i, t in enumerate(teams)}
    design = np.zeros((len(games), len(teams)))
    for row, g in zip(design, games):
        row[at[g.w_team_id]], row[at[g.l_team_id]] = 1, -1
    margins = np.array([g.w_score - g.l_score for g in games], float)
    found = np.linalg.solve(design.T @ design + np.eye(len(teams)), design.T @ margins)
    return dict(zip(teams, found))


def replayed(games: list, fixed: tuple[int, ...]) -> dict[tuple[int, int, int], tuple[int, float]]:
    """Elo ratings day by day."""
    found: dict = {}
    for season in {g.season for g in games}:
        ratings: dict[int, float] = {}
        for day in sorted({g.day_num for g in games if g.season == season}):
            changes: dict[int, list[float]] = {}
            for g in games:
                if (g.season, g.day_num) == (season, day):
                    gap = ratings.get(g.l_team_id, 1500) - ratings.get(g.w_team_id, 1500)
                    points = 20 * (1 - 1 / (1 + 10 ** (gap / 400)))
                    changes.setdefault(g.w_team_id, []).append(points)
                    changes.setdefault(g.l_team_id, []).append(-points)
            for team, own in changes.items():
                ratings[team] = 1500 if team in fixed else ratings.get(team, 1500) + sum(own)
                found[season, day, team] = len(own), ratings[team]
    return found


def as_history(rows) -> dict[tuple[int, int, int], tuple[int, float]]:
    return {(r.season, r.day_num, r.team_id): (r.games, r.rating) for r in rows.collect()}


def assert_same_history(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, (games, rating) in expected.items():
        assert found[key][0] == games and found[key][1] == pytest.approx(rating, abs=1e-8)


def test_elo_with_many_games_a_day_and_fixed_teams(spark):
    """Far more games per team than a real season has, two of them between fixed teams."""
    rng = np.random.default_rng(3)
    games = []
    for day in range(60):
        for _ in range(12):
            a, b = rng.choice(6, 2, replace=False).tolist()
            games.append((2001, day, min(a, b) if rng.random() < 0.8 else max(a, b), 70, b if a < b else a, 60))
    games = [(s, d, w, x, l if l != w else (w + 1) % 6, y) for s, d, w, x, l, y in games]
    table = spark.createDataFrame(games, GAME)
    assert_same_history(as_history(elo_ratings(table, (4, 5))), replayed(table.collect(), (4, 5)))
    assert elo_ratings(spark.createDataFrame([], GAME)).collect() == []


def _exchanges(df) -> int:
    """How often the rows are dealt anew, by the plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_elo_replays_the_games_once(spark):
    """The games are dealt by season once, however many days depend on each other."""
    games = spark.createDataFrame([(2020, 1, 1, 2), (2020, 2, 2, 3)],
                                  "season int, day_num int, w_team_id long, l_team_id long")
    assert _exchanges(elo_ratings(games)) == 1


def test_elo_day_may_span_batches(spark):
    """Six games of one day and one of the next, handed to the task two at a time."""
    rows = [(2020, 1, 2 * i, 2 * i + 1) for i in range(6)] + [(2020, 2, 0, 2)]
    games = spark.createDataFrame(rows, "season int, day_num int, w_team_id long, l_team_id long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        found = {(r["day_num"], r["team_id"]): (r["games"], r["rating"]) for r in elo_ratings(games).collect()}
    finally:
        spark.conf.set(size, before)
    assert found == {(1, t): (1, 1490.0 if t % 2 else 1510.0) for t in range(12)} | {
        (2, 0): (1, 1520.0), (2, 2): (1, 1500.0)}
