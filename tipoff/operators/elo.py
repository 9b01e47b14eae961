"""Elo ratings, which every game day changes for the teams that played.

A day's expectations need the ratings after the day before, so a season is
replayed in the order of its days. Seasons are independent: each goes through one
task, sorted by day, which holds no more than a rating per team and the games of a day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

START = 1500.0
POINTS_PER_GAME = 20.0

# A rating ahead by this much makes a win ten times as likely as a loss.
TENFOLD = 400.0

_RATED = "season int, day_num int, team_id bigint, games bigint, rating double"


def _days(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Season, day, winners and losers of each day, from games sorted by season and day."""
    held: list[np.ndarray] = []  # the parts of a day that may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        starts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        for part in np.split(rows, starts, axis=1):
            if held and (held[0][:2, 0] != part[:2, 0]).any():
                yield _day(held)
                held = []
            held.append(part)
    if held:
        yield _day(held)


def _day(parts: list[np.ndarray]) -> tuple[int, int, np.ndarray, np.ndarray]:
    season, day = parts[0][:2, 0].tolist()
    return season, day, *np.hstack(parts)[2:]


def elo_ratings(games: DataFrame, fixed_teams: tuple[int, ...] = ()) -> DataFrame:
    """One row per season, day_num and team with a game that day: games and the rating after it.

    Every team starts each season at the same rating, and all games of a day are
    played at the ratings of the day before. ``fixed_teams`` keep the starting
    rating whatever they play.
    """
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, ratings = None, {}
        for season, day, winners, losers in _days(batches):
            if season != present:
                present, ratings = season, {}
            teams, at = np.unique(np.concatenate([winners, losers]), return_inverse=True)
            before = np.array([ratings.get(team, START) for team in teams.tolist()])
            won, lost = np.split(at, 2)
            points = POINTS_PER_GAME * (1 - 1 / (1 + 10 ** ((before[lost] - before[won]) / TENFOLD)))
            change = np.bincount(at, np.concatenate([points, -points]), len(teams))
            after = before + np.where(np.isin(teams, fixed_teams), 0.0, change)
            ratings.update(zip(teams.tolist(), after.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(teams), season), pa.int32()), pa.array(np.full(len(teams), day), pa.int32()),
                 pa.array(teams, pa.int64()), pa.array(np.bincount(at), pa.int64()), pa.array(after)],
                names=["season", "day_num", "team_id", "games", "rating"])

    return (games.select("season", "day_num", "w_team_id", "l_team_id").repartition("season")
            .sortWithinPartitions("season", "day_num").mapInArrow(replay, _RATED))
