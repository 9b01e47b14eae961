"""A hand-computed case: a few games, seeds and pairs written as tables here.

The teams, scores and arrival times are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tipoff import schemas
from tipoff.plans import inputs
from tipoff.plans.teams import team_season_record

T0 = datetime.datetime(2016, 1, 1)

REGULAR = [
    (2016, 10, 1101, 80, 1102, 70, "H", 0, "M"),
    (2016, 11, 1101, 75, 1103, 55, "A", 0, "M"),
    (2016, 12, 1102, 66, 1103, 60, "N", 1, "M"),
    (2016, 13, 1103, 71, 1104, 70, "H", 0, "M"),
    (2016, 14, 1102, 90, 1104, 60, "H", 0, "M"),
    (2016, 10, 3101, 64, 3102, 60, "H", 0, "W"),
    # a repeated report and a bad one: neither may change the statistics
    (2016, 14, 1102, 90, 1104, 60, "h", 0, " m"),
    (2016, 15, 1101, 50, 1101, 40, "H", 0, "M"),
]
TOURNEY = [
    (2015, 136, 1101, 70, 1102, 60, "N", 0, "M"),
    (2016, 136, 1101, 78, 1104, 60, "N", 0, "M"),
    (2016, 137, 1103, 65, 1102, 63, "N", 0, "M"),
]
SEEDS = [(2016, "W01", 1101), (2016, "X08", 1102), (2016, "Y11a", 1103), (2016, "Z16b", 1104),
         (2016, "W04", 3101)]
MATCHUPS = [("2016_1101_1102", 0.5), ("2016_3101_3102", 0.5), ("2016_3101_3102", 0.5)]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture"))

    def games(rows):
        return [r + (T0 + datetime.timedelta(hours=i),) for i, r in enumerate(rows)]

    tables = {
        "regular_games": games(REGULAR), "tourney_games": games(TOURNEY), "seeds": SEEDS,
        "matchups": MATCHUPS, "teams": [], "ratings": [], "seasons": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_team_statistics(spark, fixture_dir):
    got = {r["team_id"]: r for r in team_season_record(spark, fixture_dir).collect()}
    assert (got[1101]["wins"], got[1101]["losses"], got[1101]["mean_win_gap"]) == (2, 0, 15)
    assert (got[1102]["wins"], got[1102]["losses"]) == (2, 1)
    assert got[1102]["mean_win_gap"] == 18 and got[1102]["mean_loss_gap"] == 10
    assert got[1104]["mean_loss_gap"] == 15.5 and got[1104]["wins"] == 0
    feats = {r["team_id"]: r for r in inputs.team_features(spark, fixture_dir).collect()}
    assert feats[1102]["win_ratio"] == pytest.approx(2 / 3)
    assert feats[1102]["gap_avg"] == pytest.approx(26 / 3)
    assert feats[1103]["gap_avg"] == pytest.approx(-25 / 3)
    assert feats[3102]["gap_avg"] == pytest.approx(-4)


def test_training_set(spark, fixture_dir):
    rows = inputs.training_set(spark, fixture_dir).orderBy("day_num", F.desc("win_a")).collect()
    got = [(r["team_a"], r["team_b"], r["seed_diff"], r["win_ratio_diff"], r["gap_avg_diff"],
            r["score_diff"], r["win_a"]) for r in rows]
    assert got[0][:3] == (1101, 1104, -15) and got[0][5:] == (18, 1)
    assert got[0][3] == pytest.approx(1) and got[0][4] == pytest.approx(30.5)
    assert got[1][:3] == (1104, 1101, 15) and got[1][5:] == (-18, 0)
    assert got[2][:3] == (1103, 1102, 3) and got[2][4] == pytest.approx(-17)
    assert got[3][:3] == (1102, 1103, -3) and got[3][3] == pytest.approx(1 / 3)


def test_matchup_features_default_seed(spark, fixture_dir):
    rows = {r["id"]: r for r in inputs.matchup_rows(spark, fixture_dir).collect()}
    assert len(rows) == 2
    a = rows["2016_1101_1102"]
    assert (a["seed_a"], a["seed_b"], a["seed_diff"]) == (1, 8, -7)
    assert a["gap_avg_diff"] == pytest.approx(19 / 3)
    b = rows["2016_3101_3102"]
    assert (b["seed_a"], b["seed_b"], b["seed_diff"]) == (4, 1, 3)
    assert b["gap_avg_diff"] == pytest.approx(8)


def test_unseeded_tournament_side_fails(spark, tmp_path):
    root = str(tmp_path)
    rows = [(2016, 136, 1101, 78, 1109, 60, "N", 0, "M", T0)]
    spark.createDataFrame(rows, schemas.GAME_REPORT).write.parquet(f"{root}/tourney_games.parquet")
    spark.createDataFrame([r + (T0,) for r in REGULAR], schemas.GAME_REPORT).write.parquet(
        f"{root}/regular_games.parquet")
    spark.createDataFrame(SEEDS, schemas.SEEDS).write.parquet(f"{root}/seeds.parquet")
    with pytest.raises(Exception, match="seed"):
        inputs.training_set(spark, root).collect()
