"""Physical plans of the core jobs: filters reach the scan, no Python evaluation,
no window that gathers a group into one task, and small tables broadcast."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from tipoff.plans import inputs, reports
from tipoff.sources import games
from tipoff.streaming import jobs
from tipoff.streaming.sources import report_stream

SOURCE = data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans(spark):
    training = _plan(inputs.training_set(spark, SOURCE))
    assert "GreaterThanOrEqual(season,2016)" in training
    for df in (inputs.training_set(spark, SOURCE), inputs.team_features(spark, SOURCE),
               inputs.matchup_rows(spark, SOURCE), games.clean_games(games.game_reports(spark, SOURCE))):
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "Window" not in plan


def test_team_features_read_only_needed_columns(spark):
    plan = _plan(inputs.team_features(spark, SOURCE))
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_calendar_is_broadcast(spark):
    plan = _plan(reports.game_dates(spark, SOURCE))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_games_are_shuffled_once(spark):
    plan = _plan(inputs.regular_games(spark, SOURCE))
    assert plan.count("Exchange hashpartitioning") == 1


def test_partitions_follow_the_size_of_the_files(spark, monkeypatch):
    reports_read = games.regular_reports(spark, SOURCE)
    monkeypatch.setattr(games, "GAME_PARTITION_BYTES", 1024)
    size = os.path.getsize(f"{SOURCE}/regular_games.parquet")
    assert games.by_game(reports_read).rdd.getNumPartitions() == size // 1024


def test_partitions_follow_the_size_of_a_micro_batch(spark, tmp_path, monkeypatch):
    dealt, by_game = [], games.by_game

    def counted(*args, **kwargs):
        rows = by_game(*args, **kwargs)
        dealt.append(rows.rdd.getNumPartitions())
        return rows

    monkeypatch.setattr(games, "by_game", counted)
    monkeypatch.setattr(games, "GAME_PARTITION_BYTES", 4096)
    path, _ = jobs.ingest_stream(spark, report_stream(spark, SOURCE, ("regular",)), str(tmp_path))
    jobs.team_features_stream(spark, path, str(tmp_path))
    size = os.path.getsize(f"{SOURCE}/regular_games.parquet")
    assert len(dealt) == 2 and dealt[0] >= size // 4096 and dealt[1] > 8


def test_opponents_are_counted_where_a_pairs_games_lie(spark):
    plan = _plan(reports.approx_opponent_breadth(spark, SOURCE))
    assert plan.count("Exchange hashpartitioning") == 2  # the games, and a row per pair
