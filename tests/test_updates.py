"""Stored tables: stops during an update, cutoffs outside the data, repeated runs, stored models."""

from __future__ import annotations

import datetime
import glob
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tipoff.functions.columns import league_code, seed_code
from tipoff.plans import incremental, inputs, ratings, reports, teams
from tipoff.sources import games, sinks
from tipoff.sources.sinks import write_table
from tipoff.sources.tables import read_csv_table
from tipoff.streaming import jobs

SMALL, ODD = data_dir("sf0.001"), data_dir("odd")


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("cutoff", [datetime.datetime(1990, 1, 1), datetime.datetime(2090, 1, 1)])
def test_upserts_hold_for_cutoffs_outside_the_reports(spark, cutoff):
    merged = incremental.upsert_game_results(spark, SMALL, cutoff)
    assert_same_rows(_rows(merged), _rows(games.clean_games(games.game_reports(spark, SMALL)).select(*merged.columns)))
    features = incremental.upsert_team_season_features(spark, SMALL, cutoff)
    assert_same_rows(_rows(features), _rows(inputs.team_features(spark, SMALL).select(*features.columns)))


class Stop(Exception):
    """Stands for the end of the process."""


def test_a_stopped_replacement_is_finished_by_the_next(spark, scratch, monkeypatch):
    table = f"{scratch}/totals"
    batch = lambda rows: spark.createDataFrame(rows, "season int, team int, n int")
    jobs.upsert_by_key(spark, batch([(1, 1, 1), (1, 2, 1), (2, 1, 1)]), table, ["season", "team"], ["season"])

    def lose_the_season(spark_, staged, table_, schema, partition_by):
        write_table(spark_.createDataFrame([(1, 9, 9)], schema), table_, partition_by, dynamic=True)
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_apply", lose_the_season)
        with pytest.raises(Stop):
            jobs.upsert_by_key(spark, batch([(1, 2, 5)]), table, ["season", "team"], ["season"])
    jobs.upsert_by_key(spark, batch([(1, 2, 5)]), table, ["season", "team"], ["season"])
    found = spark.read.parquet(table).select("season", "team", "n")
    assert sorted(_rows(found)) == [(1, 1, 1), (1, 2, 5), (2, 1, 1)]


def test_bad_reports_of_every_merge_stay(spark, scratch):
    table = f"{scratch}/games"
    reports_ = games.game_reports(spark, ODD)
    bad = games.bad_reports(reports_).count()
    write_table(games.clean_games(reports_.limit(0)), table, ["season"])
    for part in (reports_, reports_.limit(0), reports_):
        incremental.merge_games(spark, table, part)
    assert bad and spark.read.parquet(f"{table}_quarantine").count() == bad


def test_a_second_run_leaves_the_first_result(spark):
    first = teams.team_season_features(spark, SMALL)
    n = first.count()
    teams.team_season_features(spark, ODD).count()
    assert len(first.collect()) == n


def test_rating_forecast_has_every_pair(spark):
    found = ratings.rating_forecast(spark, SMALL).collect()
    assert len(found) == inputs.parsed_matchups(spark, SMALL).count()
    known = [r["pred"] for r in found if r["pred"] is not None]
    assert known and all(0 < p < 1 for p in known)


def test_pair_features_read_only_their_seasons(spark):
    plan = inputs.matchup_rows(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(season,2023)" in plan or "In(season, [2023" in plan


def test_white_space_and_time_zone_do_not_matter(spark):
    codes = spark.createDataFrame([("\tx08\n",), (" X08 ",)], "c string")
    assert {r[0] for r in codes.select(seed_code("c")).collect()} == {"X08"}
    assert {r[0] for r in codes.select(league_code(F.lit("\n m\t"))).collect()} == {"M"}
    utc = sorted(_rows(reports.late_report_summary(spark, SMALL)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(_rows(reports.late_report_summary(spark, SMALL))) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_files_of_one_folder_may_order_columns_differently(spark, tmp_path):
    folder = tmp_path / "a folder+"
    folder.mkdir()
    read = lambda: sorted(_rows(read_csv_table(spark, str(folder), "regular_games").select("w_team_id", "l_team_id", "num_ot")))
    (folder / "empty.csv").write_text("")
    assert read() == []
    (folder / "a.csv").write_text("season,w_team_id,l_team_id\n2020,1,2\n")
    (folder / "b.csv").write_text('"season","num_ot","l_team_id","w_team_id"\n2020,,3,4\n2020,1,5,6\n')
    (folder / "c.csv").write_text("season,w_team_id,l_team_id\n")
    assert read() == [(1, 2, None), (4, 3, None), (6, 5, 1)]


def _wait_for(condition, seconds=60):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end
        time.sleep(0.5)


@pytest.mark.parametrize("job", [jobs.streaming_league_day_totals, jobs.streaming_matchup_features])
def test_a_continuous_job_follows_new_files(spark, scratch, job):
    landing = f"{scratch}/tables"
    for name in ("regular_games", "tourney_games"):
        spark.read.parquet(f"{SMALL}/{name}.parquet").where("season < 2023").write.parquet(f"{landing}/{name}.parquet")
    for name in ("matchups", "seeds"):
        spark.read.parquet(f"{SMALL}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    streams = job(spark, landing, f"{scratch}/out", processing_time="1 second")
    known = "win_ratio_a is not null" if "matchup" in job.__name__ else "games > 0"

    def rows(condition):
        try:
            return spark.read.parquet(streams.table).where(condition).count()
        except Exception:  # a table may be read while its first files or new ones are put in place
            return None

    try:
        _wait_for(lambda: rows("season > 0"))
        assert not rows(f"season = 2023 and {known}")
        spark.read.parquet(f"{SMALL}/regular_games.parquet").where("season = 2023").write.mode("append").parquet(
            f"{landing}/regular_games.parquet")
        _wait_for(lambda: rows(f"season = 2023 and {known}"))
        assert all(q.isActive for q in streams.running)
    finally:
        streams.stop()
    assert not any(q.isActive for q in streams.running)
    assert_same_rows(_rows(job(spark, landing, f"{scratch}/out")), _rows(job(spark, SMALL)))


@pytest.mark.parametrize("job", [jobs.streaming_league_day_totals,
                                 jobs.streaming_game_ingest,
                                 jobs.streaming_matchup_features,
                                 jobs.weekly_league_results,
                                 jobs.streaming_team_season_features])
def test_streams_remember_no_games(spark, scratch, job):
    """The tables say what is known, so memory between batches doesn't grow with the games, nor do files with the tasks."""
    job(spark, SMALL, scratch)
    assert glob.glob(f"{scratch}/_checkpoints/*/offsets") and not glob.glob(f"{scratch}/_checkpoints/*/state")
    assert all(len(glob.glob(f"{season}/*/*.parquet")) == 1 for season in glob.glob(f"{scratch}/games/season=*"))
