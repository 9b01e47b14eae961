"""Readers and writers: CSV files whose columns come in different orders, the
forecast CSV round trip, and validation of reports."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tipoff.sources import games
from tipoff.sources.sinks import write_forecast_csv
from tipoff.sources.tables import read_compact_results, read_seed_csv

# Rows made up for the test, in the published compact-results layout.
MEN = [["Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"],
       ["2016", "10", "1101", "80", "1102", "70", "H", "0"],
       ["2016", "11", "1102", "66", "1101", "60", "N", "1"]]
WOMEN = [["LScore", "LTeamID", "WScore", "WTeamID", "DayNum", "Season", "NumOT", "WLoc"],
         ["60", "3102", "64", "3101", "10", "2016", "0", "A"]]


def _write(path, rows):
    with open(path, "w", newline="") as fh:
        csv.writer(fh).writerows(rows)
    return path


def test_csv_columns_aligned_by_header(spark, scratch):
    men = _write(os.path.join(scratch, "men.csv"), MEN)
    women = _write(os.path.join(scratch, "women.csv"), WOMEN)
    df = read_compact_results(spark, {"M": men, "W": women})
    rows = {(r["w_team_id"], r["l_team_id"]): r for r in df.collect()}
    w = rows[(3101, 3102)]
    assert (w["season"], w["day_num"], w["w_score"], w["l_score"], w["w_loc"], w["league"]) == (
        2016, 10, 64, 60, "A", "W")
    assert rows[(1102, 1101)]["num_ot"] == 1
    clean = games.clean_games(df.withColumn("game_type", F.lit("regular")))
    assert clean.count() == 3


def test_csv_files_of_one_folder_may_differ(spark, scratch):
    """Other orders, a missing and an unknown column, quotes, a byte order mark and an empty file."""
    folder = os.path.join(scratch, "games")
    os.mkdir(folder)
    _write(os.path.join(folder, "a.csv"), MEN)
    _write(os.path.join(folder, "b.csv"), WOMEN)
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as fh:
        fh.write('\ufeff"Season",Referee,"WTeamID", LTeamID\r\n2017,"Lee, A",7,\r\n')
    open(os.path.join(folder, "d.csv"), "w").close()
    columns = ["season", "w_team_id", "w_score", "l_team_id", "l_score", "w_loc"]
    found = {tuple(r) for r in read_compact_results(spark, {"M": folder}).select(*columns).collect()}
    assert found == {(2016, 1101, 80, 1102, 70, "H"), (2016, 1102, 66, 1101, 60, "N"), (2016, 3101, 64, 3102, 60, "A"),
                     (2017, 7, None, None, None, None)}
    alone = read_compact_results(spark, {"M": os.path.join(folder, "c.csv")}).select(*columns).collect()
    assert [tuple(r) for r in alone] == [(2017, 7, None, None, None, None)]
    assert read_compact_results(spark, {"M": os.path.join(folder, "d.csv")}).count() == 0


def test_headers_cost_no_reading_of_whole_files(spark, scratch):
    folder = os.path.join(scratch, "men's [all] 100%")
    os.mkdir(folder)
    _write(os.path.join(folder, "a 1.csv"), MEN)
    _write(os.path.join(folder, "b{2}.csv"), WOMEN)
    found = read_compact_results(spark, {"M": folder.replace("[", "\\[").replace("]", "\\]")})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" not in plan and "Join" not in plan
    assert found.count() == len(MEN) + len(WOMEN) - 2


def test_seed_csv(spark, scratch):
    path = _write(os.path.join(scratch, "seeds.csv"),
                  [["Season", "Seed", "TeamID"], ["2016", "W01", "1101"], ["2016", "Y11a", "1103"]])
    assert sorted(tuple(r) for r in read_seed_csv(spark, [path]).collect()) == [
        (2016, "W01", 1101), (2016, "Y11a", 1103)]


def test_forecast_csv_round_trip(spark, scratch):
    forecast = spark.createDataFrame([("2023_1_2", 0.25), ("2023_1_3", 0.5)], "id string, pred double")
    path = write_forecast_csv(forecast, os.path.join(scratch, "out"))
    write_forecast_csv(forecast, path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["ID", "pred"]
    assert sorted((r["ID"], float(r["pred"])) for r in back.collect()) == [
        ("2023_1_2", 0.25), ("2023_1_3", 0.5)]


def test_bad_reports_carry_reasons(spark):
    reports = games.game_reports(spark, data_dir("odd"))
    bad = games.bad_reports(reports)
    good = games.good_reports(reports)
    assert bad.count() + good.count() == reports.count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_shuffle_partitions_follow_input_size(spark):
    from tipoff.session import input_bytes, size_shuffle_partitions
    from tipoff.sources.tables import table_location

    before = spark.conf.get("spark.sql.shuffle.partitions")
    paths = [table_location(data_dir("sf0.01"), name) for name in ("regular_games", "tourney_games")]
    try:
        size = input_bytes(spark, paths)
        assert size > 0
        assert size_shuffle_partitions(spark, paths) == int(before)
        assert size_shuffle_partitions(spark, paths, bytes_per_partition=1024, floor=1) == -(-size // 1024)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(-(-size // 1024))
        assert input_bytes(spark, [paths[0] + ".missing"]) == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_games_are_grouped_after_the_shuffle_only(spark):
    """Keys are nearly unique: grouping them while reading would hold those of a whole file in memory."""
    reports = games.regular_reports(spark, data_dir("sf0.001"))
    for found in (games.game_keys(reports), games.clean_games(reports)):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.index("Aggregate") < plan.rindex("Aggregate") < plan.index("Exchange")
