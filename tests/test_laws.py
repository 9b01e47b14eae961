"""Properties every run must satisfy: incremental and streaming results equal
the batch jobs, mirrored rows are antisymmetric, and forecasts stay in range."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tipoff import schemas
from tipoff.plans import incremental, inputs
from tipoff.sources import games
from tipoff.sources.sinks import write_table
from tipoff.streaming import jobs as streaming
from tipoff.streaming.sources import report_stream

SOURCE = data_dir("sf0.01")
ODD = data_dir("odd")


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("share", [0.3, 0.9])
def test_upserts_equal_full_batch(spark, scratch, share):
    cutoff = incremental.default_cutoff(spark, ODD, share)
    merged = incremental.upsert_game_results(spark, ODD, cutoff, f"{scratch}/games")
    expected = games.clean_games(games.game_reports(spark, ODD))
    assert_same_rows(_rows(merged), _rows(expected.select(*merged.columns)))
    feats = incremental.upsert_team_season_features(spark, ODD, cutoff, f"{scratch}/features")
    assert_same_rows(_rows(feats), _rows(inputs.team_features(spark, ODD).select(*feats.columns)))


def test_merge_twice_changes_nothing(spark, scratch):
    cutoff = incremental.default_cutoff(spark, ODD, 0.5)
    table = f"{scratch}/games"
    earlier, later = incremental._split(games.game_reports(spark, ODD), cutoff)
    write_table(games.clean_games(earlier), table, ["season"])
    first = _rows(incremental.merge_games(spark, table, later))
    second = _rows(incremental.merge_games(spark, table, later))
    assert_same_rows(first, second)


def test_streaming_ingest_survives_restart(spark, scratch):
    """Reports land in three files; the stream is stopped after the first and restarted."""
    landing = f"{scratch}/landing"
    reports = spark.read.parquet(f"{ODD}/regular_games.parquet")
    ordered = reports.withColumn("part", F.ntile(3).over(Window.orderBy("received_at")))
    for part in (1, 2, 3):
        ordered.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{landing}/regular_games.parquet")
        if part == 1:
            out = f"{scratch}/stream"
            streaming.ingest_stream(spark, report_stream(spark, landing, ("regular",)), out)
    streaming.ingest_stream(spark, report_stream(spark, landing, ("regular",)), out)
    streamed = streaming.read_clean_games(spark, f"{out}/games")
    expected = games.clean_games(games.regular_reports(spark, ODD))
    assert_same_rows(_rows(streamed), _rows(expected.select(*streamed.columns)))


def test_streaming_features_equal_batch(spark, scratch):
    result = streaming.streaming_team_season_features(spark, ODD, f"{scratch}/features")
    assert_same_rows(_rows(result), _rows(inputs.team_features(spark, ODD).select(*result.columns)))


def test_pair_features_keep_only_games_of_their_seasons(spark, scratch):
    """The pairs' features equal the batch job's; bad reports of all seasons are still set aside."""
    found = streaming.streaming_matchup_features(spark, SOURCE, scratch)
    assert_same_rows(_rows(found), _rows(inputs.matchup_rows(spark, SOURCE).select(*found.columns)))
    wanted = {r["season"] for r in inputs.parsed_matchups(spark, SOURCE).collect()}
    assert {r["season"] for r in spark.read.parquet(f"{scratch}/games").collect()} == wanted
    bad = games.bad_reports(games.regular_reports(spark, SOURCE))
    assert spark.read.parquet(f"{scratch}/games_quarantine").count() == bad.count()


def test_refreshed_forecast_keeps_features_of_its_seasons(spark, scratch):
    incremental.incremental_forecast_refresh(spark, SOURCE, None, scratch)
    wanted = {r["season"] for r in inputs.parsed_matchups(spark, SOURCE).collect()}
    assert {r["season"] for r in spark.read.parquet(f"{scratch}/features").collect()} == wanted


def test_games_of_a_replayed_batch_count_once(spark, scratch):
    """Each batch's games are written, read by the stream, and written once more before the next batch."""
    clean = games.clean_games(games.regular_reports(spark, ODD)).persist()
    for batch in range(3):
        part = clean.where(F.pmod(F.xxhash64(*games.GAME_KEY), F.lit(3)) == batch).withColumn("ingest_batch", F.lit(batch))
        for _ in range(2):
            part.coalesce(1).write.mode("append").partitionBy("season", "ingest_batch").parquet(f"{scratch}/games")
            table = streaming.league_day_totals_stream(spark, f"{scratch}/games", scratch)
    keys = ["league", "season", "day_num"]
    expected = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"))
    assert_same_rows(_rows(spark.read.parquet(table).select(*keys, "games")), _rows(expected))


def test_mirrored_rows_are_antisymmetric(spark):
    rows = inputs.training_set(spark, SOURCE)
    a = rows.alias("a")
    b = rows.alias("b")
    pairs = a.join(b, (F.col("a.season") == F.col("b.season")) & (F.col("a.day_num") == F.col("b.day_num"))
                   & (F.col("a.team_a") == F.col("b.team_b")) & (F.col("a.team_b") == F.col("b.team_a")))
    bad = pairs.where(
        (F.col("a.seed_diff") + F.col("b.seed_diff") != 0)
        | (F.abs(F.col("a.gap_avg_diff") + F.col("b.gap_avg_diff")) > 1e-9)
        | (F.col("a.win_a") + F.col("b.win_a") != 1))
    assert pairs.count() == rows.count()
    assert bad.count() == 0


def test_declared_schema_is_used(spark):
    df = inputs.regular_games(spark, SOURCE)
    assert df.schema["w_team_id"].dataType == schemas.GAME_REPORT["w_team_id"].dataType


def test_merge_in_reverse_arrival_order_equals_batch(spark, scratch):
    """Building the table from the later reports and merging the earlier ones in
    must still keep every game's earliest report."""
    cutoff = incremental.default_cutoff(spark, ODD, 0.5)
    table = f"{scratch}/games"
    earlier, later = incremental._split(games.game_reports(spark, ODD), cutoff)
    write_table(games.clean_games(later), table, ["season"])
    merged = incremental.merge_games(spark, table, earlier)
    expected = games.clean_games(games.game_reports(spark, ODD))
    assert_same_rows(_rows(merged), _rows(expected.select(*merged.columns)))


def test_merge_replaces_a_game_with_its_earlier_report(spark, scratch):
    """Hand-made reports (made up for the test): the table holds a game's report
    from hour 5; the batch brings the same game from hour 1 with another venue,
    a later copy of a second game, and a new game."""
    import datetime

    t0 = datetime.datetime(2020, 1, 1)

    def report(day, w, ws, l, ls, loc, hour):
        return (2020, day, w, ws, l, ls, loc, 0, "M", t0 + datetime.timedelta(hours=hour))

    stored = [report(10, 1, 70, 2, 60, "H", 5), report(11, 3, 80, 4, 75, "A", 2)]
    batch = [report(10, 1, 70, 2, 60, "N", 1), report(11, 3, 80, 4, 75, "H", 9),
             report(12, 5, 66, 6, 65, "H", 3)]
    table = f"{scratch}/games"

    def reports(rows):
        return (spark.createDataFrame(rows, schemas.INPUTS["regular_games"])
                .withColumn("game_type", F.lit("regular")))

    write_table(games.clean_games(reports(stored)), table, ["season"])
    merged = incremental.merge_games(spark, table, reports(batch))
    got = {r["day_num"]: (r["w_loc"], r["received_at"]) for r in merged.collect()}
    assert got == {10: ("N", t0 + datetime.timedelta(hours=1)),
                   11: ("A", t0 + datetime.timedelta(hours=2)),
                   12: ("H", t0 + datetime.timedelta(hours=3))}
    expected = games.clean_games(reports(stored + batch))
    assert_same_rows(_rows(merged), _rows(expected.select(*merged.columns)))
