"""Structured Streaming jobs: continuous ingest and tables kept current.

The layout is a chain of streams, each with its own checkpoint:

1. **ingest** reads raw reports, quarantines bad ones and appends each game
   once, with the values of its earliest report, to the clean games table. The
   table itself tells which games are known, so a repeat is recognised however
   late it arrives and no memory is held between batches.
2. **aggregates** follow the clean games table as a stream and keep tables of
   totals and features current. A micro-batch tells which seasons have new
   games; their rows are computed from the table and merged by key, which is
   idempotent, so replaying a batch after a restart changes nothing.

Every ``streaming_*`` entry point runs its chain until the available input is
processed (``availableNow``) and returns the resulting table. With
``processing_time`` set they keep running and return their ``Streams``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tipoff import schemas
from tipoff.functions.columns import midnight_micros
from tipoff.operators import pairs as pair_ops
from tipoff.operators import team_stats
from tipoff.plans import inputs
from tipoff.session import path_exists, planned_bytes, scratch_path
from tipoff.sources import games as game_src
from tipoff.sources import seeds as seed_src
from tipoff.sources.sinks import finish_replacement, replace_rows, write_table
from tipoff.streaming.sources import report_stream, stream_table

LATE_HOURS = 72
MICROS_PER_HOUR = 3_600_000_000


class Streams:
    """The streams of one job.

    Without ``processing_time`` each stream runs until the input at hand is
    used up. With it (for example ``"1 minute"``) the streams keep running, and
    the job returns this object: ``table`` is the folder of the table they keep
    current, and ``stop`` ends them.
    """

    def __init__(self, processing_time: str | None = None):
        self.continuous = processing_time is not None
        self._trigger = {"processingTime": processing_time} if self.continuous else {"availableNow": True}
        self.running: list[StreamingQuery] = []
        self.table: str | None = None

    def start(self, *writers: DataStreamWriter) -> None:
        for writer in writers:
            self.running.append(writer.trigger(**self._trigger).start())
        if not self.continuous:
            for query in self.running:
                query.awaitTermination()

    def stop(self) -> None:
        """End the streams, those that read another's table first."""
        for query in reversed(self.running):
            query.stop()

    def result(self, spark: SparkSession, table: str, columns: list[str]) -> DataFrame | Streams:
        """The finished table, or this object while the streams keep running."""
        self.table = table
        return self if self.continuous else spark.read.parquet(table).select(*columns)


def _ensure_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def ingest_stream(spark: SparkSession, reports: DataFrame, out_dir: str,
                  streams: Streams | None = None, seasons: list[int] | None = None) -> tuple[str, str]:
    """Run the ingest stream over ``reports``; returns the clean and quarantine paths.

    Each micro-batch keeps the earliest report of a game and leaves out games that
    the table holds from earlier batches; only the seasons at hand are read for that.
    New games go to the season and batch partitions of the clean games table with a
    dynamic overwrite, so replaying a batch rewrites the same partitions instead of
    adding rows. Bad reports go to the quarantine table through a file sink.
    ``seasons`` limits the games, not the quarantine, to those that a job needs.
    """
    games_path, bad_path = f"{out_dir}/games", f"{out_dir}/games_quarantine"
    _ensure_dir(spark, games_path)

    def write_new_games(batch: DataFrame, batch_id: int) -> None:
        # a stream's own session leaves partitions as they come, one small file per task and season
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        new = game_src.clean_games(batch, planned_bytes(batch))
        known = _stored_games(spark, games_path).where(F.col("ingest_batch") < batch_id)
        if not known.isEmpty():
            known = known.where(F.col("season").isin(_seasons(batch)))
            new = new.join(known.select(*game_src.GAME_KEY), game_src.GAME_KEY, "left_anti")
        write_table(new.select(*game_src.CLEAN_COLUMNS, F.lit(batch_id).cast("bigint").alias("ingest_batch")),
                    games_path, ["season", "ingest_batch"], dynamic=True)

    bad = game_src.bad_reports(reports)
    needed = reports if seasons is None else reports.where(F.col("season").isin(seasons))
    (streams or Streams()).start(
        needed.writeStream.foreachBatch(write_new_games)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/games"),
        bad.writeStream.format("parquet").partitionBy("game_type").option("path", bad_path)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/games_quarantine").outputMode("append"))
    return games_path, bad_path


def read_clean_games(spark: SparkSession, games_path: str) -> DataFrame:
    """The clean games table written by the ingest stream, as a batch table."""
    return spark.read.parquet(games_path).select(*game_src.CLEAN_COLUMNS)


# Files of the clean games table, partition columns last: a stream that starts before the
# first file learns the partitions later and then expects this order.
CLEAN_GAME_FILES = T.StructType(
    [f for f in schemas.CLEAN_GAME if f.name != "season"]
    + [schemas.CLEAN_GAME["season"], T.StructField("ingest_batch", T.LongType())])


def _stored_games(spark: SparkSession, games_path: str) -> DataFrame:
    """The clean games table with its batch numbers, also while it is empty."""
    return spark.read.schema(CLEAN_GAME_FILES).parquet(games_path)


def _seasons(rows: DataFrame) -> list[int]:
    return [r["season"] for r in rows.where(F.col("season").isNotNull()).select("season").distinct().collect()]


def upsert_by_key(spark: SparkSession, batch: DataFrame, table: str, keys: list[str],
                  partition_by: list[str] | None = None) -> None:
    """Replace the rows of ``table`` whose ``keys`` appear in ``batch`` with the batch rows.

    With ``partition_by`` only the partitions the batch touches are rewritten.
    A stop at any point loses nothing: the replayed batch first finishes the
    replacement that was under way.
    """
    batch = batch.persist()
    try:
        finish_replacement(spark, table, batch.schema, partition_by)
        merged = batch
        if path_exists(spark, table):
            current = spark.read.schema(batch.schema).parquet(table).select(*batch.columns)
            if partition_by:
                touched = batch.select(*partition_by).distinct()
                current = current.join(F.broadcast(touched), partition_by, "left_semi")
            merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        replace_rows(merged, table, partition_by)
    finally:
        batch.unpersist()


def _keep_current(spark: SparkSession, games_path: str, table: str, keys: list[str],
                  summary: Callable[[DataFrame], DataFrame], checkpoint: str, streams: Streams | None,
                  on_update: Callable[[list[int]], None] | None = None) -> str:
    """Keep ``table`` equal to the ``summary`` of the clean games as new ones are written.

    Seasons with new games are summarised again as a whole. An ingest batch that was
    replayed after a failure may have left a game twice; it counts once.
    ``on_update`` gets the seasons after their rows are merged.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        seasons = _seasons(batch)
        games = _stored_games(spark, games_path).where(F.col("season").isin(seasons)).select(
            *game_src.GAME_KEY, "league", "num_ot")
        games = game_src.by_game(games).distinct()
        upsert_by_key(spark, summary(games), table, keys, ["season"])
        if on_update is not None:
            on_update(seasons)

    written = spark.readStream.schema(CLEAN_GAME_FILES).parquet(games_path).select("season")
    (streams or Streams()).start(written.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint))
    return table


def league_day_totals_stream(spark: SparkSession, games_path: str, out_dir: str,
                             streams: Streams | None = None) -> str:
    """Keep games, points and overtime games per (league, season, day_num) current."""
    keys = ["league", "season", "day_num"]

    def totals(games: DataFrame) -> DataFrame:
        return games.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(F.col("w_score").cast("bigint") + F.col("l_score")).alias("points"),
            F.count(F.when(F.col("num_ot") > 0, 1)).alias("overtime_games"))

    return _keep_current(spark, games_path, f"{out_dir}/league_day_totals", keys, totals,
                         f"{out_dir}/_checkpoints/league_day_totals", streams)


def team_features_stream(spark: SparkSession, games_path: str, out_dir: str,
                         on_update: Callable[[list[int]], None] | None = None,
                         streams: Streams | None = None) -> str:
    """Keep win ratio and mean margin per (season, team_id) current from regular games.

    ``on_update`` is called with the seasons that changed after the features
    table is merged (used to refresh the pair features).
    """
    def features(games: DataFrame) -> DataFrame:
        return team_stats.team_season_features(games.where(F.col("game_type") == "regular"))

    return _keep_current(spark, games_path, f"{out_dir}/team_season_features", ["season", "team_id"], features,
                         f"{out_dir}/_checkpoints/team_season_features", streams, on_update)


def streaming_game_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          processing_time: str | None = None) -> DataFrame | Streams:
    """Ingest both report tables as streams into the clean games table.

    The final table equals the batch clean games, however often the stream is
    stopped and restarted. Only where reports of one game arrived at the same
    moment and are read in different batches, the first one read counts.
    """
    base = out_dir or scratch_path(spark, "streaming_game_ingest")
    streams = Streams(processing_time)
    games_path, _ = ingest_stream(spark, report_stream(spark, source_dir), base, streams)
    return streams.result(spark, games_path, game_src.CLEAN_COLUMNS)


def streaming_league_day_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                processing_time: str | None = None) -> DataFrame | Streams:
    """Running totals of games and points per league and game day."""
    base = out_dir or scratch_path(spark, "streaming_league_day_totals")
    streams = Streams(processing_time)
    games_path, _ = ingest_stream(spark, report_stream(spark, source_dir), base, streams)
    table = league_day_totals_stream(spark, games_path, base, streams)
    return streams.result(spark, table, ["league", "season", "day_num", "games", "points", "overtime_games"])


def streaming_team_season_features(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                   processing_time: str | None = None) -> DataFrame | Streams:
    """Team-season features kept current as regular reports stream in."""
    base = out_dir or scratch_path(spark, "streaming_team_season_features")
    streams = Streams(processing_time)
    games_path, _ = ingest_stream(spark, report_stream(spark, source_dir, ("regular",)), base, streams)
    table = team_features_stream(spark, games_path, base, streams=streams)
    return streams.result(spark, table, schemas.TEAM_FEATURES.names)


def streaming_matchup_features(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               processing_time: str | None = None) -> DataFrame | Streams:
    """The forecast pairs' features kept current as regular reports stream in.

    The pairs and seeds are static, so only games of the pairs' seasons are kept.
    The table starts with every pair and null features; a batch renews only the
    pairs of seasons with new games.
    """
    base = out_dir or scratch_path(spark, "streaming_matchup_features")
    streams = Streams(processing_time)
    table = f"{base}/matchup_features"
    pairs = inputs.parsed_matchups(spark, source_dir)
    seeds = seed_src.raw_seeds(spark, source_dir)
    no_features = spark.createDataFrame([], "season int, team_id bigint, win_ratio double, gap_avg double")
    if not path_exists(spark, table):
        write_table(pair_ops.matchup_features(pairs, seeds, no_features, require_features=False), table, ["season"])
    features_table = f"{base}/team_season_features"

    def refresh_pairs(seasons: list[int]) -> None:
        changed = F.col("season").isin(seasons)
        rows = pair_ops.matchup_features(pairs.where(changed), seeds, spark.read.parquet(features_table).where(changed),
                                         require_features=False)
        upsert_by_key(spark, rows, table, ["id"], ["season"])

    games_path, _ = ingest_stream(spark, report_stream(spark, source_dir, ("regular",)), base, streams, _seasons(pairs))
    team_features_stream(spark, games_path, base, refresh_pairs, streams)
    return streams.result(spark, table, pair_ops.MATCHUP_COLUMNS)


def late_report_feed(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     processing_time: str | None = None) -> DataFrame | Streams:
    """Every regular report arriving 72 hours or more after midnight of its game date.

    A stateless stream: each report is joined with the (static, one row per
    season) season calendar and filtered; repeats are kept.
    """
    base = out_dir or scratch_path(spark, "late_report_feed")
    streams = Streams(processing_time)
    calendar = F.broadcast(inputs.seasons(spark, source_dir).select("season", "day_zero"))
    reports = stream_table(spark, source_dir, "regular_games").where(F.col("day_num").isNotNull())
    delay = F.floor((F.unix_micros("received_at") - midnight_micros(F.date_add("day_zero", F.col("day_num"))))
                    / F.lit(MICROS_PER_HOUR)).cast("bigint")
    late = (reports.join(calendar, "season", "inner")
            .select("season", "day_num", "w_team_id", "l_team_id", "received_at",
                    delay.alias("delay_hours"))
            .where(F.col("delay_hours") >= LATE_HOURS))
    streams.start(late.writeStream.format("parquet").option("path", f"{base}/late_reports")
                  .option("checkpointLocation", f"{base}/_checkpoints/late_reports").outputMode("append"))
    return streams.result(spark, f"{base}/late_reports", late.columns)


def weekly_league_results(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          processing_time: str | None = None) -> DataFrame | Streams:
    """Games, mean margin and games against a placeholder opponent per league and
    week of play, in event time.

    Weeks are seven-day windows from the season's day zero. A season with new
    games is counted again, so a report arriving months late still lands in its
    own week.
    """
    base = out_dir or scratch_path(spark, "weekly_league_results")
    streams = Streams(processing_time)
    games_path, _ = ingest_stream(spark, report_stream(spark, source_dir, ("regular",)), base, streams)
    calendar = F.broadcast(inputs.seasons(spark, source_dir).select("season", "day_zero"))
    week = F.floor(F.col("day_num") / 7).cast("int")
    hot = (F.col("w_team_id").isin(*game_src.PLACEHOLDER_TEAM_IDS)
           | F.col("l_team_id").isin(*game_src.PLACEHOLDER_TEAM_IDS))

    def weekly(games: DataFrame) -> DataFrame:
        return (games.join(calendar, "season", "inner")
                .withColumn("week", week)
                .withColumn("week_start", F.date_add("day_zero", F.col("week") * 7))
                .groupBy("league", "season", "week", "week_start")
                .agg(F.count(F.lit(1)).alias("games"),
                     F.avg(F.col("w_score") - F.col("l_score")).alias("mean_margin"),
                     F.count(F.when(hot, 1)).alias("hot_games")))

    table = _keep_current(spark, games_path, f"{base}/weekly_league_results", ["league", "season", "week"], weekly,
                          f"{base}/_checkpoints/weekly_league_results", streams)
    return streams.result(spark, table, ["league", "season", "week", "week_start", "games", "mean_margin",
                                         "hot_games"])


# Reference SQL (DuckDB) for the final tables of the streams, which must equal
# the batch rules once all reports are processed.
LEAGUE_DAY_TOTALS_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS}
SELECT league, season, day_num, count(*) AS games, CAST(sum(w_score + l_score) AS BIGINT) AS points,
       count(*) FILTER (WHERE num_ot > 0) AS overtime_games
FROM clean_games GROUP BY league, season, day_num"""

WEEKLY_LEAGUE_RESULTS_SQL = f"""WITH {game_src.CLEAN_GAMES_STEPS}
SELECT g.league, g.season, CAST(floor(g.day_num / 7) AS INTEGER) AS week,
       s.day_zero + 7 * CAST(floor(g.day_num / 7) AS INTEGER) AS week_start, count(*) AS games,
       avg(g.w_score - g.l_score) AS mean_margin,
       count(*) FILTER (WHERE g.w_team_id IN (1000000000, 3000000000)
                        OR g.l_team_id IN (1000000000, 3000000000)) AS hot_games
FROM clean_games g JOIN seasons s ON s.season = g.season
WHERE g.game_type = 'regular'
GROUP BY ALL"""
