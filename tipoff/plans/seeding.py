"""Seeds before they are released: who will likely be seeded, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tipoff.functions import league_code
from tipoff.operators.folds import Fold, FeatureRange
from tipoff.operators.models import fit_logistic
from tipoff.plans import inputs
from tipoff.session import cut_lineage
from tipoff.sources.seeds import raw_seeds

SEED_FEATURES = ("win_ratio", "gap_avg")

# Seed numbers that a league's seeded teams share out.
SEED_LINES = 16

# Steps of probability in which teams are ranked apart from each other.
_STEPS = 10_000


def _seeded_model(rows: DataFrame, season: int):
    """The chance to be seeded, learnt from the seasons before ``season``."""
    past = rows.where(F.col("season") < season)
    ends = past.agg(F.count("*").alias("n"), *(end(f).alias(f"{end.__name__}_{f}") for f in SEED_FEATURES
                                               for end in (F.min, F.max))).first()
    if not ends["n"]:
        raise ValueError(f"no seeded season before {season} to learn from")
    ranges = {f: FeatureRange(ends[f"min_{f}"], ends[f"max_{f}"]) for f in SEED_FEATURES}
    return fit_logistic(rows, Fold(season, ends["n"], 0, 0.0, ranges), SEED_FEATURES, label="seeded")


def _ranked(teams: DataFrame) -> DataFrame:
    """Adds ``rank`` within the league: likeliest to be seeded first, then by smaller id.

    Teams are ranked within small steps of probability, and each step starts where
    the one above it ends, so no task ranks a whole league.
    """
    step = F.floor((1 - F.col("seeded_prob")) * _STEPS)
    teams = teams.withColumn("step", step)
    above = Window.partitionBy("league").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = teams.groupBy("league", "step").count().select(
        "league", "step", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("start"))
    within = Window.partitionBy("league", "step").orderBy(F.desc("seeded_prob"), "team_id")
    return (teams.withColumn("place", F.row_number().over(within)).join(starts, ["league", "step"])
            .withColumn("rank", F.col("start") + F.col("place")))


def seed_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's chance of being seeded in the latest season, and the seed it would likely get.

    A league seeds as many teams as in the latest season with seeds before it.
    """
    features = cut_lineage(inputs.team_features(spark, source_dir), "team-features", ["season"])
    season = features.agg(F.max("season")).first()[0]
    seeds = raw_seeds(spark, source_dir).where(F.col("season") < F.lit(season)).select("season", "team_id").distinct()
    rows = (features.join(seeds.select("season").distinct(), "season", "left_semi")
            .join(seeds.withColumn("listed", F.lit(1)), ["season", "team_id"], "left")
            .withColumn("seeded", F.coalesce("listed", F.lit(0))))
    model = _seeded_model(cut_lineage(rows, "seeded-teams"), season)
    leagues = inputs.teams(spark, source_dir).select("team_id", league_code("league").alias("league"))
    teams = (features.where(F.col("season") == season).join(leagues, "team_id")
             .select("season", "team_id", "league", model.prediction().alias("seeded_prob")))
    last = seeds.agg(F.max("season").alias("season"))
    places = seeds.join(last, "season").join(leagues, "team_id").groupBy("league").agg(F.count("*").alias("places"))
    line = 1 + F.floor(SEED_LINES * (F.col("rank") - 1) / F.col("places"))
    return _ranked(cut_lineage(teams, "seed-chances")).join(places, "league", "left").select(
        "season", "team_id", "league", "seeded_prob",
        F.when(F.col("rank") <= F.col("places"), line).cast("int").alias("projected_seed"))
