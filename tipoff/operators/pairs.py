"""Pairwise rows: tournament games seen from both sides, and pairs to forecast.

All lookups are left equi-joins on (season, team_id) against per-team-season
tables, one join per side. The lookup tables have one row per team-season,
far smaller than the game tables, so Spark's size-checked broadcast (and AQE
at run time) can pick a broadcast hash join; beyond the threshold the same
plan runs as a sort-merge join with no change in results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions import require_not_null, seed_number, win_label
from tipoff.functions.columns import DEFAULT_SEED_CODE

# Model inputs, in the order the models see them.
FEATURES = (
    "seed_a", "seed_b", "win_ratio_a", "gap_avg_a", "win_ratio_b", "gap_avg_b",
    "seed_diff", "win_ratio_diff", "gap_avg_diff",
)

# The three A-minus-B differences alone.
DIFF_FEATURES = ("seed_diff", "win_ratio_diff", "gap_avg_diff")

# Per-side team attributes and the differences built from them.
SIDE_ATTRIBUTES = ("seed", "win_ratio", "gap_avg")

# First tournament season used for training.
FIRST_TRAINING_SEASON = 2016

TRAINING_COLUMNS = [
    "season", "day_num", "team_a", "team_b", "seed_a", "seed_b", "win_ratio_a", "gap_avg_a",
    "win_ratio_b", "gap_avg_b", "seed_diff", "win_ratio_diff", "gap_avg_diff",
    "score_a", "score_b", "score_diff", "win_a",
]

MATCHUP_COLUMNS = [
    "id", "season", "team_a", "team_b", "seed_a", "seed_b", "win_ratio_a", "gap_avg_a",
    "win_ratio_b", "gap_avg_b", "seed_diff", "win_ratio_diff", "gap_avg_diff",
]


def attach_side(df: DataFrame, lookup: DataFrame, team_col: str, suffix: str) -> DataFrame:
    """Left-join ``lookup`` (season, team_id, attrs...) on (season, ``team_col``),
    renaming each attribute ``attr`` to ``attr_<suffix>``."""
    attrs = [c for c in lookup.columns if c not in ("season", "team_id")]
    side = lookup.select(
        F.col("season"), F.col("team_id").alias(team_col),
        *[F.col(a).alias(f"{a}_{suffix}") for a in attrs],
    )
    return df.join(side, ["season", team_col], "left")


def seed_lookup(seeds: DataFrame) -> DataFrame:
    """(season, team_id, seed code) from raw seeds rows."""
    return seeds.select("season", "team_id", F.col("seed").alias("seed_code"))


def tourney_lookup(seeds: DataFrame, features: DataFrame) -> DataFrame:
    """Seeded team-seasons with their features (null when the team has none).

    Only seeded teams play in a tournament, so this is the whole lookup the
    training set needs, and it stays as small as the seeds table.
    """
    return seed_lookup(seeds).join(features, ["season", "team_id"], "left")


def with_differences(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{a}_diff": F.col(f"{a}_a") - F.col(f"{a}_b") for a in SIDE_ATTRIBUTES})


def mirror_games(games: DataFrame, paired: list[str]) -> DataFrame:
    """Two rows per game: A the winner and B the loser, then swapped.

    ``paired`` names per-side attributes present as ``<name>_w`` and
    ``<name>_l``; they become ``<name>_a`` and ``<name>_b``. Team ids and
    scores are always paired. A generator, so no shuffle.
    """
    def side(a: str, b: str):
        fields = [
            F.col(f"{a}_team_id").alias("team_a"), F.col(f"{b}_team_id").alias("team_b"),
            F.col(f"{a}_score").alias("score_a"), F.col(f"{b}_score").alias("score_b"),
        ]
        fields += [F.col(f"{p}_{a}").alias(f"{p}_a") for p in paired]
        fields += [F.col(f"{p}_{b}").alias(f"{p}_b") for p in paired]
        return F.struct(*fields)

    return games.select("season", "day_num", F.inline(F.array(side("w", "l"), side("l", "w"))))


def tourney_training_set(tourney_games: DataFrame, seeds: DataFrame, features: DataFrame,
                         first_season: int = FIRST_TRAINING_SEASON) -> DataFrame:
    """Labelled tournament games from ``first_season`` on, each seen from both sides.

    ``tourney_games`` are distinct tournament games; ``seeds`` raw seeds rows;
    ``features`` team-season features. A side with no seed fails the job.
    """
    games = tourney_games.where(F.col("season") >= first_season).select(
        "season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score")
    lookup = tourney_lookup(seeds.where(F.col("season") >= first_season), features)
    wide = attach_side(attach_side(games, lookup, "w_team_id", "w"), lookup, "l_team_id", "l")
    wide = wide.withColumns({
        "seed_w": seed_number("seed_code_w", "seed of a tournament side"),
        "seed_l": seed_number("seed_code_l", "seed of a tournament side"),
    })
    pairs = mirror_games(wide, ["seed", "win_ratio", "gap_avg"])
    return (
        with_differences(pairs)
        .withColumn("score_diff", F.col("score_a") - F.col("score_b"))
        .withColumn("win_a", win_label("score_diff"))
        .select(*TRAINING_COLUMNS)
    )


def with_seed_numbers(matchups: DataFrame, seeds: DataFrame,
                      default_seed_code: str = DEFAULT_SEED_CODE) -> DataFrame:
    """``matchups`` with each side's seed number; an unseeded team gets ``default_seed_code``."""
    seeded = seed_lookup(seeds)
    df = attach_side(attach_side(matchups, seeded, "team_a", "a"), seeded, "team_b", "b")
    return df.withColumns({
        f"seed_{side}": seed_number(F.coalesce(f"seed_code_{side}", F.lit(default_seed_code)))
        for side in ("a", "b")}).drop("seed_code_a", "seed_code_b")


def matchup_features(matchups: DataFrame, seeds: DataFrame, features: DataFrame,
                     default_seed_code: str = DEFAULT_SEED_CODE,
                     require_features: bool = True) -> DataFrame:
    """The nine model inputs for each parsed pair (id, season, team_a, team_b).

    An unseeded team gets ``default_seed_code``. With ``require_features`` a
    team with no features for the season fails the job; otherwise its
    features stay null.
    """
    df = with_seed_numbers(matchups, seeds, default_seed_code)
    df = attach_side(df, features, "team_a", "a")
    df = attach_side(df, features, "team_b", "b")
    if require_features:
        msg = "a matchup team has no regular games that season"
        df = df.withColumns({c: require_not_null(c, msg) for c in
                             ("win_ratio_a", "gap_avg_a", "win_ratio_b", "gap_avg_b")})
    return with_differences(df).select(*MATCHUP_COLUMNS)
