"""Walk-forward folds and per-fold min-max scaling.

Fold ``s`` trains on rows of seasons before ``s`` and validates on season
``s``; every season but the smallest is a fold. The number of folds is
bounded by the number of seasons, so the fold list, per-fold ranges and
per-fold model weights are small tables of known size. Only those ever
reach the driver; the rows themselves never do.

Ranges are found with one pass over the rows: a per-season aggregate first
(one row per season), then the per-season partials are combined for each
fold, so no row is copied once per fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.operators.pairs import FEATURES


@dataclass(frozen=True)
class FeatureRange:
    lo: float | None
    hi: float | None


@dataclass(frozen=True)
class Fold:
    """One fold: its season, training size, label spread and feature ranges."""

    season: int
    n_train: int
    n_val: int
    label_std: float
    ranges: dict[str, FeatureRange]


def seasons_present(rows: DataFrame) -> list[int]:
    """Distinct seasons of ``rows``, ascending (one small aggregate)."""
    return sorted(r[0] for r in rows.select("season").distinct().collect())


def fold_seasons(rows: DataFrame) -> list[int]:
    """Every season present except the smallest; fails with fewer than two."""
    seasons = seasons_present(rows)
    if len(seasons) < 2:
        raise ValueError(f"walk-forward folds need at least two seasons, found {seasons}")
    return seasons[1:]


def season_partials(rows: DataFrame, features: tuple[str, ...] = FEATURES,
                    label: str = "score_diff") -> DataFrame:
    """One row per season: row count, label moments and each feature's min and max."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(label).cast("double")).alias("label_mean"),
        (F.coalesce(F.var_pop(F.col(label).cast("double")), F.lit(0.0))
         * F.count(F.lit(1))).alias("label_m2"),
    ]
    for f in features:
        aggs += [F.min(F.col(f).cast("double")).alias(f"lo_{f}"),
                 F.max(F.col(f).cast("double")).alias(f"hi_{f}")]
    return rows.groupBy("season").agg(*aggs)


def compute_folds(rows: DataFrame, features: tuple[str, ...] = FEATURES,
                  label: str = "score_diff") -> list[Fold]:
    """The folds of ``rows`` with training ranges, sizes and label spread.

    Reads one aggregate row per season, then combines the seasons below each
    fold. Label moments are merged with the parallel variance formula, so the
    spread is as exact as a single pass over the fold's rows.
    """
    parts = sorted(season_partials(rows, features, label).collect(), key=lambda r: r["season"])
    if len(parts) < 2:
        raise ValueError(
            f"walk-forward folds need at least two seasons, found {[p['season'] for p in parts]}")
    folds = []
    for k in range(1, len(parts)):
        train = parts[:k]
        n = sum(p["n"] for p in train)
        mean = sum(p["n"] * p["label_mean"] for p in train) / n
        m2 = sum(p["label_m2"] + p["n"] * (p["label_mean"] - mean) ** 2 for p in train)
        ranges = {}
        for f in features:
            los = [p[f"lo_{f}"] for p in train if p[f"lo_{f}"] is not None]
            his = [p[f"hi_{f}"] for p in train if p[f"hi_{f}"] is not None]
            ranges[f] = FeatureRange(min(los) if los else None, max(his) if his else None)
        folds.append(Fold(parts[k]["season"], n, parts[k]["n"], (m2 / n) ** 0.5, ranges))
    return folds


def scaled(c: str, rng: FeatureRange) -> Column:
    """``(x - lo) / (hi - lo)`` with the fold's training range; 0 when ``hi = lo``;
    null stays null; never clipped."""
    x = F.col(c).cast("double")
    if rng.lo is None or rng.hi is None:
        return F.lit(None).cast("double")
    if rng.hi > rng.lo:
        return (x - F.lit(rng.lo)) / F.lit(rng.hi - rng.lo)
    return F.when(x.isNotNull(), F.lit(0.0))


def scale_rows(rows: DataFrame, fold: Fold, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """``rows`` with each feature replaced by its value scaled for ``fold``."""
    return rows.withColumns({f: scaled(f, fold.ranges[f]) for f in features})


def train_rows(rows: DataFrame, fold: Fold) -> DataFrame:
    return rows.where(F.col("season") < fold.season)


def validation_rows(rows: DataFrame, fold: Fold) -> DataFrame:
    return rows.where(F.col("season") == fold.season)


def fold_table(rows: DataFrame, folds: list[Fold]) -> DataFrame:
    """One row per fold: its season and the seasons it trains on, with row counts."""
    seasons = seasons_present(rows)
    data = []
    for fold in folds:
        below = [s for s in seasons if s < fold.season]
        data.append((fold.season, below[0], below[-1], len(below), fold.n_train, fold.n_val))
    return rows.sparkSession.createDataFrame(
        data,
        "fold_season int, first_train_season int, last_train_season int, "
        "train_seasons bigint, n_train bigint, n_val bigint",
    )


def ranges_table(rows: DataFrame, folds: list[Fold], features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per (fold_season, feature): training lo, hi, n and label spread."""
    data = [
        (fold.season, f, fold.ranges[f].lo, fold.ranges[f].hi, fold.n_train, fold.label_std)
        for fold in folds for f in features
    ]
    return rows.sparkSession.createDataFrame(
        data, "fold_season int, feature string, lo double, hi double, n bigint, label_std double")


def scaled_fold_rows(rows: DataFrame, folds: list[Fold], features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Every fold's training rows (role 'train') and validation rows (role 'val'),
    features scaled by that fold's training range.

    Each row is expanded once per fold it belongs to with a generator over the
    (small, fixed) fold list, so there is no join; the scaling constants are
    literals chosen by fold.
    """
    pairs = F.array(*[
        F.struct(F.lit(f.season).alias("fold_season"),
                 F.when(F.col("season") < f.season, F.lit("train"))
                 .when(F.col("season") == f.season, F.lit("val")).alias("role"))
        for f in folds
    ])
    expanded = rows.select("*", F.inline(pairs)).where(F.col("role").isNotNull())

    def by_fold(feature: str) -> Column:
        expr = None
        for f in folds:
            branch = scaled(feature, f.ranges[feature])
            expr = (F.when(F.col("fold_season") == f.season, branch) if expr is None
                    else expr.when(F.col("fold_season") == f.season, branch))
        return expr

    return expanded.withColumns({feat: by_fold(feat) for feat in features})
