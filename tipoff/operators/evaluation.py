"""Scoring and diagnostics of predictions, per group (usually per fold).

Per-group statistics (min, max, counts) are small aggregates: one row per
group, whose number is bounded by the number of folds. They are joined back
with an explicit broadcast of that bounded table instead of a window, which
would pull every row of a fold into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions import clip01, stretch


def group_ranges(df: DataFrame, value: str, groups: list[str], prefix: str = "") -> DataFrame:
    """One row per group: min and max of ``value`` as ``<prefix>lo`` and ``<prefix>hi``."""
    return df.groupBy(*groups).agg(
        F.min(value).alias(f"{prefix}lo"), F.max(value).alias(f"{prefix}hi"))


def with_group_range(df: DataFrame, value: str, groups: list[str], prefix: str = "",
                     ranges: DataFrame | None = None) -> DataFrame:
    """Add ``<prefix>lo`` and ``<prefix>hi``: min and max of ``value`` within each group."""
    if ranges is None:
        ranges = group_ranges(df, value, groups, prefix)
    return df.join(ranges, groups, "inner")


def stretched(df: DataFrame, value: str, groups: list[str], out: str = "q",
              clip: bool = True) -> DataFrame:
    """Add ``out``: ``value`` stretched to [0, 1] by its own min and max per group
    (0.5 when they are equal), then clipped."""
    ranged = with_group_range(df, value, groups, prefix="_s_")
    q = stretch(value, "_s_lo", "_s_hi")
    return ranged.withColumn(out, clip01(q) if clip else q).drop("_s_lo", "_s_hi")


def brier_scores(df: DataFrame, groups: list[str], label: str = "win_a", stretched_col: str = "q",
                 raw_col: str | None = "p") -> DataFrame:
    """Per group: row count, ``score`` (mean squared error of the stretched
    prediction) and, if ``raw_col`` is given, ``brier_raw`` of the raw one."""
    aggs = [F.count(F.lit(1)).alias("n_val"),
            F.avg(F.pow(F.col(label) - F.col(stretched_col), 2)).alias("score")]
    if raw_col:
        aggs.append(F.avg(F.pow(F.col(label) - F.col(raw_col), 2)).alias("brier_raw"))
    return df.groupBy(*groups).agg(*aggs)


def equal_width_histogram(df: DataFrame, value: str, groups: list[str], bins: int = 20) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins between each group's own
    min and max. The maximum goes to the last bin; when min = max every row is in
    bin 1. Every bin of every group is returned, empty ones with 0 rows."""
    if not groups:
        whole = equal_width_histogram(df.withColumn("_all", F.lit(0)), value, ["_all"], bins)
        return whole.drop("_all")
    present = df.where(F.col(value).isNotNull())
    # one row per group, used both to bin the rows and to list every bin's edges
    ranges = group_ranges(present, value, groups)
    ranged = with_group_range(present, value, groups, ranges=ranges)
    width = (F.col("hi") - F.col("lo")) / bins
    bin_no = (
        F.when(F.col("hi") <= F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col(value) - F.col("lo")) / width).cast("int") + 1,
                           F.lit(bins)))
    )
    counts = ranged.groupBy(*groups, bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = ranges.select(*groups, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    return (
        edges.join(counts, [*groups, "bin"], "left")
        .select(
            *groups, "bin",
            (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
            (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def calibration(df: DataFrame, prob: str = "p", label: str = "win_a",
                groups: list[str] | None = None) -> DataFrame:
    """Per group and probability decile: rows, mean prediction, observed win rate, gap."""
    groups = groups or []
    decile = F.least(F.floor(F.col(prob) * 10).cast("int"), F.lit(9))
    return (
        df.groupBy(*groups, decile.alias("decile"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(prob).alias("mean_pred"),
             F.avg(F.col(label).cast("double")).alias("win_rate"))
        .withColumn("gap", F.col("win_rate") - F.col("mean_pred"))
    )
