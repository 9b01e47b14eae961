"""Column functions and evaluation helpers on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tipoff.functions import clip01, matchup_part, matchup_parts_ok, seed_number, stretch, win_label
from tipoff.operators.evaluation import equal_width_histogram, stretched


def test_seed_number_parses_digits(spark):
    df = spark.createDataFrame([("W01",), ("Z16b",), (" x08",), ("Y11a",)], "seed string")
    assert [r[0] for r in df.select(seed_number("seed")).collect()] == [1, 16, 8, 11]


def test_seed_without_digits_fails(spark):
    df = spark.createDataFrame([("W",)], "seed string")
    with pytest.raises(Exception, match="no digits"):
        df.select(seed_number("seed")).collect()


def test_matchup_id_parts(spark):
    df = spark.createDataFrame(
        [("2016_1101_1102_x",), ("2016_1101",), ("2016_11a_1102",), ("2023_5_7",)], "id string")
    rows = df.select(matchup_parts_ok("id").alias("ok"), matchup_part("id", 0).alias("s"),
                     matchup_part("id", 1).alias("a"), matchup_part("id", 2).alias("b")).collect()
    assert [tuple(r) for r in rows] == [
        (True, 2016, 1101, 1102), (False, 2016, 1101, None), (False, 2016, None, 1102),
        (True, 2023, 5, 7)]


def test_clip_and_label(spark):
    df = spark.createDataFrame([(-0.2, 3), (0.4, 0), (1.3, -2), (None, None)], "p double, d int")
    rows = df.select(clip01("p"), win_label("d")).collect()
    assert [tuple(r) for r in rows] == [(0.0, 1), (0.4, 0), (1.0, 0), (None, 0)]


def test_stretch_constant_gives_half(spark):
    df = spark.createDataFrame([(0.3,), (0.3,)], "p double")
    assert [r[0] for r in df.select(stretch("p", F.lit(0.3), F.lit(0.3))).collect()] == [0.5, 0.5]


def test_stretch_and_score(spark):
    df = spark.createDataFrame([(1, 0.2, 0), (1, 0.5, 1), (1, 0.8, 1)], "g int, p double, y int")
    q = sorted(r["q"] for r in stretched(df, "p", ["g"]).collect())
    assert q == pytest.approx([0.0, 0.5, 1.0])


def test_histogram_puts_max_in_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.5), (1, 1.0), (2, 0.7), (2, 0.7)], "g int, p double")
    rows = {(r["g"], r["bin"]): r["rows"] for r in equal_width_histogram(df, "p", ["g"], 20).collect()}
    assert len(rows) == 40
    assert rows[(1, 1)] == 1 and rows[(1, 11)] == 1 and rows[(1, 20)] == 1
    assert rows[(2, 1)] == 2 and sum(v for (g, _), v in rows.items() if g == 2) == 2
