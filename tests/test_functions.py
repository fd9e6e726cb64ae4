"""Column helpers: exact rounding, season parsing, tokens, name patterns."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from crease.functions import (
    MISSING_TOKENS, exact_mean, like_to_regex, match_phase, missing_to_null, parse_season, ratio,
)
from crease.operators.quality import normal_name


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    pairs = spark.range(0, 401 * 200).select((F.col("id") / 200).cast("long").alias("id"),
                                             (F.col("id") % 200 + 1).alias("d"))
    got = pairs.select("id", "d", ratio(F.col("id"), F.col("d"), 2).cast("string").alias("r"))
    bad = []
    for row in got.collect():
        want = (Decimal(row["id"]) / Decimal(row["d"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if Decimal(row["r"]) != want:
            bad.append((row["id"], row["d"], row["r"], want))
    assert bad == []


def test_ratio_edge_values(spark):
    row = spark.range(1).select(
        ratio(F.lit(201), F.lit(200), 2).alias("a"),
        ratio(F.lit(1), F.lit(0), 2).alias("zero"),
        ratio(F.lit(-5), F.lit(2), 0).alias("neg"),
        ratio(F.lit(None).cast("long"), F.lit(3), 1).alias("null"),
        ratio(F.lit(5), F.lit(6), 1).alias("overs")).collect()[0]
    assert row["a"] == Decimal("1.01")
    assert row["zero"] is None
    assert row["neg"] == Decimal("-3")
    assert row["null"] is None
    assert row["overs"] == Decimal("0.8")


def test_exact_mean_of_rounded_rates(spark):
    df = spark.createDataFrame([(Decimal("12.35"),), (Decimal("12.34"),), (None,)], "v decimal(10,2)")
    assert df.agg(exact_mean(F.col("v"), 2, value_scale=2)).collect()[0][0] == Decimal("12.35")
    ints = spark.createDataFrame([(145,), (146,)], "v long")
    assert ints.agg(exact_mean(F.col("v"), 1)).collect()[0][0] == Decimal("145.5")


def test_season_labels(spark):
    df = spark.createDataFrame([("2009",), ("2009/10",), (" 2007/08 ",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_season(F.col("s"))).collect()] == [2009, 2009, 2007, None]


def test_missing_tokens_become_null_exactly(spark):
    values = MISSING_TOKENS + ["NA ", "na", "Ada"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(missing_to_null("v")).collect()]
    assert out == [None] * len(MISSING_TOKENS) + ["NA ", "na", "Ada"]
    out_col = [r[0] for r in df.select(missing_to_null(F.col("v"))).collect()]
    assert out_col == out


def test_phase_boundaries(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (14,), (15,), (25,)], "o smallint")
    assert [r[0] for r in df.select(match_phase(F.col("o"))).collect()] == \
        ["Powerplay", "Powerplay", "Middle", "Middle", "Death", "Death"]


def test_like_pattern_treats_other_characters_literally(spark):
    names = ["A.B (C)", "AXB (C)", "a\\b", "Zed", "ZED", "Ze"]
    df = spark.createDataFrame([(n,) for n in names], "n string")

    def matching(pattern):
        return sorted(r[0] for r in df.where(F.col("n").rlike(like_to_regex(pattern))).collect())

    assert matching("a.b (c)") == ["A.B (C)"]
    assert matching("a_b (c)") == ["A.B (C)", "AXB (C)"]
    assert matching("A\\B") == ["a\\b"]
    assert matching("ze_") == ["ZED", "Zed"]
    assert matching("%E") == ["Ze"]
    assert matching("%") == sorted(names)


def test_normal_names_fold_case_and_white_space(spark):
    df = spark.createDataFrame([("  Ada  Lee",), ("ADA LEE ",), ("ada\tlee",), ("Bo",)], "n string")
    assert [r[0] for r in df.select(normal_name(F.col("n"))).collect()] == \
        ["ada lee", "ada lee", "ada lee", "bo"]
