"""The sliced row numbers and prefix sums equal the single-partition window results."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from labelforge.operators.ordinal import prefix_sums, row_number


def test_row_number_matches_window(spark):
    rng = random.Random(1)
    # one hot group holds most rows, as a skewed key would
    rows = [(rng.choice(["hot"] * 8 + ["a", "b"]), rng.random(), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, x double, id long").repartition(7)
    got = row_number(df, [F.col("x").desc(), "id"], group=["g"], name="rn", num_slices=6)
    w = Window.partitionBy("g").orderBy(F.col("x").desc(), "id")
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_global_row_number(spark):
    df = spark.range(500).withColumn("k", (F.col("id") * 7919) % 500)
    got = row_number(df, ["k"], name="rn", num_slices=5)
    assert sorted((r["k"], r["rn"]) for r in got.collect()) == [(k, k + 1) for k in range(500)]


def test_prefix_sums_match_window(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["x", "y"]), i, float(rng.randrange(5))) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, o long, v double")
    got = prefix_sums(df, ["v"], ["o"], group=["g"], num_slices=4)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("v_before", F.coalesce(F.sum("v").over(w), F.lit(0.0)))
    assert sorted(got.select("g", "o", "v_before").collect()) == sorted(want.select("g", "o", "v_before").collect())
