"""Comparing runs on the images that both scored."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def sign_test(n: int, least: int) -> float:
    """``min(1, 2 · Σ C(n, i) / 2^n)`` over ``i`` from 0 to ``least``, for any ``n``.

    The greatest term is taken from logarithms; the others follow from it, each smaller than the
    last, until they no longer count.
    """
    if 2 * least >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(least + 1) - math.lgamma(n - least + 1) - n * math.log(2)) if n > 1000 else math.comb(n, least) / 2**n
    total, i = 0.0, least
    while i >= 0 and term > total * 1e-17:
        total += term
        term *= i / (n - i + 1)
        i -= 1
    return min(1.0, 2 * total)


@F.pandas_udf(DoubleType())
def _sign_tests(n: pd.Series, least: pd.Series) -> pd.Series:
    return pd.Series([sign_test(int(a), int(b)) for a, b in zip(n, least)], dtype=float)


def compare_pairs(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per pair of runs with equal classes that scored an image in common.

    ``scored`` has ``run_id, sample_path, correct``.  A run is right on an image if all its rows
    there are.  Images on which the same runs did equally well form one pattern, so pairs are made
    from patterns with their number of images, not from images.
    """
    families = runs.groupBy("class_names").agg(F.min("run_id").alias("family"))
    of_run = runs.join(families, "class_names").select("run_id", "family")
    per_image = scored.groupBy("run_id", "sample_path").agg(F.min("correct").alias("right")).join(of_run, "run_id")
    patterns = per_image.groupBy("family", "sample_path").agg(F.array_sort(F.collect_list(F.struct("run_id", "right"))).alias("runs"))
    patterns = patterns.groupBy("runs").agg(F.count("*").alias("n")).where(F.size("runs") > 1)
    first = patterns.select("n", "runs", F.posexplode("runs").alias("at", "a"))
    pairs = first.select("n", "a", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("b"))

    def images(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    a, b = F.col("a.right"), F.col("b.right")
    counts = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("num_images"), images(a & b).alias("both_right"), images(a & ~b).alias("only_a_right"), images(~a & b).alias("only_b_right"), images(~a & ~b).alias("both_wrong")
    )
    return counts.withColumn("p_value", _sign_tests(F.col("only_a_right") + F.col("only_b_right"), F.least("only_a_right", "only_b_right")))
