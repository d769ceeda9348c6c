"""Exact order statistics of huge groups without sorting them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of one narrowing step, and how many rows are few enough to be looked at one by one.
BINS = 4096
FEW = 1000


def smallest(rows: DataFrame, ranks: Mapping[str, Sequence[int]], bits: int = 52) -> dict[tuple[str, int], tuple[int, str]]:
    """``{(group, k): (hash, key)}``: the k-th smallest row of each group, for each wanted rank from 1.

    ``rows`` has ``group, hash, key``; rows are ordered by their ``hash`` of ``bits`` bits, then by
    ``key``.  Each pass counts the rows of the ranges still in question in equal bins and goes on
    with the bin that holds the rank, so only counts reach the driver, and at last a few rows.
    Rows that share hash and key count together.  Ranks beyond a group's size have no entry.
    """
    spark = rows.sparkSession
    # Where each rank lies: the range of hashes from ``low`` on, and the rank within it.
    open_ranks = {(group, k): (0, 1 << bits, k) for group, wanted in ranks.items() for k in wanted if k > 0}
    ready: dict[tuple[str, int], tuple[int, int, int]] = {}

    def within(ranges: dict) -> DataFrame:
        table = spark.createDataFrame([(g, k, low, width) for (g, k), (low, width, _) in ranges.items()], "group string, k long, low long, width long")
        return rows.join(F.broadcast(table), "group").where("hash >= low and hash < low + width")

    while open_ranks:
        step = F.greatest(F.expr(f"width div {BINS}"), F.lit(1))
        counts = within(open_ranks).withColumn("step", step).groupBy("group", "k", "step", F.expr("(hash - low) div step").alias("bin")).agg(F.count("*").alias("n"))
        found: dict[tuple[str, int], list] = {}
        for r in counts.collect():
            found.setdefault((r["group"], r["k"]), []).append((r["bin"], r["step"], r["n"]))
        still = {}
        for rank, (low, _, left) in open_ranks.items():
            for place, width, n in sorted(found.get(rank, [])):
                if left <= n:
                    into = ready if n <= FEW or width == 1 else still
                    into[rank] = (low + place * width, width, left)
                    break
                left -= n
        open_ranks = still
    if not ready:
        return {}
    last: dict[tuple[str, int], list] = {}
    for r in within(ready).groupBy("group", "k", "hash", "key").agg(F.count("*").alias("n")).collect():
        last.setdefault((r["group"], r["k"]), []).append((r["hash"], r["key"], r["n"]))
    out = {}
    for rank, (_, _, left) in ready.items():
        for value, key, n in sorted(last[rank]):
            if left <= n:
                out[rank] = (value, key)
                break
            left -= n
    return out
