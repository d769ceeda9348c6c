"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.session import checkpoint


#: So many edges are worth a task of their own.  Spark's driver remembers every task of a session.
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of an edge; the component is its least node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each hangs the
    neighbours of a node on the least of them, so the graph turns into one star per component
    in about log-many rounds.  A step takes a minimum per node, which Spark combines before the
    shuffle, and a join; no neighbour list is ever gathered.  Null ends and loops are ignored.

    Every round reads the edges several times, so these are held in as many partitions as their
    number is worth.
    """

    def measured(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    stars = checkpoint(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before, now = None, measured(stars)
    while now != before:
        before, tasks = now, 1 + now[0] // EDGES_PER_TASK
        ends = stars.coalesce(tasks).select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))))
        least = ends.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
        large = ends.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        hung = F.inline(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low"))))
        stars = checkpoint(large.join(roots, "high").select(hung).where("high > low").distinct().coalesce(tasks))
        now = measured(stars)
    leaves = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(stars.select("low", "low").distinct())
