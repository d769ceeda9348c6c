"""Exact nearest neighbours between two sets of feature vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.operators.skew import salted_join
from labelforge.session import checkpoint


def _first_paths(images: DataFrame, k: int) -> DataFrame:
    """The ``k`` first paths of each distinct vector; common vectors are thinned out in parts first."""
    part = Window.partitionBy("x", F.pmod(F.xxhash64("path"), F.lit(64))).orderBy("path")
    thinned = images.withColumn("copy", F.row_number().over(part)).where(F.col("copy") <= k)
    return thinned.withColumn("copy", F.row_number().over(Window.partitionBy("x").orderBy("path"))).where(F.col("copy") <= k)


def closest(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, point and distance of the ``k`` nearest points of every query, and of those as near as the last.

    One matrix product ranks all points; those that rounding could put among the nearest are then
    measured by their differences, so equal vectors are exactly 0 apart.
    """
    lengths = (points**2).sum(axis=1), (queries**2).sum(axis=1)
    rough = lengths[0] - 2 * queries @ points.T + lengths[1][:, None]
    slack = 1e-12 * (lengths[0].max(initial=0) + lengths[1]) * points.shape[1]
    last = np.partition(rough, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
    query, point = np.nonzero(rough <= (last + 2 * slack)[:, None])
    distance = np.sqrt(((queries[query] - points[point]) ** 2).sum(axis=1))
    order = np.lexsort((distance, query))
    query, point, distance = query[order], point[order], distance[order]
    first = np.searchsorted(query, np.arange(len(queries)))
    limit = distance[np.minimum(first + min(k, len(points)) - 1, len(distance) - 1)]
    near = distance <= limit[query]
    return query[near], point[near], distance[near]


def nearest_images(queries: DataFrame, images: DataFrame, k: int = 5, shard_rows: int = 20_000, block_rows: int = 4_000) -> DataFrame:
    """``path, rank, neighbor_path, distance``: the ``k`` nearest ``images`` of every query, both ``path, x``.

    Distance is Euclidean, ties go to the path first in byte order.  Copies share one vector, so
    each distinct vector is compared once, whatever its number of images.  Tasks compare a block of
    distinct queries with a shard of distinct vectors and return the nearest of that shard.
    """
    members = checkpoint(_first_paths(images, k))
    points = members.where("copy = 1").select(F.col("path").alias("point"), "x")
    asked = checkpoint(queries.groupBy("x").agg(F.min("path").alias("query")))
    shards, blocks = max(1, math.ceil(points.count() / shard_rows)), max(1, math.ceil(asked.count() / block_rows))
    every_block, every_shard = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards))
    left = points.select(F.pmod(F.xxhash64("point"), F.lit(shards)).cast("int").alias("shard"), every_block.alias("block"), "point", "x")
    right = asked.select(every_shard.alias("shard"), F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), "query", "x")

    def compare(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not points.num_rows or not queries.num_rows:
            return pa.table({"query": pa.array([], pa.string()), "point": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
        P, Q = (t.column("x").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (points, queries))
        parts = []
        for start in range(0, len(Q), 256):
            query, point, distance = closest(Q[start : start + 256], P, k)
            parts.append(pa.table({"query": queries.column("query").take(pa.array(query + start)), "point": points.column("point").take(pa.array(point)), "distance": distance}))
        return pa.concat_tables(parts)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(compare, "query string, point string, distance double")
    first = members.where("copy = 1").select("x", F.col("path").alias("point"))
    copies = members.join(first, "x").select("point", F.col("path").alias("neighbor_path"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbor_path"))
    ranked = found.join(copies, "point").withColumn("rank", rank).where(F.col("rank") <= k)
    lists = ranked.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor_path", "distance"))).alias("near"))
    per_vector = asked.join(lists, "query").select("x", "near")
    return salted_join(queries.select("path", "x"), per_vector, ["x"]).select("path", F.inline("near"))
