"""Exact search for the greatest inner products with one k-d tree per shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelforge.session import checkpoint


class BoxTree:
    """A k-d tree: median splits along the widest side, with the tight bounding box of each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        self.ids, self.vectors = ids, vectors
        self.low, self.high, self.rows, self.children = [], [], [], []
        self._add(np.arange(len(ids)), leaf)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, rows: np.ndarray, leaf: int) -> int:
        node, points = len(self.rows), self.vectors[rows]
        self.low.append(points.min(axis=0))
        self.high.append(points.max(axis=0))
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > leaf:
            side = int(np.argmax(self.high[node] - self.low[node]))
            order = np.argpartition(points[:, side], len(rows) // 2)
            self.rows[node] = None
            self.children[node] = tuple(self._add(half, leaf) for half in np.split(rows[order], [len(rows) // 2]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the greatest inner product that a point in the box can have."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, own: int, k: int, floor: float) -> list[tuple[float, int]]:
        """The ``k`` best as ``(score, -id)``; boxes whose bound is under the k-th best so far stay closed."""
        best: list[tuple[float, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            for i in np.flatnonzero(scores >= floor):
                if self.ids[rows[i]] != own:
                    found = (float(scores[i]), -int(self.ids[rows[i]]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def greatest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 20_000, block_rows: int = 4_000
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` other rows with the greatest inner product.

    Ties go to the smaller id.  The rows are dealt over shards of about ``shard_rows``; a task
    builds the tree of one shard and sends a block of queries through it, best box first.  Each
    query first searches the shard it lives in; its k-th score there goes along to all other
    shards, which open only boxes that can reach it.  The work is that of queries times rows at
    worst, in blocks of bounded size.

    Rows whose id or vector is null, whose vector is empty or holds a null, NaN or infinite
    component, or has another length than the query's take no part.  Repeated rows count one by
    one, though a row never finds a row of its own id.  Components must be exact in doubles.
    """
    values = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & (F.size(values) > 0)
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    count = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(count[0] / shard_rows)), max(1, math.ceil(count[1] / block_rows))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    points = rows.select(home.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
    queries = checkpoint(rows.where("asks").select("id", "vector", home.alias("home"), block.alias("block")).distinct())

    def visit(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        asked = _by_length(right)
        for length, (ids, data, _) in _by_length(left).items():
            if length in asked:
                tree = BoxTree(ids, data)
                order = asked[length][2]
                floors = right.column("floor").to_numpy()[order]
                bounds = tree.bounds(asked[length][1])
                for own, query, bound, floor in zip(asked[length][0], asked[length][1], bounds, floors):
                    found += [(own, -other, score) for score, other in tree.search(query, bound, own, k, floor)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    def search(asking: DataFrame) -> DataFrame:
        return points.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(visit, "query_id long, id long, score double")

    first = checkpoint(search(queries.select(F.col("home").alias("shard"), "block", "id", "vector", F.lit(float("-inf")).alias("floor"))))
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("floor"))
    elsewhere = queries.join(floors, "id", "left").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "home", "block", "id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")
    )
    rest = search(elsewhere.where("shard != home").select("shard", "block", "id", "vector", "floor"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return first.union(rest).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, ...]]:
    """Ids, matrix and row numbers of the vectors of each length."""
    lists = table.column("vector").combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
    groups = {}
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        groups[int(size)] = (table.column("id").to_numpy()[rows], lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), int(size)), rows)
    return groups
