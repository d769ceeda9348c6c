"""Exact row numbers without funnelling a group through one task.

``row_number() over (partition by g order by k)`` sends every row of a group to one task, and
a hot group (one run or one folder can hold a third of all rows) then serialises the job.
:func:`row_number` gives the same numbers in three steps that all stay parallel:

1. range-partition on ``(g, k)`` so each partition holds a contiguous, sorted slice of the
   order, and tag each row with its partition and its position inside it;
2. count rows per ``(g, partition)`` and prefix-sum those counts per group to get each
   slice's starting offset.  Each partition covers one contiguous range of ``(g, k)``, so
   this table has at most groups + partitions rows, whatever the number of rows;
3. join the offsets back (broadcast when there are no groups, so one per slice) and add the position within the slice.

The tagged rows are persisted between steps 1 and 3 so both read the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__slice"
_POS = "__pos"


def row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "row_number",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group`` by ``order``.

    ``order`` must break ties (end it with a unique key) for the numbers to be repeatable.
    Without groups the offsets table has one row per slice and is broadcast; with groups the
    planner chooses how to join it.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    group_cols = [F.col(g) for g in group]
    keys = [*group_cols, *order_cols]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    slices = tagged.groupBy(*group, _PART).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    w = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    if not group:
        offsets = F.broadcast(offsets)
    out = tagged.join(offsets, [*group, _PART]).withColumn(
        name, (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).cast("long")
    )
    return out.drop(_PART, _POS, "__offset", "__first")


def prefix_sums(
    df: DataFrame,
    values: Sequence[str],
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    suffix: str = "_before",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over the rows strictly before each row.

    Same slicing as :func:`row_number`: per-slice totals are prefix-summed on a table of
    groups × slices rows, and only the sum inside a slice is a window, over a bounded slice.
    ``order`` should be unique within a group (aggregate ties first).
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [*[F.col(g) for g in group], *order_cols]
    tagged = df.repartitionByRange(n, *keys).withColumn(_PART, F.spark_partition_id()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    totals = tagged.groupBy(*group, _PART).agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    w = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, _PART, *[F.coalesce(F.sum(f"__t_{v}").over(w), F.lit(0)).alias(f"__o_{v}") for v in values]
    )
    if not group:
        offsets = F.broadcast(offsets)
    inner = Window.partitionBy(*group, _PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, [*group, _PART])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"__o_{v}") + F.coalesce(F.sum(v).over(inner), F.lit(0)))
    return out.drop(_PART, *[f"__o_{v}" for v in values])
