"""Exchange numpy columns between tasks as rows of blocks.

Entries such as "this phrase starts there" are numerous and tiny.  A task packs all its entries
of one bucket into one row of arrays, Spark shuffles those rows by bucket, and the receiving
task joins the arrays again.  The cost per entry is that of its bytes, not of a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ENTRIES = "bucket int, value array<bigint>, doc array<bigint>, position array<int>"


def bucket_count(spark: SparkSession) -> int:
    """One bucket for each shuffle partition: a task sends each other task one row."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def scatter(by: np.ndarray, value: np.ndarray, doc: np.ndarray, position: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of blocks: entries with equal ``by`` go to the same bucket."""
    if not len(by):
        return
    bucket = ((by.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    used = np.flatnonzero(counts)
    offsets = np.concatenate([[0], np.cumsum(counts[used])])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), lists(value[order].view(np.int64), offsets), lists(doc[order].view(np.int64), offsets), lists(position[order].astype(np.int32), offsets)],
        ["bucket", "value", "doc", "position"],
    )


def gather(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a partition: value, doc, position."""
    parts = [[b.column(c).flatten().to_numpy() for c in ("value", "doc", "position")] for b in batches]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    return tuple(np.concatenate(column) for column in zip(*parts))


def repeated_positions(entries: DataFrame, buckets: int) -> DataFrame:
    """``doc, positions``: where each document has a value that occurs at two or more places."""

    def recurring(batches):
        value, doc, position = gather(batches)
        order = np.argsort(value, kind="stable")
        same = np.diff(value[order]) == 0
        kept = order[np.append(same, False) | np.insert(same, 0, False)] if len(value) else order
        yield from scatter(doc[kept], value[kept], doc[kept], position[kept], buckets)

    def by_document(batches):
        _, doc, position = gather(batches)
        order = np.lexsort((position, doc))
        doc, position = doc[order], position[order]
        first = np.flatnonzero(np.insert(np.diff(doc) != 0, 0, True)) if len(doc) else order
        for i in range(0, len(first), 2000):
            begin, end = first[i : i + 2000], np.append(first[i + 1 : i + 2001], len(doc))[: len(first[i : i + 2000])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[begin]), lists(position[begin[0] : end[-1]], np.append(begin, end[-1]) - begin[0])], ["doc", "positions"]
            )

    found = entries.repartitionById(buckets, "bucket").mapInArrow(recurring, ENTRIES)
    return found.repartitionById(buckets, "bucket").mapInArrow(by_document, "doc bigint, positions array<int>")
