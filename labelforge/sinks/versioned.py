"""A keyed table stored as immutable Parquet versions, for merges from streaming micro-batches.

Each merge writes a complete new version named after the micro-batch that produced it,
``version-<batch id>-<attempt>``; readers take the newest complete one (its ``_SUCCESS``
marker is written last), and a half-written attempt is never read nor removed.  Replaying a batch after a restart finds its version already written and
skips it, so a restarted stream neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def complete(self) -> dict[int, str]:
        """Complete versions: ``{version: folder}`` (the first complete attempt of each)."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
            name = status.getPath().getName()
            if name.startswith("version-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.setdefault(int(name.split("-")[1]), status.getPath().toString())
        return found

    def versions(self) -> list[int]:
        return sorted(self.complete())

    def current(self) -> DataFrame | None:
        done = self.complete()
        return self.spark.read.parquet(done[max(done)]) if done else None

    def has(self, version: int) -> bool:
        return version in self.complete()

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as ``version`` (a new attempt folder); returns the folder written."""
        target = os.path.join(self.folder, f"version-{version:012d}-{os.urandom(4).hex()}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target


class BucketedTable(VersionedTable):
    """A keyed table whose versions hold only the buckets that a merge changed.

    A row's bucket is a hash of its key.  Readers take every bucket from the newest complete
    version that has it, so a small batch rewrites few buckets and versions stay immutable.
    """

    BUCKET = "key_bucket"

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 64):
        super().__init__(spark, folder)
        self.key, self.buckets = key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def newest(self) -> dict[int, str]:
        """``{bucket: folder}`` of the newest complete version of each bucket."""
        jvm, _, fs = self._fs()
        found: dict[int, str] = {}
        for _, folder in sorted(self.complete().items()):
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
                name = status.getPath().getName()
                if name.startswith(f"{self.BUCKET}="):
                    found[int(name.split("=")[1])] = status.getPath().toString()
        return found

    def current(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The table, or some of its buckets; None while there is nothing to read."""
        folders = [folder for bucket, folder in self.newest().items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*folders) if folders else None

    def merge(self, fresh: DataFrame, version: int) -> None:
        """Replace or add the rows of ``fresh``, one per key, rewriting only their buckets."""
        rows = fresh.withColumn(self.BUCKET, self.bucket())
        touched = [r[0] for r in rows.select(self.BUCKET).distinct().collect()]
        stored = self.current(touched)
        if stored is not None:
            rows = stored.join(fresh.select(self.key), self.key, "left_anti").withColumn(self.BUCKET, self.bucket()).unionByName(rows)
        self.write(rows.repartition(F.col(self.BUCKET)), version, partition_by=[self.BUCKET])
