"""Structured Streaming jobs that keep tables current as listings, logs and features arrive.

Each job reads its source folder as a file stream, does its row work in the stream, and
merges every micro-batch into a :class:`~labelforge.sinks.versioned.VersionedTable` with
``foreachBatch``.  The stream's checkpoint and the table live in ``state_dir``; restarting
with the same ``state_dir`` resumes from the last committed batch, and a replayed batch is
recognised by its id, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelforge.functions import paths
from labelforge.functions.arrays import all_finite, argmax, as_doubles, cross_entropy, linear_logits, softmax
from labelforge.session import checkpoint
from labelforge.sinks.versioned import BucketedTable, VersionedTable

INVENTORY_COLUMNS = (
    "path",
    "relative_path",
    "file_name",
    "extension",
    "file_size_bytes",
    "modification_time",
    "sha256",
)


def read_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``name`` of ``folder``: its own folder or loose files ``<name>*.parquet``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}*.parquet")


def _run(stream: DataFrame, state_dir: str, handler, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


#: Up to so many changed paths are sent to the scan, so that only their files are hashed.
SENT_PATHS = 1_000_000


def changed_files(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of a listing to hash: the latest of each path, if it is later than the stored one.

    Paths and times alone decide.  Where more than ``SENT_PATHS`` paths changed, as in a first
    listing, the planner chooses how to find their rows.
    """
    latest = batch.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    if stored is not None:
        known = stored.select("path", F.col("modification_time").alias("stored_time"))
        latest = latest.join(known, "path", "left").where("stored_time is null or modification_time > stored_time").drop("stored_time")
    latest = checkpoint(latest)
    return batch.join(F.broadcast(latest) if latest.count() <= SENT_PATHS else latest, ["path", "modification_time"], "left_semi")


def inventory_upsert(spark: SparkSession, listings: DataFrame, state_dir: str, base: str) -> DataFrame:
    """Merge a stream of listings into the inventory keyed by path; return the inventory.

    A row replaces the stored one only when its modification time is later.  Only new and changed
    files are hashed, where they are read, and only the buckets they belong to are rewritten.
    """
    table = BucketedTable(spark, os.path.join(state_dir, "inventory"), "path")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        name = paths.file_name(F.col("path"))
        hashed = changed_files(batch, table.current()).select(
            "path",
            paths.relative_to(F.col("path"), base).alias("relative_path"),
            name.alias("file_name"),
            F.when(name.startswith("."), F.lit("")).otherwise(paths.extension(name)).alias("extension"),
            F.col("length").alias("file_size_bytes"),
            "modification_time",
            F.sha2(F.col("content"), 256).alias("sha256"),
        )
        # Rows of one path and time are told apart by their digest, so a replay takes the same one.
        values = [c for c in INVENTORY_COLUMNS if c != "path"]
        first = hashed.groupBy("path").agg(F.min(F.struct("sha256", *[c for c in values if c != "sha256"])).alias("row"))
        table.merge(checkpoint(first.select("path", *[F.col(f"row.{c}").alias(c) for c in values])), batch_id)

    _run(listings.filter(paths.under_root(F.col("path"), base)), state_dir, merge)
    out = table.current()
    if out is None:
        return spark.createDataFrame([], "path string, relative_path string, file_name string, extension string, "
                                     "file_size_bytes bigint, modification_time timestamp, sha256 string")
    return out.select(*INVENTORY_COLUMNS)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def live_training_metrics(spark: SparkSession, log: DataFrame, state_dir: str, large_state: bool = False) -> DataFrame:
    """Per (run, attempt, epoch, split): rows, mean loss, accuracy and last log time, kept current.

    Repeated rows are dropped by a row digest held in streaming state with no watermark, so
    a repeat is caught however late it arrives; the running sums are streaming aggregation
    state, and each micro-batch's updated groups replace their stored rows.  The digest
    state grows with the log; with ``large_state`` a session without a chosen state store
    keeps it in RocksDB (on local disk, backed up to the checkpoint) instead of the JVM heap.
    """
    if large_state and not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    table = VersionedTable(spark, os.path.join(state_dir, "metrics"))
    cols = ["run_id", "attempt", "epoch", "split", "batch_index", "sample_path", "true_index", "logits", "logged_at"]
    rows = log.select(*cols).filter(F.col("logits").isNotNull() & all_finite(F.col("logits")))
    exact = [F.unix_micros(c).alias(c) if c == "logged_at" else F.col(c) for c in cols]  # JSON cuts times to milliseconds
    rows = rows.withColumn("row_key", F.sha2(F.to_json(F.struct(*exact)), 256)).dropDuplicates(["row_key"])
    logits = as_doubles(F.col("logits"))
    scored = rows.select(
        "run_id",
        "attempt",
        "epoch",
        "split",
        "logged_at",
        cross_entropy(logits, F.col("true_index")).alias("loss"),
        (argmax(logits) == F.col("true_index")).cast("long").alias("correct"),
    )
    keys = ["run_id", "attempt", "epoch", "split"]
    sums = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.sum("loss").alias("loss_sum"),
        F.sum("correct").alias("n_correct"),
        F.max("logged_at").alias("last_logged_at"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        current = table.current()
        merged = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        table.write(merged, batch_id)

    _run(sums, state_dir, merge, output_mode="update")
    out = table.current()
    if out is None:
        return spark.createDataFrame([], "run_id bigint, attempt int, epoch int, split string, num_rows bigint, "
                                     "loss double, accuracy double, last_logged_at timestamp")
    return out.select(
        *keys,
        "num_rows",
        (F.col("loss_sum") / F.col("num_rows")).alias("loss"),
        (F.col("n_correct") / F.col("num_rows")).alias("accuracy"),
        "last_logged_at",
    )


def inbox_scoring(spark: SparkSession, features: DataFrame, head: DataFrame, state_dir: str, inbox_root: str) -> DataFrame:
    """Score inbox features as they arrive with one head; keep one prediction per image.

    ``head`` is one row ``(extractor, W, b, class_names)``; it is joined to the stream as its
    static side.  Per image the stored prediction is that of the latest
    ``extracted_at`` seen so far.
    """
    table = VersionedTable(spark, os.path.join(state_dir, "inference"))
    feats = features.filter(paths.under_root(F.col("path"), inbox_root) & F.col("features").isNotNull())
    scored = feats.join(head, "extractor")
    logits = linear_logits(as_doubles(F.col("features")), F.col("W"), F.col("b"))
    scored = scored.withColumn("probabilities", softmax(logits)).withColumn("predicted_index", argmax(F.col("probabilities")))
    scored = scored.select(
        "path",
        "extracted_at",
        "features",
        "predicted_index",
        F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_class"),
        F.get(F.col("probabilities"), F.col("predicted_index")).alias("confidence"),
    )
    order = F.struct(F.col("extracted_at"), (-F.col("rank_key")).alias("k"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        current = table.current()
        rows = batch if current is None else current.unionByName(batch)
        rows = rows.withColumn("rank_key", F.xxhash64(F.to_json(F.col("features"))))
        merged = rows.groupBy("path").agg(F.max_by(F.struct(*batch.columns), order).alias("r")).select("r.*")
        table.write(merged, batch_id)

    _run(scored, state_dir, merge)
    out = table.current()
    if out is None:
        return spark.createDataFrame([], "path string, predicted_index int, predicted_class string, confidence double")
    return out.select("path", "predicted_index", "predicted_class", "confidence")
