"""Streaming jobs over a data folder: each reads its table as a file stream until caught up.

Every call takes a ``state_dir`` (default: a new folder in the work folder).  Calling again
with the same ``state_dir`` resumes the stream from its checkpoint: files already processed
are not read again and the stored table is merged, not rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.operators import heads
from labelforge.plans.models import default_run_id
from labelforge.session import fresh_dir
from labelforge.sources import tables
from labelforge.streaming import jobs

BASE = "file:/data/cxr/"
INBOX_ROOT = BASE + "inbox/"


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = spark.read.parquet(f"{data_dir}/{name}*.parquet").schema
    return jobs.read_stream(spark, data_dir, name, schema)


def inventory_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the dataset inventory current from the listing stream, hashing only new or changed files."""
    state = state_dir or fresh_dir(spark, "inventory-stream")
    return jobs.inventory_upsert(spark, _stream(spark, data_dir, "image_files"), state, BASE)


def live_training_metrics(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per run, attempt, epoch and split: rows, loss and accuracy from the score log stream."""
    state = state_dir or fresh_dir(spark, "training-stream")
    return jobs.live_training_metrics(spark, _stream(spark, data_dir, "epoch_predictions"), state)


def inbox_scoring_stream(
    spark: SparkSession, data_dir: str, run_id: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Score inbox features as they arrive with one run's current best head."""
    runs = tables.runs(spark, data_dir)
    head_rows = tables.head_weights(spark, data_dir)
    run_id = run_id if run_id is not None else default_run_id(runs, head_rows)
    head = heads.scoring_heads(head_rows, runs, "best").filter(F.col("run_id") == run_id)
    if head.isEmpty():
        raise ValueError(f"run {run_id} has no saved best head")
    head = head.select("extractor", "W", "b", "class_names")
    state = state_dir or fresh_dir(spark, "inbox-stream")
    return jobs.inbox_scoring(spark, _stream(spark, data_dir, "image_features"), head, state, INBOX_ROOT)
