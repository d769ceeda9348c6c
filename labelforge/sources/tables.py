"""Readers for the tables a classifier project keeps: the file listing and the training logs.

Each reader returns a lazy DataFrame over Parquet, so later projections and filters are pushed
into the scan (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "image_files",
    "image_features",
    "runs",
    "epoch_predictions",
    "epoch_times",
    "head_weights",
    "cam_inputs",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recursive file listing: ``path, modification_time, length, content``."""
    return read_table(spark, data_dir, "image_files")


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_features")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def epoch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_predictions")


def epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_times")


def head_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "head_weights")


def cam_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cam_inputs")


def run_vocabulary(runs_df: DataFrame) -> DataFrame:
    """``run_id, class_names, num_classes`` of every run: the small lookup side of score joins."""
    return runs_df.select(
        "run_id", "class_names", F.size("class_names").cast("int").alias("num_classes")
    )
