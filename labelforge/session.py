"""Session helpers: the shared work folder and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, so tests and laptops work too;
    on a cluster the setting is required, because a machine-local folder would not be
    visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf_dir = tempfile.mkdtemp(prefix="labelforge-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the work folder for one job run."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared work folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once per application.

    Functions reach them by value; what a Python worker keeps from one task to the next, such as
    remembered tokens, lives in its own copy of a module.
    """
    context, source = spark.sparkContext, os.path.dirname(os.path.abspath(__file__))
    if context.applicationId in _shipped or not os.path.isdir(source):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="labelforge-"), "labelforge.zip")
    with zipfile.PyZipFile(archive, "w") as package:
        package.writepy(source)
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
