"""Report writers: CSV with a header, JSON lines and Parquet, as Spark part files.

Reports are written by executors in parallel (one part file per task), never gathered on
the driver.  An empty report still gets its header: Spark writes the header for an empty
DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds flat values only: nested columns are written as JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    _csv_ready(df).write.mode(mode).option("header", "true").csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` as written to ``path`` and read again, with its own column order and types."""
    back = df.sparkSession.read.parquet(write_parquet(df, path, partition_by=partition_by))
    read = dict(back.dtypes)  # partition columns come back with a guessed type
    return back.select(*[f.name if read[f.name] == f.dataType.simpleString() else F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
