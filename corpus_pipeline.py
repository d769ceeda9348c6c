"""From raw documents to packed training sequences, in stages that each write a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelforge.llm.exact_copies import exact_copies
from labelforge.llm.mixing import mix_to_targets
from labelforge.llm.near_copies import near_copy_classes
from labelforge.llm.packing import pack, token_pieces
from labelforge.llm.queries import SEQUENCE_TOKENS, TARGETS, tokenizer_json
from labelforge.llm.toxicity import score_toxicity, train_toxicity
from labelforge.session import checkpoint, fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels there are and drop what is toxic by its language's threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).where("not is_toxic").select(docs.columns)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` for each row that every later read gives again.

    Rows of a Parquet table are known by their file and their place in it, so the table is not
    copied.  Tables without such places are written first; so must be a join that repeats rows.
    """
    place = [F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:
        path = fresh_dir(spark, "numbered")
        docs.write.parquet(path)
        placed = spark.read.parquet(path).select("*", *place)
    files = placed.select("row_file").distinct()
    numbers = checkpoint(files.select("row_file", F.row_number().over(Window.orderBy("row_file")).cast("long").alias("file_number")))
    key = F.shiftleft("file_number", 40).bitwiseOR(F.col("row_place"))
    return placed.join(F.broadcast(numbers), "row_file").select(*docs.columns, key.alias("row_key"))


def keep_first(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Keep one row of each group of ``groups`` (``row_key, group``): the first by ``order``, then by id.

    Ids can be null, which come last, or occur several times; rows are told apart by their key.
    """
    rank = F.struct(*order, F.col("doc_id").isNull(), "doc_id", "row_key")
    # Narrow and written first: fewer stages start at once, which spares the driver's memory.
    members = checkpoint(groups.join(rows.select("row_key", rank.alias("rank")), "row_key"))
    first = members.groupBy("group").agg(F.min("rank").getField("row_key").alias("first"))
    dropped = members.select("row_key", "group").join(first, "group").where("row_key != first").select("row_key")
    return rows.join(dropped, "row_key", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the most characters, then the least id."""
    rows = number_rows(spark, docs)
    groups = exact_copies(rows, id_col="row_key").where("group_size > 1").select("row_key", F.col("keep_id").alias("group"))
    return keep_first(rows, checkpoint(groups), -F.coalesce(F.length("text"), F.lit(0))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    rows = number_rows(spark, docs)
    classes = checkpoint(near_copy_classes(rows, id_col="row_key").select("row_key", F.col("class_id").alias("group")))
    several = classes.where("row_key != group").select("group").distinct()
    return keep_first(rows, classes.join(several, "group", "left_semi")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their wanted shares."""
    return mix_to_targets(docs, TARGETS).where("mix_selected").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences: one row per piece."""
    pieces = token_pieces(docs, tokenizer_json(), SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
