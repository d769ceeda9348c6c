"""Find documents that are equal but for white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelforge.session import checkpoint


def without_space(text: str | Column) -> Column:
    """The text without any character of ``[\\x20\\x09-\\x0D]``; null gives an empty text."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), " \t\n\x0b\x0c\r", "")


def exact_copies(
    docs: DataFrame, prefix: int = 64, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False, salts: int = 64
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for every row, grouped by text without white space.

    Groups are refined step by step: by length, then by a hash of the first ``prefix``
    characters, and only texts that still share both with another are hashed in full.  The first
    two steps count narrow rows; the last sends texts by row and groups in ``salts`` parts, so
    that a text with millions of copies is spread over many tasks.  Texts ruled out by length or
    prefix are groups of their own and meet no other row.

    Of equal texts the one with the most characters in the original stays, then the least id.
    A null text counts as empty.  Repeated rows are copies of each other; as they share the id,
    all of them are marked as kept.  Columns other than the id and the text are not read.

    ``hash_all`` adds ``text_sha256``, the hash of the text without white space; texts that no
    other can equal are then hashed as well.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    short = rows.select("row", F.length(without_space("text")).alias("size"), F.xxhash64(F.left(without_space("text"), F.lit(prefix))).alias("head"))
    short = checkpoint(short)
    same_size = short.groupBy("size").count().where("count > 1").select("size")
    same_head = short.join(same_size, "size", "left_semi").groupBy("size", "head").count().where("count > 1").select("size", "head")
    open_rows = short.join(same_head, ["size", "head"], "left_semi").select("row").distinct().withColumn("open", F.lit(True))

    sha256 = F.sha2(without_space("text"), 256)
    also = ["text_sha256"] if hash_all else []
    digests = checkpoint(
        rows.join(open_rows, "row", "left").select(
            "id",
            F.length("text").alias("n_chars"),
            F.when(F.col("open"), sha256).alias("digest"),
            F.pmod("row", F.lit(salts)).alias("salt"),
            *([sha256.alias("text_sha256")] if hash_all else []),
        )
    )
    alone = digests.where("digest is null").select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *also
    )
    shared = digests.where("digest is not null")
    # A group comes in at most ``salts`` parts, so neither its facts nor its rows meet in one task.
    parts = shared.groupBy("digest", "salt").agg(
        F.count("*").alias("n"), F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")).alias("first")
    )
    group = Window.partitionBy("digest")
    facts = parts.select("digest", "salt", F.sum("n").over(group).alias("group_size"), F.min("first").over(group).getField("id").alias("keep_id"))
    grouped = shared.join(facts, ["digest", "salt"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), *also
    )
    return alone.union(grouped)
