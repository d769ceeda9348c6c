"""Group near copies of documents by minwise signatures."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.llm.components import connected_components
from labelforge.llm.words import hash_words, mix, phrases, text_slices, within
from labelforge.session import checkpoint


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every ``size`` consecutive words, whatever their case.

    A text of fewer words has one shingle: all of them.
    """
    words = hash_words(pa.compute.utf8_lower(texts))
    owners = words.owners()
    whole = within(owners, size)
    of, value = owners[: len(whole)][whole], phrases(words.hashes, size)[whole]
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        ranks = np.arange(len(words.hashes)) - words.offsets[owners]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + ranks.astype(np.uint64)), dtype=np.uint64)])
        of = np.concatenate([of, short])
        value = np.concatenate([value, sums[words.offsets[short + 1]] - sums[words.offsets[short]]])
    return of, value


def dart_signatures(of: np.ndarray, element: np.ndarray, texts: int, size: int) -> np.ndarray:
    """One minwise signature of ``size`` coordinates for each text.

    Each distinct element, however often it occurs, gets one hashed dart per layer; a dart falls
    on a coordinate, at a rank within its layer.  The earliest dart of a coordinate is its value,
    so two texts agree there as often as the Jaccard similarity of their sets.  A text goes
    through as many layers as fill all its coordinates: few for long texts, more for short ones.
    Texts without elements keep the greatest value everywhere.
    """
    of, element = set_of(of, element)
    seed = mix(element)
    empty = np.uint64((1 << 64) - 1)
    signature = np.full(texts * size, empty, np.uint64)
    needed = size * (math.log(size) + 3)
    count = np.bincount(of, minlength=texts)
    done, target = np.zeros(texts, np.int64), np.ceil(needed / np.maximum(count, 1)).astype(np.int64)
    open_texts = count > 0
    while open_texts.any():
        mine = np.flatnonzero(open_texts[of])
        layers = (target - done)[of[mine]]
        darts = np.repeat(mine, layers)
        layer = np.arange(len(darts)) - np.repeat(np.cumsum(layers) - layers, layers) + done[of[darts]]
        dart = mix(seed[darts] + layer.astype(np.uint64) * np.uint64(_LAYER))
        coordinate = ((dart & np.uint64(0xFFFF)) * np.uint64(size)) >> np.uint64(16)
        rank = (np.minimum(layer, 0xFFFF).astype(np.uint64) << np.uint64(48)) | (dart >> np.uint64(16))
        np.minimum.at(signature, of[darts] * size + coordinate.astype(np.int64), rank)
        open_texts &= (signature.reshape(texts, size) == empty).any(axis=1)
        done, target = target, target * 2
    return signature.reshape(texts, size)


_LAYER = 0xA0761D6478BD642F


def set_of(of: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, in order of text and value."""
    order = np.lexsort((value, of))
    of, value = of[order], value[order]
    new = np.concatenate([[True], (np.diff(of) != 0) | (np.diff(value) != 0)]) if len(of) else np.zeros(0, bool)
    return of[new], value[new]


def pairs_across(texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """``a, b``: all pairs of different ``component`` that can have the ``similarity``, and some others.

    ``texts`` has ``id, component, text``.  The shingles of every text are put in one order, the
    rarest first.  If two texts of ``m`` and ``n`` shingles are similar enough, they share
    ``s / (1 + s) * (m + n)`` of them, so at least that many follow from the first shared one on
    in both texts.  Only pairs that share a shingle so early are returned: what a large group has
    in common comes last and brings no pairs.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def spell(batches):
        for part in text_slices(batches):
            of, value = set_of(*shingles(part.column("text"), words))
            sizes = np.bincount(of, minlength=part.num_rows)
            columns = [part.column("id").take(pa.array(of)), part.column("component").take(pa.array(of)), pa.array(sizes[of]), pa.array(value.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "size", "shingle"])

    spelled = checkpoint(texts.select("id", "component", "text").mapInArrow(spell, f"id {id_type}, component {id_type}, size long, shingle long"))
    shared = spelled.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one text only come first; they are counted, not kept.
    own = Window.partitionBy("id")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("n", "shingle")) + 1
    early = checkpoint(spelled.join(shared, "shingle").withColumn("left", left).where(F.col("left") >= similarity * F.col("size") - 1e-6).drop("n"))
    # A pair of two components has a text outside the one that most texts with the shingle belong to.
    sizes = early.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"))
    outside = early.join(largest.where("components > 1"), "shingle").where("component != largest")
    one, two = (x.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "left")]) for x, side in ((outside, "a"), (early, "b")))
    enough = similarity / (1 + similarity) * (F.col("size_a") + F.col("size_b")) - 1e-6
    near = (F.col("component_a") != F.col("component_b")) & (F.least("left_a", "left_b") >= enough)
    return one.join(two, "shingle").where(near).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_copy_classes(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, bands: int = 16, rows: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, class_id, links`` for every row: documents of one class are near copies.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``similarity`` or more; a class is what links connect, named by its least id, and ``links``
    counts the links checked and found for the document's text.

    Equal texts are one text with several members.  Texts that agree on all ``rows`` values of
    one of the ``bands`` of their signatures share a bucket; at a similarity of 0.8 two texts
    miss each other in all 16 bands with probability 0.0002.  In a bucket every text is first
    compared with its least, its greatest and its most connected text, which joins most of a
    large group at a few comparisons per text.  Where a bucket still holds several classes, their
    texts are compared with each other too, but for pairs whose rarest shingles rule a link out
    (see ``pairs_across``).  Comparisons use the whole texts.

    Narrow results are written between the steps.  One query with all its joins would start many
    stages at once, and the buffers that Spark's driver fills for each make its heap grow.

    Null and empty texts are equal texts.  Rows with a null id get the class of an equal text
    with an id, else null.  Columns other than the id and the text are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def sign(batches):
        for part in text_slices(batches):
            of, value = shingles(part.column("text"), words)
            signature = dart_signatures(of, value, part.num_rows, bands * rows)
            keys = np.zeros((part.num_rows, bands), np.uint64)
            for k in range(rows):
                keys = mix(keys ^ signature[:, k::rows]) + np.arange(bands, dtype=np.uint64)
            offsets = np.arange(part.num_rows + 1) * bands
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("content"), lists], ["id", "content", "keys"])

    signed = checkpoint(source.withColumn("content", F.unhex(F.md5("text"))).mapInArrow(sign, f"id {id_type}, content binary, keys array<bigint>"))
    contents = checkpoint(signed.where("id is not null").groupBy("content").agg(F.min("id").alias("id"), F.first("keys").alias("keys")))

    entries = contents.select("id", F.explode("keys").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.max("id").alias("greatest")).where("n > 1")
    members = checkpoint(entries.join(buckets, "bucket"))
    degree = members.groupBy("id").agg(F.sum("n").alias("degree"))
    hubs = checkpoint(members.join(degree, "id").groupBy("bucket").agg(F.max_by("id", F.struct("degree", "id")).alias("hub")))
    pairs = (
        members.join(hubs, "bucket")
        .select("id", F.explode(F.array("least", "greatest", "hub")).alias("other"))
        .where("id != other")
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .distinct()
    )

    def compare(batches):
        for part in text_slices(batches, "text_a", 1 << 20):
            sides = []
            for column in ("text_a", "text_b"):
                sides.append(set_of(*shingles(part.column(column), words)))
            of, value = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((value, of))
            of, value = of[order], value[order]
            shared = np.bincount(of[1:][(np.diff(of) == 0) & (np.diff(value) == 0)], minlength=part.num_rows)
            union = np.bincount(of, minlength=part.num_rows) - shared
            close = shared >= similarity * np.maximum(union, 1) - 1e-9
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(close))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = checkpoint(pairs)
        paired = (
            pairs.join(source.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(source.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
        )
        return checkpoint(paired.mapInArrow(compare, f"a {id_type}, b {id_type}").distinct())

    first_links = linked(pairs)
    joined = checkpoint(connected_components(first_links).withColumnRenamed("node", "id"))
    # Up to three texts of a bucket have all been compared.
    large = checkpoint(members.where("n > 3").select("id", "bucket").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = large.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = checkpoint(large.join(mixed, "bucket", "left_semi").select("id", "component").distinct())
    more_links = linked(pairs_across(source.join(apart, "id"), similarity, words))
    links = first_links.union(more_links)
    # The classes so far are stars already; only new links can join them.
    stars = joined.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    classes = joined if more_links.isEmpty() else checkpoint(connected_components(stars.union(more_links)).withColumnRenamed("node", "id"))
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    of_content = checkpoint(contents.select("content", "id").join(classes, "id", "left").join(ends, "id", "left"))
    named = of_content.select("content", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select(F.col("id").alias(id_col), "content").join(named, "content", "left").select(id_col, "class_id", "links")
