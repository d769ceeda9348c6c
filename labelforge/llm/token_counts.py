"""Count the tokens of documents of any length."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.llm.stretches import byte_tokens, cut_texts
from labelforge.llm.words import text_slices
from labelforge.session import checkpoint, ship_package

#: The split rule looks at most so many bytes past the end of a match.
LOOKAHEAD = 8


def check_tokenizer(tokenizer_json: str) -> dict:
    """The parsed file, if its words are split by the byte-level rule on unchanged text."""
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("token counts need a byte-level tokenizer without normalizer and prefix space")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() for c in t["content"]) for t in spec["added_tokens"]):
        raise ValueError("special tokens must stand for themselves and hold no white space")
    return spec


def word_starts(encoding, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset of every word of an encoded text, and the number of tokens before it."""
    ids, words = np.array(encoding.ids, np.int64), np.array(encoding.word_ids, np.int64)
    starts = np.concatenate([[0], np.cumsum(widths[ids])])
    first = np.flatnonzero(np.concatenate([[True], np.diff(words) != 0])) if len(ids) else np.zeros(0, np.int64)
    return starts[first], first


def count_tokens(
    docs: DataFrame, tokenizer_json: str, chunk: int = 1 << 16, overlap: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row, as the tokenizer gives them for the whole text.

    Special strings in a text count as their tokens; none are added.  Null texts count as empty:
    no bytes, no tokens.  Repeated rows and rows without an id are counted each for itself.
    Columns other than the id and the text are not read.

    Texts of up to ``chunk`` bytes are counted where they are read, each distinct word once.
    Longer ones are cut into chunks that overlap by ``overlap`` bytes and are encoded by
    different tasks.  Two neighbours are spliced where both begin a word at the same byte, far
    enough from the end of the left one that no later text could move it: from there on both give
    the same tokens.  A text with neighbours that never agree, as within one very long word, is
    encoded again with overlaps four times as wide, at last in one piece.
    """
    spec = check_tokenizer(tokenizer_json)
    margin = max([LOOKAHEAD, *(len(t["content"].encode()) for t in spec["added_tokens"])])
    if overlap <= margin or chunk < 2 * overlap:
        raise ValueError(f"overlaps must be wider than {margin} bytes, and chunks twice as wide as overlaps")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = source.schema["id"].dataType.simpleString()

    def count_whole(batches):
        memory = byte_tokens(shared.value, True)
        for part in text_slices(batches, max_bytes=8 << 20):
            cut = cut_texts(part.column("text"))
            counts = np.array([len(ids) // 4 for ids in memory.ids(cut.distinct)] or [0], np.int64)
            sums = np.concatenate([[0], np.cumsum(counts[cut.codes])])
            n_tokens = pa.array(sums[cut.offsets[1:]] - sums[cut.offsets[:-1]])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), n_tokens], ["id", "n_bytes", "n_tokens"])

    counted = source.where(F.col("n_bytes") <= chunk).mapInArrow(count_whole, f"id {id_type}, n_bytes long, n_tokens long")
    long_texts = source.where(F.col("n_bytes") > chunk).withColumn("row", F.monotonically_increasing_id())
    left = checkpoint(long_texts.withColumn("text", F.col("text").cast("binary")))
    step = chunk
    while not left.isEmpty():
        spliced = checkpoint(_spliced_counts(left, shared, step, overlap, margin))
        counted = counted.union(spliced.where("not apart").select("id", "n_bytes", "n_tokens"))
        left = left.join(spliced.where("apart").select("row"), "row", "left_semi")
        overlap = min(4 * overlap, (1 << 30) - 1)
        step = max(step, overlap)
    return counted.withColumnRenamed("id", id_col)


def _spliced_counts(texts: DataFrame, tokenizer_json, step: int, overlap: int, margin: int) -> DataFrame:
    """``row, id, n_bytes, n_tokens, apart`` for each text; ``apart`` if two neighbouring chunks never agree."""

    def encode(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        widths = np.zeros(tokenizer.get_vocab_size() + 1, np.int64)
        for token, i in tokenizer.get_vocab().items():
            widths[i] = len(token.encode()) if token in added else len(token)
        for batch in batches:
            out = {name: [] for name in ("n", "head", "head_n", "tail", "tail_n")}
            for start, raw in zip(batch.column("start").to_pylist(), batch.column("text").to_pylist()):
                skipped = next((i for i, byte in enumerate(raw[:4]) if byte & 0xC0 != 0x80), 0)  # the rest of a character
                encoding = tokenizer.encode(raw[skipped:].decode("utf-8", "ignore"), add_special_tokens=False)
                at, before = word_starts(encoding, widths)
                at = at + skipped
                head = at < overlap
                tail = (at >= step) & (at <= len(raw) - margin)
                out["n"].append(len(encoding.ids))
                for name, mine in (("head", head), ("tail", tail)):
                    out[name].append(at[mine] + start)
                    out[f"{name}_n"].append(before[mine])
            columns = [pa.array(out["n"], pa.int64()), *(pa.array(out[c], pa.list_(pa.int64())) for c in ("head", "head_n", "tail", "tail_n"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("start"), *columns], ["row", "start", *out])

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - overlap - 1, F.lit(0)), F.lit(step).cast("long"))
    chunks = texts.select("row", "text", F.explode(starts).alias("start"))
    chunks = chunks.select("row", "start", F.substring("text", F.col("start").cast("int") + 1, F.lit(step + overlap)).alias("text"))
    lists = ", ".join(f"{c} array<long>" for c in ("head", "head_n", "tail", "tail_n"))
    encoded = chunks.repartition("row", "start").mapInArrow(encode, f"row long, start long, n long, {lists}")

    order = Window.partitionBy("row").orderBy("start")
    following = encoded.withColumn("next", F.lead(F.struct("head", "head_n")).over(order))
    agreed = following.withColumn("at", F.array_min(F.array_intersect("tail", "next.head")))

    def tokens_before(places: str, counts: str):
        return F.get(counts, F.array_position(places, F.col("at")).cast("int") - 1)

    kept = F.when(F.col("next").isNull(), F.col("n")).otherwise(tokens_before("tail", "tail_n") - tokens_before("next.head", "next.head_n"))
    apart = F.max(F.col("next").isNotNull() & F.col("at").isNull())
    sums = agreed.groupBy("row").agg(F.sum(kept).alias("n_tokens"), apart.alias("apart"))
    return texts.select("row", "id", "n_bytes").join(sums, "row")
