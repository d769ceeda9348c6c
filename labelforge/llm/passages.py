"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm import blocks
from labelforge.llm.words import hash_words, phrases, text_slices, within


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def marker_phrases(hashes: np.ndarray, owners: np.ndarray, window: int, size: int) -> np.ndarray:
    """Starts of the phrases that are least, by hash, among those of some window of one text.

    Equal windows hold equal phrases, so they mark the same ones: a passage that recurs has a
    marked phrase that recurs.  About one phrase in ``(window - size) / 2`` is marked.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    of = phrases(hashes, size)
    spread = window - size + 1
    least = np.where(within(owners, window), _extreme(of, spread, np.minimum), np.uint64(0))
    edge = np.zeros(spread - 1, np.uint64)
    return np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), spread, np.maximum) == of)


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that lies in ``window`` consecutive words found at two or more places.

    Words are the parts between ``[\\x20\\x09-\\x0D]``.  Returns one row per input row:
    ``doc_id, text`` (the words left, joined by one space), ``n_words`` and ``n_removed``.

    1. Short marker phrases are counted over the corpus; those at two places are confirmed.
    2. Each slice of documents compiles its confirmed phrases into an Aho-Corasick automaton over
       word codes and streams its documents through it, which finds every occurrence.  A slice
       holds a few megabytes of text, so the automata stay small however large the corpus is.
    3. Only windows around those occurrences are counted, by 64-bit hash, and removed if they recur.

    Null and empty texts and texts of fewer than ``window`` words lose nothing (null gives an empty
    text).  Repeated rows count as places of their own, so both lose the passage.  Columns other
    than the id and the text are not read.
    """
    size, buckets = (window + 1) // 2, blocks.bucket_count(docs.sparkSession)
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def mark(batches):
        for part in text_slices(batches):
            words = hash_words(part.column("text"))
            owners = words.owners()
            at = marker_phrases(words.hashes, owners, window, size)
            doc = part.column("doc").to_numpy()[owners[at]]
            value = phrases(words.hashes, size)[at]
            yield from blocks.scatter(value, value, doc, at - words.offsets[owners[at]], buckets)

    def locate(batches):
        for part in text_slices(batches):
            words = hash_words(part.column("text"))
            codes = (words.hashes % np.uint64(0x100000) + np.uint64(0x10000)).astype("<u4")
            texts = [codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(words.offsets, words.offsets[1:])]
            confirmed = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for text, starts in zip(texts, part.column("positions")):
                for start in starts.values.to_pylist():
                    confirmed.add_word(text[start : start + size])
            confirmed.make_automaton()
            near = np.zeros(len(codes) + 1, np.int32)
            for first, text in zip(words.offsets, texts):
                ends = np.fromiter((end for end, _ in confirmed.iter(text)), np.int64)
                np.add.at(near, first + np.maximum(ends + 1 - window, 0), 1)
                np.add.at(near, first + ends + 2 - size, -1)
            owners = words.owners()
            at = np.flatnonzero((np.cumsum(near)[: max(len(codes) - window + 1, 0)] > 0) & within(owners, window))
            value = phrases(words.hashes, window)[at]
            yield from blocks.scatter(value, value, part.column("doc").to_numpy()[owners[at]], at - words.offsets[owners[at]], buckets)

    def remove(batches):
        for part in text_slices(batches):
            texts, counts, removed = [], [], []
            for text, starts in zip(part.column("text"), part.column("positions")):
                words = (text.as_py() or "").encode().split()
                left = words
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    left = list(compress(words, np.cumsum(cover[:-1]) == 0))
                texts.append(b" ".join(left).decode())
                counts.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [id_col, "text", "n_words", "n_removed"])

    marked = rows.mapInArrow(mark, blocks.ENTRIES)
    candidates = rows.join(blocks.repeated_positions(marked, buckets), "doc")
    windows = candidates.mapInArrow(locate, blocks.ENTRIES)
    covered = rows.join(blocks.repeated_positions(windows, buckets), "doc", "left")
    return covered.mapInArrow(remove, f"`{id_col}` {id_type}, text string, n_words bigint, n_removed bigint")
