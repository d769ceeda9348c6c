"""Cut documents into token pieces and pack them into sequences of a fixed capacity."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelforge.llm.words import text_slices
from labelforge.session import checkpoint

#: Marks that end words and sentences.
CLOSING = ".,;:!?$%"


class _TokenIds(dict):
    """The ids of a word as little-endian 32-bit numbers, remembered for words in recent use.

    Once ``most`` words are held they become the older half; a word met again there moves back,
    so common words are tokenised once, and rare ones make room.  Where the tokenizer lowers case
    or keeps letters and closing marks apart, ``Word.`` is put together from ``word`` and ``.``;
    where it does both, words of ASCII letters need no further rules and go straight to its model.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 500_000):
        super().__init__()
        self.tokenizer, self.most, self.older = tokenizer, most, {}
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("AZ") == "az"
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str("".join(f"az{mark}" for mark in CLOSING)) if tokenizer.pre_tokenizer else []
        self.parts = [piece for piece, _ in pieces] == [piece for mark in CLOSING for piece in ("az", mark)]

    def _ids(self, word: bytes) -> bytes:
        if self.lowers and (lower := word.lower()) != word:
            return self[lower]
        stem = word.rstrip(CLOSING.encode()) if self.parts else word
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if self.lowers and self.parts and word.isalpha():
            ids = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self._ids(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _known_words(tokenizer_json: str) -> _TokenIds:
    """The remembered words of this Python worker, which serves one task after another."""
    return _TokenIds(Tokenizer.from_str(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` (little-endian 32-bit): the tokens of every text.

    ``tokenizer_json`` is the text of a ``tokenizers`` file whose tokens never span white space,
    so words are tokenised one by one and remembered.  ``end_id`` follows each text.  Texts of
    more than ``capacity`` tokens are cut into pieces of ``capacity``; the last may be shorter.
    A null text counts as empty: its only token is ``end_id``.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    tokenizer_file = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches):
        known = _known_words(tokenizer_file.value)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for part in text_slices(batches):
            rows, number, starts, lengths, pieces = [], [], [], [], []
            for row, text in enumerate(part.column("text")):
                ids = b"".join(map(known.__getitem__, (text.as_py() or "").encode().split())) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    rows.append(row)
                    number.append(piece)
                    starts.append(at // 4)
                    pieces.append(ids[at : at + step])
                    lengths.append(len(pieces[-1]) // 4)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary())],
                [id_col, "piece", "start", "length", "ids"],
            )

    return source.mapInArrow(tokenize, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids binary")


def fullest(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """``(length, times)`` of a combination of available lengths that fills ``room`` best.

    Bit ``s`` of a number says that some combination has the sum ``s``; adding an item shifts
    the bits.  Longer items come first and the search ends once ``room`` itself is reached.
    """
    within, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(counts[1 : room + 1])[::-1] + 1:
        left, times = min(int(counts[length]), room // int(length)), 1
        while left:  # 1, 2, 4, ... at a time, then the rest: all numbers up to the count
            times = min(times, left)
            steps.append((reached, int(length), times))
            reached |= (reached << (int(length) * times)) & within
            left, times = left - times, times * 2
            if reached >> room:
                break
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return list(chosen.items())


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows ``length, rank, sequence, offset, times``.

    Minimum bin slack: each sequence takes the longest piece left and the combination that fills
    the rest best.  As pieces of one length are alike, a combination is used again while its
    pieces last, so there are at most about as many combinations as lengths, however many pieces.
    """
    counts, used = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan, sequence = [], 0
    while (lengths := np.flatnonzero(counts)).size:
        longest = int(lengths[-1])
        counts[longest] -= 1
        chosen = dict(fullest(counts, capacity - longest))
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        again, offset = min(int(counts[length]) // times for length, times in chosen.items()), 0
        for length, times in chosen.items():
            plan.append((length, used[length], sequence, offset, times))
            used[length] += again * times
            counts[length] -= again * times
            offset += length * times
        sequence += again
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096, spread: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Only the number of pieces of each length, at most ``capacity`` numbers, goes to the planner.
    Pieces then find their place by length and rank; ranks are counted in ``spread`` parts of
    each length, so that no task numbers all pieces of a common length.
    """
    parts = checkpoint(pieces.withColumn("part", F.pmod(F.xxhash64(*[c for c, t in pieces.dtypes if not t.startswith("map")]), F.lit(spread)).cast("int")))
    sizes = checkpoint(parts.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns if c != "length"][:2]))
    ranked = parts.withColumn("own", own).join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("own") - 1 + F.col("before")).alias("rank"))
    starts = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = plan[np.searchsorted(starts, (length << 48) + rank, "right") - 1] if len(rank) else plan[:0]
            ahead = rank - at[:, 1]
            columns = [*batch.columns[:-1], pa.array(at[:, 2] + ahead // np.maximum(at[:, 4], 1)), pa.array(at[:, 3] + ahead % np.maximum(at[:, 4], 1) * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
