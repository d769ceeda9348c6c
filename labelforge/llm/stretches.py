"""Cut texts where no token can cross, so that equal stretches are tokenised once."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where new stretches begin in ``data``, the bytes of texts that ``bounds`` separates.

    A stretch begins at a space that follows a visible character and does not end its text.
    Byte-level tokenizers that split at white space, and piece tokenizers whose pieces hold
    spaces only in front, never put a token across such a place, and what they do on one side
    does not depend on the other.  Characters of blocks that also hold wide spaces do not count
    as visible here, which only makes stretches longer.
    """
    last = np.zeros(len(data) + 1, bool)
    last[bounds[1:] - 1] = True
    at = np.flatnonzero((data == 32) & ~last[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    at = at[~first[at]]
    before = data[at - 1]
    visible = (before > 32) & (before < 128)
    wide = np.flatnonzero(before >= 128)
    if len(wide):
        place = at[wide]
        room = place - bounds[np.searchsorted(bounds, place, "right") - 1]
        back = [data[np.maximum(place - k, 0)] for k in (2, 3, 4)]
        two = (room >= 2) & (back[0] >= 0xC3) & (back[0] < 0xE0)
        three = (room >= 3) & (back[0] < 0xC0) & (back[1] >= 0xE4) & (back[1] < 0xF0)
        four = (room >= 4) & (back[0] < 0xC0) & (back[1] < 0xC0) & (back[2] >= 0xF0)
        visible[wide] = two | three | four
    return at[visible]


@dataclass
class Stretches:
    """Text ``d`` is made of the stretches ``distinct[codes[offsets[d]:offsets[d + 1]]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; null counts as empty."""
    texts = pc.fill_null(pc.cast(texts, pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def cut_texts(texts: pa.Array) -> Stretches:
    data, bounds = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[cuts(data, bounds)] = True
    begins[bounds] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
    return Stretches(pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), np.searchsorted(starts, bounds))


#: Marks that end words.
MARKS = b".,;:!?"


class TokenMemory:
    """The ids of stretches as 32-bit numbers, remembered while they are in recent use.

    Once ``most`` stretches are held they become the older half; one met again there moves back.
    Stretches of over ``longest`` bytes are not remembered, which bounds the memory.

    ``endings`` has the ids of marks that the tokenizer always keeps apart from a letter before
    them, so ``word,`` is put together from ``word`` and ``,``.
    """

    #: So many stretches go to the tokenizer in one call.
    at_once = 4096

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], endings: dict[int, int], most: int = 120_000, longest: int = 64):
        self.encode, self.most, self.longest = encode, most, longest
        self.endings = {mark: np.array([i], np.int32).tobytes() for mark, i in endings.items()}
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ids(self, stretches: list[bytes]) -> list[bytes]:
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        endings = [self.endings.get(s[-1]) if s[-2:-1].isalpha() else None for s in stretches]
        stems = [s if end is None else s[:-1] for s, end in zip(stretches, endings)]
        recent, older = self.recent, self.older
        missing = []
        for stem in stems:
            if stem not in recent:
                recent[stem] = older.get(stem)
                if recent[stem] is None:
                    missing.append(stem)
        for i in range(0, len(missing), self.at_once):  # what a tokenizer returns takes far more room than the ids
            part = missing[i : i + self.at_once]
            recent.update((stem, np.array(ids, np.int32).tobytes()) for stem, ids in zip(part, self.encode([stem.decode() for stem in part])))
        found = [recent[stem] if end is None else recent[stem] + end for stem, end in zip(stems, endings)]
        for stem in missing:
            if len(stem) > self.longest:
                del recent[stem]
        return found


@lru_cache(maxsize=2)
def byte_tokens(tokenizer_json: str, special: bool) -> TokenMemory:
    """Ids by a byte-level tokenizer; ``special`` tells whether special strings in texts are tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = not special
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenMemory(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        {mark: tokenizer.token_to_id(chr(mark)) for mark in MARKS},
    )


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> TokenMemory:
    """Ids by a piece model for stretches that begin with a space, which the model itself puts in front."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any("\u2581" in piece.lstrip("\u2581") for piece in pieces):
        raise ValueError("a piece holds a space after another character, so texts cannot be cut at spaces")
    inside = {ord(b) for piece in pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
    endings = {mark: processor.piece_to_id(chr(mark)) for mark in MARKS if mark not in inside}
    return TokenMemory(lambda texts: processor.encode([text[1:] for text in texts], num_threads=1), endings)
