"""Vectorised word and phrase hashes of Arrow text columns.

The kernels work on the bytes of a whole Arrow slice at once, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: The characters ``[\x20\x09-\x0D]`` separate words.
WHITESPACE = bytes([32, *range(9, 14)])
#: Everything in ASCII but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 19
_POWERS = np.concatenate([[np.uint64(1)], np.full(_SEGMENT, _BASE, np.uint64)]).cumprod(dtype=np.uint64)
_INVERSES = np.concatenate([[np.uint64(1)], np.full(_SEGMENT, pow(_BASE, -1, 1 << 64), np.uint64)]).cumprod(dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """The words of several texts: text ``d`` holds words ``offsets[d]:offsets[d + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    prefixes: list[np.ndarray]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of ``texts``; null counts as empty.

    ``prefixes`` asks for hashes of the first so many bytes of each word as well.
    """
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    inside = np.concatenate([[False], ~separates[data], [False]])
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    hashes = np.empty(len(starts), np.uint64)
    heads = [np.empty(len(starts), np.uint64) for _ in prefixes]
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _SEGMENT, "right")))
        if ends[j - 1] - low > _SEGMENT:  # one word longer than a segment
            hashes[i] = xxhash.xxh64_intdigest(data[low : ends[i]].tobytes())
            for head, size in zip(heads, prefixes):
                head[i] = xxhash.xxh64_intdigest(data[low : low + size].tobytes())
        else:
            part = data[low : ends[j - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[part] * _POWERS[: len(part)], out=sums[1:])
            first, last = starts[i:j] - low, ends[i:j] - low
            hashes[i:j] = mix((sums[last] - sums[first]) * _INVERSES[first])
            for head, size in zip(heads, prefixes):
                head[i:j] = mix((sums[np.minimum(last, first + size)] - sums[first]) * _INVERSES[first] + np.uint64(size))
        i = j
    return Words(hashes, np.searchsorted(starts, bounds), heads)


def phrases(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, by doubling: two halves make a whole."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    block, width, out, done = words, 1, None, 0
    while width <= size:
        if size & width:
            n = len(block) - done
            out = block if out is None else out[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + block[done:]
            done += width
        if len(block) > width:
            block = block[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + block[width:]
        width *= 2
    return mix(out[: len(words) - size + 1])


def within(owners: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from each start on belong to one text."""
    return owners[size - 1 :] == owners[: len(owners) - size + 1] if len(owners) >= size else np.zeros(0, bool)
