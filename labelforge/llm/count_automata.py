"""Weighted acyclic automata that hold how often phrases occur."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelforge.llm.words import mix


def in_order(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the place of each word among them."""
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy()]


def phrase_keys(phrases: np.ndarray, words: int) -> np.ndarray:
    """One number for each row of word places (-1 after its last word), in the order of the rows."""
    keys, most = phrases[:, 0].astype(np.int64) + 1, words
    for column in phrases.T[1:]:
        if most * (words + 1) + words >= 1 << 62:
            keys = np.unique(keys, return_inverse=True)[1]
            most = len(phrases)
        keys, most = keys * (words + 1) + column + 1, most * (words + 1) + words
    return keys


def summed(phrases: np.ndarray, counts: np.ndarray | None, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order, with the sums of their counts (1 for each row if there are none)."""
    keys = phrase_keys(phrases, words)
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=-1))
    if counts is None:
        return phrases[order[new]], np.diff(np.append(new, len(keys)))
    return phrases[order[new]], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


@dataclass
class CountAutomaton:
    """An automaton that reads a phrase word by word and ends at its count.

    ``levels[d]`` has the arcs of all states reached by ``d`` words, state after state and by
    label: ``(offsets, labels, weights, targets)``.  An arc's weight is the count of the phrase it
    ends.  States with equal arcs are one state, whatever words lead to them.
    """

    words: pa.Array
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, words: pa.Array, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From distinct phrases in order.  States are merged from the ends of the phrases to their beginnings."""
        used = np.unique(phrases[phrases >= 0])
        place = np.zeros(len(words) + 1, np.int64)
        place[used] = np.arange(len(used))
        depth, longest = (phrases >= 0).sum(axis=1), phrases.shape[1]
        new = np.zeros((len(phrases), longest + 1), bool)  # where a prefix of so many words is new
        new[:1, 0] = True
        for d in range(longest):
            new[:, d + 1] = (new[:, d] | (np.diff(phrases[:, d], prepend=-2) != 0)) & (depth > d)
        levels, targets = [], np.zeros(new[:, longest].sum(), np.int64)
        for d in range(longest, 0, -1):
            first = np.flatnonzero(new[:, d])
            labels, weights = place[phrases[first, d - 1]], np.where(depth[first] == d, counts[first], 0)
            states = np.flatnonzero(new[:, d - 1])
            offsets = np.append(np.searchsorted(first, states), len(first))
            above, arcs = _merged(offsets, (labels, weights, targets))
            levels.append(arcs)
            targets = above
        return cls(words.take(pa.array(used)), levels[::-1])

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a count, as places in ``words``, and the counts; shorter phrases first."""
        states = np.zeros(len(self.levels[0][0]) - 1, np.int64)  # one, or none without phrases
        before, found, totals = np.zeros((len(states), 0), np.int64), [], []
        for offsets, labels, weights, targets in self.levels:
            n = offsets[states + 1] - offsets[states]
            arcs = np.repeat(offsets[states] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            before = np.column_stack([np.repeat(before, n, axis=0), labels[arcs]])
            found.append(np.pad(before, ((0, 0), (0, len(self.levels) - before.shape[1])), constant_values=-1)[weights[arcs] > 0])
            totals.append(weights[arcs][weights[arcs] > 0])
            states = targets[arcs]
        return np.concatenate(found), np.concatenate(totals)

    def counts_of(self, words: pa.Array, phrases: np.ndarray) -> np.ndarray:
        """Compose with phrases given as places in ``words``: the count of each, 0 if it isn't held."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        states, counts, alive = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64), np.ones(len(phrases), bool)
        for (offsets, labels, weights, targets), column in zip(self.levels, phrases.T):
            label = np.append(place, -1)[column]
            size = len(self.words) + 1
            keys = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * size + labels
            at = np.minimum(np.searchsorted(keys, states * size + label), max(len(keys) - 1, 0))
            more = alive & (column >= 0)
            alive = more & (label >= 0) & (keys[at] == states * size + label) if len(keys) else more & False
            counts = np.where(alive, weights[at] if len(keys) else 0, np.where(more, 0, counts))
            states = np.where(alive, targets[at] if len(keys) else 0, 0)
        return counts

    def to_bytes(self) -> bytes:
        arrays = [self.words, *(pa.array(x.astype(np.int32 if x.max(initial=0) < 1 << 31 else np.int64)) for level in self.levels for x in level)]
        row = [pa.LargeListArray.from_arrays(pa.array([0, len(x)], pa.int64()), x) for x in arrays]
        batch, sink = pa.RecordBatch.from_arrays(row, [str(i) for i in range(len(row))]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        words, *arrays = (column[0].values for column in pa.ipc.open_stream(data).read_next_batch().columns)
        arrays = [x.to_numpy().astype(np.int64) for x in arrays]
        return cls(words, [tuple(arrays[i : i + 4]) for i in range(0, len(arrays), 4)])


def _merged(offsets: np.ndarray, arcs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Give states with equal arcs one number; returns each state's number, and the arcs of the numbered states."""
    sizes = np.diff(offsets)
    digest = np.zeros(len(arcs[0]), np.uint64)
    for values in arcs:
        digest = mix(digest + values.astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(digest, dtype=np.uint64)])
    _, kept, number = np.unique(sums[offsets[1:]] - sums[offsets[:-1]], return_index=True, return_inverse=True)
    same = np.array_equal(sizes[kept][number], sizes)
    if same:
        twin = np.repeat(offsets[kept][number] - offsets[:-1], sizes) + np.arange(len(digest))
        same = all(np.array_equal(values[twin], values) for values in arcs)
    if not same:  # two different states have one digest
        return np.arange(len(sizes)), (offsets, *arcs)
    n = sizes[kept]
    at = np.repeat(offsets[kept] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return number, (np.concatenate([[0], np.cumsum(n)]), *(values[at] for values in arcs))


def union(automata: list[CountAutomaton]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words, phrases and summed counts of several automata, in order."""
    words, place = in_order(pa.concat_arrays([automaton.words for automaton in automata]))
    parts, start = [], 0
    for automaton in automata:
        phrases, counts = automaton.phrases()
        parts.append((np.append(place[start : start + len(automaton.words)], -1).astype(np.int32)[phrases], counts))
        start += len(automaton.words)
    return words, *summed(*(np.concatenate(x) for x in zip(*parts)), len(words))
