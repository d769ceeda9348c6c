"""Find phrases whose words occur together more often than apart."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.llm.count_automata import CountAutomaton, in_order, phrase_keys, summed, union
from labelforge.llm.stretches import text_bytes
from labelforge.llm.words import text_slices
from labelforge.session import checkpoint

#: Marks that no phrase crosses.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Bytes of text whose phrases are counted at once; a task needs some 25 times as much memory.
SLICE = 4 << 20


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z as a-z, and the number of the piece that each stands in."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    ends_piece, ends_word = np.zeros(256, bool), np.zeros(256, bool)
    ends_piece[list(BREAKS)] = ends_word[list(BREAKS + BLANKS)] = True
    inside = np.concatenate([[False], ~ends_word[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    pieces = np.cumsum(ends_piece[data])[starts] + np.searchsorted(bounds, starts, "right")
    edges = pa.py_buffer(np.append(np.column_stack([starts, ends]).ravel(), len(data)).astype(np.int64))
    both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(starts), [None, edges, pa.py_buffer(data)])
    return both.take(pa.array(np.arange(0, len(both), 2))), pieces


def phrases_in(words: np.ndarray, pieces: np.ndarray, longest: int) -> np.ndarray:
    """Every run of up to ``longest`` words of one piece, one row each, filled up with -1."""
    inside = [pieces[size - 1 :] == pieces[: max(len(pieces) - size + 1, 0)] for size in range(1, longest + 1)]
    rows, end = np.full((sum(map(np.count_nonzero, inside)), longest), -1, np.int32), 0
    for size, whole in enumerate(inside, 1):
        starts = np.flatnonzero(whole)
        for i in range(size):
            rows[end : end + len(starts), i] = words[starts + i]
        end += len(starts)
    return rows


def _cut_long_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of ``lang, text``; a text of more than a slice is cut at marks that no phrase crosses."""
    for part in text_slices(batches, max_bytes=SLICE):
        text = part.column("text")[0].as_buffer() if part.num_rows == 1 else None
        if text is None or text.size <= SLICE:
            yield part
            continue
        data, start = np.frombuffer(text, np.uint8), 0
        while start < len(data):
            stop = start + SLICE
            while stop < len(data) and not len(at := np.flatnonzero(np.isin(data[stop : stop + SLICE], list(BREAKS)))):
                stop += SLICE
            stop = stop + int(at[0]) + 1 if stop < len(data) else len(data)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([data[start:stop].tobytes()], pa.binary())], ["lang", "text"])
            start = stop


def _borders(texts: DataFrame, ranges: int, longest: int, sample: int) -> dict[str, list[list[bytes]]]:
    """Phrases that cut each language's phrases, in order, into ranges of about equal size."""
    share = min(1.0, sample / max(texts.count(), 1))
    rows = texts.sample(share, 7).select("lang", F.substring("text", 1, 4000).alias("text")).toArrow()
    borders = {}
    for lang in rows.column("lang").unique().to_pylist():
        mine = rows.filter(pa.compute.equal(rows.column("lang"), lang)).column("text").combine_chunks()
        words, pieces = words_of(mine)
        known, places = in_order(words)
        phrases, _ = summed(phrases_in(places, pieces, longest), None, len(known))
        parts = min(max(1, round(ranges * len(mine) / rows.num_rows)), len(phrases))
        at = np.unique(np.arange(1, parts) * len(phrases) // parts)
        borders[lang] = [[known[int(i)].as_py() for i in phrase if i >= 0] for phrase in phrases[at]]
    return borders


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, contained: float = 0.5, ranges: int | None = None, sample: int = 1000, text_col: str = "text"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a >= least`` times.
    Cut in two parts that occur ``l`` and ``r`` times, it scores ``a * a / (l * r)`` in
    millionths, rounded down; the lowest-scoring cut counts, the first among equals.  Phrases are
    left out if a longer one around them occurs at least ``contained`` times as often.  ``n``
    counts all words of the language.  Ties go to the greater ``a``, then to the phrase first in
    byte order.

    Null texts count as empty, rows without a language belong to ``und``, repeated rows count
    each time.  A language without a phrase that qualifies has no rows.

    Every slice of documents becomes one automaton per language and range of phrases.  Automata of
    a range are united; they keep phrases that occur ``least`` times, as no part of a phrase is
    rarer than the phrase.  Parts are then looked up in the automaton of their range.  A phrase on
    the border decides alone between two ranges, so a common first word can fill many of them.
    Borders come from the beginnings of about ``sample`` documents and decide nothing but balance.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    borders = _borders(texts, ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions")), longest, sample)
    shard = "lang string, range int, automaton binary"

    def count(batches):
        for part in _cut_long_texts(batches):
            rows = []
            for lang in part.column("lang").unique().to_pylist():
                words, pieces = words_of(part.filter(pa.compute.equal(part.column("lang"), lang)).column("text"))
                mine = borders.get(lang, [])
                known, places = in_order(pa.concat_arrays([words, pa.array([w for border in mine for w in border], pa.large_binary())]))
                phrases, counts = summed(phrases_in(places[: len(words)], pieces, longest), None, len(known))
                marks, at = np.full((len(mine), longest), -1, np.int32), len(words)
                for row, border in zip(marks, mine):
                    row[: len(border)] = places[at : at + len(border)]
                    at += len(border)
                keys = phrase_keys(np.concatenate([phrases, marks]), len(known))
                stops = [0, *np.searchsorted(keys[: len(phrases)], keys[len(phrases) :]), len(phrases)]
                for i, (start, stop) in enumerate(zip(stops, stops[1:])):
                    if start < stop:
                        rows.append((lang, i, CountAutomaton.build(known, phrases[start:stop], counts[start:stop]).to_bytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary()))], ["lang", "range", "automaton"])

    def unite(shards: pa.Table) -> pa.Table:
        words, phrases, counts = union([CountAutomaton.from_bytes(x.as_py()) for x in shards.column("automaton")])
        single = phrases[:, 1] < 0 if longest > 1 else np.ones(len(phrases), bool)
        often = counts >= least
        kept = CountAutomaton.build(words, phrases[often], counts[often]).to_bytes()
        return pa.table({"lang": shards.column("lang")[:1], "range": shards.column("range")[:1], "automaton": pa.array([kept], pa.binary()), "n": pa.array([counts[single].sum()], pa.int64())})

    def read(batches):
        for batch in batches:
            for lang, automaton in zip(batch.column("lang"), batch.column("automaton")):
                automaton = CountAutomaton.from_bytes(automaton.as_py())
                phrases, counts = automaton.phrases()
                sizes = (phrases >= 0).sum(axis=1)
                words = automaton.words.cast(pa.string()).take(pa.array(phrases[phrases >= 0]))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), words)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(counts), pa.string()), lists, pa.array(counts)], ["lang", "words", "a"])

    def route(batches):
        for batch in batches:
            ranges = np.zeros(batch.num_rows, np.int32)
            for i, (lang, words) in enumerate(zip(batch.column("lang").to_pylist(), batch.column("words").to_pylist())):
                ranges[i] = bisect_right(borders.get(lang, []), [word.encode() for word in words])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranges)], ["lang", "words", "range"])

    def look_up(parts: pa.Table, shards: pa.Table) -> pa.Table:
        lists = parts.column("words").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        words, places = in_order(lists.flatten().cast(pa.large_binary()))
        phrases = np.full((len(sizes), longest), -1)
        phrases[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = places
        counts = np.zeros(len(sizes), np.int64)
        for automaton in shards.column("automaton"):
            counts += CountAutomaton.from_bytes(automaton.as_py()).counts_of(words, phrases)
        return pa.table({"lang": parts.column("lang"), "words": lists, "f": pa.array(counts)})

    counted = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count, shard)
    shards = checkpoint(counted.groupBy("lang", "range").applyInArrow(unite, f"{shard}, n long"))
    phrases = checkpoint(shards.mapInArrow(read, "lang string, words array<string>, a long").where(F.size("words") > 1))
    size = F.size("words")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, size)})
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("words")).distinct()
    routed = parts.mapInArrow(route, "lang string, words array<string>, range int")
    found = checkpoint(routed.groupBy("lang", "range").cogroup(shards.groupBy("lang", "range")).applyInArrow(look_up, "lang string, words array<string>, f long"))

    def of(side: str, name: str) -> DataFrame:
        return found.select("lang", F.col("words").alias(side), F.col("f").alias(name))

    # Whole numbers of up to 38 digits; a score is at most a million.
    exact = "cast(1000000 as decimal(38,0)) * a * a div (cast(l as decimal(38,0)) * r)"
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "words").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner_sizes = F.sequence(F.lit(2), size - 1)
    inner = F.flatten(F.transform(inner_sizes, lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.slice("words", i, n))))
    around = phrases.where(size > 2).select("lang", "a", F.explode(inner).alias("words")).groupBy("lang", "words").agg(F.max("a").alias("longer"))
    left = lowest.join(around, ["lang", "words"], "left").where(F.expr(f"longer is null or longer < {contained} * a"))

    named = left.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = named.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = shards.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
