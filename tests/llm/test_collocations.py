"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from labelforge.llm import collocations as module
from labelforge.llm.collocations import collocations
from labelforge.llm.count_automata import CountAutomaton, in_order, summed, union
from tests.llm.helpers import ODD_TEXTS


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in often.items():
            if any(100 * b >= 50 * a and len(q) > len(phrase) and phrase in (q[:2], q[1:]) for q, b in often.items()):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, a int")


def texts(seed: int, number: int):
    draw = random.Random(seed)
    words = ["New", "York", "new", "a", "b", "c", "É", "é", "zz", "漢字", "x-y", "\x1f"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " !"]
    for _ in range(number):
        yield draw.choice(["en", "en", "fr", None, "und"]), "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(80)))


@pytest.mark.parametrize(("ranges", "top", "slice_bytes"), [(1, 2000, 1 << 24), (40, 12, 60)])
def test_equals_counting_all_phrases(spark, monkeypatch, ranges, top, slice_bytes):
    monkeypatch.setattr(module, "SLICE", slice_bytes)
    rows = [*texts(ranges, 150), *(("en", text) for text in ODD_TEXTS)]
    got = collocations(table(spark, rows), least=5, top=top, ranges=ranges)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, top)


def test_counting_a_slice_takes_bounded_memory():
    draw = np.random.default_rng(3)
    text = " ".join(f"w{i}" for i in draw.integers(0, 90_000, module.SLICE // 6)).encode()[: module.SLICE]
    tracemalloc.start()
    words, pieces = module.words_of(pa.array([text], pa.binary()))
    known, places = in_order(words)
    phrases, counts = summed(module.phrases_in(places, pieces, 3), None, len(known))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == 3 * len(words) - 3
    assert peak < 200 << 20


def test_an_empty_table_and_texts_without_phrases(spark):
    docs = table(spark, [("en", "a b"), (None, None)])
    assert collocations(docs).collect() == []
    assert collocations(docs.where("false")).collect() == []


def test_automata_unite_and_answer():
    draw = random.Random(5)
    parts, total = [], Counter()
    for _ in range(4):
        phrases = [tuple(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 4))) for _ in range(300)]
        total.update(phrases)
        words, places = in_order(pa.array([w.encode() for p in phrases for w in p], pa.large_binary()))
        places, rows = iter(places), np.full((len(phrases), 3), -1)
        for row, phrase in zip(rows, phrases):
            row[: len(phrase)] = [next(places) for _ in phrase]
        parts.append(CountAutomaton.from_bytes(CountAutomaton.build(words, *summed(rows, None, len(words))).to_bytes()))
    words, phrases, counts = union(parts)
    names = [w.decode() for w in words.to_pylist()]
    assert {tuple(names[i] for i in p if i >= 0): n for p, n in zip(phrases, counts)} == total
    assert [tuple(p) for p in phrases] == sorted(tuple(p) for p in phrases)
    whole = CountAutomaton.build(words, phrases, counts)
    even = CountAutomaton.build(words, phrases, np.ones(len(phrases), np.int64))
    assert sum(len(level[1]) for level in even.levels) < len(phrases)
    asked = [tuple(draw.choice("abcdefghi") for _ in range(draw.randrange(1, 4))) for _ in range(500)]
    letters = pa.array([c.encode() for c in "abcdefghi"], pa.large_binary())
    rows = np.array([[("abcdefghi".index(w)) for w in p] + [-1] * (3 - len(p)) for p in asked])
    assert list(whole.counts_of(letters, rows)) == [total[p] for p in asked]
