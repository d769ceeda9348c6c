"""Mixing to target shares, packing and vector search."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelforge.llm.mixing import mix_to_targets
from labelforge.llm.packing import fullest, pack, plan_sequences, token_pieces
from labelforge.llm.queries import TARGETS
from labelforge.llm.vector_search import greatest_products
from tests.llm.helpers import ODD_TEXTS, documents, prose


def test_expected_tokens_have_the_target_shares(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(prose(i, draw.randrange(1, 60))), draw.choice(["en", "en", "en", "de", None]), draw.choice(["a", "a", "b", "c"])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"a": 0.2, "b": 0.5, "missing": 0.3}, "lang": {"en": 0.6, "de": 0.4}}
    mixed = mix_to_targets(docs, targets)
    expected = mixed.withColumn("t", F.col("mix_tokens") * F.col("mix_probability"))
    for column, shares in {"source": {"a": 2 / 7, "b": 5 / 7}, "lang": targets["lang"]}.items():
        got = {r[0]: r[1] for r in expected.groupBy(column).agg(F.sum("t")).collect()}
        for value, share in shares.items():
            assert abs(got[value] / sum(got.values()) - share) < 1e-3
    rows = mixed.collect()
    assert len(rows) == 1500 and max(r.mix_probability for r in rows) == 1.0
    taken, chance = sum(r.mix_selected for r in rows), sum(r.mix_probability for r in rows)
    assert abs(taken - chance) < 4 * chance**0.5


def test_unlisted_sources_and_languages_keep_their_share(spark):
    sources, langs = ["src0", "src1", "src2", "src3", "src4", "src5", "new", None], ["en", "de", "fr", "es", "en", "de", "it", None]
    rows = [(i, " ".join(prose(i, 20)), langs[i // 8 % 8], sources[i % 8]) for i in range(640)]
    mixed = mix_to_targets(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), TARGETS)
    expected = mixed.withColumn("t", F.col("mix_tokens") * F.col("mix_probability"))
    for column in ("source", "lang"):
        unlisted = ~F.coalesce(F.col(column).isin(*TARGETS[column]), F.lit(False))
        share = expected.agg(F.sum(F.when(unlisted, F.col("t"))) / F.sum("t")).first()[0]
        assert abs(share - 0.25) < 1e-3
    taken = mixed.where("mix_selected").select("source", "lang").collect()
    assert {r.source for r in taken} == set(sources) and {r.lang for r in taken} == set(langs)


def test_mixing_a_corpus_without_listed_values(spark):
    docs = documents(spark, ["a b", "c d"], lang="it").withColumn("source", F.lit(None).cast("string"))
    assert [r.mix_selected for r in mix_to_targets(docs, TARGETS).collect()] == [True, True]


def test_mixing_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    assert mix_to_targets(docs, {"lang": {"en": 1.0}}).count() == len(ODD_TEXTS)
    assert mix_to_targets(docs.where("false"), {"lang": {"en": 1.0}}).collect() == []


def test_fullest_combination_is_the_best_there_is():
    draw = random.Random(1)
    for _ in range(200):
        counts, room = np.zeros(31, np.int64), draw.randrange(31)
        for length in draw.sample(range(1, 31), 4):
            counts[length] = draw.randrange(1, 4)
        items = np.repeat(np.arange(31), counts)
        best = max(s for k in range(len(items) + 1) for c in itertools.combinations(items, k) if (s := sum(c)) <= room)
        chosen = fullest(counts, room)
        assert sum(length * times for length, times in chosen) == best
        assert all(times <= counts[length] for length, times in chosen)


def test_plan_places_every_piece_once():
    plan = plan_sequences({1000: 7, 3096: 5, 4096: 2, 1: 100}, 4096)
    assert plan[:, 2].max() + 1 <= 10


def test_packed_tokens_give_back_the_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = [" ".join(prose(i, 1 + i * 7)) for i in range(40)] + ["Éa's \t  don't\n\x0bx", "It's. WORD., Word word. É., 9.$ A$. $$$ \u0130. 'S!", *ODD_TEXTS]
    pieces = token_pieces(documents(spark, texts), tokenizer, 64)
    packed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("digest")), 64).collect()
    plain, own, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packed:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sum(r.length for r in own[i]) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.digest for r in own[i])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    first_fit = []
    for length in sorted((r.length for r in packed), reverse=True):
        at = next((i for i, filled in enumerate(first_fit) if filled + length <= 64), None)
        if at is None:
            first_fit.append(length)
        else:
            first_fit[at] += length
    assert len(sequences) <= len(first_fit)


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    points = {i: [float(x) for x in draw.integers(-4, 5, 6)] for i in range(700)}
    odd = [(1000, None), (1010, [float("nan")] * 6), (1020, []), (1030, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1040, [float("inf")] * 6)]
    rows = spark.createDataFrame([*points.items(), *odd], "vec_id long, embedding array<double>").withColumn("id", F.lit("extra"))
    got = greatest_products(rows, F.col("vec_id") % 10 == 0, shard_rows=150, block_rows=20).collect()
    want = {}
    for q in range(0, 700, 10):
        scores = sorted((-float(np.dot(points[q], p)), i) for i, p in points.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {(r.query_id, r["rank"]): (r.id, r.score) for r in got} == want
    assert greatest_products(rows.where("false"), F.lit(True)).collect() == []
