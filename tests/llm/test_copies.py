"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_copies, drop_near_copies
from labelforge.llm import components
from labelforge.llm.components import connected_components
from labelforge.llm.exact_copies import exact_copies
from labelforge.llm.near_copies import dart_signatures, near_copy_classes, pairs_across
from labelforge.llm.passages import remove_repeated_passages
from tests.llm.helpers import ODD_TEXTS, documents, prose


def test_exact_copies_ignore_white_space_and_keep_the_longest(spark):
    texts = ["a b c", "abc", "a  b\tc", "abd", *ODD_TEXTS, "a bc", "abc"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_copies(documents(spark, texts)).collect()} == want


def test_exact_copies_of_an_empty_table(spark):
    assert exact_copies(documents(spark, ["x"]).where("false")).collect() == []


def test_repeated_rows_are_copies(spark):
    docs = documents(spark, ["same text"])
    rows = exact_copies(docs.union(docs)).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in rows] == [(0, 2, True)] * 2


def test_a_group_in_several_parts_is_one_group(spark):
    texts = ["same  text" if i == 70 else "same text" for i in range(300)] + [f"text {i}" for i in range(20)]
    rows = exact_copies(documents(spark, texts), salts=7).collect()
    assert sorted((r.keep_id, r.group_size) for r in rows) == sorted([(70, 300)] * 300 + [(i, 1) for i in range(300, 320)])
    assert [r.doc_id for r in rows if r.kept and r.group_size > 1] == [70]


def test_every_row_gets_one_hash_whether_repeated_or_without_id(spark):
    docs = documents(spark, ["same text", "alone", None]).withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    rows = exact_copies(docs.union(docs), hash_all=True).collect()
    want = [hashlib.sha256(x).hexdigest() for x in (b"sametext", b"alone", b"") for _ in range(2)]
    assert sorted(r.text_sha256 for r in rows) == sorted(want)
    assert all(r.group_size == 2 for r in rows)


def test_stages_keep_one_row_of_each_group_whatever_the_ids(spark):
    copy = " ".join(prose(60, 90))
    near = copy + " more"
    # Repeated rows, copies without an id, and different texts that share an id.
    ids = [(7, "twice"), (7, "twice"), (None, copy), (None, copy), (5, copy), (5, "only here"), (None, "no id"), (9, "a  b"), (3, "a b")]
    docs = spark.createDataFrame(ids, "doc_id long, text string")
    left = drop_exact_copies(spark, docs, "")
    want = {(7, "twice"), (5, copy), (5, "only here"), (None, "no id"), (9, "a  b")}
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame(list(want), docs.schema).collect()))
    docs = docs.union(spark.createDataFrame([(4, near), (None, near)], docs.schema)).where("text not like 'a %'")
    left = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 4 and set(left) == {(7, "twice"), (4, near), (5, "only here"), (None, "no id")}


def test_stages_do_not_copy_a_parquet_table(spark, tmp_path, monkeypatch):
    made = []
    monkeypatch.setattr("corpus_pipeline.fresh_dir", lambda *_: made.append(str(tmp_path / "copy")) or made[-1])
    near = " ".join(prose(61, 90))
    rows = [(i, text) for i, text in enumerate(["a b", "ab", "a b", near, near + " more", "alone"])] + [(0, "a b")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert docs.rdd.getNumPartitions() > 1
    assert sorted(r.doc_id for r in drop_exact_copies(spark, docs, "").collect()) == [0, 3, 4, 5]
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [0, 1, 3, 5]
    assert not made


def brute_force_removal(texts, window):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    left = []
    for w in words:
        drop = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        left.append((b" ".join(x for i, x in enumerate(w) if i not in drop).decode(), len(w), len(drop)))
    return left


def test_repeated_passages_match_brute_force(spark):
    shared, line = prose(1, 60), prose(2, 7)
    texts = [" ".join(prose(10 + i, 40) + shared[i : 60 - i] + prose(30 + i, 9)) for i in range(12)]
    texts += [" ".join(line * 9), " ".join(prose(50, 34)), " ".join(prose(50, 34)), " ".join(prose(51, 35)), " ".join(prose(51, 35)), *ODD_TEXTS]
    for window in (35, 4):
        got = remove_repeated_passages(documents(spark, texts), window).collect()
        want = brute_force_removal(texts, window)
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == dict(enumerate(want))


def test_near_copies_match_brute_force(spark):
    base, texts = prose(3, 300), []
    for i in range(25):
        words = list(base)
        for k in range(i):
            words[(37 * k + i) % 300] = f"new{i}x{k}"
        texts.append(" ".join(words))
    texts += [" ".join(prose(100 + i, 80)) for i in range(20)] + ["a b c", "a b  c", "a b d", *ODD_TEXTS]
    rows = {r.doc_id: r for r in near_copy_classes(documents(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {None})
    edges = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    parent = list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in edges:
        high, low = max(root(a), root(b)), min(root(a), root(b))
        parent[high] = low
    blank = {i for i, text in enumerate(texts) if not (text or "").split()}
    assert {i: r.class_id for i, r in rows.items() if i not in blank} == {i: root(i) for i in range(len(texts)) if i not in blank}


def test_near_copies_within_a_group_of_template_texts(spark):
    # Two texts share the template, a similarity of 0.75; those of a pair share 13 words more: 0.82.
    template, texts = prose(4, 244), []
    for i in range(400):
        pair = [f"pair{i // 2}x{k}" for k in range(13)] if i < 120 else []
        texts.append(" ".join(template + pair + [f"own{i}x{k}" for k in range(40 - len(pair))]))
    rows = near_copy_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 if i < 120 else i for i in range(400)}


def test_repetition_does_not_hide_near_copies(spark):
    texts = [" ".join(prose(200 + i, 100) * times) for i in range(30) for times in (1, 10)]
    rows = near_copy_classes(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in rows} == {i: (i - i % 2, 1) for i in range(60)}


def test_signatures_agree_as_often_as_the_texts_are_similar():
    draw = np.random.default_rng(0)
    elements = draw.integers(0, 1 << 63, 1300).astype(np.uint64)
    first, second = elements[:1000], elements[300:]
    of = np.repeat([0, 1], 1000)
    a, b = dart_signatures(of, np.concatenate([first, second]), 2, 2048)
    assert abs((a == b).mean() - 700 / 1300) < 0.05


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert len(got) == 71


def test_components_of_a_graph_in_several_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)}


def test_components_of_a_small_graph_take_few_tasks(spark):
    """Spark's driver remembers every task, so their number must not follow the partitions alone."""
    context, partitions, coalesce = spark.sparkContext, "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, 40)
    spark.conf.set(coalesce, False)
    context.setJobGroup("components", "components of a chain")
    try:
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(8)], "a long, b long"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(partitions, before)
        spark.conf.unset(coalesce)
    status = context.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup("components") for stage in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    assert 0 < tasks < 1000


def test_pairs_across_a_large_class_and_others(spark):
    base = prose(70, 120)
    group = [(i, 0, " ".join([*base, f"own{i}"])) for i in range(200)]
    near = [(1000 + i, 1000 + i, " ".join([f"x{i}", *base[4 + i :]])) for i in range(6)]
    far = [(2000 + i, 2000 + i, " ".join(base[:30] + prose(80 + i, 90))) for i in range(6)]
    texts = {i: (component, text.split()) for i, component, text in group + near + far}
    sets = {i: {tuple(words[k : k + 5]) for k in range(len(words) - 4)} for i, (_, words) in texts.items()}
    similar = {
        (a, b) for a in texts for b in texts
        if a < b and texts[a][0] != texts[b][0] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    }
    found = {tuple(r) for r in pairs_across(spark.createDataFrame(group + near + far, "id long, component long, text string"), 0.8, 5).collect()}
    assert similar and similar <= found
    assert all(a < b and texts[a][0] != texts[b][0] for a, b in found)
