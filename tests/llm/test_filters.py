"""URL rules, toxicity, personal data and secrets."""

from __future__ import annotations

import random
import re

import pytest

from labelforge.llm.aliases import judge_urls
from labelforge.llm.personal_data import KINDS, SpanModel, certain_spans, find_personal_data, luhn, train_spans
from labelforge.llm.secrets import scan_secrets, train_secret_filter
from labelforge.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.helpers import ODD_TEXTS, documents, prose

RULES = (("allow", "org/"), ("block", "bad.org/x/"), ("block", "com/de/"), ("allow", "com/de/ok"))


def test_longest_rule_decides_and_blocks_pass_to_aliases(spark):
    link = '<link rel="canonical" href="http://a.com/de/1">'
    refresh = '<meta http-equiv="refresh" content="0; url=http://b.net/start">'
    pages = [
        (1, "HTTP://A.COM/de/1?q", None, "block"),
        (2, "http://copy.net/1", link, "block"),
        (3, "http://far.net/2", refresh, "block"),
        (4, "http://b.net/start", link, "block"),
        (5, "http://x.bad.org/x/y", "", "block"),
        (6, "http://good.org/", '<link href="/x" rel=canonical>', "allow"),
        (7, "http://a.com/de/ok/1", None, "allow"),
        (8, "http://alias.net/9", '<link rel="canonical" href="http://a.com/de/ok/1">', "allow"),
        (9, None, link, "allow"),
        (10, "no address", "", "allow"),
        (11, "http://notcom/de/", None, "allow"),
    ]
    docs = spark.createDataFrame([(*p[:3], "extra") for p in pages], "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in judge_urls(docs, RULES).collect()}
    assert {i: r.verdict for i, r in rows.items()} == {p[0]: p[3] for p in pages}
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("a.com", "/de/1", "com/de/")
    assert (rows[9].host, rows[9].path, rows[9].rule) == ("", "", None)
    assert judge_urls(docs.where("false"), RULES).collect() == []


def test_toxicity_is_learned_from_other_documents(spark):
    # Made-up insults: two stems with endings that differ from text to text.
    texts, labels = [], []
    for i in range(600):
        words = prose(i, 30 + i % 40)
        if i % 3 == 0:
            words[i % 30] = f"{'gromp' if i % 2 else 'flurbi'}{i}"
        texts.append(" ".join(words))
        labels.append((i, int(i % 3 == 0)))
    docs = documents(spark, texts + ODD_TEXTS)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity(docs, marks.where("doc_id < 400"))
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = sum((rows[i].toxicity >= 0.3) == bool(toxic) for i, toxic in labels[400:])
    assert right >= 190
    assert all(0 <= r.toxicity <= 1 for r in rows.values()) and len(rows) == len(texts) + len(ODD_TEXTS)


def test_toxicity_brings_no_texts_to_the_driver(spark, monkeypatch):
    def to_arrow(_):
        raise AssertionError("the driver's memory must not hold the texts")

    monkeypatch.setattr(type(spark.range(0)), "toArrow", to_arrow)
    docs = documents(spark, ["good words", "bad words"] * 20)
    model = train_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    scores = {r.text: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert scores["good words"] < scores["bad words"]


def test_toxicity_without_labels_scores_low(spark):
    docs = documents(spark, ODD_TEXTS)
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(not r.is_toxic for r in score_toxicity(docs, model).collect())


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_certain_spans_equal_the_plain_patterns():
    draw = random.Random(4)
    for _ in range(20_000):
        text = "".join(draw.choice("0019+-. ()@a.b1234") for _ in range(draw.randrange(45)))
        assert certain_spans(text) == plain_spans(text), text


def test_personal_data_keeps_certain_spans_and_adds_forms_it_learned(spark):
    # Made-up numbers and addresses.
    texts = [f"call +1 ({100 + i}) 555-{1000 + i} or write to m{i}@mail{i}.example.com now" for i in range(60)]
    texts += ["call 1 (123) 555-1234 today", *ODD_TEXTS]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_personal_data(docs, train_spans(docs)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].certain] == plain_spans(text or "")
        assert set(rows[i].certain) <= set(rows[i].spans)
        assert [s.kind for s in rows[i].spans] == sorted((s.kind for s in rows[i].spans), key=KINDS.index)
    assert [texts[60][s.start : s.end] for s in rows[60].spans if s.kind == "phone"] == ["1 (123) 555-1234"]


def test_segmentation_gradient_is_that_of_the_likelihood():
    model, whole, gold = SpanModel({}), "99-99 99.9", [("card", 0, 5)]
    change = model.gradient(whole, gold)
    key = max(change, key=lambda k: abs(change[k]))

    def loss(step):
        moved = SpanModel({key: step})
        table = moved.segments(whole)
        import numpy as np

        ahead, cuts = [0.0], [0, *(m.end() for m in re.finditer("[0-9]+|[A-Za-z]+|.", whole))]
        for j in range(1, len(table)):
            ahead.append(np.logaddexp.reduce([ahead[i] + score for i, _, _, score in table[j]]))
        return sum(s for j in range(1, len(table)) for i, k, _, s in table[j] if (k, cuts[i], cuts[j]) in gold) - ahead[-1]

    assert (loss(1e-4) - loss(-1e-4)) / 2e-4 == pytest.approx(change[key], abs=1e-4)


def test_secret_filter_tells_tokens_from_look_alikes(spark):
    # Made-up tokens and checksums.
    draw = random.Random(9)
    texts, labels = [], []
    for i in range(300):
        value = "".join(draw.choice("0123456789abcdef") for _ in range(40))
        texts.append(f'some text {"api token" if i % 2 else "file checksum"} = "{value}" more')
        labels.append(i % 2)
    labelled = spark.createDataFrame([(i, "a/b.txt", t, y) for i, (t, y) in enumerate(zip(texts, labels))], "doc_id long, source string, text string, is_secret int")
    model = train_secret_filter(labelled.where("doc_id < 200"))
    rows = scan_secrets(documents(spark, texts[200:] + ODD_TEXTS), model).collect()
    assert len(rows) == 100
    assert sum(r.is_secret == bool(labels[200 + r.doc_id]) for r in rows) >= 98
    assert {r.end - r.start for r in rows} == {40}
    assert train_secret_filter(labelled.where("false")) is None
    assert all(r.is_secret and r.probability is None for r in scan_secrets(documents(spark, texts[:5]), None).collect())
