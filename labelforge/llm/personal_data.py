"""Find e-mail addresses, IP addresses, card and phone numbers in texts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where these do: at the start of a run of characters or digits.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
            end = found.end()
        at = text.find("@", max(at + 1, end))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what has the full form of its kind, by kind, then start."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _MARK.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


#: A number or an address with what belongs to it: the parts of a window that may hold a span.
_WINDOW = re.compile(r"[(+]?[0-9@][0-9@A-Za-z._%()+-]*(?:\x20?[(+]?[0-9][0-9@A-Za-z._%()+-]*)*")
_PART = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)
_LONGEST = 16


def windows(text: str) -> list[tuple[int, str]]:
    """Start and text of the stretches of 7 characters or more around digits and ``@``."""
    if not _MARK.search(text):
        return []
    return [(m.start(), m[0]) for m in _WINDOW.finditer(text) if m.end() - m.start() >= 7]


def shape(text: str) -> str:
    """The text with every digit as 9 and every letter as a."""
    return re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", text))


@lru_cache(200_000)
def span_features(whole: str, start: int, end: int) -> tuple[str, ...]:
    """What a candidate span looks like as a whole, from its shape and the characters beside it."""
    span = whole[start:end]
    groups = [len(g) for g in re.findall("9+", span)]
    rest = re.sub("[9a]+", "", span)
    return (
        f"digits {min(sum(groups), 20)}",
        f"groups {min(len(groups), 8)} longest {min(max(groups, default=0), 20)}",
        f"marks {''.join(sorted(set(rest)))}",
        f"letters {'a' in span} at {span.count('@')} dots {min(span.count('.'), 4)}",
        f"begins {span[0]} after {whole[start - 1 : start] if start else '^'}",
        f"ends {span[-1]} before {whole[end : end + 1] or '$'}",
    )


@dataclass
class SpanModel:
    """A semi-Markov conditional random field over the parts of a window.

    A segment is either one part outside any span or a whole candidate span of up to 16 parts;
    its score is the sum of its features' weights for its kind.  Dynamic programming sums over,
    or finds the best of, all ways to cut a window into segments.
    """

    weights: dict[tuple[str, str], float]

    def segments(self, whole: str) -> list[list[tuple[int, str, tuple[str, ...], float]]]:
        """For each cut, the segments that end there: first cut, kind, features, score."""
        cuts = [0, *(m.end() for m in _PART.finditer(whole))]
        table: list[list] = [[] for _ in cuts]
        for j in range(1, len(cuts)):
            table[j].append((j - 1, "", (), 0.0))
            if whole[cuts[j] - 1] in "9a":
                for i in range(max(0, j - _LONGEST), j):
                    if whole[cuts[i]] in "9a+(" and re.search("9.*9.*9|@", whole[cuts[i] : cuts[j]]):
                        features = span_features(whole, cuts[i], cuts[j])
                        table[j] += [(i, kind, features, sum(self.weights.get((kind, f), 0.0) for f in features) - 1.0) for kind in KINDS]
        return table

    def gradient(self, whole: str, gold: list[tuple[str, int, int]]) -> Counter:
        """Features of the true segmentation less their expected number under the model."""
        table, cuts = self.segments(whole), [0, *(m.end() for m in _PART.finditer(whole))]
        n = len(cuts)
        ahead, behind = np.full(n, -np.inf), np.full(n, -np.inf)
        ahead[0] = behind[-1] = 0
        for j in range(1, n):
            ahead[j] = np.logaddexp.reduce([ahead[i] + score for i, _, _, score in table[j]])
        for j in range(n - 1, 0, -1):
            for i, _, _, score in table[j]:
                behind[i] = np.logaddexp(behind[i], behind[j] + score)
        change, true = Counter(), set(gold)
        for j in range(1, n):
            for i, kind, features, score in table[j]:
                if kind:
                    value = float((kind, cuts[i], cuts[j]) in true) - float(np.exp(ahead[i] + score + behind[j] - ahead[-1]))
                    for feature in features:
                        change[kind, feature] += value
        return change

    def decode(self, whole: str) -> list[tuple[str, int, int]]:
        """The spans of the best segmentation of a window, given by its shape."""
        table, cuts = self.segments(whole), [0, *(m.end() for m in _PART.finditer(whole))]
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for j in range(1, len(cuts)):
            best.append(max(((best[i][0] + score, i, kind) for i, kind, _, score in table[j]), key=lambda x: x[0]))
        spans, j = [], len(cuts) - 1
        while j > 0:
            _, i, kind = best[j]
            if kind:
                spans.append((kind, cuts[i], cuts[j]))
            j = i
        return spans


def train_spans(docs: DataFrame, sample: int = 4000, rounds: int = 25, rate: float = 0.5) -> SpanModel:
    """Fit the field on at most ``sample`` windows, chosen by a hash of their text.

    The spans that have the full form of a kind are the labels.  Each window that holds one is
    also used with the leading ``+`` left out, so that the field learns forms beyond the sure ones.
    """

    def label(batches):
        for batch in batches:
            shapes, spans = [], []
            for text in batch.column("text").to_pylist():
                for _, window in windows(text or ""):
                    shapes.append(shape(window))
                    spans.append(";".join(f"{k}:{a}:{b}" for k, a, b in certain_spans(window)))
            yield pa.RecordBatch.from_arrays([pa.array(shapes, pa.string()), pa.array(spans, pa.string())], ["shape", "spans"])

    found = docs.select("text").mapInArrow(label, "shape string, spans string").groupBy("shape", "spans").agg(F.count("*").alias("n"))
    rows = found.orderBy(F.desc("n"), F.xxhash64("shape", "spans"), "shape", "spans").limit(sample // 10).collect()
    examples: Counter = Counter()
    for row in rows:
        gold = tuple((k, int(a), int(b)) for k, a, b in (s.split(":") for s in row["spans"].split(";") if s))
        examples[row["shape"], gold] += row["n"]
        if row["shape"].startswith("+") and gold and gold[0][:2] == ("phone", 0):
            moved = tuple((k, max(a - 1, 0), b - 1) for k, a, b in gold)
            examples[row["shape"][1:], moved] += row["n"]
    model, total = SpanModel({}), sum(examples.values())
    for _ in range(rounds if total else 0):
        change: Counter = Counter()
        for (whole, gold), n in examples.items():
            for key, value in model.gradient(whole, list(gold)).items():
                change[key] += value * (n / total) ** 0.5
        for key, value in change.items():
            model.weights[key] = model.weights.get(key, 0.0) * 0.995 + rate * value
    return model


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, certain, spans``: arrays of ``kind, start, end`` for every row.

    ``certain`` are the spans with the full form of their kind; ``spans`` adds what the model
    finds beside them.  Positions count code points, the end is exclusive, and both arrays are
    ordered by kind (email, ip, card, phone), then start.  Null and empty texts have none.
    Repeated rows are handled alike; columns other than the id and the text are not read.
    """
    source = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches):
        decode = lru_cache(100_000)(model.decode)
        for batch in batches:
            certain, every = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sure = certain_spans(text)
                more = []
                for start, window in windows(text):
                    more += [(kind, start + a, start + b) for kind, a, b in decode(shape(window)) if not any(a + start < y and x < b + start for _, x, y in sure)]
                certain.append(sure)
                every.append(sorted(sure + more, key=lambda s: (KINDS.index(s[0]), s[1])) if more else sure)
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], span_type) for spans in (certain, every)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "certain", "spans"])

    id_type = source.schema[0].dataType.simpleString()
    kind = "array<struct<kind: string, start: int, end: int>>"
    return source.mapInArrow(find, f"`{id_col}` {id_type}, certain {kind}, spans {kind}")
