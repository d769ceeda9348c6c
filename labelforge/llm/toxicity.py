"""Score texts for toxicity with a small convolutional network."""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.words import PUNCTUATION, Words, hash_words, text_slices
from labelforge.session import checkpoint, ship_package

PREFIXES = (4, 5, 6)


def _encode(texts: pa.Array, buckets: int) -> tuple[Words, np.ndarray]:
    """Words of the texts and the embedding rows of each: the word itself and its beginnings."""
    words = hash_words(pa.compute.utf8_lower(texts), PUNCTUATION, PREFIXES)
    return words, np.stack([(h % np.uint64(buckets)).astype(np.int32) for h in (words.hashes, *words.prefixes)], axis=1)


@dataclass
class ConvClassifier:
    """Hashed word embeddings, filters over one to three words, the maximum of each over the
    text, and a logistic output.

    A word's vector is the sum of the rows of the word and of its first bytes, so endings that
    training never saw do not hide a stem.  Rows that training never saw are zero.
    """

    buckets: int = 1 << 18
    size: int = 8
    filters: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    seed: int = 7
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        draw = np.random.default_rng(self.seed)
        self.weights = {"embedding": draw.normal(0, 0.1, (self.buckets, self.size)).astype(np.float32)}
        for w in self.widths:
            self.weights[f"filter{w}"] = draw.normal(0, 0.5 / w, (w, self.size, self.filters)).astype(np.float32)
        self.weights["bias"] = np.zeros(self.filters * len(self.widths), np.float32)
        self.weights["output"] = draw.normal(0, 0.3, self.filters * len(self.widths)).astype(np.float32)
        self.weights["offset"] = np.array([-2.0], np.float32)

    def _pool(self, words: Words, rows: np.ndarray, places: bool):
        """The greatest response of every filter in each text and, if asked for, where it is."""
        counts = np.diff(words.offsets)
        full, texts = np.flatnonzero(counts), len(counts)
        vectors = self.weights["embedding"][rows].sum(axis=1)
        peaks = np.full((texts, self.filters * len(self.widths)), -np.inf, np.float32)
        at = np.full(peaks.shape, -1, np.int64)
        owners = words.owners()
        for i, w in enumerate(self.widths):
            n, columns = len(vectors) - w + 1, slice(i * self.filters, (i + 1) * self.filters)
            if n <= 0:
                continue
            response = np.full((len(vectors), self.filters), -np.inf, np.float32)
            response[:n] = sum(vectors[k : n + k] @ self.weights[f"filter{w}"][k] for k in range(w))
            response[:n][owners[:n] != owners[w - 1 :]] = -np.inf
            peaks[full, columns] = np.maximum.reduceat(response, words.offsets[full])
            if places:
                word, which = np.nonzero((response == peaks[owners, columns]) & np.isfinite(response))
                at[owners[word], which + i * self.filters] = word
        return vectors, peaks, at

    def logits(self, texts: pa.Array) -> np.ndarray:
        words, rows = _encode(texts, self.buckets)
        hidden = np.maximum(self._pool(words, rows, False)[1] + self.weights["bias"], 0)
        return hidden @ self.weights["output"] + self.weights["offset"]

    def fit(self, texts: pa.Array, labels: np.ndarray, importance: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = 0.08) -> None:
        """Minimise the weighted log loss with Adagrad; gradients flow through the peaks only."""
        total = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}
        seen = np.zeros(self.buckets, bool)
        draw = np.random.default_rng(self.seed)

        def step(name, gradient, rows=slice(None)):
            total[name][rows] += gradient**2
            self.weights[name][rows] -= rate * gradient / np.sqrt(total[name][rows])

        encoded = []
        for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), max_bytes=1 << 20):
            words, rows = _encode(part.column("text"), self.buckets)
            encoded += [rows[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
            seen[rows] = True
        for _ in range(-(-steps * batch // max(len(texts), 1))):
            order = draw.permutation(len(texts))
            for begin in range(0, len(order), batch):
                part = order[begin : begin + batch]
                rows = np.concatenate([encoded[i] for i in part])
                offsets = np.concatenate([[0], np.cumsum([len(encoded[i]) for i in part])])
                if not len(rows):
                    continue
                vectors, peaks, at = self._pool(Words(rows[:, 0], offsets, []), rows, True)
                raw = peaks + self.weights["bias"]
                hidden = np.maximum(raw, 0)
                score = 1 / (1 + np.exp(-(hidden @ self.weights["output"] + self.weights["offset"])))
                error = (score - labels[part]) * importance[part] / len(part)
                back = error[:, None] * self.weights["output"] * (raw > 0)
                text, which = np.nonzero((at >= 0) & (back != 0))
                slope, word, width, column = back[text, which], at[text, which], which // self.filters, which % self.filters
                touched, moves = [], []
                for i, w in enumerate(self.widths):
                    mine = width == i
                    change = np.zeros_like(self.weights[f"filter{w}"])
                    for k in range(w):
                        np.add.at(change[k].T, column[mine], slope[mine, None] * vectors[word[mine] + k])
                        move = slope[mine, None] * self.weights[f"filter{w}"][k][:, column[mine]].T
                        touched.append(rows[word[mine] + k].ravel())
                        moves.append(np.repeat(move, rows.shape[1], axis=0))
                    step(f"filter{w}", change)
                unique, inverse = np.unique(np.concatenate(touched), return_inverse=True)
                change = np.zeros((len(unique), self.size), np.float32)
                np.add.at(change, inverse, np.concatenate(moves))
                step("embedding", change, unique)
                step("output", hidden.T @ error)
                step("bias", back.sum(axis=0))
                step("offset", error.sum(keepdims=True))
        self.weights["embedding"][~seen] = 0


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, longest: int = 20_000, default: float = 0.3) -> ConvClassifier:
    """Fit the classifier on the texts of ``docs`` that ``labels`` (doc_id, toxic) covers.

    At most ``sample`` labelled documents, half of each label, teach it: those least by a hash of
    the id.  Texts of more than ``longest`` characters teach nothing.  Both bound the memory of the
    task that trains; the driver gets the weights only.  Rows are weighted so that scores keep the
    label's share among all labelled rows.
    All other labelled documents, of any length, are then scored by Spark, and each language with
    20 toxic ones among them gets the threshold with the best F1 score; ``default`` serves the
    others.  Null texts count as empty, rows without a label are left out, and a repeated row
    counts each time; without any labels every score stays low.
    """
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    halves = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for label in (0, 1)]
    drawn = checkpoint(halves[0].union(halves[1]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    # At most ``sample`` pairs of numbers, so no text is shuffled to find the few that are needed.
    chosen = texts.where(F.length("text") <= longest).join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")

    def learn(batches):
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("doc_id", "text", "toxic")])
        taught = rows.column("toxic").to_numpy().astype(np.float32)
        number = np.bincount(taught.astype(int), minlength=2)
        share = np.array([counts.get(label, 0) / max(int(number[label]), 1) for label in (0, 1)], np.float32)
        importance = share[taught.astype(int)] / max(share[taught.astype(int)].mean(), 1e-9)
        fitted = ConvClassifier()
        fitted.fit(rows.column("text").combine_chunks(), taught, importance)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fitted.weights)])], ["weights"])

    ship_package(docs.sparkSession)
    model = ConvClassifier(thresholds={"": default})
    learned = chosen.repartition(1).mapInArrow(learn, "weights binary").first()
    if learned is None:
        return model
    model.weights = pickle.loads(learned["weights"])

    rest = usable.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_anti")
    scored = score_toxicity(texts, model).join(rest, "doc_id")
    steps = scored.groupBy("lang", F.floor(F.col("toxicity") * 20 + 1e-9).alias("step")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    by_lang: dict[str, np.ndarray] = {}
    for r in steps.where("lang is not null").collect():
        by_lang.setdefault(r["lang"], np.zeros((21, 2)))[int(r["step"])] = r["n"], r["toxic"]
    for lang, found in by_lang.items():
        if found[:, 1].sum() >= 20:
            flagged, hits = found[::-1].cumsum(axis=0)[::-1][1:20].T  # at thresholds 0.05, 0.10, ... 0.95
            f1 = 2 * hits / (flagged + found[:, 1].sum())
            model.thresholds[lang] = float(np.median(np.arange(1, 20)[f1 >= f1.max() - 1e-9]) / 20)
    return model


def score_toxicity(docs: DataFrame, model: ConvClassifier) -> DataFrame:
    """All columns of ``docs`` but earlier ones of these names, plus ``toxicity`` and ``is_toxic``.

    The score depends on the text alone and on all of it.  ``is_toxic`` compares it with the
    threshold of the row's language.  Null texts are scored as empty ones.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "is_toxic")]
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one embedding table of fixed size

    @F.pandas_udf("double")
    def toxicity(texts):
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        logits = [shared.value.logits(pa.compute.fill_null(part.column("text"), "")) for part in text_slices(iter([column]), max_bytes=1 << 20)]
        return pd.Series(1 / (1 + np.exp(-np.concatenate([*logits, np.zeros(0)]).astype(float))))

    threshold = F.lit(model.thresholds.get("", 0.3))
    for name, value in model.thresholds.items():
        threshold = F.when(F.col("lang") == name, value).otherwise(threshold) if name and "lang" in kept else threshold
    return docs.select(*kept, toxicity("text").alias("toxicity")).withColumn("is_toxic", F.col("toxicity") >= threshold)
