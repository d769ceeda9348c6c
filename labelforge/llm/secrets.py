"""Find credentials in texts and remove false positives with a random forest."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.session import checkpoint

#: Long runs of the characters that keys, tokens and encoded data are made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_WORD = re.compile(r"[^\W\d_]{3,}")
_NEIGHBOURS, _PATHS = 48, 16


def covered_share(candidate: str, dictionary: set[str]) -> float:
    """Share of the characters that words of the dictionary cover, longest first from the left."""
    low, at, covered = candidate.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at : at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def candidate_features(candidate: str, before: str, after: str, path: str, dictionary: set[str]) -> list[float]:
    """Length, character mix and transitions, dictionary coverage, neighbouring words and path."""
    codes = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in candidate])
    shares = np.bincount(codes, minlength=4) / len(codes)
    hexadecimal = float(all(c in "0123456789abcdefABCDEF" for c in candidate))
    changes = float(np.mean(codes[1:] != codes[:-1]))
    near, where = np.zeros(_NEIGHBOURS), np.zeros(_PATHS)
    for word in [*_WORD.findall(before)[-2:], *_WORD.findall(after)[:1]]:
        near[zlib.crc32(word.lower().encode()) % _NEIGHBOURS] = 1
    for part in re.split(r"[/\\.]", path):
        where[zlib.crc32(part.lower().encode()) % _PATHS] = 1
    assigned = float(bool(re.search(r"""[=:]\s*["']?$""", before)))
    own = [len(candidate), *shares, hexadecimal, changes, len(set(candidate)) / len(candidate), covered_share(candidate, dictionary), assigned]
    return [float(x) for x in (*own, *near, *where)]


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", path_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, start, end, features`` and the columns ``keep`` of every candidate in every text."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.col("text").alias("text"), *[F.col(c) for c in keep])

    def find(batches):
        for batch in batches:
            rows, starts, ends, features = [], [], [], []
            for row, (text, path) in enumerate(zip(batch.column("text"), batch.column("path"))):
                text, dictionary = text.as_py() or "", None
                for m in CANDIDATE.finditer(text):
                    dictionary = dictionary or {w.lower() for w in _WORD.findall(text) if len(w) <= 12}
                    rows.append(row)
                    starts.append(m.start())
                    ends.append(m.end())
                    features.append(candidate_features(m[0], text[max(0, m.start() - 40) : m.start()], text[m.end() : m.end() + 20], path.as_py(), dictionary))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(features, pa.list_(pa.float64())), *[batch.column(c).take(at) for c in keep]],
                [id_col, "start", "end", "features", *keep],
            )

    extra = "".join(f", `{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(find, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, start bigint, end bigint, features array<double>{extra}")


def train_secret_filter(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 5) -> RandomForestClassificationModel | None:
    """Fit the forest on texts (doc_id, source, text) whose candidates all are or aren't secrets.

    ``is_secret`` (0 or 1) is the reviewers' finding.  Rows without it, without text or without a
    candidate teach nothing.  The forest is trained by Spark over all labelled rows; without any there is no model.
    """
    found = secret_candidates(labelled.where("is_secret is not null"), keep=("is_secret",))
    # The forest passes over its rows once per level; the texts are read once.
    rows = checkpoint(found.select("features", F.col("is_secret").cast("double").alias("label"))).withColumn("features", array_to_vector("features"))
    if rows.isEmpty():
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)


def scan_secrets(docs: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``doc_id, start, end, probability, is_secret`` for every candidate of every text.

    Positions count code points, the end is exclusive.  Null and empty texts have no candidates,
    a null source is an empty path, and repeated rows are scanned one by one.  Without a model
    no candidate is ruled out: each counts as a secret, with a null probability.
    """
    if model is None:
        found = secret_candidates(docs)
        return found.select("doc_id", "start", "end", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    rows = secret_candidates(docs).withColumn("features", array_to_vector("features"))
    scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "end", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
