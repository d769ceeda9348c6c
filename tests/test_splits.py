"""Splitting: exact quotas, fallbacks, flattened names and the seeded assignment."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from labelforge.operators import selection
from labelforge.plans import dataset
from labelforge.sources import tables
from tests.conftest import data_dir

ROOT = "file:/d/raw/"


def listing(spark, names):
    rows = [(ROOT + n, 10, bytearray(b"x")) for n in names]
    return spark.createDataFrame(rows, "path string, length long, content binary")


def counts_by(df):
    out = {}
    for r in df.groupBy("split", "class_name").count().collect():
        out[(r["split"], r["class_name"])] = r["count"]
    return out


def sequential(names):
    taken, out = set(), []
    for n in names:
        if n not in taken:
            chosen = n
        else:
            dot = n.rfind(".")
            stem, ext = (n[:dot], n[dot:]) if dot > 0 and dot < len(n) - 1 else (n, "")
            k = 1
            while f"{stem}_{k}{ext}" in taken:
                k += 1
            chosen = f"{stem}_{k}{ext}"
        taken.add(chosen)
        out.append(chosen)
    return out


def test_split_dataset_writes_consistent_outputs(spark):
    d = data_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="split-")
    out = os.path.join(base, "out")
    with pytest.raises(ValueError):
        dataset.split_dataset(spark, d, out, ratios=(0.7, 0.2, 0.2))
    assert not os.path.exists(out)
    manifest = dataset.split_dataset(spark, d, out)
    quotas = {(r["split"], r["class_name"]): r["num_files"] for r in dataset.split_quotas(spark, d).collect()}
    assert counts_by(manifest) == {key: n for key, n in quotas.items() if n}
    dests = [r["destination_relative_path"] for r in manifest.collect()]
    assert len(dests) == len(set(dests))
    assert all(p.split("/")[0] in ("train", "val", "test") for p in dests)
    files = spark.read.parquet(os.path.join(out, "files"))
    assert files.count() == manifest.count()
    with pytest.raises(FileExistsError):
        dataset.split_dataset(spark, d, out)


def test_order_statistics_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(selection, "FEW", 3)
    rows = [(g, (i * 7919) % 1000 + (1 << 40) * (g == "b"), f"k{i % 90:02}") for g, n in (("a", 900), ("b", 40), ("c", 1)) for i in range(n)]
    rows += [("a", 500, "same")] * 5
    found = selection.smallest(spark.createDataFrame(rows, "group string, hash long, key string"), {"a": [1, 450, 905, 906], "b": [40], "c": [0, 1]})
    for (group, k), value in found.items():
        assert value == sorted((h, key) for g, h, key in rows if g == group)[k - 1]
    assert set(found) == {("a", 1), ("a", 450), ("a", 905), ("b", 40), ("c", 1)}
