"""Nearest images against measuring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelforge.operators import heads, neighbours
from labelforge.plans import models
from labelforge.sources import tables
from tests.conftest import data_dir


def brute_force(queries, images, k):
    names, X = [p for p, _ in images], np.array([x for _, x in images])
    out = {}
    for path, x in queries:
        distances = np.sqrt(((X - np.array(x)) ** 2).sum(axis=1))
        for rank, (distance, near) in enumerate(sorted(zip(distances, names))[:k], 1):
            out[path, rank] = near, distance
    return out


def test_copies_ties_and_small_shards(spark):
    draw = np.random.default_rng(2)
    images = [(f"t{i:03}", [float(v) for v in draw.integers(0, 3, 3)]) for i in range(200)]
    queries = [(f"q{i}", x) for i, (_, x) in enumerate(images[:20])] + [("far", [1e6, -1e6, 0.5])]
    tables_ = [spark.createDataFrame(rows, "path string, x array<double>") for rows in (queries, images)]
    got = neighbours.nearest_images(*tables_, k=5, shard_rows=7, block_rows=4).collect()
    assert {(r["path"], r["rank"]): (r["neighbor_path"], r["distance"]) for r in got} == brute_force(queries, images, 5)
    few = neighbours.nearest_images(tables_[0], tables_[1].limit(2)).groupBy("path").count()
    assert {r["count"] for r in few.collect()} == {2}
    assert neighbours.nearest_images(tables_[0], tables_[1].where("false")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_training_images(spark, folder):
    d = data_dir(folder)
    got = {(r["path"], r["rank"]): r for r in models.similar_training_images(spark, d).collect()}
    feats = heads.clean_features(tables.image_features(spark, d)).where("extractor = 'backbone-a/384'")
    rows = heads.labelled_features(feats, models.SPLITS_ROOT).withColumn("x", F.col("features").cast("array<double>")).collect()
    of = {split: [(r["path"], r["x"]) for r in rows if r["split"] == split] for split in ("train", "test")}
    names, want = {r["path"]: r["class_name"] for r in rows}, brute_force(of["test"], of["train"], 5)
    assert {key: r["neighbor_path"] for key, r in got.items()} == {key: near for key, (near, _) in want.items()}
    for (path, rank), (near, distance) in want.items():
        r = got[path, rank]
        assert r["distance"] == pytest.approx(distance, abs=1e-12) and (distance > 0 or r["distance"] == 0)
        same = None if None in (names[path], names[near]) else names[path] == names[near]
        assert (r["neighbor_class"], r["same_class"]) == (names[near], same)
