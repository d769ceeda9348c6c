"""Class balance of runs with and without files of every class."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelforge.functions.randomness import hash52
from labelforge.operators import balance
from labelforge.plans import models


def tables_of(spark):
    files = spark.createDataFrame([(f"f{i}", "A" if i % 4 else "B") for i in range(40)], "path string, class_name string")
    runs = spark.createDataFrame([(1, ["A", "B", "C"]), (2, ["A", "B"])], "run_id long, class_names array<string>")
    return files, runs


def test_runs_with_an_empty_class_are_an_error_when_asked_for(spark):
    files, runs = tables_of(spark)
    with pytest.raises(Exception, match="no train file of class C for run 1"):
        balance.class_weights(files, runs.where("run_id = 1")).collect()
    with pytest.raises(ValueError, match="no train file"):
        balance.weighted_resample(files, runs.where("run_id = 1"))


def test_defaults_leave_out_runs_with_an_empty_class(spark, monkeypatch):
    files, runs = tables_of(spark)
    assert [r["run_id"] for r in balance.complete_runs(files, runs).collect()] == [2]
    monkeypatch.setattr(models, "train_files", lambda *_: files)
    monkeypatch.setattr(models.tables, "runs", lambda *_: runs)
    assert {r["class_name"]: r["weight"] for r in models.class_weights(spark, "").collect()} == {"A": 40 / 60, "B": 2.0}
    assert models.weighted_resample(spark, "").count() == 40


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_shuffled_places_are_a_permutation(spark, size):
    keys = F.array(*[hash52(1, f"round-{i}") for i in range(balance.SHUFFLE_ROUNDS)])
    rows = spark.range(size).select(F.col("id").alias("first"), F.col("id").alias("place"), F.lit(size).cast("long").alias("size"), keys.alias("keys"))
    moved = {r["first"]: r["place"] for r in balance.shuffled_place(rows, "place", "size", "keys").collect()}
    assert sorted(moved.values()) == list(range(size))
    if size == 1000:
        assert sum(abs(moved[i + 1] - moved[i]) == 1 for i in range(size - 1)) < 50


def test_epochs_are_batched_without_sorting_them(spark):
    files = spark.createDataFrame([(f"f{i:02}", ("train", "val")[i % 2], "AB"[i % 3 == 0]) for i in range(60)], "path string, split string, class_name string")
    runs = spark.createDataFrame([(1, ["A", "B"], 3, 4), (2, ["A", "B"], 2, 7), (3, ["B"], 1, 4)], "run_id long, class_names array<string>, epochs int, batch_size int")
    batches = balance.epoch_batches(files, runs)
    plan = batches._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan
    found = {}
    for r in batches.collect():
        found.setdefault((r.run_id, r.epoch, r.split), []).append((r.position, r.path, r.batch_index))
    assert {k: len(v) for k, v in found.items()} == {(run, e, s): 10 if run == 3 else 30 for run, n in ((1, 3), (2, 2), (3, 1)) for e in range(1, n + 1) for s in ("train", "val")}
    for (run_id, _, split), rows in found.items():
        rows.sort()
        assert [(p, b) for p, _, b in rows] == [(p, p // {1: 4, 2: 7, 3: 4}[run_id]) for p in range(len(rows))]
        assert split == "train" or [path for _, path, _ in rows] == sorted(path for _, path, _ in rows)
    assert len({tuple(path for _, path, _ in rows) for (run_id, _, split), rows in found.items() if split == "train" and run_id < 3}) == 5


def test_training_takes_a_run_with_vectors_of_every_class(spark):
    images = spark.createDataFrame([("x", "A", "train"), ("x", "B", "val"), ("y", "A", "train"), ("y", "B", "train")], "extractor string, class_name string, split string")
    runs = spark.createDataFrame([(1, "x", ["A", "B"]), (2, "y", ["A", "B"]), (3, "x", ["A"])], "run_id long, extractor string, class_names array<string>")
    assert sorted(r.run_id for r in models.trainable_runs(images, runs).collect()) == [2, 3]
