"""Queries without a SQL statement, checked against direct Python computations."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from labelforge.plans import dataset, evaluation, models
from labelforge.sources import tables
from tests.conftest import data_dir


def _listing(folder: str):
    return duckdb.sql(f"SELECT path, length, content FROM '{data_dir(folder)}/image_files.parquet'").fetchall()


def _split_class(rel: str):
    parts = rel.split("/")
    for i, p in enumerate(parts):
        if p.lower() in ("train", "val", "validation", "test"):
            return ("val" if p.lower() == "validation" else p.lower()), (parts[i + 1] if i + 1 < len(parts) else None)
    return None, (parts[-2] if len(parts) >= 2 else None)


def _suffix(name: str) -> str:
    i = name.rfind(".")
    return "" if i <= 0 or i == len(name) - 1 else name[i:].lower()


IMAGE_EXTS = {".jpg", ".jpeg", ".png", ".bmp", ".tif", ".tiff", ".webp"}


def test_approx_distinct_within_five_percent(spark):
    rows = _listing("sf0.1")
    exact: dict[str, set] = {}
    for path, _, content in rows:
        if _suffix(path.rsplit("/", 1)[-1]) in IMAGE_EXTS:
            exact.setdefault(path[len("file:/data/cxr/"):].split("/", 1)[0], set()).add(bytes(content))
    for r in dataset.approx_distinct_images(spark, data_dir("sf0.1")).collect():
        n = len(exact[r["folder"]])
        assert abs(r["approx_distinct"] - n) <= 0.05 * n


def test_weighted_resample_is_balanced_and_repeatable(spark):
    d = data_dir("sf0.1")
    runs = tables.runs(spark, d)
    run_id = models.default_run_id(runs)
    draws = models.weighted_resample(spark, d, run_id)
    rows = draws.collect()
    n = len(rows)
    train = models.train_files(spark, d)
    k = len(runs.filter(F.col("run_id") == run_id).first()["class_names"])
    names = runs.filter(F.col("run_id") == run_id).first()["class_names"]
    assert n == train.filter(F.col("class_name").isin(list(names))).count()
    assert sorted(r["draw_index"] for r in rows) == list(range(n))
    per_class = np.bincount([r["class_index"] for r in rows], minlength=k)
    bound = 4 * math.sqrt(n * (1 / k) * (1 - 1 / k))
    assert np.all(np.abs(per_class - n / k) <= bound)
    assert sorted(models.weighted_resample(spark, d, run_id).collect()) == sorted(rows)
    assert sorted(models.weighted_resample(spark, d, run_id, epoch=2).collect()) != sorted(rows)


def test_epoch_batches_positions(spark):
    d = data_dir("sf0.01")
    out = models.epoch_batches(spark, d).toPandas()
    runs = {r["run_id"]: r for r in tables.runs(spark, d).collect()}
    for (run_id, epoch, split), part in out.groupby(["run_id", "epoch", "split"]):
        pos = sorted(part["position"])
        assert pos == list(range(len(pos)))
        assert (part["batch_index"] == part["position"] // runs[run_id]["batch_size"]).all()
        if split != "train":
            assert list(part.sort_values("position")["path"]) == sorted(part["path"])
    one = out[(out.split == "train")]
    by_epoch = {e: list(g.sort_values("position")["path"]) for e, g in one[one.run_id == one.run_id.min()].groupby("epoch")}
    assert len({tuple(v) for v in by_epoch.values()}) > 1


def test_infer_inbox_matches_batch_scores(spark):
    d = data_dir("sf0.01")
    runs = tables.runs(spark, d)
    run_id = models.default_run_id(runs, tables.head_weights(spark, d))
    names = runs.filter(F.col("run_id") == run_id).first()["class_names"]
    logits = {r["path"]: np.array(r["logits"]) for r in models.batch_predict(spark, d).filter(F.col("run_id") == run_id).collect()}
    for r in models.infer_inbox(spark, d, run_id).collect():
        z = logits[r["image_path"]]
        p = np.exp(z - z.max())
        p /= p.sum()
        order = sorted(range(len(p)), key=lambda i: (-p[i], i))
        assert r["predicted_index"] == order[0]
        assert r["predicted_class"] == names[order[0]]
        assert r["confidence"] == pytest.approx(p[order[0]])
        assert [r["top1_class"], r["top2_class"], r["top3_class"]] == [names[i] for i in order[:3]]


def test_confidence_quantiles_rank_bounds(spark):
    d = data_dir("sf0.1")
    table = evaluation.prediction_table(spark, d).toPandas()
    for r in evaluation.confidence_quantiles(spark, d).collect():
        vals = sorted(table[(table.run_id == r["run_id"]) & (table.predicted_label == r["predicted_class"])]["confidence"])
        n = len(vals)
        assert n == r["num_rows"]
        for q, got in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_explanation_summary_names(spark):
    d = data_dir("sf0.01")
    for r in models.explanation_summary(spark, d).collect():
        probs = [t["probability"] for t in r["top5"]]
        assert probs == sorted(probs, reverse=True)
        assert r["top5"][0]["class_index"] == r["predicted_index"]
        if r["target_index"] is None:
            assert r["target_class"] is None
        assert r["predicted_class"] == r["top5"][0]["class_name"]
