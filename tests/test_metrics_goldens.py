"""Metric goldens: small hand-built prediction sets with values worked out from the definitions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from labelforge.operators import metrics, training

SCHEMA = "run_id long, true_index int, predicted_index int, probabilities array<double>, loss double, num_classes int, class_names array<string>"


def scored(spark, truth, pred, probs=None, k=None, names=None):
    k = k or max(max(truth), max(pred)) + 1
    names = names or [f"c{i}" for i in range(k)]
    rows = []
    for i, (t, p) in enumerate(zip(truth, pred)):
        pr = probs[i] if probs else [1.0 / k] * k
        rows.append((1, t, p, [float(x) for x in pr], -math.log(pr[t]) if probs else 0.0, k, names))
    return spark.createDataFrame(rows, SCHEMA)


def keys_of(df):
    return df.select("run_id", "class_names", "num_classes").dropDuplicates(["run_id"])


def global_row(df, with_auc=True):
    cells = metrics.confusion_cells(df)
    auc = metrics.auc_macro_ovr(df) if with_auc else None
    return metrics.global_metrics(cells, keys_of(df), auc).first().asDict()


def test_three_classes(spark):
    probs = [[0.1, 0.2, 0.7], [0.6, 0.3, 0.1], [0.2, 0.5, 0.3], [0.1, 0.7, 0.2], [0.3, 0.2, 0.5]]
    row = global_row(scored(spark, [2, 0, 2, 1, 0], [2, 0, 1, 1, 2], probs))
    want = {
        "accuracy": 3 / 5,
        "precision_macro": (1 + 1 / 2 + 1 / 2) / 3,
        "recall_macro": (1 / 2 + 1 + 1 / 2) / 3,
        "balanced_accuracy": (1 / 2 + 1 + 1 / 2) / 3,
        "f1_macro": (2 / 3 + 2 / 3 + 1 / 2) / 3,
        "precision_weighted": (2 * 1 + 1 / 2 + 2 / 2) / 5,
        "recall_weighted": 3 / 5,
        "f1_weighted": (2 * 2 / 3 + 2 / 3 + 2 / 2) / 5,
        "specificity_macro": (1 + 3 / 4 + 2 / 3) / 3,
        "auc_macro_ovr": (1 + 1 + 5 / 6) / 3,
        "loss": -math.log(0.7 * 0.6 * 0.3 * 0.7 * 0.3) / 5,
    }
    assert {name: row[name] for name in want} == pytest.approx(want)
    assert row["num_classes"] == 3 and row["num_samples"] == 5


def test_without_probabilities_there_is_no_auc(spark):
    row = global_row(scored(spark, [1, 1, 0, 1, 0], [1, 0, 0, 1, 0], k=2), with_auc=False)
    assert (row["accuracy"], row["f1_macro"]) == pytest.approx((0.8, 0.8))
    assert row["auc_macro_ovr"] is None


def test_matrix_rows_are_true_classes(spark):
    df = scored(spark, [3, 0, 2, 2, 3, 1], [3, 2, 2, 2, 0, 1], k=4)
    cells = metrics.confusion_matrix(metrics.confusion_cells(df), keys_of(df)).collect()
    found = {(r["true_index"], r["predicted_index"]): r["count"] for r in cells if r["count"]}
    assert found == {(0, 2): 1, (1, 1): 1, (2, 2): 2, (3, 0): 1, (3, 3): 1}
    assert len(cells) == 16


def _expand(matrix):
    truth, pred = [], []
    for t, row in enumerate(matrix):
        for p, n in enumerate(row):
            truth += [t] * n
            pred += [p] * n
    return truth, pred


def test_sensitivity_specificity_from_matrix(spark):
    t, p = _expand([[2, 0, 0], [1, 3, 0], [0, 1, 4]])
    df = scored(spark, t, p, k=3)
    rows = {r["class_index"]: r for r in metrics.one_vs_rest(metrics.class_counts(metrics.confusion_cells(df), keys_of(df))).collect()}
    assert [rows[c]["sensitivity"] for c in range(3)] == pytest.approx([1.0, 0.75, 0.8])
    assert [rows[c]["specificity"] for c in range(3)] == pytest.approx([0.888889, 0.857143, 1.0], abs=1e-6)


def test_normalised_matrix_and_absent_class(spark):
    t, p = _expand([[2, 0], [1, 1]])
    df = scored(spark, t, p, k=2)
    norm = {(r["true_index"], r["predicted_index"]): r["value"] for r in metrics.confusion_normalized(
        metrics.confusion_matrix(metrics.confusion_cells(df), keys_of(df))).collect()}
    assert norm == pytest.approx({(0, 0): 1.0, (0, 1): 0.0, (1, 0): 0.5, (1, 1): 0.5})
    t, p = _expand([[1, 0, 1], [0, 2, 0], [0, 0, 0]])
    df = scored(spark, t, p, k=3)
    row = global_row(df, with_auc=False)
    assert row["recall_macro"] == pytest.approx(0.5)
    assert row["balanced_accuracy"] == pytest.approx(0.75)
    norm = metrics.confusion_normalized(metrics.confusion_matrix(metrics.confusion_cells(df), keys_of(df)))
    assert [r["value"] for r in norm.filter(F.col("true_index") == 2).collect()] == [0.0, 0.0, 0.0]


def test_per_class_report(spark):
    df = scored(spark, [0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 2, 0], k=3, names=["A", "B", "C"])
    rep = {r["class_name"]: r for r in metrics.per_class_report(metrics.class_counts(metrics.confusion_cells(df), keys_of(df)), keys_of(df)).collect()}
    assert [rep[c]["precision"] for c in "ABC"] == pytest.approx([0.5, 2 / 3, 1.0])
    assert [rep[c]["recall"] for c in "ABC"] == pytest.approx([0.5, 1.0, 0.5])
    assert [rep[c]["f1_score"] for c in "ABC"] == pytest.approx([0.5, 0.8, 2 / 3])
    assert [rep[c]["specificity"] for c in "ABC"] == pytest.approx([0.75, 0.75, 1.0])
    assert [rep[c]["support"] for c in "ABC"] == [2, 2, 2]


PUBLISHED = [
    [31, 31, 0, 15, 13, 10, 3],
    [8, 50, 0, 0, 18, 2, 2],
    [0, 1, 46, 0, 0, 1, 2],
    [7, 0, 1, 148, 1, 1, 1],
    [3, 33, 1, 16, 38, 3, 5],
    [5, 1, 1, 5, 0, 59, 3],
    [1, 1, 3, 2, 0, 1, 44],
]


def test_published_confusion_matrix(spark):
    t, p = _expand(PUBLISHED)
    row = global_row(scored(spark, t, p, k=7), with_auc=False)
    assert row["num_samples"] == 617
    assert row["accuracy"] == pytest.approx(0.674230, abs=1e-6)
    assert row["precision_macro"] == pytest.approx(0.673389, abs=1e-6)
    assert row["recall_macro"] == pytest.approx(0.686297, abs=1e-6)
    assert row["f1_macro"] == pytest.approx(0.668118, abs=1e-6)
    assert row["precision_weighted"] == pytest.approx(0.667045, abs=1e-6)
    assert row["f1_weighted"] == pytest.approx(0.657614, abs=1e-6)
    assert row["specificity_macro"] == pytest.approx(0.944535, abs=1e-6)


def test_tied_scores_give_half_auc(spark):
    truth = [0, 1, 2, 0, 1, 2]
    df = scored(spark, truth, [0] * 6, [[1 / 3] * 3] * 6)
    assert metrics.auc_macro_ovr(df).first()["auc_macro_ovr"] == pytest.approx(0.5)


def test_weighted_loss(spark):
    probs = [[0.9, 0.05, 0.05], [0.1, 0.8, 0.1], [0.1, 0.6, 0.3], [0.2, 0.7, 0.1]]
    df = scored(spark, [0, 1, 2, 1], [0, 1, 1, 1], probs)
    weights = spark.createDataFrame([(1, 0, 4 / 3), (1, 1, 2 / 3), (1, 2, 4 / 3)], "run_id long, class_index int, weight double")
    row = metrics.cross_entropy_loss(df, weights).first()
    assert row["weighted_loss"] == pytest.approx(0.533081, abs=1e-6)
    # the same rows in batches of three: the trainer's per-batch weighted means, by row count
    ordered = spark.createDataFrame(
        [(1, 0, 0, probs[0], -math.log(0.9), 3, ["c0", "c1", "c2"], 0),
         (1, 1, 1, probs[1], -math.log(0.8), 3, ["c0", "c1", "c2"], 0),
         (1, 2, 1, probs[2], -math.log(0.3), 3, ["c0", "c1", "c2"], 0),
         (1, 1, 1, probs[3], -math.log(0.7), 3, ["c0", "c1", "c2"], 1)],
        SCHEMA + ", batch int",
    )
    by_batch = metrics.cross_entropy_loss(ordered, weights, batch_col="batch").first()
    assert by_batch["weighted_loss"] == pytest.approx(0.515440, abs=1e-6)


def test_auc_matches_pairwise_definition(spark):


    rng = random.Random(7)
    truth = [rng.randrange(4) for _ in range(300)]
    probs = []
    for t in truth:
        raw = [rng.random() + (0.7 if j == t else 0.0) for j in range(4)]
        # coarse rounding makes ties, which count one half
        raw = [round(x, 1) for x in raw]
        s = sum(raw)
        probs.append([x / s for x in raw])
    df = scored(spark, truth, [max(range(4), key=lambda j: p[j]) for p in probs], probs, k=4)
    got = metrics.auc_macro_ovr(df).first()["auc_macro_ovr"]
    aucs = []
    for c in range(4):
        pos = [p[c] for p, t in zip(probs, truth) if t == c]
        neg = [p[c] for p, t in zip(probs, truth) if t != c]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        aucs.append(wins / (len(pos) * len(neg)))
    assert got == pytest.approx(sum(aucs) / 4, abs=1e-12)
    binned = metrics.auc_binned(df).first()["auc_macro_ovr"]
    assert abs(binned - got) <= 0.01


def test_early_stopping_rule(spark):
    scores = [0.5, 0.6, 0.6, 0.55, 0.7]
    history = spark.createDataFrame(
        [(1, e + 1, s, None, None, 1.0) for e, s in enumerate(scores)],
        "run_id long, epoch int, val_f1_macro double, val_accuracy double, val_loss double, epoch_seconds double",
    )
    runs = spark.createDataFrame([(1, "f1_macro", 2, 5)], "run_id long, monitor string, patience int, epochs int")
    stop = training.early_stopping(history, runs)
    rows = {r["epoch"]: r for r in stop.collect()}
    assert [rows[e]["is_improvement"] for e in range(1, 6)] == [True, True, False, False, True]
    assert [rows[e]["stale_epochs"] for e in range(1, 6)] == [0, 0, 1, 2, 0]
    assert [rows[e]["stop"] for e in range(1, 6)] == [False, False, False, True, False]
    summary = training.training_summary(stop, runs).first()
    assert summary["epochs_completed"] == 4
    assert summary["best_epoch"] == 2
    assert summary["best_score"] == pytest.approx(0.6)
    assert summary["total_seconds"] == pytest.approx(4.0)


def test_early_stopping_can_minimise_loss(spark):
    losses = [2.0, 1.5, 1.6, 1.7]
    history = spark.createDataFrame(
        [(1, e + 1, None, None, v, 1.0) for e, v in enumerate(losses)],
        "run_id long, epoch int, val_f1_macro double, val_accuracy double, val_loss double, epoch_seconds double",
    )
    runs = spark.createDataFrame([(1, "loss", 2, 4)], "run_id long, monitor string, patience int, epochs int")
    as_logged = {r["epoch"]: r["is_improvement"] for r in training.early_stopping(history, runs).collect()}
    assert as_logged == {1: True, 2: False, 3: False, 4: False}
    lower = {r["epoch"]: r for r in training.early_stopping(history, runs, minimize_loss=True).collect()}
    assert [lower[e]["is_improvement"] for e in range(1, 5)] == [True, True, False, False]
    assert lower[4]["stop"]
