"""Temperatures and paired comparisons against direct computation."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from labelforge.operators import calibration, predictions
from labelforge.operators.comparison import sign_test
from labelforge.plans import evaluation
from labelforge.sources import tables
from tests.conftest import data_dir


def losses(logits, labels, temperature):
    z = logits / temperature
    z = z - z.max(axis=1, keepdims=True)
    return np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]


def test_sign_test_is_exact_and_never_overflows():
    for n in (0, 1, 2, 9, 40, 301, 1500):
        for least in range(0, n // 2 + 1, max(1, n // 7)):
            exact = min(Fraction(1), Fraction(2 * sum(math.comb(n, i) for i in range(least + 1)), 2**n))
            assert sign_test(n, least) == pytest.approx(float(exact), rel=1e-9)
    assert sign_test(10**9, 10**9 // 2 - 10**5) < 1e-9
    assert 0 < sign_test(10**8, 10**8 // 2 - 10**4) < 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_equal_a_direct_count(spark, folder):
    d = data_dir(folder)
    runs = {r["run_id"]: tuple(r["class_names"]) for r in tables.runs(spark, d).collect()}
    right = defaultdict(dict)
    for r in predictions.test_rows(tables.epoch_predictions(spark, d), tables.runs(spark, d)).select("run_id", "sample_path", "true_index", "logits").collect():
        hit = int(np.argmax(r["logits"])) == r["true_index"]
        right[r["run_id"]][r["sample_path"]] = right[r["run_id"]].get(r["sample_path"], True) and hit
    want = {}
    for a, b in combinations(sorted(right), 2):
        shared = right[a].keys() & right[b].keys()
        if runs[a] == runs[b] and shared:
            cells = [sum((right[a][p], right[b][p]) == x for p in shared) for x in ((True, True), (True, False), (False, True), (False, False))]
            want[a, b] = (len(shared), *cells)
    got = {(r["run_a"], r["run_b"]): r for r in evaluation.compare_run_pairs(spark, d).collect()}
    assert {k: tuple(r)[2:7] for k, r in got.items()} == want and want
    assert all(r["p_value"] == pytest.approx(sign_test(r["only_a_right"] + r["only_b_right"], min(r["only_a_right"], r["only_b_right"]))) for r in got.values())


def test_temperatures_at_the_ends_and_without_effect(spark):
    draw = np.random.default_rng(4)
    logits = draw.normal(0, 2, (400, 3))
    noisy = np.array([draw.choice(3, p=np.exp(z / 1.7) / np.exp(z / 1.7).sum()) for z in logits])
    cases = {1: (logits, noisy), 2: (logits, logits.argmax(axis=1)), 3: (logits, logits.argmin(axis=1)), 4: (logits * 0 + 2, noisy), 5: (logits * 300, noisy)}
    rows = [(run, int(y), [float(v) for v in z]) for run, (scores, labels) in cases.items() for z, y in zip(scores, labels)]
    found = calibration.fit_temperatures(spark.createDataFrame(rows, "run_id long, true_index int, logits array<double>"))
    assert (found[2], found[3], found[4], found[5]) == (0.2, 5.0, 1.0, 5.0)
    near = [losses(logits, noisy, found[1] + step).mean() for step in (-1e-4, 0, 1e-4)]
    assert near[1] == min(near) and 1.2 < found[1] < 2.4


def test_calibration_report_equals_numpy(spark):
    d = data_dir("sf0.01")
    log, runs = tables.epoch_predictions(spark, d), tables.runs(spark, d)
    test = predictions.test_rows(log, runs)
    val = evaluation.val_rows_at_test(log, runs, test).toPandas()
    test = test.toPandas()
    report = {r["run_id"]: r for r in evaluation.calibrate_probabilities(spark, d).collect()}
    assert set(report) == set(test["run_id"])
    for run_id, rows in test.groupby("run_id"):
        r, logits, labels = report[run_id], np.array(rows["logits"].tolist(), float), rows["true_index"].to_numpy()
        mine = val[val["run_id"] == run_id]
        assert (r["num_val"], r["num_test"]) == (len(mine), len(rows))
        for name, error, t in (("test_loss", "test_ece", 1.0), ("calibrated_loss", "calibrated_ece", r["temperature"])):
            if t is None:
                assert not len(mine) and r[name] is None
                continue
            assert r[name] == pytest.approx(losses(logits, labels, t).mean(), abs=1e-9)
            p = np.exp(logits / t - (logits / t).max(axis=1, keepdims=True))
            confidence = p.max(axis=1) / p.sum(axis=1)
            bins = np.ceil(confidence * 10)
            gaps = [abs((logits.argmax(axis=1) == labels)[bins == b].sum() - confidence[bins == b].sum()) for b in range(1, 11)]
            assert r[error] == pytest.approx(sum(gaps) / len(rows), abs=1e-9)
        if len(mine):
            scores, truth = np.array(mine["logits"].tolist(), float), mine["true_index"].to_numpy()
            grid = np.linspace(0.2, 5, 400)
            best = grid[np.argmin([losses(scores, truth, t).mean() for t in grid])]
            assert abs(best - r["temperature"]) < 0.02
