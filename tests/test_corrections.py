"""Small made-up inputs on which shortcuts give wrong rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from labelforge.operators import balance, heads, metrics
from labelforge.plans import dataset, evaluation, models, runs, streams
from labelforge.session import fresh_dir
from tests.conftest import data_dir


@pytest.mark.parametrize("newest_first", [True, False])
def test_an_epoch_saved_again_gives_its_later_weights(spark, newest_first):
    saves = [(1, "best", 3, c, f"c{c}", [float(day)] * 24, 0.0, dt.datetime(2026, 4, day)) for day in (1, 2) for c in (0, 1)]
    schema = "run_id long, tag string, epoch int, class_index int, class_name string, weights array<double>, bias double, saved_at timestamp"
    rows = spark.createDataFrame(sorted(saves, key=lambda r: r[7], reverse=newest_first), schema).coalesce(1)
    current = heads.current_saves(rows.union(rows)).collect()
    assert sorted((r.class_index, r.weights[0]) for r in current) == [(0, 2.0), (1, 2.0)]


def test_binned_auc_tells_small_probabilities_apart(spark):
    rows = []
    for i in range(400):
        p = 1e-7 * (1 + i)
        rows.append((1, int((i * 7) % 400 < i), [1 - p, p], 2))
    scored = spark.createDataFrame(rows, "run_id long, true_index int, probabilities array<double>, num_classes int")
    exact, binned = (f(scored).first()["auc_macro_ovr"] for f in (metrics.auc_macro_ovr, metrics.auc_binned))
    assert abs(exact - 0.5) > 0.1
    assert math.isclose(exact, binned, abs_tol=0.01)


def test_resampling_needs_a_file_of_every_class(spark):
    files = spark.createDataFrame([(f"p{i}", "a") for i in range(9)], "path string, class_name string")
    run = spark.createDataFrame([(1, ["a", "b"])], "run_id long, class_names array<string>")
    with pytest.raises(ValueError):
        balance.weighted_resample(files, run)
    both = files.union(spark.createDataFrame([("q", "b")], files.schema))
    assert balance.weighted_resample(both, run).count() == 10


def _log(spark, micros):
    rows = [(1, 1, 1, "val", 0, "p", 0, [2.0, 1.0], dt.datetime(2026, 4, 1, 0, 0, 0, m)) for m in micros]
    schema = "run_id long, attempt int, epoch int, split string, batch_index int, sample_path string, true_index int, logits array<float>, logged_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_live_metrics_follow_a_table_folder_over_a_restart(spark):
    folder, state = fresh_dir(spark, "log"), fresh_dir(spark, "state")
    table = os.path.join(folder, "epoch_predictions.parquet")
    _log(spark, [1, 2, 2]).write.parquet(table)
    first = streams.live_training_metrics(spark, folder, state).first()
    assert first.num_rows == 2
    _log(spark, [2, 3]).write.mode("append").parquet(table)
    row = streams.live_training_metrics(spark, folder, state).first()
    assert (row.num_rows, row.accuracy, row.last_logged_at.microsecond) == (3, 1.0, 3)
    assert row.loss == pytest.approx(math.log(1 + math.exp(-1)))


def test_inventory_takes_newer_files_only_over_a_restart(spark):
    folder, state, base = fresh_dir(spark, "listing"), fresh_dir(spark, "state"), streams.BASE
    table = os.path.join(folder, "image_files.parquet")

    def listing(*rows):
        files = [(base + p, dt.datetime(2026, 4, day), len(c), c) for p, day, c in rows]
        return spark.createDataFrame(files, "path string, modification_time timestamp, length long, content binary")

    listing(("a.png", 2, b"a2"), ("b.png", 2, b"b2")).write.parquet(table)
    streams.inventory_upsert(spark, folder, state)
    listing(("a.png", 3, b"new"), ("b.png", 1, b"older"), ("c.png", 1, b"c")).write.mode("append").parquet(table)
    rows = streams.inventory_upsert(spark, folder, state)
    digest = {r.relative_path: r.sha256 for r in rows.collect()}
    want = spark.createDataFrame([("a.png", b"new"), ("b.png", b"b2"), ("c.png", b"c")], "p string, c binary")
    assert digest == {r.p: r.s for r in want.select("p", F.sha2("c", 256).alias("s")).collect()}


def test_reports_can_be_read_back(spark):
    folder, out = data_dir("sf0.001"), fresh_dir(spark, "reports")
    kept = dataset.deduplicate(spark, folder, out)
    assert spark.read.parquet(f"{out}/kept_files").count() == kept.count() > 0
    summary = dataset.split_summary(spark, folder, out)
    total = summary.where("split is null and class_name is null").first().num_files
    by_class = spark.read.csv(f"{out}/class_distribution", header=True, inferSchema=True)
    assert by_class.agg(F.sum(F.expr("train + val + test"))).first()[0] == total
    clean = evaluation.prediction_log_clean(spark, folder, out)
    assert clean.schema["run_id"].dataType.simpleString() == "bigint"
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where("reason is null").count() == 0 and bad.where("logits is null").count() == bad.where("reason = 'null logits'").count() > 0
    history = runs.training_history(spark, folder, out)
    assert spark.read.parquet(f"{out}/training_history").count() == history.count() > 0


def test_split_leakage_follows_the_manifest(spark):
    folder = data_dir("sf0.1")
    files = {r.path: r.s for r in spark.read.parquet(f"{folder}/image_files.parquet").select("path", F.sha2("content", 256).alias("s")).collect()}
    places = {}
    for r in dataset.split_dataset(spark, folder).collect():
        places.setdefault(files[r.original_path], []).append(r.split)
    want = {s: (len(p), *[p.count(x) for x in ("train", "val", "test")], ",".join(sorted(set(p)))) for s, p in places.items() if len(set(p)) > 1}
    got = {r[0]: tuple(r[1:]) for r in dataset.split_leakage_after_split(spark, folder).collect()}
    assert got == want and want


def test_per_class_report_agrees_with_the_checkpoint_metrics(spark):
    folder = data_dir("sf0.01")
    whole = {r.run_id: r for r in models.evaluate_checkpoint(spark, folder).collect()}
    means = models.evaluate_checkpoint_per_class(spark, folder).groupBy("run_id").agg(F.sum("support").alias("n"), F.avg("f1_score").alias("f1"))
    got = means.collect()
    assert {r.run_id: r.n for r in got} == {i: r.num_samples for i, r in whole.items()}
    assert all(math.isclose(r.f1, whole[r.run_id].f1_macro, abs_tol=1e-9) for r in got)
