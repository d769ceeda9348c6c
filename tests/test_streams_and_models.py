"""Streaming merges survive restarts; fitted heads are reproducible and learn."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
from pyspark.sql import functions as F

from labelforge.functions.arrays import all_finite
from labelforge.functions.draws import class_draws, times_drawn
from labelforge.operators import fitting
from labelforge.plans import models, streams
from labelforge.sinks.versioned import BucketedTable
from labelforge.sources import tables
from labelforge.streaming import jobs
from tests.conftest import data_dir


def samples_of(images, run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, class positions and splits of a run's images."""
    rows = images[(images["extractor"] == run["extractor"]) & images["class_name"].isin(run["class_names"])]
    return np.stack(rows["features"].to_numpy()).astype(float), np.array([run["class_names"].index(c) for c in rows["class_name"]]), rows["split"].to_numpy()


def _copy_table(name: str, src: str, dst: str, suffix: str = "") -> None:
    shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}{suffix}.parquet"))


def test_inventory_stream_restarts_without_repeats(spark):
    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="inv-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    state = os.path.join(work, "state")
    _copy_table("image_files", src, feed, "-0001")
    first = streams.inventory_upsert(spark, feed, state_dir=state)
    n1 = first.count()
    # a second arrival of the same listing changes nothing
    _copy_table("image_files", src, feed, "-0002")
    second = streams.inventory_upsert(spark, feed, state_dir=state)
    assert second.count() == n1
    assert sorted(first.collect()) == sorted(second.collect())
    listing = tables.image_files(spark, src)
    assert n1 == listing.select("path").distinct().count()
    sha = {r["path"]: r["sha256"] for r in listing.select("path", F.sha2("content", 256).alias("sha256")).collect()}
    assert all(sha[r["path"]] == r["sha256"] for r in second.collect())


def test_small_listings_hash_and_rewrite_little(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    listing = tables.image_files(spark, data_dir("sf0.01"))
    listing.coalesce(1).write.parquet(feed + "/image_files-1.parquet")
    first = {r["path"]: r for r in streams.inventory_upsert(spark, feed, state).collect()}
    table = BucketedTable(spark, state + "/inventory", "path")
    before = table.newest()
    assert jobs.changed_files(listing, table.current()).isEmpty()
    some = listing.orderBy("path").limit(3)
    older = F.col("modification_time") - F.expr("interval 1 day")
    later = some.withColumns({"modification_time": F.col("modification_time") + F.expr("interval 1 day"), "content": F.lit(b"new")})
    arrival = later.union(listing.withColumn("modification_time", older)).union(listing)
    assert jobs.changed_files(arrival, table.current()).count() == 3
    arrival.coalesce(1).write.parquet(feed + "/image_files-2.parquet")
    second = {r["path"]: r for r in streams.inventory_upsert(spark, feed, state).collect()}
    changed = {p for p in first if first[p] != second[p]}
    assert first.keys() == second.keys() and changed == {r["path"] for r in some.collect()}
    rewritten = [bucket for bucket, folder in table.newest().items() if before[bucket] != folder]
    assert 1 <= len(rewritten) <= 3


def test_live_metrics_match_batch_counts(spark):
    src = data_dir("odd")
    work = tempfile.mkdtemp(prefix="live-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    _copy_table("epoch_predictions", src, feed, "-0001")
    _copy_table("epoch_predictions", src, feed, "-0002")
    live = {(r["run_id"], r["attempt"], r["epoch"], r["split"]): r for r in streams.live_training_metrics(spark, feed, os.path.join(work, "s")).collect()}
    log = tables.epoch_predictions(spark, src)
    distinct = log.filter(F.col("logits").isNotNull() & all_finite(F.col("logits"))).dropDuplicates()
    counts = {(r["run_id"], r["attempt"], r["epoch"], r["split"]): r["count"] for r in distinct.groupBy("run_id", "attempt", "epoch", "split").count().collect()}
    assert {k: v["num_rows"] for k, v in live.items()} == counts


def test_fit_classifier_is_reproducible_and_lowers_loss(spark):
    d = data_dir("sf0.1")
    runs = tables.runs(spark, d).orderBy("run_id").limit(2)
    images, configs = models.feature_images(spark, d, runs), [run.asDict() for run in runs.collect()]
    one = fitting.fit_heads(images, configs)
    two = fitting.fit_heads(images.repartition(3), configs)
    for run in one:
        assert np.allclose(one[run][0], two[run][0], atol=1e-9)
        assert np.allclose(one[run][1], two[run][1], atol=1e-9)
    for run in configs:
        W, b = one[run["run_id"]]
        X, y, _ = samples_of(images.filter(F.col("split") == "train").toPandas(), run)
        z = X @ W.T + b
        z -= z.max(axis=1, keepdims=True)
        loss = -(z[np.arange(len(y)), y] - np.log(np.exp(z).sum(axis=1))).mean()
        assert loss < np.log(W.shape[0])


def test_train_classifier_beats_nearest_class_mean(spark):
    d = data_dir("sf0.1")
    runs = tables.runs(spark, d)
    run_id = models.default_run_id(runs)
    preds = models.train_classifier(spark, d, run_id).toPandas()
    run = runs.filter(F.col("run_id") == run_id).first().asDict()
    X, y, split = samples_of(models.feature_images(spark, d, runs).toPandas(), run)
    assert len(preds) == (split == "test").sum()
    assert float((preds["predicted_index"] == preds["true_index"]).mean()) >= class_mean_accuracy(X, y, split) - 0.03


def class_mean_accuracy(X, y, split) -> float:
    """Test accuracy of the nearest-class-mean rule."""
    train, test = split == "train", split == "test"
    means = np.stack([X[train & (y == c)].mean(axis=0) for c in range(y.max() + 1)])
    return float((((X[test][:, None] - means) ** 2).sum(axis=-1).argmin(axis=1) == y[test]).mean())


def test_fitted_heads_equal_plain_gradient_descent_and_can_score(spark, tmp_path):
    d, store = data_dir("sf0.01"), str(tmp_path / "models")
    runs = tables.runs(spark, d)
    run = runs.orderBy("run_id").first()
    rows = {r["class_index"]: r for r in models.fit_classifier(spark, d, store, run["run_id"]).collect()}
    train = models.feature_images(spark, d, runs).filter("split = 'train'").toPandas()
    (X, y, _), k = samples_of(train, run), len(run["class_names"])
    weight = (len(y) / (k * np.bincount(y, minlength=k)[y])) if run["use_class_weights"] else np.ones(len(y))
    W = np.zeros((k, X.shape[1] + 1))
    X1 = np.hstack([X, np.ones((len(X), 1))])
    for _ in range(run["epochs"]):
        p = np.exp(X1 @ W.T)
        p /= p.sum(axis=1, keepdims=True)
        gradient = ((p - np.eye(k)[y]) * weight[:, None]).T @ X1 / weight.sum()
        W -= 0.5 * gradient * min(1, 5 / np.linalg.norm(gradient))
    assert np.allclose(np.array([rows[c]["weights"] + [rows[c]["bias"]] for c in range(k)]), W, atol=1e-8)
    scored = models.batch_predict(spark, d, store, "fitted")
    assert scored.select("run_id").distinct().collect() == [(run["run_id"],)]


def test_resumed_training_ends_like_one_without_a_stop(spark, tmp_path):
    d = data_dir("sf0.01")
    runs = tables.runs(spark, d)
    run_df = runs.filter(F.col("run_id") == models.default_run_id(runs))
    run = run_df.first().asDict() | {"epochs": 5, "monitor": "loss", "patience": 8}
    images, run_id = models.feature_images(spark, d, run_df).persist(), run["run_id"]
    whole = fitting.train_heads(images, [run])[0][run_id]
    half = fitting.train_heads(images, [run | {"epochs": 2}])[0][run_id]
    start = {"best": (*half.best, half.best_epoch), "last": (*half.last, half.last_epoch)}
    rest = fitting.train_heads(images, [run], start={run_id: start})[0][run_id]
    assert [h["epoch"] for h in half.history + rest.history] == [h["epoch"] for h in whole.history]
    assert np.allclose(rest.last[0], whole.last[0]) and np.allclose(rest.best[0], whole.best[0])


def test_training_writes_history_heads_and_test_metrics(spark, tmp_path):
    d, out = data_dir("sf0.01"), str(tmp_path / "training")
    predictions = models.train_classifier(spark, d, out_dir=out)
    history = spark.read.option("header", True).csv(out + "/training_history").toPandas().astype({"epoch": int}).sort_values("epoch")
    assert list(history["epoch"]) == list(range(len(history))) and history["train_loss"].notna().all() and history["val_loss"].notna().all()
    saved = models.saved_heads(spark, out + "/models").toPandas()
    assert saved[saved["tag"] == "last"]["epoch"].unique() == [history["epoch"].max()] and set(saved["tag"]) == {"best", "last"}
    accuracy = predictions.agg(F.avg((F.col("true_index") == F.col("predicted_index")).cast("double"))).first()[0]
    metrics = spark.read.option("header", True).csv(out + "/test_metrics").first()
    assert abs(float(metrics["accuracy"]) - accuracy) < 1e-9
    again = models.train_classifier(spark, d, out_dir=out + "-more", model_dir=out + "/models", resume=True)
    assert sorted(again.collect()) == sorted(predictions.collect())


def test_all_runs_train_together_on_balanced_draws(spark, tmp_path):
    d, out = data_dir("sf0.1"), str(tmp_path / "all")
    rows = models.train_all_runs(spark, d, out).toPandas()
    runs = {r["run_id"]: r.asDict() for r in tables.runs(spark, d).collect()}
    images = models.feature_images(spark, d, tables.runs(spark, d)).toPandas()
    assert set(rows["run_id"]) == set(runs)
    for run_id, mine in rows.groupby("run_id"):
        run, mine = runs[run_id], mine.sort_values("class_index")
        X, y, split = samples_of(images, run)
        n, k = (split == "train").sum(), len(run["class_names"])
        assert list(mine["num_train"]) == list(np.bincount(y[split == "train"], minlength=k))
        assert list(mine["support"]) == list(np.bincount(y[split == "test"], minlength=k))
        assert mine["num_draws"].sum() == n
        if run["use_weighted_sampler"]:
            assert (mine["num_draws"] - n / k).abs().max() <= 4 * np.sqrt(n / k * (1 - 1 / k))
        else:
            assert list(mine["num_draws"]) == list(mine["num_train"])
        accuracy = (mine["recall"] * mine["support"]).sum() / mine["support"].sum()
        assert accuracy >= class_mean_accuracy(X, y, split) - 0.03 - 1.5 / np.sqrt(mine["support"].sum())
    alone = models.train_classifier(spark, d, int(rows["run_id"].iloc[0])).toPandas()
    mine = rows[rows["run_id"] == rows["run_id"].iloc[0]]
    assert abs((alone["predicted_index"] == alone["true_index"]).sum() - (mine["recall"] * mine["support"]).sum()) < 1e-6


def test_runs_with_an_empty_class_are_listed_not_trained(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path / "small")
    trained = {r["run_id"] for r in models.train_all_runs(spark, d, out).collect()}
    left_out = spark.read.option("header", True).csv(out + "/not_trained").collect()
    assert trained | {int(r["run_id"]) for r in left_out} == {r["run_id"] for r in tables.runs(spark, d).collect()}
    assert all(r["reason"].startswith("no train image of ") for r in left_out)


def test_tasks_agree_on_draws():
    whole = times_drawn((7, 1), 50_000, 20_000, np.arange(20_000))
    assert whole.sum() == 50_000 and 2.3 < whole.var() < 2.7
    some = np.random.default_rng(1).permutation(20_000)[:3000]
    assert np.array_equal(times_drawn((7, 1), 50_000, 20_000, some), whole[some])
    assert not np.array_equal(times_drawn((7, 2), 50_000, 20_000, some), whole[some])
    assert class_draws((3, 1), 1001, 8).sum() == 1001
