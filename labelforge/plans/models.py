"""Model jobs: checkpoints, feature ingestion, batch scoring, evaluation, inference and fitting.

Heads and runs are small lookup tables (the planner broadcasts them while they are small); features and images
are the large side and are only ever scanned, filtered and scored in place.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.functions import paths
from labelforge.functions.arrays import argmax, as_doubles, cross_entropy, linear_logits, softmax, top_k
from labelforge.operators import balance, fitting, heads, metrics, neighbours
from labelforge.operators.audit import audited_files
from labelforge.plans.dataset import labelled_files_cte
from labelforge.session import checkpoint, fresh_dir
from labelforge.sinks import reports
from labelforge.sinks.versioned import VersionedTable
from labelforge.sources import tables

BASE = "file:/data/cxr/"
SPLITS_ROOT = BASE + "splits/"
INBOX_ROOT = BASE + "inbox/"
SPLIT_NAMES = ("train", "val", "test")


def default_run_id(runs: DataFrame, head_rows: DataFrame | None = None) -> int:
    """The run a single-run job uses when none is given: the smallest run id (with a best head)."""
    candidates = runs.select("run_id")
    if head_rows is not None:
        candidates = candidates.join(head_rows.filter(F.col("tag") == "best").select("run_id").distinct(), "run_id")
    row = candidates.agg(F.min("run_id")).first()
    if row is None or row[0] is None:
        raise ValueError("no run to use")
    return int(row[0])


def save_heads(spark: SparkSession, incoming: DataFrame, runs: DataFrame, model_dir: str) -> DataFrame:
    """Merge saved heads into the model table at ``model_dir`` and return the table.

    The table is versioned: each merge reads the newest complete version, merges the new saves
    into it and writes the next version, so a failed merge never leaves a half-written table.
    """
    table = VersionedTable(spark, model_dir)
    versions = table.versions()
    merged = heads.upsert_checkpoints(table.current(), incoming, runs).join(runs.select("run_id", "monitor"), "run_id", "left")
    table.write(merged, (versions[-1] + 1) if versions else 1, partition_by=["run_id", "tag"])
    return saved_heads(spark, model_dir)


def saved_heads(spark: SparkSession, model_dir: str) -> DataFrame:
    """The current model table at ``model_dir``, in the form of ``head_weights``."""
    current = VersionedTable(spark, model_dir).current()
    if current is None:
        raise ValueError(f"no saved heads at {model_dir}")
    return current.withColumn("run_id", F.col("run_id").cast("long"))


def checkpoint_upsert(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Merge the saved heads into the model table (default: a new one) and return the table."""
    stored = save_heads(spark, tables.head_weights(spark, data_dir), tables.runs(spark, data_dir), model_dir or fresh_dir(spark, "models"))
    return stored.select(
        "run_id", "tag", "class_index", "epoch", "class_name", "weights", "bias", "saved_at", "num_classes", "classes_match"
    )


def features_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate backbone features: quarantine bad rows, keep one clean vector per image and extractor.

    Writes ``quarantine`` (bad rows with a reason) and ``features`` (the clean table) below
    ``out_dir`` and returns the clean table.
    """
    raw = tables.image_features(spark, data_dir)
    out = out_dir or fresh_dir(spark, "features")
    bad = heads.feature_quality(raw).filter(F.col("reason").isNotNull())
    reports.write_parquet(bad, os.path.join(out, "quarantine"))
    clean_path = reports.write_parquet(heads.clean_features(raw), os.path.join(out, "features"))
    return spark.read.parquet(clean_path)


def _scoring_inputs(spark: SparkSession, data_dir: str, model_dir: str | None = None, tag: str = "best"):
    runs = tables.runs(spark, data_dir)
    head_rows = saved_heads(spark, model_dir) if model_dir else tables.head_weights(spark, data_dir)
    best = heads.scoring_heads(head_rows, runs, tag)
    feats = heads.clean_features(tables.image_features(spark, data_dir), strict=False)
    return runs, head_rows, best, feats


def batch_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None, tag: str = "best") -> DataFrame:
    """Logits of every image under each run's current best head (features of its extractor).

    ``model_dir`` scores with the heads of a model table instead of the logged ones; ``tag``
    picks ``best``, ``last`` or ``fitted`` heads.
    """
    _, _, best, feats = _scoring_inputs(spark, data_dir, model_dir, tag)
    return heads.score_features(feats, best).select("run_id", "path", "logits")


def scored_split(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Scored samples of one split of the split tree, under each run's best head."""
    if split not in SPLIT_NAMES:
        raise ValueError(f"unknown split {split!r}; expected one of {', '.join(SPLIT_NAMES)}")
    _, _, best, feats = _scoring_inputs(spark, data_dir)
    labelled = heads.labelled_features(feats, SPLITS_ROOT).filter(F.col("split") == split)
    # Every image is scored by many runs, each one row of heads: a partition that is small before that can be large afterwards.
    labelled = labelled.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    scored = heads.with_true_index(heads.score_features(labelled, F.broadcast(best)))
    loss = cross_entropy(F.col("logits"), F.col("true_index"))
    return scored.withColumn("loss", loss).withColumn("num_classes", F.size("class_names"))


def scored_runs(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, class_names, num_classes`` of the runs with a scored sample.

    Only ids are taken from the samples: a vocabulary in each of their rows would have to be sorted.
    """
    keys = runs.select("run_id", "class_names", F.size("class_names").alias("num_classes"))
    return keys.join(scored.select("run_id").distinct(), "run_id", "left_semi")


EVALUATE_COLUMNS = (
    "run_id",
    "num_samples",
    "num_classes",
    "loss",
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "f1_weighted",
    "auc_macro_ovr",
    "sensitivity_macro",
    "specificity_macro",
)


def evaluate_checkpoint(spark: SparkSession, data_dir: str, split: str = "test", out_dir: str | None = None) -> DataFrame:
    """Score one split with each run's best head, write the evaluation reports and return the metrics.

    Reports below ``out_dir``, each suffixed with the split: predictions, confusion matrix
    (raw and normalised), per-class report, errors and the metric table.
    """
    scored = scored_split(spark, data_dir, split)
    scored = scored.select(
        "run_id", "path", "true_index", "predicted_index", "confidence", "probabilities", "loss", "num_classes", "class_names"
    )
    out = out_dir or fresh_dir(spark, "evaluation")
    stored = spark.read.parquet(reports.write_parquet(scored, os.path.join(out, f"scored_{split}")))
    keys = scored_runs(stored, tables.runs(spark, data_dir))
    cells = metrics.confusion_cells(stored)
    matrix = metrics.confusion_matrix(cells, keys)
    auc = metrics.auc_macro_ovr(stored)
    result = metrics.global_metrics(cells, keys, auc)
    reports.write_csv(
        stored.select(
            "run_id",
            "path",
            "true_index",
            F.get(F.col("class_names"), F.col("true_index")).alias("true_label"),
            "predicted_index",
            F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_label"),
            (F.col("true_index") == F.col("predicted_index")).alias("is_correct"),
            "confidence",
            "probabilities",
        ),
        os.path.join(out, f"predictions_{split}"),
    )
    reports.write_csv(matrix, os.path.join(out, f"confusion_matrix_{split}"))
    reports.write_csv(metrics.confusion_normalized(matrix), os.path.join(out, f"confusion_matrix_normalized_{split}"))
    report = metrics.per_class_report(metrics.class_counts(cells, keys), keys).drop("tp", "loss_sum", "num_classes")
    reports.write_csv(report, os.path.join(out, f"per_class_report_{split}"))
    errors = stored.filter(F.col("true_index") != F.col("predicted_index")).orderBy(F.col("confidence").desc(), "run_id", "path")
    reports.write_csv(errors, os.path.join(out, f"errors_{split}"))
    metrics_path = reports.write_parquet(result, os.path.join(out, f"metrics_{split}"))
    stored_metrics = spark.read.parquet(metrics_path)
    reports.write_csv(metrics.metric_table(stored_metrics), os.path.join(out, f"metric_table_{split}"))
    return stored_metrics.select(*EVALUATE_COLUMNS)


def evaluate_checkpoint_per_class(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Precision, recall, specificity and F1 of every class when each run's best head scores one split.

    It is the per-class view of :func:`evaluate_checkpoint`: classes without a sample are listed
    too, with a support of 0.
    """
    scored = scored_split(spark, data_dir, split).persist(StorageLevel.MEMORY_AND_DISK)
    keys = scored_runs(scored, tables.runs(spark, data_dir))
    report = metrics.per_class_report(metrics.class_counts(metrics.confusion_cells(scored), keys), keys)
    return report.select(
        "run_id", "class_index", "class_name", "precision", "recall", "sensitivity", "specificity", "f1_score", "support"
    )


def safe_class_name(name: str) -> str:
    """Lower case, with spaces, '/' and '-' written as '_'."""
    return name.lower().replace(" ", "_").replace("/", "_").replace("-", "_")


def probability_columns(class_names: list[str], source: str = "probabilities") -> list:
    """``prob_<safe name>`` columns from a probability array; clashing safe names are an error."""
    safe = [safe_class_name(c) for c in class_names]
    if len(set(safe)) != len(safe):
        raise ValueError(f"class names clash after sanitising: {class_names}")
    return [F.get(F.col(source), i).alias(f"prob_{s}") for i, s in enumerate(safe)]


def infer_inbox(
    spark: SparkSession, data_dir: str, run_id: int | None = None, k: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Score every inbox image with one run's best head; write flat CSV, nested JSON and a summary.

    ``run_id`` defaults to the smallest run id having a best head; a run without one is an error.
    """
    runs, head_rows, best, feats = _scoring_inputs(spark, data_dir)
    run_id = run_id if run_id is not None else default_run_id(runs, head_rows)
    head = best.filter(F.col("run_id") == run_id)
    info = head.select("class_names", "head_epoch").first()
    if info is None:
        raise ValueError(f"run {run_id} has no saved best head")
    class_names = list(info["class_names"])
    inbox = feats.filter(paths.under_root(F.col("path"), INBOX_ROOT))
    scored = heads.score_features(inbox, head)
    scored = scored.withColumn("top", top_k(F.col("probabilities"), F.col("class_names"), k))
    r = min(k, len(class_names))
    flat = scored.select(
        F.col("path").alias("image_path"),
        paths.file_name(F.col("path")).alias("file_name"),
        "predicted_index",
        F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_class"),
        "confidence",
        *[c for i in range(r) for c in (F.col("top")[i]["class_name"].alias(f"top{i + 1}_class"), F.col("top")[i]["probability"].alias(f"top{i + 1}_probability"))],
        *probability_columns(class_names),
        "top",
    )
    out = out_dir or fresh_dir(spark, "inference")
    stored = spark.read.parquet(reports.write_parquet(flat, os.path.join(out, "inference_table")))
    reports.write_csv(stored.drop("top"), os.path.join(out, "inference_predictions_csv"))
    nested = stored.select(
        "image_path", "file_name", "predicted_index", "predicted_class", "confidence", F.col("top").alias("top_k")
    )
    reports.write_json(nested, os.path.join(out, "inference_predictions_json"))
    n = stored.count()
    summary = {"run_id": run_id, "head_epoch": info["head_epoch"], "num_images": n, "classes": class_names, "top_k": k}
    reports.write_json(spark.createDataFrame([(json.dumps(summary),)], "summary string"), os.path.join(out, "inference_summary"))
    cols = ["image_path", "file_name", "predicted_index", "predicted_class", "confidence"]
    for i in range(r):
        cols += [f"top{i + 1}_class", f"top{i + 1}_probability"]
    return stored.select(*cols)


def explanation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured image: predicted class, requested target class and the top five classes."""
    _, _, best, feats = _scoring_inputs(spark, data_dir)
    cams = tables.cam_inputs(spark, data_dir).select("path", "run_id", "target_index").distinct()
    joined = cams.join(best, "run_id").join(feats, ["path", "extractor"])
    logits = linear_logits(as_doubles(F.col("features")), F.col("W"), F.col("b"))
    scored = joined.withColumn("probabilities", softmax(logits)).withColumn("predicted_index", argmax(F.col("probabilities")))
    in_range = (F.col("target_index") >= 0) & (F.col("target_index") < F.size("class_names"))
    target = F.when(F.col("target_index").isNull(), F.lit(None).cast("string")).when(
        in_range, F.get(F.col("class_names"), F.col("target_index"))
    ).otherwise(F.col("target_index").cast("string"))
    return scored.select(
        "path",
        "run_id",
        "target_index",
        "predicted_index",
        F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_class"),
        target.alias("target_class"),
        top_k(F.col("probabilities"), F.col("class_names"), 5).alias("top5"),
    )


def train_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train image files of the split tree (default extensions, split from the path)."""
    files = audited_files(tables.image_files(spark, data_dir), SPLITS_ROOT)
    return files.filter(F.col("split") == "train").select("path", "class_name")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train files per class of each run's vocabulary, zero-filled."""
    runs = tables.runs(spark, data_dir)
    return balance.class_distribution(train_files(spark, data_dir), runs)


def class_weights(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Inverse-frequency class weights of the train files of one run, or of every run that has files of all its classes."""
    runs, files = tables.runs(spark, data_dir), train_files(spark, data_dir)
    chosen = runs.filter(F.col("run_id") == run_id) if run_id is not None else balance.complete_runs(files, runs)
    return balance.class_weights(files, chosen)


def weighted_resample(spark: SparkSession, data_dir: str, run_id: int | None = None, seed: int = 42, epoch: int = 1) -> DataFrame:
    """A class-balanced draw with replacement of one run's train files, as many draws as files.

    ``run_id`` defaults to the smallest one that has train files of all its classes.
    """
    runs, files = tables.runs(spark, data_dir), train_files(spark, data_dir)
    run_id = run_id if run_id is not None else default_run_id(balance.complete_runs(files, runs))
    return balance.weighted_resample(files, runs.filter(F.col("run_id") == run_id), seed, epoch)


def epoch_batches(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mini-batch positions of every run's samples in every epoch."""
    runs = tables.runs(spark, data_dir)
    files = audited_files(tables.image_files(spark, data_dir), SPLITS_ROOT)
    samples = files.filter(F.col("split").isin(*SPLIT_NAMES)).select("path", "split", "class_name")
    return balance.epoch_batches(samples, runs, seed)


def feature_images(spark: SparkSession, data_dir: str, runs: DataFrame) -> DataFrame:
    """One clean 24-wide vector per split-tree image and extractor of the runs: ``extractor, path, split, class_name, features``."""
    feats = heads.clean_features(tables.image_features(spark, data_dir), strict=True)
    used = feats.join(runs.select("extractor").distinct(), "extractor", "left_semi")
    return heads.labelled_features(used, SPLITS_ROOT).select("extractor", "path", "split", "class_name", "features")


def trainable_runs(images: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs whose extractor gave a train vector of each of their classes (``images`` as from ``feature_images``)."""
    seen = images.filter(F.col("split") == "train").select("extractor", "class_name").distinct()
    wanted = runs.select("run_id", "extractor", F.explode("class_names").alias("class_name"))
    missing = wanted.join(seen, ["extractor", "class_name"], "left_anti").select("run_id").distinct()
    return runs.join(missing, "run_id", "left_anti")


def similar_training_images(spark: SparkSession, data_dir: str, extractor: str = "backbone-a/384", k: int = 5) -> DataFrame:
    """The ``k`` train images most like each test image by backbone features, whatever their class."""
    feats = heads.clean_features(tables.image_features(spark, data_dir).where(F.col("extractor") == extractor), strict=True)
    images = checkpoint(heads.labelled_features(feats, SPLITS_ROOT).select("path", "split", "class_name", as_doubles(F.col("features")).alias("x")))
    train, test = (images.where(F.col("split") == split) for split in ("train", "test"))
    near = neighbours.nearest_images(test.select("path", "x"), train.select("path", "x"), k)
    near = near.join(train.select(F.col("path").alias("neighbor_path"), F.col("class_name").alias("neighbor_class")), "neighbor_path")
    near = near.join(test.select("path", "class_name"), "path")
    return near.select("path", "rank", "neighbor_path", "neighbor_class", "distance", (F.col("class_name") == F.col("neighbor_class")).alias("same_class"))


def _head_rows(spark: SparkSession, fitted: dict, runs: DataFrame, tag: str, epoch: Column) -> DataFrame:
    """Fitted heads as rows of the model table."""
    rows = fitting.heads_frame(spark, fitted).join(runs, "run_id")
    name = F.get(F.col("class_names"), F.col("class_index")).alias("class_name")
    saved = F.current_timestamp().alias("saved_at")
    return rows.select("run_id", F.lit(tag).alias("tag"), epoch.cast("int").alias("epoch"), "class_index", name, "weights", "bias", saved)


def fit_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None, run_id: int | None = None) -> DataFrame:
    """Fit the head of one run, or of every run, by ``epochs`` full-batch gradient steps from zero.

    The heads are saved to the model table at ``model_dir`` (default: a new one) as ``fitted``,
    with the number of steps as their epoch.
    """
    runs = tables.runs(spark, data_dir)
    if run_id is not None:
        runs = runs.filter(F.col("run_id") == run_id)
    fitted = fitting.fit_heads(feature_images(spark, data_dir, runs), [run.asDict() for run in runs.collect()])
    rows = _head_rows(spark, fitted, runs, "fitted", F.col("epochs"))
    stored = save_heads(spark, rows, tables.runs(spark, data_dir), model_dir or fresh_dir(spark, "models"))
    own = stored.filter(F.col("tag") == "fitted").join(runs.select("run_id"), "run_id", "left_semi")
    return own.select("run_id", "class_index", "weights", "bias")


_HISTORY = "run_id long, epoch int, train_loss double, train_accuracy double, train_f1_macro double, val_loss double, val_accuracy double, val_f1_macro double, val_auc_macro_ovr double, improved boolean"


def _train(spark: SparkSession, data_dir: str, run_df: DataFrame, out: str, model_dir: str, start: dict | None = None):
    """Train the heads of ``run_df``, write their history, heads, test scores and test metrics.

    Returns the runs, their trainings, the number of train images per class, and the test scores.
    """
    runs = [run.asDict() for run in run_df.collect()]
    images = feature_images(spark, data_dir, run_df).persist()
    done, stored = fitting.train_heads(images, runs, start=start)
    stored.rows.unpersist()
    columns = [name.split()[0] for name in _HISTORY.split(", ")]
    history = [tuple({"run_id": run_id, **h}[c] for c in columns) for run_id, training in done.items() for h in training.history]
    reports.write_csv(spark.createDataFrame(history, _HISTORY), os.path.join(out, "training_history"))
    epochs = spark.createDataFrame([(run_id, t.best_epoch, t.last_epoch) for run_id, t in done.items()], "run_id long, best_epoch int, last_epoch int")
    numbered = run_df.join(epochs, "run_id")
    saved = [_head_rows(spark, {run_id: getattr(t, tag) for run_id, t in done.items()}, numbered, tag, F.col(f"{tag}_epoch")) for tag in ("best", "last")]
    save_heads(spark, saved[0].union(saved[1]), tables.runs(spark, data_dir), model_dir)

    test = images.where("split = 'test'").withColumn("x", as_doubles(F.col("features")))
    trained = [run for run in runs if run["run_id"] in done]
    scores = fitting.score_images(test, trained, {run_id: t.best for run_id, t in done.items()}).drop("logits")
    scores = reports.stored(scores, os.path.join(out, "test_scores"))
    keys = run_df.join(epochs, "run_id", "left_semi").select("run_id", "class_names", F.size("class_names").alias("num_classes"))
    result = metrics.global_metrics(metrics.confusion_cells(scores), keys, metrics.auc_macro_ovr(scores))
    reports.write_csv(result, os.path.join(out, "test_metrics"))
    images.unpersist()
    return runs, done, {run["run_id"]: stored.train_counts(run) for run in runs}, scores


def train_classifier(
    spark: SparkSession, data_dir: str, run_id: int | None = None, out_dir: str | None = None, model_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Train one run's head with early stopping on val and score its test split.

    Written below ``out_dir``: ``training_history`` (train and val metrics of every epoch),
    ``training_summary``, ``test_scores`` and ``test_metrics``.  The best and the last head are
    saved to the model table at ``model_dir`` (default: ``models`` below ``out_dir``); ``resume``
    continues from the ones saved there.  ``run_id`` defaults to the smallest one with train images
    of all its classes; a given run with a class without train images is an error.
    """
    runs = tables.runs(spark, data_dir)
    run_id = run_id if run_id is not None else default_run_id(trainable_runs(feature_images(spark, data_dir, runs), runs))
    out = out_dir or fresh_dir(spark, "training")
    model_dir = model_dir or os.path.join(out, "models")
    start = {run_id: _saved_training(spark, model_dir, run_id)} if resume else None
    (run,), trained, _, scores = _train(spark, data_dir, runs.filter(F.col("run_id") == run_id), out, model_dir, start)
    if run_id not in trained:
        raise ValueError(f"run {run_id} has a class without train images")
    done = trained[run_id]
    summary = spark.createDataFrame(
        [(run_id, run["monitor"], int(run["epochs"]), done.last_epoch, done.best_epoch, done.best_score)],
        "run_id long, monitor string, epochs_requested int, epochs_completed int, best_epoch int, best_score double",
    )
    reports.write_json(summary, os.path.join(out, "training_summary"))
    return scores.select("path", "true_index", "predicted_index", "confidence")


def train_all_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Train the heads of all runs together and tell how well each recognises every class.

    One row per trained run and class: its train images, how often they were used in epoch 1, its
    test images, and the share of these that the best head gets right.  Written below ``out_dir``:
    ``training_history``, ``test_scores``, ``test_metrics`` and ``not_trained``, the runs left out
    because a class has no train image.  Heads go to the model table at ``model_dir``.
    """
    out = out_dir or fresh_dir(spark, "training")
    runs, done, sizes, scores = _train(spark, data_dir, tables.runs(spark, data_dir), out, model_dir or os.path.join(out, "models"))
    missing = [
        (run["run_id"], "no train image of " + ", ".join(name for name, n in zip(run["class_names"], sizes[run["run_id"]]) if not n))
        for run in runs
        if run["run_id"] not in done
    ]
    reports.write_csv(spark.createDataFrame(missing, "run_id long, reason string"), os.path.join(out, "not_trained"))
    used = []
    for run in (run for run in runs if run["run_id"] in done):
        n = sizes[run["run_id"]]
        draws = fitting.plan_step(run, done[run["run_id"]].last, n, 1, True).draws
        used += [(run["run_id"], c, name, int(n[c]), int(n[c] if draws is None else draws[c])) for c, name in enumerate(run["class_names"])]
    classes = spark.createDataFrame(used, "run_id long, class_index int, class_name string, num_train long, num_draws long")
    right = F.avg((F.col("predicted_index") == F.col("true_index")).cast("double"))
    found = scores.groupBy("run_id", F.col("true_index").alias("class_index")).agg(F.count("*").alias("support"), right.alias("recall"))
    return classes.join(found, ["run_id", "class_index"], "left").fillna({"support": 0, "recall": 0.0})


def _saved_training(spark: SparkSession, model_dir: str, run_id: int) -> dict:
    """The best and the last head of a run: ``{tag: (W, b, epoch)}``, one row per class each."""
    rows = saved_heads(spark, model_dir).filter((F.col("run_id") == run_id) & F.col("tag").isin("best", "last")).orderBy("class_index").collect()
    found = {}
    for tag in ("best", "last"):
        mine = [r for r in rows if r["tag"] == tag]
        if not mine:
            raise ValueError(f"run {run_id} has no saved {tag} head at {model_dir}")
        found[tag] = (np.array([r["weights"] for r in mine]), np.array([r["bias"] for r in mine]), mine[0]["epoch"])
    return found


# DuckDB statements stating what the model jobs return, over the same tables registered as
# views under their names.  They are the independent definition the tests compare with.

HEADS_CTE = """
WITH hw AS (SELECT DISTINCT * FROM head_weights),
latest AS (SELECT run_id, tag, max({'s': saved_at, 'e': epoch}) AS m FROM hw GROUP BY ALL),
cur AS (
  SELECT hw.* FROM hw JOIN latest l ON hw.run_id = l.run_id AND hw.tag = l.tag AND hw.saved_at = l.m.s AND hw.epoch = l.m.e
),
head AS (
  SELECT run_id, list(weights ORDER BY class_index) AS W, list(bias ORDER BY class_index) AS b
  FROM cur WHERE tag = 'best' GROUP BY run_id
),
fr AS (
  SELECT DISTINCT path, extractor, features, extracted_at FROM image_features WHERE features IS NOT NULL
),
feats AS (
  SELECT path, extractor, CAST(features AS DOUBLE[]) AS x FROM (
    SELECT fr.*, row_number() OVER (PARTITION BY path, extractor ORDER BY extracted_at DESC, features) AS rn FROM fr
  ) WHERE rn = 1
),
scored AS (
  SELECT head.run_id, feats.path, r.class_names,
    list_transform(range(len(head.W)), lambda i: head.b[i + 1]
      + list_sum(list_transform(range(len(feats.x)), lambda j: head.W[i + 1][j + 1] * feats.x[j + 1]))) AS logits
  FROM head JOIN runs r USING (run_id) JOIN feats ON feats.extractor = r.extractor
),
probs AS (
  SELECT scored.*, list_transform(logits, lambda v: exp(v - list_max(logits))
      / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS p,
    CAST(list_position(logits, list_max(logits)) - 1 AS INT) AS predicted_index
  FROM scored
)
"""

CHECKPOINT_UPSERT_SQL = HEADS_CTE + """,
per AS (SELECT run_id, tag, count(*) AS n, list(class_name ORDER BY class_index) AS names FROM cur GROUP BY ALL)
SELECT cur.run_id, cur.tag, cur.class_index, cur.epoch, cur.class_name, cur.weights, cur.bias, cur.saved_at,
  CAST(per.n AS INT) AS num_classes, coalesce(per.names = r.class_names, false) AS classes_match
FROM cur JOIN per USING (run_id, tag) LEFT JOIN runs r USING (run_id)
"""

BATCH_PREDICT_SQL = HEADS_CTE + """
SELECT run_id, path, logits FROM scored
"""

FEATURES_INGEST_SQL = """
WITH rated AS (
  SELECT *, features IS NOT NULL AND len(features) = 24
    AND NOT list_bool_or(list_transform(features, lambda v: isnan(v) OR isinf(v))) AS good
  FROM image_features
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, extractor ORDER BY good DESC, extracted_at DESC, features) AS rn,
    count(*) OVER (PARTITION BY path, extractor) AS n_rows
  FROM rated
)
SELECT path, extractor, features, extracted_at, CAST(n_rows AS BIGINT) AS n_rows FROM ranked WHERE rn = 1 AND good
"""

_TRAIN_FILES_CTE = "WITH " + labelled_files_cte(SPLITS_ROOT) + """,
train_counts AS (SELECT class_name, count(*) AS n FROM lab WHERE split = 'train' GROUP BY class_name),
rc AS (
  SELECT run_id, CAST(unnest(range(len(class_names))) AS INT) AS class_index, unnest(class_names) AS class_name FROM runs
),
dist AS (
  SELECT rc.run_id, rc.class_index, rc.class_name, CAST(coalesce(tc.n, 0) AS BIGINT) AS num_files
  FROM rc LEFT JOIN train_counts tc USING (class_name)
)"""

CLASS_DISTRIBUTION_SQL = _TRAIN_FILES_CTE + """
SELECT * FROM dist
"""

CLASS_WEIGHTS_SQL = _TRAIN_FILES_CTE + """
SELECT run_id, class_index, class_name, num_files,
  sum(num_files) OVER (PARTITION BY run_id) / (count(*) OVER (PARTITION BY run_id) * num_files) AS weight
FROM dist
"""

EVALUATE_CHECKPOINT_SQL = HEADS_CTE + """,
lab AS (
  SELECT p.*, str_split(substr(p.path, """ + str(len(SPLITS_ROOT) + 1) + """), '/') AS parts
  FROM probs p WHERE starts_with(p.path, '""" + SPLITS_ROOT + """')
),
idx AS (
  SELECT lab.*, list_filter(list_transform(range(len(parts)),
    lambda i: CASE WHEN lower(parts[i + 1]) IN ('train', 'val', 'validation', 'test') THEN i END),
    lambda x: x IS NOT NULL)[1] AS si
  FROM lab
),
t AS (
  SELECT idx.*, CAST(list_position(class_names, parts[si + 2]) - 1 AS INT) AS true_index
  FROM idx WHERE lower(parts[si + 1]) = 'test' AND list_position(class_names, parts[si + 2]) IS NOT NULL
),
tl AS (
  SELECT t.*, ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) + list_max(logits)
    - logits[true_index + 1] AS loss
  FROM t
),
keys AS (SELECT DISTINCT run_id, len(class_names) AS k FROM tl),
classes AS (SELECT run_id, k, CAST(unnest(range(k)) AS INT) AS c FROM keys),
pc AS (
  SELECT cl.run_id, cl.k, cl.c,
    count(*) FILTER (WHERE x.true_index = cl.c AND x.predicted_index = cl.c) AS tp,
    count(*) FILTER (WHERE x.true_index = cl.c AND x.predicted_index <> cl.c) AS fn,
    count(*) FILTER (WHERE x.true_index <> cl.c AND x.predicted_index = cl.c) AS fp,
    count(*) FILTER (WHERE x.true_index <> cl.c AND x.predicted_index <> cl.c) AS tn
  FROM classes cl JOIN tl x USING (run_id) GROUP BY ALL
),
pcm AS (
  SELECT pc.*, tp + fn AS support,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS spec,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM pc
),
pair_auc AS (
  SELECT cl.run_id, cl.c,
    sum(CASE WHEN a.p[cl.c + 1] > b.p[cl.c + 1] THEN 1.0 WHEN a.p[cl.c + 1] = b.p[cl.c + 1] THEN 0.5 ELSE 0.0 END)
      / (count(DISTINCT a.path) * count(DISTINCT b.path)) AS auc
  FROM classes cl
  JOIN tl a ON a.run_id = cl.run_id AND a.true_index = cl.c
  JOIN tl b ON b.run_id = cl.run_id AND b.true_index <> cl.c
  GROUP BY ALL
),
auc AS (
  SELECT keys.run_id, CASE WHEN count(pa.auc) = keys.k THEN avg(pa.auc) END AS auc_macro_ovr
  FROM keys LEFT JOIN pair_auc pa USING (run_id) GROUP BY keys.run_id, keys.k
),
per_run AS (
  SELECT run_id, count(*) AS n, avg(loss) AS loss, avg(CASE WHEN predicted_index = true_index THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM tl GROUP BY run_id
),
macro AS (
  SELECT run_id, any_value(k) AS k, avg(CASE WHEN support > 0 THEN rec END) AS balanced_accuracy,
    avg(prec) AS precision_macro, avg(rec) AS recall_macro, avg(f1) AS f1_macro,
    sum(f1 * support) / sum(support) AS f1_weighted, avg(rec) AS sensitivity_macro, avg(spec) AS specificity_macro
  FROM pcm GROUP BY run_id
)
SELECT r.run_id, CAST(r.n AS BIGINT) AS num_samples, CAST(m.k AS INT) AS num_classes, r.loss, r.accuracy,
  m.balanced_accuracy, m.precision_macro, m.recall_macro, m.f1_macro, m.f1_weighted, a.auc_macro_ovr,
  m.sensitivity_macro, m.specificity_macro
FROM per_run r JOIN macro m USING (run_id) JOIN auc a USING (run_id)
"""
