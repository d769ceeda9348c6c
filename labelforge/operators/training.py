"""Training analytics rebuilt from the per-sample score log and the per-epoch training log.

A trainer that stops and restarts logs an epoch twice: the stopped attempt's partial epoch
and the restarted attempt's repeat.  Per (run, epoch) only the highest attempt that logged
validation rows counts; the choice is an aggregate of one row per (run, epoch), joined
back as a semi-join.  Per-epoch metrics then come from confusion cells grouped by
(run, epoch, split), whose size is bounded by runs × epochs × K², not by samples, and the
windows of early stopping run over one row per epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.functions.arrays import finite_or_null, safe_ratio
from labelforge.operators import metrics, predictions

DEFAULT_PATIENCE = 8
MONITORS = ("f1_macro", "accuracy", "auc_macro_ovr", "loss")


def history_rows(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Scored train and val rows of the attempt that counts for each (run, epoch)."""
    rows = predictions.valid_log_rows(log, runs, ["train", "val"])
    chosen = rows.filter(F.col("split") == "val").groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    return predictions.with_scores(rows.join(chosen, ["run_id", "epoch", "attempt"], "left_semi"))


def per_class_counts(scored: DataFrame, runs: DataFrame, group: list[str]) -> DataFrame:
    """One-vs-rest counts, F1 and summed loss per class for each ``group`` (which includes ``run_id``)."""
    cells = metrics.confusion_cells(scored, group)
    keys = cells.select(*group).distinct().join(predictions.vocabulary(runs), "run_id")
    counts = metrics.class_counts(cells, keys, group)
    return counts.join(keys.select(*group, "class_names"), group).select(
        *group,
        "class_index",
        F.get(F.col("class_names"), F.col("class_index")).alias("class_name"),
        safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        F.col("support").cast("long").alias("support"),
        "tp",
        "loss_sum",
    )


def per_class_f1(scored: DataFrame, runs: DataFrame, group: list[str]) -> DataFrame:
    """F1 and support per class for each ``group``."""
    return per_class_counts(scored, runs, group).drop("tp", "loss_sum")


def epoch_records(times: DataFrame) -> DataFrame:
    """One training-log record per (run, attempt, epoch): repeats are copies, else the latest."""
    return times.groupBy("run_id", "attempt", "epoch").agg(
        F.max_by(F.struct("learning_rate", "epoch_seconds", "finished_at"), F.col("finished_at")).alias("r")
    ).select("run_id", "attempt", "epoch", "r.learning_rate", "r.epoch_seconds", "r.finished_at")


def training_history(log: DataFrame, times: DataFrame, runs: DataFrame) -> DataFrame:
    """A row per run and epoch with val rows: train_ and val_ loss, accuracy and macro F1."""
    return training_history_of(history_rows(log, runs), times, runs)


def training_history_of(scored: DataFrame, times: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`training_history` from already selected and scored rows (:func:`history_rows`)."""
    group = ["run_id", "epoch", "attempt", "split"]
    per_split = per_class_counts(scored, runs, group).groupBy(*group).agg(
        (F.sum("loss_sum") / F.sum("support")).alias("loss"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
    )

    def side(split: str) -> DataFrame:
        part = per_split.filter(F.col("split") == split)
        return part.select(
            "run_id",
            "epoch",
            "attempt",
            *[finite_or_null(F.col(m)).alias(f"{split}_{m}") for m in ("loss", "accuracy", "f1_macro")],
        )

    hist = side("val").join(side("train"), ["run_id", "epoch", "attempt"], "left")
    hist = hist.join(epoch_records(times), ["run_id", "attempt", "epoch"], "left")
    return hist.select(
        "run_id",
        "epoch",
        "attempt",
        "learning_rate",
        "epoch_seconds",
        "train_loss",
        "train_accuracy",
        "train_f1_macro",
        "val_loss",
        "val_accuracy",
        "val_f1_macro",
    )


def val_auc_by_epoch(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Exact macro AUC of the counted val rows per (run, epoch)."""
    return val_auc_of(history_rows(log, runs))


def val_auc_of(rows: DataFrame) -> DataFrame:
    """:func:`val_auc_by_epoch` from already selected and scored rows."""
    scored = rows.filter(F.col("split") == "val")
    return metrics.auc_macro_ovr(scored, ["run_id", "epoch"]).withColumnRenamed(
        "auc_macro_ovr", "val_auc_macro_ovr"
    )


def early_stopping(
    history: DataFrame, runs: DataFrame, val_auc: DataFrame | None = None, minimize_loss: bool = False
) -> DataFrame:
    """Replay the early-stopping rule per run over its history epochs.

    An epoch improves when its score is strictly above the best so far (initially −1), for
    every monitor, loss included, as the training loop decides; a null score never improves.
    With ``minimize_loss`` a loss monitor is replayed as ``−loss``, i.e. lower is better.
    ``stale_epochs`` counts epochs since the last improvement; ``stop`` marks the first epoch
    where it reaches the run's patience (8 when unset).
    """
    if val_auc is not None:
        history = history.join(val_auc, ["run_id", "epoch"], "left")
    else:
        history = history.withColumn("val_auc_macro_ovr", F.lit(None).cast("double"))
    cfg = runs.select("run_id", "monitor", F.coalesce("patience", F.lit(DEFAULT_PATIENCE)).alias("patience"))
    h = history.join(cfg, "run_id")
    score = (
        F.when(F.col("monitor") == "f1_macro", F.col("val_f1_macro"))
        .when(F.col("monitor") == "accuracy", F.col("val_accuracy"))
        .when(F.col("monitor") == "loss", -F.col("val_loss") if minimize_loss else F.col("val_loss"))
        .when(F.col("monitor") == "auc_macro_ovr", F.col("val_auc_macro_ovr"))
    )
    h = h.withColumn("score", score)
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    earlier = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_epoch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.lit(-1.0)
    if minimize_loss:
        start = F.when(F.col("monitor") == "loss", F.lit(float("-inf"))).otherwise(start)
    h = h.withColumn("prev_best", F.greatest(start, F.coalesce(F.max("score").over(earlier), start)))
    h = h.withColumn("is_improvement", F.coalesce(F.col("score") > F.col("prev_best"), F.lit(False)))
    h = h.withColumn("best_so_far", F.greatest(F.col("prev_best"), F.coalesce(F.col("score"), F.col("prev_best"))))
    h = h.withColumn("pos", F.row_number().over(by_epoch))
    last_improving = F.max(F.when(F.col("is_improvement"), F.col("pos"))).over(upto)
    h = h.withColumn("stale_epochs", (F.col("pos") - F.coalesce(last_improving, F.lit(0))).cast("int"))
    reached = F.col("stale_epochs") >= F.col("patience")
    first_stop = F.min(F.when(reached, F.col("pos"))).over(Window.partitionBy("run_id"))
    h = h.withColumn("stop", F.coalesce(F.col("pos") == first_stop, F.lit(False)))
    return h.select(
        "run_id", "epoch", "score", "best_so_far", "is_improvement", "stale_epochs", "stop", "epoch_seconds", "pos"
    )


def training_summary(stopping: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: epochs requested and completed, best epoch and score, and time up to the stop."""
    stop_pos = stopping.groupBy("run_id").agg(F.min(F.when(F.col("stop"), F.col("pos"))).alias("stop_pos"))
    kept = stopping.join(stop_pos, "run_id").filter(F.col("stop_pos").isNull() | (F.col("pos") <= F.col("stop_pos")))
    summary = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs_completed"),
        F.max_by(F.when(F.col("is_improvement"), F.struct("epoch", "score")), F.when(F.col("is_improvement"), F.col("pos"))).alias("best"),
        F.sum("epoch_seconds").alias("total_seconds"),
    )
    cfg = runs.select("run_id", "monitor", F.col("epochs").alias("epochs_requested"))
    return summary.join(cfg, "run_id").select(
        "run_id",
        "monitor",
        "epochs_requested",
        "epochs_completed",
        F.col("best.epoch").alias("best_epoch"),
        F.col("best.score").alias("best_score"),
        "total_seconds",
    )


def compare_experiments(runs: DataFrame, test_metrics: DataFrame) -> DataFrame:
    """All runs with their configuration next to their test metrics (null without test rows)."""
    cols = ["accuracy", "f1_macro", "auc_macro_ovr", "recall_macro", "specificity_macro", "loss"]
    out = runs.select("run_id", "run_name", F.col("architecture").alias("model"), "input_size").join(
        test_metrics.select("run_id", *cols), "run_id", "left"
    )
    return out.select("run_id", "run_name", "model", "input_size", *cols)


def run_leaderboard(runs: DataFrame, test_metrics: DataFrame) -> DataFrame:
    """Runs with test rows ranked by macro F1, then accuracy, then run id."""
    out = test_metrics.select("run_id", "f1_macro", "accuracy").join(
        runs.select("run_id", "run_name", "architecture", "input_size"), "run_id"
    )
    # Scores equal up to summation order (0.6 and 0.6000000000000001) rank as ties.
    f1 = F.round("f1_macro", 12)
    acc = F.round("accuracy", 12)
    w = Window.orderBy(f1.desc_nulls_last(), acc.desc_nulls_last(), F.col("run_id"))
    return out.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "run_id",
        "run_name",
        "architecture",
        "input_size",
        "f1_macro",
        "accuracy",
    )


def throughput_by_architecture(times: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """Training seconds and samples per second by architecture and input size."""
    records = epoch_records(times).select("run_id", "attempt", "epoch", "epoch_seconds")
    samples = (
        log.filter(F.col("split").isin("train", "val"))
        .select("run_id", "attempt", "epoch", "split", "sample_path")
        .distinct()
        .groupBy("run_id", "attempt", "epoch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_record = records.join(samples, ["run_id", "attempt", "epoch"], "left").join(
        runs.select("run_id", "architecture", "input_size"), "run_id"
    )
    out = per_record.groupBy("architecture", "input_size").agg(
        F.count(F.lit(1)).alias("num_epochs"),
        F.sum("epoch_seconds").alias("total_seconds"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("num_samples"),
    )
    return out.withColumn(
        "samples_per_second",
        F.when(F.col("total_seconds") != 0, F.col("num_samples") / F.col("total_seconds")),
    )
