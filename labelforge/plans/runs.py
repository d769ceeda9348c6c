"""Run analytics jobs: training history, early stopping, summaries and run comparison."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.operators import training
from labelforge.plans import evaluation as evaluation_sql
from labelforge.plans.evaluation import Evaluation
from labelforge.session import fresh_dir
from labelforge.sinks import reports
from labelforge.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    runs = tables.runs(spark, data_dir)
    return runs, tables.epoch_predictions(spark, data_dir), tables.epoch_times(spark, data_dir)


def training_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch train and val loss, accuracy and macro F1 per run, honouring restarts; written to ``out_dir``."""
    runs, log, times = _inputs(spark, data_dir)
    history = training.training_history(log, times, runs)
    return reports.stored(history, os.path.join(out_dir or fresh_dir(spark, "history"), "training_history"))


def _stopping(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs, log, times = _inputs(spark, data_dir)
    # History metrics and the val AUC read the same counted rows: score them once.
    rows = training.history_rows(log, runs).persist(StorageLevel.MEMORY_AND_DISK)
    history = training.training_history_of(rows, times, runs)
    auc = training.val_auc_of(rows)
    return training.early_stopping(history, runs, auc), runs


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch: score, best so far, improvement, stale count and the stop epoch."""
    stopping, _ = _stopping(spark, data_dir)
    return stopping.select("run_id", "epoch", "score", "best_so_far", "is_improvement", "stale_epochs", "stop")


def training_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run: epochs requested and completed, best epoch and score, time up to the stop.

    Writes one JSON record per run below ``out_dir``.
    """
    stopping, runs = _stopping(spark, data_dir)
    out = out_dir or fresh_dir(spark, "summary")
    summary = reports.stored(training.training_summary(stopping, runs), os.path.join(out, "summary_table"))
    reports.write_json(summary, os.path.join(out, "training_summary"))
    return summary


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's configuration next to its test metrics."""
    ev = Evaluation(spark, data_dir)
    return training.compare_experiments(ev.runs, ev.global_metrics())


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with test rows ranked by macro F1."""
    ev = Evaluation(spark, data_dir)
    return training.run_leaderboard(ev.runs, ev.global_metrics())


def per_class_f1_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 and support of every class at every epoch of every run."""
    runs, log, _ = _inputs(spark, data_dir)
    val = training.history_rows(log, runs).filter(F.col("split") == "val")
    return training.per_class_f1(val, runs, ["run_id", "epoch"])


def throughput_by_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training seconds and samples per second by architecture and input size."""
    runs, log, times = _inputs(spark, data_dir)
    return training.throughput_by_architecture(times, log, runs)


# DuckDB statements stating what the run jobs return, over the same tables registered as views
# under their names.  They are the independent definition the tests compare with.

HISTORY_CTE = """
WITH vocab AS (SELECT run_id, class_names, len(class_names) AS k FROM runs),
valid AS (
  SELECT DISTINCT run_id, attempt, epoch, split, batch_index, sample_path, true_index, logits, logged_at
  FROM epoch_predictions
  WHERE split IN ('train', 'val') AND logits IS NOT NULL
    AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x) OR isinf(x)))
),
typed AS (
  SELECT valid.*, vocab.k, vocab.class_names FROM valid JOIN vocab USING (run_id)
  WHERE len(logits) = k AND true_index >= 0 AND true_index < k
),
chosen AS (SELECT run_id, epoch, max(attempt) AS attempt FROM typed WHERE split = 'val' GROUP BY ALL),
h AS (SELECT typed.* FROM typed JOIN chosen USING (run_id, epoch, attempt)),
d AS (SELECT h.*, CAST(logits AS DOUBLE[]) AS dl, row_number() OVER () AS rid FROM h),
s AS (
  SELECT d.*, list_position(dl, list_max(dl)) - 1 AS pred,
    list_sum(list_transform(dl, lambda y: exp(y - list_max(dl)))) AS z
  FROM d
),
sl AS (
  SELECT s.*, ln(z) + list_max(dl) - dl[true_index + 1] AS loss,
    list_transform(dl, lambda x: exp(x - list_max(dl)) / z) AS p
  FROM s
),
groups AS (SELECT DISTINCT run_id, epoch, attempt, split, k, class_names FROM sl),
cl AS (SELECT run_id, epoch, attempt, split, class_names, CAST(unnest(range(k)) AS INT) AS c FROM groups),
counts AS (
  SELECT cl.run_id, cl.epoch, cl.attempt, cl.split, cl.c, cl.class_names,
    count(sl.rid) FILTER (WHERE sl.true_index = cl.c AND sl.pred = cl.c) AS tp,
    count(sl.rid) FILTER (WHERE sl.true_index <> cl.c AND sl.pred = cl.c) AS fp,
    count(sl.rid) FILTER (WHERE sl.true_index = cl.c AND sl.pred <> cl.c) AS fn
  FROM cl JOIN sl ON sl.run_id = cl.run_id AND sl.epoch = cl.epoch AND sl.attempt = cl.attempt AND sl.split = cl.split
  GROUP BY ALL
),
f1 AS (SELECT counts.*, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM counts),
basic AS (
  SELECT run_id, epoch, attempt, split, avg(loss) AS loss,
    avg(CASE WHEN pred = true_index THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM sl GROUP BY ALL
),
m AS (SELECT basic.*, f.f1_macro FROM basic JOIN (
  SELECT run_id, epoch, attempt, split, avg(f1) AS f1_macro FROM f1 GROUP BY ALL) f USING (run_id, epoch, attempt, split)),
times AS (
  SELECT run_id, attempt, epoch, arg_max(learning_rate, finished_at) AS learning_rate,
    arg_max(epoch_seconds, finished_at) AS epoch_seconds
  FROM epoch_times GROUP BY ALL
),
hist AS (
  SELECT v.run_id, v.epoch, v.attempt, t.learning_rate, t.epoch_seconds,
    tr.loss AS train_loss, tr.accuracy AS train_accuracy, tr.f1_macro AS train_f1_macro,
    v.loss AS val_loss, v.accuracy AS val_accuracy, v.f1_macro AS val_f1_macro
  FROM (SELECT * FROM m WHERE split = 'val') v
  LEFT JOIN (SELECT * FROM m WHERE split = 'train') tr USING (run_id, epoch, attempt)
  LEFT JOIN times t USING (run_id, attempt, epoch)
),
vp AS (SELECT * FROM sl WHERE split = 'val'),
vkeys AS (SELECT DISTINCT run_id, epoch, k FROM vp),
vc AS (SELECT run_id, epoch, k, CAST(unnest(range(k)) AS INT) AS c FROM vkeys),
pair_auc AS (
  SELECT vc.run_id, vc.epoch, vc.c,
    sum(CASE WHEN a.p[vc.c + 1] > b.p[vc.c + 1] THEN 1.0 WHEN a.p[vc.c + 1] = b.p[vc.c + 1] THEN 0.5 ELSE 0.0 END)
      / (count(DISTINCT a.rid) * count(DISTINCT b.rid)) AS auc
  FROM vc
  JOIN vp a ON a.run_id = vc.run_id AND a.epoch = vc.epoch AND a.true_index = vc.c
  JOIN vp b ON b.run_id = vc.run_id AND b.epoch = vc.epoch AND b.true_index <> vc.c
  GROUP BY ALL
),
val_auc AS (
  SELECT vkeys.run_id, vkeys.epoch, CASE WHEN count(pa.auc) = vkeys.k THEN avg(pa.auc) END AS val_auc
  FROM vkeys LEFT JOIN pair_auc pa USING (run_id, epoch)
  GROUP BY vkeys.run_id, vkeys.epoch, vkeys.k
),
sc AS (
  SELECT hist.run_id, hist.epoch, hist.epoch_seconds, r.monitor, r.epochs, coalesce(r.patience, 8) AS patience,
    CASE r.monitor WHEN 'f1_macro' THEN hist.val_f1_macro WHEN 'accuracy' THEN hist.val_accuracy
      WHEN 'loss' THEN hist.val_loss WHEN 'auc_macro_ovr' THEN va.val_auc END AS score
  FROM hist JOIN runs r USING (run_id) LEFT JOIN val_auc va USING (run_id, epoch)
),
w AS (
  SELECT sc.*,
    greatest(-1.0, coalesce(max(score) OVER (PARTITION BY run_id ORDER BY epoch
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1.0)) AS prev_best,
    row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos
  FROM sc
),
imp AS (SELECT w.*, coalesce(score > prev_best, false) AS is_improvement FROM w),
stale AS (
  SELECT imp.*, pos - coalesce(max(CASE WHEN is_improvement THEN pos END) OVER (PARTITION BY run_id ORDER BY epoch
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS stale_epochs
  FROM imp
),
stops AS (
  SELECT stale.*, min(CASE WHEN stale_epochs >= patience THEN pos END) OVER (PARTITION BY run_id) AS stop_pos FROM stale
)
"""

TRAINING_HISTORY_SQL = HISTORY_CTE + """
SELECT * FROM hist
"""

PER_CLASS_F1_BY_EPOCH_SQL = HISTORY_CTE + """
SELECT run_id, epoch, c AS class_index, class_names[c + 1] AS class_name, f1, CAST(tp + fn AS BIGINT) AS support
FROM f1 WHERE split = 'val'
"""

EARLY_STOPPING_SQL = HISTORY_CTE + """
SELECT run_id, epoch, score, greatest(prev_best, coalesce(score, -1.0)) AS best_so_far, is_improvement,
  CAST(stale_epochs AS INT) AS stale_epochs, coalesce(pos = stop_pos, false) AS stop
FROM stops
"""

TRAINING_SUMMARY_SQL = HISTORY_CTE + """,
kept AS (SELECT * FROM stops WHERE stop_pos IS NULL OR pos <= stop_pos)
SELECT run_id, any_value(monitor) AS monitor, any_value(epochs) AS epochs_requested,
  CAST(count(*) AS INT) AS epochs_completed,
  arg_max(epoch, pos) FILTER (WHERE is_improvement) AS best_epoch,
  arg_max(score, pos) FILTER (WHERE is_improvement) AS best_score,
  sum(epoch_seconds) AS total_seconds
FROM kept GROUP BY run_id
"""

THROUGHPUT_BY_ARCHITECTURE_SQL = """
WITH rec AS (
  SELECT run_id, attempt, epoch, arg_max(epoch_seconds, finished_at) AS epoch_seconds
  FROM epoch_times GROUP BY ALL
),
smp AS (
  SELECT run_id, attempt, epoch, count(*) AS n FROM (
    SELECT DISTINCT run_id, attempt, epoch, split, sample_path FROM epoch_predictions WHERE split IN ('train', 'val')
  ) GROUP BY ALL
)
SELECT r.architecture, r.input_size, CAST(count(*) AS BIGINT) AS num_epochs, sum(rec.epoch_seconds) AS total_seconds,
  CAST(coalesce(sum(smp.n), 0) AS BIGINT) AS num_samples,
  CASE WHEN sum(rec.epoch_seconds) <> 0 THEN coalesce(sum(smp.n), 0) / sum(rec.epoch_seconds) END AS samples_per_second
FROM rec JOIN runs r USING (run_id) LEFT JOIN smp USING (run_id, attempt, epoch)
GROUP BY r.architecture, r.input_size
"""

COMPARE_EXPERIMENTS_SQL = """
SELECT r.run_id, r.run_name, r.architecture AS model, r.input_size, gm.accuracy, gm.f1_macro, gm.auc_macro_ovr,
  gm.recall_macro, gm.specificity_macro, gm.loss
FROM runs r LEFT JOIN (""" + evaluation_sql.GLOBAL_METRICS_SQL + """) gm USING (run_id)
"""

RUN_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(gm.f1_macro, 12) DESC NULLS LAST, round(gm.accuracy, 12) DESC NULLS LAST,
  gm.run_id) AS INT) AS rank,
  gm.run_id, r.run_name, r.architecture, r.input_size, gm.f1_macro, gm.accuracy
FROM (""" + evaluation_sql.GLOBAL_METRICS_SQL + """) gm JOIN runs r USING (run_id)
"""
