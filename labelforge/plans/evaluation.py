"""Evaluation jobs over a project's score log: one function of ``(spark, data_dir)`` per report.

Every job reads ``epoch_predictions`` and ``runs`` from ``data_dir`` and evaluates each run's
test rows (its highest attempt, valid scores, repeats once).  Everything keyed by run
is bounded by the runs table, and the planner broadcasts it while it is small.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.functions import paths
from labelforge.functions.arrays import all_finite
from labelforge.operators import calibration, comparison, metrics, predictions
from labelforge.operators.audit import with_digest
from labelforge.operators.skew import salted_join
from labelforge.plans.models import probability_columns
from labelforge.session import checkpoint, fresh_dir
from labelforge.sinks import reports
from labelforge.sources import tables

SPLITS_ROOT = "file:/data/cxr/splits/"


class Evaluation:
    """Shared inputs of the evaluation reports for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, split: str = "test"):
        self.spark = spark
        self.runs = tables.runs(spark, data_dir)
        self.log = tables.epoch_predictions(spark, data_dir)
        self.rows = predictions.test_rows(self.log, self.runs, split)
        # The scored rows feed several aggregates (cells, AUC, counts); keeping them once
        # means the log is scanned and de-duplicated once per job, not once per consumer.
        self.scored = predictions.with_scores(self.rows).persist(StorageLevel.MEMORY_AND_DISK)
        self._cells = metrics.confusion_cells(self.scored)

    @property
    def keys(self) -> DataFrame:
        """One row per run with test rows: ``run_id, class_names, num_classes``."""
        present = self._cells.select("run_id").distinct()
        vocab = predictions.vocabulary(self.runs)
        return vocab.join(present, "run_id", "left_semi")

    def cells(self) -> DataFrame:
        return self._cells

    def matrix(self) -> DataFrame:
        return metrics.confusion_matrix(self.cells(), self.keys)

    def auc(self) -> DataFrame:
        return metrics.auc_macro_ovr(self.scored)

    def global_metrics(self) -> DataFrame:
        return metrics.global_metrics(self.cells(), self.keys, self.auc())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full K×K test confusion counts per run, rows being the true class."""
    return Evaluation(spark, data_dir).matrix()


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised test confusion matrix per run."""
    return metrics.confusion_normalized(Evaluation(spark, data_dir).matrix())


def sensitivity_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest counts with sensitivity and specificity per class and run."""
    ev = Evaluation(spark, data_dir)
    return metrics.one_vs_rest(metrics.class_counts(ev.cells(), ev.keys))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, sensitivity, specificity, F1 and support per class and run."""
    ev = Evaluation(spark, data_dir)
    report = metrics.per_class_report(metrics.class_counts(ev.cells(), ev.keys), ev.keys)
    return report.select(
        "run_id", "class_index", "class_name", "precision", "recall", "sensitivity", "specificity", "f1_score", "support"
    )


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall test metrics per run: accuracy, balanced accuracy, macro and weighted scores, AUC, loss."""
    return Evaluation(spark, data_dir).global_metrics()


def auc_macro_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact macro one-vs-rest AUC per run with its test row count."""
    ev = Evaluation(spark, data_dir)
    counts = ev.cells().groupBy("run_id").agg(F.sum("count").alias("num_samples"))
    return ev.auc().join(counts, "run_id", "right").select("run_id", "auc_macro_ovr", "num_samples")


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram-based macro AUC per run, for test sets too large for the exact sort."""
    ev = Evaluation(spark, data_dir)
    counts = ev.cells().groupBy("run_id").agg(F.sum("count").alias("num_samples"))
    return metrics.auc_binned(ev.scored).join(counts, "run_id", "right").select("run_id", "auc_macro_ovr", "num_samples")


def train_class_weights(log: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, class_index, weight)`` from each run's distinct train (sample, class) pairs.

    ``w_c = N/(K·n_c)``, or 0 for a class without train samples.
    """
    pairs = log.filter(F.col("split") == "train").select("run_id", "sample_path", "true_index").distinct()
    counts = pairs.groupBy("run_id", F.col("true_index").alias("class_index")).agg(F.count(F.lit(1)).alias("n"))
    vocab = predictions.vocabulary(runs)
    grid = metrics.class_grid(vocab)
    full = grid.join(counts, ["run_id", "class_index"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    total = counts.groupBy("run_id").agg(F.sum("n").alias("n_total"))
    out = full.join(total, "run_id", "left")
    return out.select(
        "run_id",
        F.col("class_index").cast("int").alias("class_index"),
        F.when(F.col("n") > 0, F.col("n_total") / (F.col("num_classes") * F.col("n"))).otherwise(F.lit(0.0)).alias("weight"),
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test cross-entropy per run, plain and weighted by the run's train class weights."""
    ev = Evaluation(spark, data_dir)
    weights = train_class_weights(ev.log, ev.runs)
    return metrics.cross_entropy_loss(ev.scored, weights).select("run_id", "loss", "weighted_loss", "num_samples")


def metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global test metrics per run as long (metric, value) rows."""
    return metrics.metric_table(Evaluation(spark, data_dir).global_metrics())


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative train loss and accuracy after each batch of every epoch and attempt."""
    log = tables.epoch_predictions(spark, data_dir)
    rows = log.select(*predictions.LOG_COLUMNS).filter(F.col("split") == "train")
    rows = rows.filter(F.col("logits").isNotNull() & all_finite(F.col("logits"))).dropDuplicates()
    scored = predictions.with_scores(rows)
    return metrics.running_metrics(scored)


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of test confidence per run and predicted class."""
    return metrics.confidence_quantiles(Evaluation(spark, data_dir).scored)


def most_confused_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent wrong (true, predicted) test pairs per run."""
    ev = Evaluation(spark, data_dir)
    return metrics.most_confused_pairs(ev.matrix(), ev.keys)


def softmax_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities, predicted class and confidence of every distinct logged sample."""
    return predictions.softmax_predict(tables.epoch_predictions(spark, data_dir))


def top_k_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most probable classes of every test sample."""
    return predictions.top_k_predictions(tables.epoch_predictions(spark, data_dir), tables.runs(spark, data_dir), 3)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test sample: classes with names, correctness, confidence and probabilities."""
    return predictions.prediction_table(tables.epoch_predictions(spark, data_dir), tables.runs(spark, data_dir))


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong test predictions per run, most confident first."""
    return predictions.error_analysis(tables.epoch_predictions(spark, data_dir), tables.runs(spark, data_dir))


def prediction_log_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The usable score log: repeats once, superseded attempts dropped, bad rows left out.

    Writes ``clean``, partitioned by run, and ``quarantine``, the bad rows with a reason each.
    """
    runs, log = tables.runs(spark, data_dir), tables.epoch_predictions(spark, data_dir)
    out = out_dir or fresh_dir(spark, "prediction-log")
    reports.write_parquet(predictions.prediction_log_quality(log, runs).where("reason is not null"), os.path.join(out, "quarantine"))
    return reports.stored(predictions.prediction_log_clean(log, runs), os.path.join(out, "clean"), partition_by=["run_id"])


def leakage_impact(spark: SparkSession, data_dir: str, root: str = SPLITS_ROOT) -> DataFrame:
    """Test accuracy per run on samples whose bytes also sit in the train split, versus the rest.

    All files are hashed once, since a sample can lie anywhere; that stored table gives both
    each sample's digest and the set of train digests.  The join to train digests is salted, since one image can
    stand behind a large share of the samples.
    """
    ev = Evaluation(spark, data_dir)
    labels = paths.split_and_class(paths.relative_to(F.col("path"), root))
    split = F.when(paths.under_root(F.col("path"), root), labels["split"])
    hashed = checkpoint(with_digest(tables.image_files(spark, data_dir).select("path", "content")).select("path", "sha256", split.alias("split")))
    digests = hashed.select(F.col("path").alias("sample_path"), "sha256")
    train = hashed.filter(F.col("split") == "train").select("sha256").distinct().withColumn("in_train", F.lit(True))
    samples = ev.scored.select("run_id", "sample_path", "correct")
    flagged = samples.join(digests, "sample_path", "left")
    flagged = salted_join(flagged, train, ["sha256"], "left")
    flagged = flagged.withColumn("leaked", F.coalesce("in_train", F.lit(False)))
    return flagged.groupBy("run_id", "leaked").agg(
        F.count(F.lit(1)).alias("num_samples"), F.avg(F.col("correct").cast("double")).alias("accuracy")
    )


def confusion_table(spark: SparkSession, data_dir: str, run_id: int | None = None, normalize: bool = False) -> DataFrame:
    """Wide labelled test confusion matrix of one run (default: the smallest run id with test rows).

    One ``true_<class>`` row per class and one ``pred_<class>`` column per class (names kept
    as written); with ``normalize`` each row is divided by its total.
    """
    ev = Evaluation(spark, data_dir)
    if run_id is None:
        first = ev.keys.agg(F.min("run_id")).first()
        if first is None or first[0] is None:
            raise ValueError("no run has test rows")
        run_id = int(first[0])
    keys = ev.keys.filter(F.col("run_id") == run_id)
    names = keys.select("class_names").first()
    if names is None:
        raise ValueError(f"run {run_id} has no test rows")
    class_names = list(names[0])
    matrix = metrics.confusion_matrix(metrics.confusion_cells(ev.scored.filter(F.col("run_id") == run_id)), keys)
    values = metrics.confusion_normalized(matrix) if normalize else matrix.withColumnRenamed("count", "value")
    labelled = values.select(
        F.concat(F.lit("true_"), F.get(F.lit(class_names), F.col("true_index"))).alias("true_class"),
        "true_index",
        F.concat(F.lit("pred_"), F.get(F.lit(class_names), F.col("predicted_index"))).alias("pred"),
        "value",
    )
    wide = labelled.groupBy("true_class", "true_index").pivot("pred", [f"pred_{c}" for c in class_names]).agg(F.first("value"))
    return wide.orderBy("true_index").drop("true_index")


def val_rows_at_test(log: DataFrame, runs: DataFrame, test: DataFrame) -> DataFrame:
    """Each run's val rows of the latest epoch that has test rows, of the highest attempt with such rows."""
    epochs = test.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    rows = predictions.valid_log_rows(log, runs, "val").join(epochs, ["run_id", "epoch"], "left_semi")
    return predictions.highest_attempt(rows, ["run_id"])


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the softmax temperature that fits its val scores best, and what it changes on test.

    Reports the test loss and calibration error at temperature 1 and at the fitted one.  Runs
    without val rows keep their uncalibrated figures only.
    """
    log, runs = tables.epoch_predictions(spark, data_dir), tables.runs(spark, data_dir)
    test = checkpoint(predictions.test_rows(log, runs).select("run_id", "epoch", "true_index", "logits"))
    val = checkpoint(val_rows_at_test(log, runs, test).select("run_id", "true_index", "logits"))
    temperatures = calibration.fit_temperatures(val)
    fitted = spark.createDataFrame([(run, t, 1 / t) for run, t in temperatures.items()], "run_id long, temperature double, sharpness double")
    errors = checkpoint(calibration.calibration_errors(test, temperatures))
    before = errors.where("sharpness = 1").select("run_id", F.col("num").alias("num_test"), F.col("loss").alias("test_loss"), F.col("ece").alias("test_ece"))
    after = errors.join(fitted, ["run_id", "sharpness"]).select("run_id", "temperature", F.col("loss").alias("calibrated_loss"), F.col("ece").alias("calibrated_ece"))
    sizes = val.groupBy("run_id").agg(F.count("*").alias("num_val"))
    out = before.join(sizes, "run_id", "left").join(after, "run_id", "left").fillna({"num_val": 0})
    return out.select("run_id", "num_val", "num_test", "temperature", "test_loss", "calibrated_loss", "test_ece", "calibrated_ece")


def compare_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs on the test images both scored: who was right where, and whether chance explains it."""
    runs = tables.runs(spark, data_dir)
    scored = predictions.with_scores(predictions.test_rows(tables.epoch_predictions(spark, data_dir), runs))
    return comparison.compare_pairs(scored, runs)


# DuckDB statements stating what the evaluation jobs return, over the same tables registered
# as views under their names.  They are the independent definition the tests compare with.

TEST_ROWS_CTE = """
WITH vocab AS (SELECT run_id, class_names, len(class_names) AS k FROM runs),
valid AS (
  SELECT DISTINCT run_id, attempt, epoch, split, batch_index, sample_path, true_index, logits, logged_at
  FROM epoch_predictions
  WHERE split = 'test' AND logits IS NOT NULL
    AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x) OR isinf(x)))
),
typed AS (
  SELECT valid.*, vocab.class_names, vocab.k FROM valid JOIN vocab USING (run_id)
  WHERE len(valid.logits) = vocab.k AND valid.true_index >= 0 AND valid.true_index < vocab.k
),
top_attempt AS (SELECT run_id, max(attempt) AS attempt FROM typed GROUP BY run_id),
t AS (SELECT typed.* FROM typed JOIN top_attempt USING (run_id, attempt)),
d AS (SELECT t.*, CAST(logits AS DOUBLE[]) AS dl, row_number() OVER () AS rid FROM t),
s AS (
  SELECT d.*,
    list_position(dl, list_max(dl)) - 1 AS predicted_index,
    list_sum(list_transform(dl, lambda y: exp(y - list_max(dl)))) AS z
  FROM d
),
probs AS (
  SELECT s.*,
    list_transform(dl, lambda x: exp(x - list_max(dl)) / z) AS probabilities,
    ln(z) + list_max(dl) - dl[true_index + 1] AS loss
  FROM s
),
keys AS (SELECT DISTINCT run_id, k, class_names FROM probs),
classes AS (SELECT run_id, k, class_names, CAST(unnest(range(k)) AS INT) AS c FROM keys),
pc AS (
  SELECT cl.run_id, cl.k, cl.c, cl.class_names,
    count(p.run_id) FILTER (WHERE p.true_index = cl.c AND p.predicted_index = cl.c) AS tp,
    count(p.run_id) FILTER (WHERE p.true_index = cl.c AND p.predicted_index <> cl.c) AS fn,
    count(p.run_id) FILTER (WHERE p.true_index <> cl.c AND p.predicted_index = cl.c) AS fp,
    count(p.run_id) FILTER (WHERE p.true_index <> cl.c AND p.predicted_index <> cl.c) AS tn
  FROM classes cl JOIN probs p USING (run_id)
  GROUP BY ALL
),
pcm AS (
  SELECT pc.*,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS spec,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    tp + fn AS support
  FROM pc
),
pair_auc AS (
  SELECT cl.run_id, cl.c,
    sum(CASE WHEN a.probabilities[cl.c + 1] > b.probabilities[cl.c + 1] THEN 1.0
             WHEN a.probabilities[cl.c + 1] = b.probabilities[cl.c + 1] THEN 0.5 ELSE 0.0 END)
      / (count(DISTINCT a.rid) * count(DISTINCT b.rid)) AS auc
  FROM classes cl
  JOIN probs a ON a.run_id = cl.run_id AND a.true_index = cl.c
  JOIN probs b ON b.run_id = cl.run_id AND b.true_index <> cl.c
  GROUP BY ALL
),
auc AS (
  SELECT k.run_id,
    CASE WHEN count(pa.auc) = k.k THEN avg(pa.auc) END AS auc_macro_ovr
  FROM keys k LEFT JOIN pair_auc pa USING (run_id)
  GROUP BY k.run_id, k.k
)
"""

CONFUSION_MATRIX_SQL = TEST_ROWS_CTE + """
SELECT cl.run_id, cl.c AS true_index, CAST(p.c AS INT) AS predicted_index,
  CAST(count(x.run_id) AS BIGINT) AS count
FROM classes cl
JOIN classes p ON p.run_id = cl.run_id
LEFT JOIN probs x ON x.run_id = cl.run_id AND x.true_index = cl.c AND x.predicted_index = p.c
GROUP BY ALL
"""

SENSITIVITY_SPECIFICITY_SQL = TEST_ROWS_CTE + """
SELECT run_id, c AS class_index, CAST(tp AS BIGINT) AS tp, CAST(fn AS BIGINT) AS fn,
  CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, rec AS sensitivity, spec AS specificity
FROM pcm
"""

PER_CLASS_REPORT_SQL = TEST_ROWS_CTE + """
SELECT run_id, c AS class_index, class_names[c + 1] AS class_name, prec AS precision, rec AS recall,
  rec AS sensitivity, spec AS specificity, f1 AS f1_score, CAST(support AS BIGINT) AS support
FROM pcm
"""

GLOBAL_METRICS_SQL = TEST_ROWS_CTE + """,
per_run AS (
  SELECT run_id, avg(loss) AS loss, avg(CASE WHEN predicted_index = true_index THEN 1.0 ELSE 0.0 END) AS accuracy,
    count(*) AS num_samples
  FROM probs GROUP BY run_id
),
macro AS (
  SELECT run_id, any_value(k) AS k,
    avg(CASE WHEN support > 0 THEN rec END) AS balanced_accuracy,
    avg(prec) AS precision_macro, avg(rec) AS recall_macro, avg(f1) AS f1_macro,
    sum(prec * support) / sum(support) AS precision_weighted,
    sum(rec * support) / sum(support) AS recall_weighted,
    sum(f1 * support) / sum(support) AS f1_weighted,
    avg(rec) AS sensitivity_macro, avg(spec) AS specificity_macro
  FROM pcm GROUP BY run_id
)
SELECT r.run_id, r.loss, r.accuracy, m.balanced_accuracy, m.precision_macro, m.recall_macro, m.f1_macro,
  m.precision_weighted, m.recall_weighted, m.f1_weighted, a.auc_macro_ovr, m.sensitivity_macro,
  m.specificity_macro, CAST(m.k AS INT) AS num_classes, CAST(r.num_samples AS BIGINT) AS num_samples
FROM per_run r JOIN macro m USING (run_id) JOIN auc a USING (run_id)
"""

AUC_MACRO_OVR_SQL = TEST_ROWS_CTE + """
SELECT a.run_id, a.auc_macro_ovr, CAST(n.num_samples AS BIGINT) AS num_samples
FROM auc a JOIN (SELECT run_id, count(*) AS num_samples FROM probs GROUP BY run_id) n USING (run_id)
"""

CROSS_ENTROPY_SQL = TEST_ROWS_CTE + """,
train_pairs AS (
  SELECT DISTINCT run_id, sample_path, true_index FROM epoch_predictions WHERE split = 'train'
),
train_counts AS (SELECT run_id, true_index, count(*) AS n FROM train_pairs GROUP BY ALL),
train_total AS (SELECT run_id, sum(n) AS n_total FROM train_counts GROUP BY ALL),
weights AS (
  SELECT cl.run_id, cl.c, CASE WHEN coalesce(tc.n, 0) > 0 THEN tt.n_total / (cl.k * tc.n) ELSE 0.0 END AS w
  FROM classes cl
  LEFT JOIN train_counts tc ON tc.run_id = cl.run_id AND tc.true_index = cl.c
  LEFT JOIN train_total tt ON tt.run_id = cl.run_id
)
SELECT p.run_id, avg(p.loss) AS loss,
  CASE WHEN sum(coalesce(w.w, 0.0)) <> 0 THEN sum(coalesce(w.w, 0.0) * p.loss) / sum(coalesce(w.w, 0.0)) END AS weighted_loss,
  CAST(count(*) AS BIGINT) AS num_samples
FROM probs p LEFT JOIN weights w ON w.run_id = p.run_id AND w.c = p.true_index
GROUP BY p.run_id
"""

TOP_K_PREDICTIONS_SQL = TEST_ROWS_CTE + """,
ranked AS (
  SELECT p.run_id, p.sample_path, cl.c AS class_index, p.class_names[cl.c + 1] AS class_name,
    p.probabilities[cl.c + 1] AS probability,
    row_number() OVER (PARTITION BY p.run_id, p.sample_path ORDER BY p.probabilities[cl.c + 1] DESC, cl.c) AS rank
  FROM probs p JOIN classes cl USING (run_id)
)
SELECT run_id, sample_path, CAST(rank AS INT) AS rank, class_index, class_name, probability
FROM ranked WHERE rank <= 3
"""

ERROR_ANALYSIS_SQL = TEST_ROWS_CTE + """
SELECT run_id,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY probabilities[predicted_index + 1] DESC, predicted_index, sample_path) AS BIGINT) AS error_rank,
  sample_path, class_names[true_index + 1] AS true_label, class_names[predicted_index + 1] AS predicted_label,
  probabilities[predicted_index + 1] AS confidence
FROM probs WHERE predicted_index <> true_index
"""

PREDICTION_TABLE_SQL = TEST_ROWS_CTE + """
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY sample_path) - 1 AS BIGINT) AS sample_index,
  sample_path, true_index, class_names[true_index + 1] AS true_label, CAST(predicted_index AS INT) AS predicted_index,
  class_names[predicted_index + 1] AS predicted_label, predicted_index = true_index AS is_correct,
  probabilities[predicted_index + 1] AS confidence, probabilities
FROM probs
"""

MOST_CONFUSED_PAIRS_SQL = TEST_ROWS_CTE + """,
cells AS (SELECT run_id, true_index, predicted_index, count(*) AS n FROM probs GROUP BY ALL),
support AS (SELECT run_id, true_index, sum(n) AS s FROM cells GROUP BY ALL),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.run_id ORDER BY c.n DESC, c.true_index, c.predicted_index) AS rank
  FROM cells c WHERE c.true_index <> c.predicted_index
)
SELECT r.run_id, CAST(r.rank AS INT) AS rank, k.class_names[r.true_index + 1] AS true_class,
  k.class_names[r.predicted_index + 1] AS predicted_class, CAST(r.n AS BIGINT) AS count, r.n / s.s AS share
FROM ranked r JOIN support s USING (run_id, true_index) JOIN keys k USING (run_id)
WHERE r.rank <= 3
"""

RUNNING_METRICS_SQL = """
WITH rows AS (
  SELECT DISTINCT run_id, attempt, epoch, split, batch_index, sample_path, true_index, logits, logged_at
  FROM epoch_predictions
  WHERE split = 'train' AND logits IS NOT NULL
    AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x) OR isinf(x)))
),
d AS (SELECT rows.*, CAST(logits AS DOUBLE[]) AS dl FROM rows),
s AS (
  SELECT run_id, attempt, epoch, batch_index,
    ln(list_sum(list_transform(dl, lambda y: exp(y - list_max(dl))))) + list_max(dl) - dl[true_index + 1] AS loss,
    CASE WHEN list_position(dl, list_max(dl)) - 1 = true_index THEN 1 ELSE 0 END AS correct
  FROM d
),
b AS (SELECT run_id, attempt, epoch, batch_index, count(*) AS n, sum(loss) AS l, sum(correct) AS c FROM s GROUP BY ALL)
SELECT run_id, attempt, epoch, batch_index,
  CAST(sum(n) OVER w AS BIGINT) AS rows_seen,
  sum(l) OVER w / sum(n) OVER w AS running_loss,
  sum(c) OVER w / sum(n) OVER w AS running_accuracy
FROM b
WINDOW w AS (PARTITION BY run_id, attempt, epoch ORDER BY batch_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONFUSION_NORMALIZED_SQL = """
SELECT run_id, true_index, predicted_index,
  CASE WHEN sum(count) OVER (PARTITION BY run_id, true_index) = 0 THEN 0.0
       ELSE count / sum(count) OVER (PARTITION BY run_id, true_index) END AS value
FROM (""" + CONFUSION_MATRIX_SQL + """) cm
"""

METRIC_TABLE_SQL = """
SELECT run_id, metric, value FROM (
  SELECT run_id, loss, accuracy, balanced_accuracy, precision_macro, recall_macro, f1_macro, precision_weighted,
    recall_weighted, f1_weighted, auc_macro_ovr, sensitivity_macro, specificity_macro,
    CAST(num_classes AS DOUBLE) AS num_classes, CAST(num_samples AS DOUBLE) AS num_samples
  FROM (""" + GLOBAL_METRICS_SQL + """) gm
) UNPIVOT INCLUDE NULLS (value FOR metric IN (loss, accuracy, balanced_accuracy, precision_macro, recall_macro,
  f1_macro, precision_weighted, recall_weighted, f1_weighted, auc_macro_ovr, sensitivity_macro, specificity_macro,
  num_classes, num_samples))
"""

SOFTMAX_PREDICT_SQL = """
WITH rows AS (
  SELECT DISTINCT run_id, attempt, epoch, split, batch_index, sample_path, true_index, logits, logged_at
  FROM epoch_predictions
  WHERE logits IS NOT NULL AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x) OR isinf(x)))
),
d AS (SELECT rows.*, CAST(logits AS DOUBLE[]) AS dl FROM rows),
z AS (SELECT d.*, list_sum(list_transform(dl, lambda y: exp(y - list_max(dl)))) AS z FROM d),
p AS (SELECT z.*, list_transform(dl, lambda x: exp(x - list_max(dl)) / z) AS probabilities FROM z)
SELECT run_id, attempt, epoch, split, sample_path, true_index, probabilities,
  CAST(list_position(probabilities, list_max(probabilities)) - 1 AS INT) AS predicted_index,
  list_max(probabilities) AS confidence
FROM p
"""

PREDICTION_LOG_CLEAN_SQL = """
WITH v AS (SELECT run_id, len(class_names) AS k FROM runs),
good AS (
  SELECT DISTINCT p.run_id, p.attempt, p.epoch, p.split, p.batch_index, p.sample_path, p.true_index, p.logits, p.logged_at
  FROM epoch_predictions p JOIN v USING (run_id)
  WHERE p.logits IS NOT NULL AND len(p.logits) = v.k
    AND NOT list_bool_or(list_transform(p.logits, lambda x: isnan(x) OR isinf(x)))
    AND p.true_index >= 0 AND p.true_index < v.k
),
top_attempt AS (SELECT run_id, epoch, split, max(attempt) AS attempt FROM good GROUP BY ALL)
SELECT good.* FROM good JOIN top_attempt USING (run_id, epoch, split, attempt)
"""

LEAKAGE_IMPACT_SQL = TEST_ROWS_CTE + """,
dig AS (SELECT path AS sample_path, sha256(content) AS sha FROM image_files),
tr_n AS (
  SELECT path, str_split(substr(path, """ + str(len(SPLITS_ROOT) + 1) + """), '/') AS parts, content
  FROM image_files WHERE starts_with(path, '""" + SPLITS_ROOT + """')
),
tr_i AS (
  SELECT *, list_filter(list_transform(range(len(parts)),
    lambda i: CASE WHEN lower(parts[i + 1]) IN ('train', 'val', 'validation', 'test') THEN i END),
    lambda x: x IS NOT NULL)[1] AS idx
  FROM tr_n
),
train_digests AS (SELECT DISTINCT sha256(content) AS sha FROM tr_i WHERE lower(parts[idx + 1]) = 'train'),
flagged AS (
  SELECT p.run_id, p.predicted_index = p.true_index AS correct,
    coalesce(d.sha IN (SELECT sha FROM train_digests), false) AS leaked
  FROM probs p LEFT JOIN dig d USING (sample_path)
)
SELECT run_id, leaked, CAST(count(*) AS BIGINT) AS num_samples, avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy
FROM flagged GROUP BY ALL
"""


def export_prediction_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[int, str]:
    """Write each run's prediction table in wide form, one ``prob_<safe class>`` column per class.

    Runs are few (a checked lookup table), so the loop over runs is on the driver while each
    run's table is written by the executors.  Returns ``{run_id: folder}``.
    """
    out = out_dir or fresh_dir(spark, "predictions")
    table = prediction_table(spark, data_dir)
    vocab = {r["run_id"]: list(r["class_names"]) for r in tables.runs(spark, data_dir).select("run_id", "class_names").collect()}
    present = [r["run_id"] for r in table.select("run_id").distinct().collect()]
    written = {}
    for run_id in sorted(present):
        wide = table.filter(F.col("run_id") == run_id).select(
            "run_id", "sample_index", "sample_path", "true_index", "true_label", "predicted_index", "predicted_label",
            "is_correct", "confidence", *probability_columns(vocab[run_id]),
        )
        written[run_id] = reports.write_csv(wide, os.path.join(out, f"run_id={run_id}"))
    return written
