"""Prediction tables from the per-sample score log.

A score log row is ``(run_id, attempt, epoch, split, batch_index, sample_path, true_index,
logits, logged_at)``.  The shared preparation is:

1. keep one split (the filter reaches the Parquet scan);
2. attach the run's vocabulary;
3. drop rows whose logits are null, non-finite or not as wide as the vocabulary;
4. drop exact repeats (a hash aggregate on all columns, partial on the map side);
5. keep the highest attempt per group, found by an aggregate whose size is bounded by the
   number of runs (times epochs), joined back as a semi-join.

Scores are computed with array higher-order functions, so they stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.functions.arrays import all_finite, argmax, as_doubles, cross_entropy, softmax, top_k
from labelforge.operators.ordinal import row_number
from labelforge.sources.tables import run_vocabulary

LOG_COLUMNS = (
    "run_id",
    "attempt",
    "epoch",
    "split",
    "batch_index",
    "sample_path",
    "true_index",
    "logits",
    "logged_at",
)


def vocabulary(runs: DataFrame) -> DataFrame:
    vocab = run_vocabulary(runs)
    return vocab


def valid_log_rows(
    log: DataFrame,
    runs: DataFrame,
    split: str | Sequence[str] | None = None,
) -> DataFrame:
    """Distinct, well-formed log rows of ``split`` with ``class_names`` and ``num_classes`` attached."""
    rows = log.select(*LOG_COLUMNS)
    if isinstance(split, str):
        rows = rows.filter(F.col("split") == split)
    elif split is not None:
        rows = rows.filter(F.col("split").isin(*split))
    rows = rows.filter(F.col("logits").isNotNull() & all_finite(F.col("logits"))).dropDuplicates()
    rows = rows.join(vocabulary(runs), "run_id")
    return rows.filter(
        (F.size("logits") == F.col("num_classes"))
        & (F.col("true_index") >= 0)
        & (F.col("true_index") < F.col("num_classes"))
    )


def highest_attempt(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep only the rows of the highest attempt within each ``by`` group."""
    top = rows.groupBy(*by).agg(F.max("attempt").alias("attempt"))
    return rows.join(top, [*by, "attempt"], "left_semi")


def test_rows(log: DataFrame, runs: DataFrame, split: str = "test") -> DataFrame:
    """The evaluation rows of each run: one split, valid scores, no repeats, the run's last attempt."""
    return highest_attempt(valid_log_rows(log, runs, split), ["run_id"])


def with_scores(rows: DataFrame) -> DataFrame:
    """Add ``probabilities``, ``predicted_index``, ``confidence``, ``loss`` and ``correct``."""
    logits = as_doubles(F.col("logits"))
    return (
        rows.withColumn("probabilities", softmax(logits))
        .withColumn("predicted_index", argmax(logits))
        .withColumn("confidence", F.get(F.col("probabilities"), F.col("predicted_index")))
        .withColumn("loss", cross_entropy(logits, F.col("true_index")))
        .withColumn("correct", F.col("predicted_index") == F.col("true_index"))
    )


def softmax_predict(log: DataFrame) -> DataFrame:
    """Probabilities, predicted class and confidence of every distinct, finite log row."""
    rows = log.select(*LOG_COLUMNS).filter(F.col("logits").isNotNull() & all_finite(F.col("logits"))).dropDuplicates()
    probs = softmax(as_doubles(F.col("logits")))
    out = rows.withColumn("probabilities", probs).withColumn("predicted_index", argmax(F.col("probabilities")))
    return out.select(
        "run_id",
        "attempt",
        "epoch",
        "split",
        "sample_path",
        "true_index",
        "probabilities",
        "predicted_index",
        F.get(F.col("probabilities"), F.col("predicted_index")).alias("confidence"),
    )


def top_k_predictions(log: DataFrame, runs: DataFrame, k: int = 3) -> DataFrame:
    """The ``min(k, K)`` most probable classes of every test row, one row per rank."""
    scored = with_scores(test_rows(log, runs))
    ranked = scored.select("run_id", "sample_path", F.explode(top_k(F.col("probabilities"), F.col("class_names"), k)).alias("t"))
    return ranked.select("run_id", "sample_path", "t.rank", "t.class_index", "t.class_name", "t.probability")


def prediction_table(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per test row: true and predicted class with names, correctness, confidence and probabilities.

    ``sample_index`` numbers a run's rows from 0 in sample-path order, with the scalable
    ordinal (a run's test set is never gathered in one task).
    """
    scored = with_scores(test_rows(log, runs))
    table = scored.select(
        "run_id",
        "sample_path",
        "true_index",
        F.get(F.col("class_names"), F.col("true_index")).alias("true_label"),
        "predicted_index",
        F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_label"),
        F.col("correct").alias("is_correct"),
        "confidence",
        "probabilities",
    )
    numbered = row_number(table, ["sample_path"], group=["run_id"], name="sample_index")
    return numbered.select(
        "run_id",
        (F.col("sample_index") - 1).alias("sample_index"),
        "sample_path",
        "true_index",
        "true_label",
        "predicted_index",
        "predicted_label",
        "is_correct",
        "confidence",
        "probabilities",
    )


def error_analysis(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Wrong test predictions per run, numbered from the most confident."""
    scored = with_scores(test_rows(log, runs)).filter(~F.col("correct"))
    wrong = scored.select(
        "run_id",
        "sample_path",
        "predicted_index",
        F.get(F.col("class_names"), F.col("true_index")).alias("true_label"),
        F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_label"),
        "confidence",
    )
    ranked = row_number(
        wrong, [F.col("confidence").desc(), F.col("predicted_index"), F.col("sample_path")], group=["run_id"], name="error_rank"
    )
    return ranked.select("run_id", "error_rank", "sample_path", "true_label", "predicted_label", "confidence")


def prediction_log_quality(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Every log row with ``reason``: null for a usable row, else why it is quarantined."""
    rows = log.select(*LOG_COLUMNS).join(vocabulary(runs), "run_id", "left")
    reason = (
        F.when(F.col("num_classes").isNull(), F.lit("unknown run"))
        .when(F.col("logits").isNull(), F.lit("null logits"))
        .when(F.size("logits") != F.col("num_classes"), F.lit("logits width differs from the run's classes"))
        .when(~all_finite(F.col("logits")), F.lit("non-finite logits"))
        .when((F.col("true_index") < 0) | (F.col("true_index") >= F.col("num_classes")), F.lit("true_index out of range"))
    )
    return rows.withColumn("reason", reason).drop("class_names", "num_classes")


def prediction_log_clean(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable log rows, repeats once, keeping per (run, epoch, split) only its highest attempt."""
    good = prediction_log_quality(log, runs).filter(F.col("reason").isNull()).drop("reason").dropDuplicates()
    return highest_attempt(good, ["run_id", "epoch", "split"]).select(*LOG_COLUMNS)
