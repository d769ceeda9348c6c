"""Linear classification heads: checkpoint selection, feature cleaning and batch scoring.

A head is K rows ``(class_index, weights[24], bias)`` per save.  The current save of a
(run, tag) is the one with the latest ``saved_at`` (ties to the larger epoch); choosing it is
an aggregate of one row per save, and a scoring head is folded into one row per run
(``K×24`` doubles), so their size is bounded by the number of runs, never by the number of images, and
the planner sends them to the feature scan while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.functions import paths
from labelforge.functions.arrays import all_finite, argmax, as_doubles, linear_logits, softmax

FEATURE_WIDTH = 24


def current_saves(heads: DataFrame, tag: str | None = None) -> DataFrame:
    """Rows of the current save of every (run_id, tag), one per class, repeats once.

    The latest save is chosen before repeats are dropped: an epoch saved again later has other
    weights under the same epoch and class.
    """
    rows = heads if tag is None else heads.filter(F.col("tag") == tag)
    latest = rows.groupBy("run_id", "tag").agg(F.max(F.struct("saved_at", "epoch")).alias("s")).select(
        "run_id", "tag", F.col("s.saved_at").alias("saved_at"), F.col("s.epoch").alias("epoch")
    )
    return rows.join(latest, ["run_id", "tag", "saved_at", "epoch"], "left_semi").dropDuplicates()


def checkpoint_table(heads: DataFrame, runs: DataFrame) -> DataFrame:
    """The model table: current weights of every (run_id, tag) with class-count and vocabulary checks."""
    current = current_saves(heads)
    per_save = current.groupBy("run_id", "tag").agg(
        F.count(F.lit(1)).cast("int").alias("num_classes"),
        F.transform(F.array_sort(F.collect_list(F.struct("class_index", "class_name"))), lambda s: s["class_name"]).alias(
            "save_names"
        ),
    )
    checked = per_save.join(runs.select("run_id", "class_names"), "run_id", "left").select(
        "run_id",
        "tag",
        "num_classes",
        F.coalesce(F.col("save_names") == F.col("class_names"), F.lit(False)).alias("classes_match"),
    )
    return current.join(checked, ["run_id", "tag"]).select(
        "run_id",
        "tag",
        "class_index",
        "epoch",
        "class_name",
        "weights",
        "bias",
        "saved_at",
        "num_classes",
        "classes_match",
    )


def upsert_checkpoints(existing: DataFrame | None, incoming: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge new saves into a stored model table; an older save never replaces a newer one.

    The merge keeps, per (run_id, tag), the save with the latest ``saved_at`` then epoch across
    both inputs, so merging the same batch twice or batches in any order gives one table.
    """
    cols = ["run_id", "tag", "epoch", "class_index", "class_name", "weights", "bias", "saved_at"]
    merged = incoming.select(*cols)
    if existing is not None:
        merged = existing.select(*cols).unionByName(merged)
    return checkpoint_table(merged, runs)


def scoring_heads(heads: DataFrame, runs: DataFrame, tag: str = "best") -> DataFrame:
    """One row per run with a current ``tag`` save: ``W`` (K arrays), ``b`` (K) and vocabulary."""
    current = current_saves(heads, tag)
    folded = current.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("class_index", "weights", "bias"))).alias("h"),
        F.first("epoch").alias("head_epoch"),
    )
    folded = folded.select(
        "run_id",
        "head_epoch",
        F.transform("h", lambda s: s["weights"]).alias("W"),
        F.transform("h", lambda s: s["bias"]).alias("b"),
    )
    return folded.join(runs.select("run_id", "extractor", "class_names"), "run_id")


def feature_quality(features: DataFrame) -> DataFrame:
    """Every feature row with ``reason``: null when usable, else why it is quarantined."""
    f = F.col("features")
    reason = (
        F.when(f.isNull(), F.lit("null features"))
        .when(F.size(f) != FEATURE_WIDTH, F.lit(f"features not {FEATURE_WIDTH} wide"))
        .when(~all_finite(f), F.lit("non-finite feature value"))
    )
    return features.withColumn("reason", reason)


def clean_features(features: DataFrame, strict: bool = True) -> DataFrame:
    """One vector per (path, extractor): the latest usable row, smallest vector on equal times.

    With ``strict`` a usable row is non-null, 24 wide and finite; otherwise only non-null.
    ``n_rows`` counts all rows of the pair, usable or not.  ``min_by`` over
    ``(−time, vector)`` is a partial aggregate, so repeated images never meet in one task.
    """
    rated = feature_quality(features) if strict else features.withColumn(
        "reason", F.when(F.col("features").isNull(), F.lit("null features"))
    )
    good = F.col("reason").isNull()
    order = F.when(good, F.struct((-F.unix_micros("extracted_at")).alias("t"), F.col("features").alias("f")))
    out = rated.groupBy("path", "extractor").agg(
        F.min_by(F.struct("features", "extracted_at"), order).alias("best"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(good).alias("n_good"),
    )
    return out.filter(F.col("n_good") > 0).select(
        "path", "extractor", F.col("best.features").alias("features"), F.col("best.extracted_at").alias("extracted_at"), "n_rows"
    )


def score_features(features: DataFrame, heads: DataFrame) -> DataFrame:
    """Apply each run's head to the clean features of its extractor.

    Adds ``run_id, logits, probabilities, predicted_index, confidence, class_names``.
    """
    joined = features.join(heads, "extractor")
    logits = linear_logits(as_doubles(F.col("features")), F.col("W"), F.col("b"))
    scored = joined.withColumn("logits", logits).withColumn("probabilities", softmax(F.col("logits")))
    scored = scored.withColumn("predicted_index", argmax(F.col("logits")))
    return scored.withColumn("confidence", F.get(F.col("probabilities"), F.col("predicted_index"))).drop("W", "b")


def labelled_features(features: DataFrame, root: str) -> DataFrame:
    """Clean features of images below ``root`` with ``split`` and ``class_name`` from the path."""
    labels = paths.split_and_class(paths.relative_to(F.col("path"), root))
    return features.filter(paths.under_root(F.col("path"), root)).withColumn("split", labels["split"]).withColumn(
        "class_name", labels["class_name"]
    )


def with_true_index(scored: DataFrame) -> DataFrame:
    """Position of ``class_name`` in the run's ``class_names``; rows of other classes are dropped."""
    idx = (F.array_position(F.col("class_names"), F.col("class_name")) - 1).cast("int")
    return scored.withColumn("true_index", idx).filter(F.col("true_index") >= 0)
