"""Classification metrics as grouped aggregates.

Everything starts from one aggregate over scored rows: the confusion cells
``(group…, true_index, predicted_index) → count, loss_sum``.  It is partial on the map side, so
its shuffle carries at most groups × K² rows per task however many rows a run has, and every
per-class and global figure is then derived from that small table.  ``group`` is usually
``["run_id"]`` but can be any key (run and epoch, run and split…).

Conventions: a zero denominator gives 0.0; a non-finite result becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.functions.arrays import finite_or_null, safe_ratio
from labelforge.operators.ordinal import prefix_sums

GLOBAL_METRICS = (
    "loss",
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
    "auc_macro_ovr",
    "sensitivity_macro",
    "specificity_macro",
)


def confusion_cells(scored: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Observed cells with their row count and summed loss (if the rows carry ``loss``)."""
    aggs = [F.count(F.lit(1)).alias("count")]
    if "loss" in scored.columns:
        aggs.append(F.sum("loss").alias("loss_sum"))
    return scored.groupBy(*group, "true_index", "predicted_index").agg(*aggs)


def class_grid(keys: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per group and class index ``0..K−1``, from ``keys`` with ``num_classes``."""
    return keys.select(*group, "num_classes", F.explode(F.sequence(F.lit(0), F.col("num_classes") - 1)).alias("class_index"))


def confusion_matrix(cells: DataFrame, keys: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """All K×K cells per group, zero-filled; ``keys`` holds one row per group with ``num_classes``."""
    grid = class_grid(keys, group).withColumnRenamed("class_index", "true_index")
    grid = grid.withColumn("predicted_index", F.explode(F.sequence(F.lit(0), F.col("num_classes") - 1)))
    full = grid.join(cells.select(*group, "true_index", "predicted_index", "count"), [*group, "true_index", "predicted_index"], "left")
    return full.select(
        *group,
        F.col("true_index").cast("int").alias("true_index"),
        F.col("predicted_index").cast("int").alias("predicted_index"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def confusion_normalized(matrix: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Each cell divided by its true-class total (0.0 for an empty row).

    The window runs over the K×K matrix, never over sample rows.
    """
    row_total = F.sum("count").over(Window.partitionBy(*group, "true_index"))
    return matrix.select(*group, "true_index", "predicted_index", safe_ratio(F.col("count"), row_total).alias("value"))


def class_counts(cells: DataFrame, keys: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group and class ``0..K−1``: tp, fn, fp, tn, support and the summed loss of its rows.

    Each confusion cell is counted once as a row of its true class and once as a column of
    its predicted class, so a single small aggregate gives every one-vs-rest count; classes
    never seen are zero-filled from the K-row class grid.
    """
    diag = F.col("true_index") == F.col("predicted_index")
    loss = F.col("loss_sum") if "loss_sum" in cells.columns else F.lit(0.0)
    roles = cells.select(
        *group,
        F.explode(
            F.array(
                F.struct(
                    F.col("true_index").alias("class_index"),
                    F.col("count").alias("row"),
                    F.lit(0).cast("long").alias("col"),
                    F.when(diag, F.col("count")).otherwise(F.lit(0)).cast("long").alias("tp"),
                    loss.cast("double").alias("loss"),
                ),
                F.struct(
                    F.col("predicted_index").alias("class_index"),
                    F.lit(0).cast("long").alias("row"),
                    F.col("count").alias("col"),
                    F.lit(0).cast("long").alias("tp"),
                    F.lit(0.0).alias("loss"),
                ),
            )
        ).alias("r"),
    )
    summed = roles.groupBy(*group, F.col("r.class_index").alias("class_index")).agg(
        F.sum("r.row").alias("support"),
        F.sum("r.col").alias("predicted"),
        F.sum("r.tp").alias("tp"),
        F.sum("r.loss").alias("loss_sum"),
    )
    full = class_grid(keys, group).join(summed, [*group, "class_index"], "left")
    zero = F.lit(0).cast("long")
    full = full.select(
        *group,
        "num_classes",
        F.col("class_index").cast("int").alias("class_index"),
        F.coalesce(F.col("tp"), zero).cast("long").alias("tp"),
        F.coalesce(F.col("support"), zero).cast("long").alias("support"),
        F.coalesce(F.col("predicted"), zero).cast("long").alias("predicted"),
        F.coalesce(F.col("loss_sum"), F.lit(0.0)).alias("loss_sum"),
    )
    total = F.sum("support").over(Window.partitionBy(*group))
    return full.withColumn("total", total).select(
        *group,
        "num_classes",
        "class_index",
        "tp",
        (F.col("support") - F.col("tp")).alias("fn"),
        (F.col("predicted") - F.col("tp")).alias("fp"),
        (F.col("total") - F.col("support") - F.col("predicted") + F.col("tp")).alias("tn"),
        "support",
        "loss_sum",
    )


def one_vs_rest(counts: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per class: tp, fn, fp, tn with sensitivity and specificity (from :func:`class_counts`)."""
    return counts.select(
        *group,
        "class_index",
        "tp",
        "fn",
        "fp",
        "tn",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        safe_ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
    )


def per_class_report(counts: DataFrame, keys: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Precision, recall, sensitivity, specificity, F1 and support per class, named from ``class_names``."""
    out = counts.join(keys.select(*group, "class_names"), list(group))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return out.select(
        *group,
        "class_index",
        F.get(F.col("class_names"), F.col("class_index")).alias("class_name"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        recall.alias("recall"),
        recall.alias("sensitivity"),
        safe_ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
        safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1_score"),
        F.col("support").cast("long").alias("support"),
        "tp",
        "loss_sum",
        "num_classes",
    )


def auc_macro_ovr(scored: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Exact macro one-vs-rest ROC AUC per group; null when a class lacks positives or negatives.

    For class c with positives ``p`` and negatives ``q`` at each distinct score,
    ``AUC_c = Σ p·(q_below + q/2) / (P·Q)``.  Scores are first aggregated per distinct value,
    and ``q_below`` is a sliced prefix sum, so a large run is spread over many tasks.
    """
    exploded = scored.select(
        *group,
        "num_classes",
        F.posexplode(F.col("probabilities")).alias("class_index", "score"),
        "true_index",
    )
    per_score = exploded.groupBy(*group, "num_classes", "class_index", "score").agg(
        F.count_if(F.col("true_index") == F.col("class_index")).cast("double").alias("pos"),
        F.count_if(F.col("true_index") != F.col("class_index")).cast("double").alias("neg"),
    )
    with_below = prefix_sums(per_score, ["neg"], ["score"], group=[*group, "class_index"])
    per_class = with_below.groupBy(*group, "num_classes", "class_index").agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("Q"),
    )
    per_class = per_class.withColumn(
        "auc", F.when((F.col("P") > 0) & (F.col("Q") > 0), F.col("wins") / (F.col("P") * F.col("Q")))
    )
    return per_class.groupBy(*group).agg(
        F.when(
            (F.count(F.lit(1)) == F.first("num_classes")) & (F.count("auc") == F.count(F.lit(1))),
            F.avg("auc"),
        ).alias("auc_macro_ovr")
    )


def auc_binned(
    scored: DataFrame, group: Sequence[str] = ("run_id",), bins: int = 1 << 16
) -> DataFrame:
    """Macro one-vs-rest AUC from per-class score histograms of ``bins`` bins.

    The bins have equal widths in log-odds between the least and the greatest of each class, so
    small probabilities are told apart as well as large ones; the order, and so the AUC, is that
    of the probabilities.  Pairs in different bins are ordered exactly and pairs sharing a bin
    count one half, so the error is at most half the share of (positive, negative) pairs in a
    common bin.  The histogram table has at most groups × K × bins rows.
    """
    exploded = scored.select(
        *group, "num_classes", F.posexplode(F.col("probabilities")).alias("class_index", "score"), "true_index"
    )
    clipped = F.greatest(F.least("score", F.lit(1 - 2.0**-53)), F.lit(1e-300))
    exploded = exploded.withColumn("odds", F.log(clipped) - F.log1p(-clipped))
    ranges = exploded.groupBy(*group, "class_index").agg(F.min("odds").alias("low"), F.max("odds").alias("high"))
    place = (F.col("odds") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-300)) * bins
    binned = exploded.join(ranges, [*group, "class_index"]).withColumn("bin", F.least(F.floor(place), F.lit(bins - 1)).cast("int"))
    hist = binned.groupBy(*group, "num_classes", "class_index", "bin").agg(
        F.count_if(F.col("true_index") == F.col("class_index")).cast("double").alias("pos"),
        F.count_if(F.col("true_index") != F.col("class_index")).cast("double").alias("neg"),
    )
    below = Window.partitionBy(*group, "class_index").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_before", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    per_class = hist.groupBy(*group, "num_classes", "class_index").agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("Q"),
    )
    per_class = per_class.withColumn(
        "auc", F.when((F.col("P") > 0) & (F.col("Q") > 0), F.col("wins") / (F.col("P") * F.col("Q")))
    )
    return per_class.groupBy(*group).agg(
        F.when(
            (F.count(F.lit(1)) == F.first("num_classes")) & (F.count("auc") == F.count(F.lit(1))),
            F.avg("auc"),
        ).alias("auc_macro_ovr")
    )


def global_metrics(
    cells: DataFrame,
    keys: DataFrame,
    auc: DataFrame | None = None,
    group: Sequence[str] = ("run_id",),
) -> DataFrame:
    """One row of overall metrics per group, from confusion cells (with ``loss_sum``).

    Macro means cover all K classes; balanced accuracy covers classes with support only;
    weighted means weigh by support.
    """
    report = per_class_report(class_counts(cells, keys, group), keys, group)
    n = F.sum("support")
    out = report.groupBy(*group).agg(
        n.alias("num_samples"),
        F.first("num_classes").alias("num_classes"),
        (F.sum("loss_sum") / n).alias("loss"),
        (F.sum("tp") / n).alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1_score").alias("f1_macro"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision_weighted"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall_weighted"),
        (F.sum(F.col("f1_score") * F.col("support")) / n).alias("f1_weighted"),
        F.avg("sensitivity").alias("sensitivity_macro"),
        F.avg("specificity").alias("specificity_macro"),
    )
    if auc is not None:
        out = out.join(auc, list(group), "left")
    else:
        out = out.withColumn("auc_macro_ovr", F.lit(None).cast("double"))
    return out.select(
        *group,
        *[finite_or_null(F.col(m)).alias(m) for m in GLOBAL_METRICS],
        F.col("num_classes").cast("int").alias("num_classes"),
        F.col("num_samples").cast("long").alias("num_samples"),
    )


def metric_table(metrics: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Long ``(metric, value)`` rows of a metrics table; null metrics keep their row."""
    names = [*GLOBAL_METRICS, "num_classes", "num_samples"]
    casted = metrics.select(*group, *[F.col(m).cast("double").alias(m) for m in names])
    return casted.unpivot(list(group), names, "metric", "value")


def cross_entropy_loss(
    scored: DataFrame,
    class_weights: DataFrame,
    group: Sequence[str] = ("run_id",),
    batch_col: str | None = None,
) -> DataFrame:
    """Mean cross-entropy and its class-weighted form per group.

    ``class_weights`` holds ``(group…, class_index, weight)``, one row per class.
    The weighted loss is the global ``Σ w·l / Σ w``; with ``batch_col`` it is
    computed per batch and the batch values are averaged by row count, as a trainer that
    reports one weighted mean per mini-batch does.
    """
    weighted = scored.join(
        class_weights.withColumnRenamed("class_index", "true_index"), [*group, "true_index"], "left"
    ).withColumn("w", F.coalesce("weight", F.lit(0.0)))
    if batch_col is None:
        return weighted.groupBy(*group).agg(
            F.avg("loss").alias("loss"),
            F.when(F.sum("w") != 0, F.sum(F.col("w") * F.col("loss")) / F.sum("w")).alias("weighted_loss"),
            F.count(F.lit(1)).alias("num_samples"),
        )
    per_batch = weighted.groupBy(*group, batch_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loss").alias("loss_sum"),
        F.when(F.sum("w") != 0, F.sum(F.col("w") * F.col("loss")) / F.sum("w")).alias("batch_weighted"),
    )
    return per_batch.groupBy(*group).agg(
        (F.sum("loss_sum") / F.sum("n")).alias("loss"),
        (F.sum(F.col("batch_weighted") * F.col("n")) / F.sum(F.when(F.col("batch_weighted").isNotNull(), F.col("n")))).alias(
            "weighted_loss"
        ),
        F.sum("n").alias("num_samples"),
    )


def running_metrics(scored: DataFrame, group: Sequence[str] = ("run_id", "attempt", "epoch")) -> DataFrame:
    """Cumulative loss and accuracy after each batch, from per-batch sums.

    The running sums are sliced prefix sums over one row per batch, so an epoch with millions
    of batches is still spread over many tasks.
    """
    per_batch = scored.groupBy(*group, "batch_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loss").alias("loss_sum"),
        F.count_if("correct").alias("n_correct"),
    )
    summed = prefix_sums(per_batch, ["n", "loss_sum", "n_correct"], ["batch_index"], group=list(group))
    rows = F.col("n_before") + F.col("n")
    return summed.select(
        *group,
        "batch_index",
        rows.cast("long").alias("rows_seen"),
        ((F.col("loss_sum_before") + F.col("loss_sum")) / rows).alias("running_loss"),
        ((F.col("n_correct_before") + F.col("n_correct")) / rows).alias("running_accuracy"),
    )


def confidence_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th confidence percentiles per run and predicted class."""
    named = scored.withColumn("predicted_class", F.get(F.col("class_names"), F.col("predicted_index")))
    q = F.percentile_approx("confidence", [0.1, 0.5, 0.9], accuracy)
    out = named.groupBy("run_id", "predicted_class").agg(F.count(F.lit(1)).alias("num_rows"), q.alias("q"))
    return out.select(
        "run_id", "predicted_class", "num_rows", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")
    )


def most_confused_pairs(matrix: DataFrame, keys: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent wrong (true, predicted) cells per run, with names and share."""
    support = matrix.groupBy("run_id", "true_index").agg(F.sum("count").alias("support"))
    off = matrix.filter((F.col("true_index") != F.col("predicted_index")) & (F.col("count") > 0))
    w = Window.partitionBy("run_id").orderBy(F.col("count").desc(), "true_index", "predicted_index")
    ranked = off.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    out = ranked.join(support, ["run_id", "true_index"]).join(keys.select("run_id", "class_names"), "run_id")
    return out.select(
        "run_id",
        "rank",
        F.get(F.col("class_names"), F.col("true_index")).alias("true_class"),
        F.get(F.col("class_names"), F.col("predicted_index")).alias("predicted_class"),
        "count",
        (F.col("count") / F.col("support")).alias("share"),
    )
