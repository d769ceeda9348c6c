"""Softmax temperatures that fit a run's scores to its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.functions.arrays import argmax, as_doubles
from labelforge.session import checkpoint

COLDEST, HOTTEST = 0.2, 5.0


def centred(rows: DataFrame) -> DataFrame:
    """``run_id, true_index, correct, z``: logits less their greatest, so that no power overflows."""
    logits = as_doubles(F.col("logits"))
    correct = (argmax(logits) == F.col("true_index")).alias("correct")
    return rows.select("run_id", "true_index", correct, F.transform(logits, lambda x: x - F.array_max(logits)).alias("z"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _with_sharpness(rows: DataFrame, sharpness: dict[int, list[float]]) -> DataFrame:
    """Every row once for each inverse temperature asked for its run: a table of a few numbers per run."""
    table = rows.sparkSession.createDataFrame([(run, b) for run, values in sharpness.items() for b in values], "run_id long, sharpness double")
    return rows.join(F.broadcast(table), "run_id").withColumn("e", F.transform("z", lambda x: F.exp(x * F.col("sharpness"))))


def slopes(rows: DataFrame, sharpness: dict[int, list[float]]) -> dict[tuple[int, float], tuple[float, float]]:
    """First and second derivative of each run's summed loss by inverse temperature."""
    total = _total(F.col("e"))
    mean = _total(F.zip_with("e", "z", lambda e, z: e * z)) / total
    square = _total(F.zip_with("e", "z", lambda e, z: e * z * z)) / total
    per_row = _with_sharpness(rows, sharpness).select("run_id", "sharpness", (mean - F.get("z", F.col("true_index"))).alias("first"), (square - mean * mean).alias("second"))
    sums = per_row.groupBy("run_id", "sharpness").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    return {(r["run_id"], r["sharpness"]): (r["first"], r["second"]) for r in sums.collect()}


def fit_temperatures(val_rows: DataFrame) -> dict[int, float]:
    """The temperature from 0.2 to 5 with the least loss on each run's rows; 1 if it makes no difference.

    The loss is convex in the inverse temperature.  Each pass takes the slope of the loss of all
    runs at once and moves by Newton's rule, or to the middle of what is left where that leads outside.
    """
    rows = checkpoint(centred(val_rows))
    spread = {r["run_id"]: r["spread"] for r in rows.groupBy("run_id").agg(F.min(F.array_min("z")).alias("spread")).collect()}
    found = {run: 1.0 for run, least in spread.items() if least == 0}
    low, high = 1 / HOTTEST, 1 / COLDEST
    ends = slopes(rows, {run: [low, high] for run in spread if run not in found})
    going = {}
    for run in spread:
        if run in found:
            continue
        if ends[run, low][0] >= 0:
            found[run] = HOTTEST
        elif ends[run, high][0] <= 0:
            found[run] = COLDEST
        else:
            going[run] = (low, high, 1.0)
    while going:
        now = slopes(rows, {run: [at] for run, (_, _, at) in going.items()})
        for run, (below, above, at) in list(going.items()):
            first, second = now[run, at]
            below, above = (at, above) if first < 0 else (below, at)
            step = at - first / second if second > 0 else below
            after = step if below < step < above else (below + above) / 2
            if first == 0 or abs(after - at) < 1e-10 * at:
                found[run] = 1 / (at if first == 0 else after)
                del going[run]
            else:
                going[run] = (below, above, after)
    return found


def calibration_errors(rows: DataFrame, temperatures: dict[int, float]) -> DataFrame:
    """``run_id, sharpness, num, loss, ece`` at temperature 1 and at the given one.

    The calibration error compares confidence and accuracy in ten bins ``((b - 1) / 10, b / 10]``.
    """
    runs = [r["run_id"] for r in rows.select("run_id").distinct().collect()]
    sharpness = {run: sorted({1.0, 1 / temperatures.get(run, 1.0)}) for run in runs}
    total = _total(F.col("e"))
    scored = _with_sharpness(centred(rows), sharpness).select(
        "run_id", "sharpness", "correct", (1 / total).alias("confidence"), (F.log(total) - F.get("z", F.col("true_index")) * F.col("sharpness")).alias("loss")
    )
    gap = F.abs(F.sum(F.col("correct").cast("double")) - F.sum("confidence"))
    bins = scored.groupBy("run_id", "sharpness", F.ceil(F.col("confidence") * 10).alias("bin")).agg(F.count("*").alias("n"), F.sum("loss").alias("loss"), gap.alias("gap"))
    n = F.sum("n")
    return bins.groupBy("run_id", "sharpness").agg(n.alias("num"), (F.sum("loss") / n).alias("loss"), (F.sum("gap") / n).alias("ece"))
