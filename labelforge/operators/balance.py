"""Class balance: distributions, inverse-frequency weights, balanced resampling and batching.

Class counts are K-row aggregates; the per-row work (resampling draws, batch positions) is
an equi-join or a sliced ordinal, so no class or run is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.functions.randomness import hash52
from labelforge.operators.ordinal import row_number
from labelforge.session import checkpoint


def run_classes(runs: DataFrame) -> DataFrame:
    """``(run_id, class_index, class_name)`` for every position of every run's vocabulary."""
    return runs.select("run_id", F.posexplode("class_names").alias("class_index", "class_name")).withColumn(
        "class_index", F.col("class_index").cast("int")
    )


def class_distribution(train_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Train files per class of each run's vocabulary, zero-filled (exact name match)."""
    counts = train_files.groupBy("class_name").agg(F.count(F.lit(1)).alias("num_files"))
    out = run_classes(runs).join(counts, "class_name", "left")
    return out.select("run_id", "class_index", "class_name", F.coalesce("num_files", F.lit(0)).cast("long").alias("num_files"))


def complete_runs(train_files: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs that have a train file of each of their classes."""
    empty = class_distribution(train_files, runs).where("num_files = 0").select("run_id").distinct()
    return runs.join(empty, "run_id", "left_anti")


def class_weights(train_files: DataFrame, runs: DataFrame) -> DataFrame:
    """``N/(K·n_c)`` per class of each run; a run with no train file or an empty class fails."""
    dist = class_distribution(train_files, runs)
    totals = dist.groupBy("run_id").agg(F.sum("num_files").alias("n_total"), F.count(F.lit(1)).alias("k"))
    out = dist.join(totals, "run_id")
    weight = (
        F.when(F.col("n_total") == 0, F.raise_error(F.concat(F.lit("no train file for run "), F.col("run_id").cast("string"))))
        .when(
            F.col("num_files") == 0,
            F.raise_error(F.concat(F.lit("no train file of class "), F.col("class_name"), F.lit(" for run "), F.col("run_id").cast("string"))),
        )
        .otherwise(F.col("n_total") / (F.col("k") * F.col("num_files")))
    )
    return out.select("run_id", "class_index", "class_name", "num_files", weight.cast("double").alias("weight"))


def run_train_files(train_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Train files of each run's classes with the class position: ``run_id, path, class_index``."""
    return train_files.select("path", "class_name").join(run_classes(runs), "class_name")


def weighted_resample(train_files: DataFrame, run: DataFrame, seed: int = 42, epoch: int = 1) -> DataFrame:
    """Exactly N draws with replacement, each class with probability 1/K and files uniform within it.

    Draw ``i`` picks class ``hash(i) mod K`` and member ``hash'(i) mod n_c`` of that class; the
    member is found by an equi-join on ``(class_index, member)``.  ``run`` is a one-row runs
    table.  The draws repeat for the same seed and epoch.  A class without a train file is an
    error, as it could not get its share.
    """
    files = run_train_files(train_files, run)
    files = row_number(files, ["path"], group=["class_index"], name="member")
    sizes = files.groupBy("class_index").agg(F.count(F.lit(1)).alias("n_c"))
    n = files.count()
    draws = files.sparkSession.range(n).withColumnRenamed("id", "draw_index")
    k_value = run.select(F.size("class_names")).first()[0]
    if sizes.count() < k_value:
        raise ValueError("a class of the run has no train file")
    draws = draws.withColumn("class_index", (hash52(seed, f"resample-class-{epoch}", "draw_index") % k_value).cast("int"))
    draws = draws.join(sizes, "class_index")
    draws = draws.withColumn("member", (hash52(seed, f"resample-member-{epoch}", "draw_index") % F.col("n_c") + 1).cast("long"))
    out = draws.join(files.select("class_index", "member", "path"), ["class_index", "member"])
    return out.select("draw_index", "path", "class_index")


#: Rounds of the shuffle: two neighbours in the first order stay neighbours in an epoch with a chance of 1 in 2^8.
SHUFFLE_ROUNDS = 8


def shuffled_place(rows: DataFrame, place: str, size: str, keys: str) -> DataFrame:
    """Move ``place``, one of ``0..size - 1``, to where the permutation that ``keys`` defines puts it.

    It is a swap-or-not shuffle: each round pairs every place with another, and a hash of the pair
    tells whether the two change places.  So a row finds its new place without seeing the others.
    """
    others = [c for c in rows.columns if c != place]
    for i in range(SHUFFLE_ROUNDS):
        key = F.get(keys, F.lit(i))
        rows = rows.select(*others, place, F.pmod(key - F.col(place), F.col(size)).alias("_partner"))
        swap = F.xxhash64(key + F.greatest(place, "_partner")).bitwiseAND(F.lit(1).cast("long")) == 1
        rows = rows.select(*others, F.when(swap, F.col("_partner")).otherwise(F.col(place)).alias(place))
    return rows


def epoch_batches(samples: DataFrame, runs: DataFrame, seed: int = 42) -> DataFrame:
    """Batch positions of every sample for every epoch of each run.

    ``samples`` holds ``(path, split, class_name)``.  Val and test follow path order in every
    epoch; train gets a new permutation per run and epoch, which depends on the seed alone.

    Samples are put in order once per vocabulary, train samples by a hash.  Their positions in the
    epochs of all runs with that vocabulary are then computed row by row, so no epoch is sorted.
    """
    runs = runs.withColumn("vocabulary", F.sha2(F.to_json("class_names"), 256))
    names = runs.groupBy("vocabulary").agg(F.first("class_names").alias("class_names"))
    named = samples.join(names.select("vocabulary", F.explode("class_names").alias("class_name")), "class_name")
    key = F.when(F.col("split") == "train", hash52(seed, "order", "path")).otherwise(F.lit(0))
    ranked = row_number(named.select("vocabulary", "split", "path", key.alias("_key")), ["_key", "path"], group=["vocabulary", "split"], name="position")
    # Each row becomes one per run and epoch, so the few bytes of the ranks go to all tasks.
    tasks = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = checkpoint(ranked.select("vocabulary", "split", "path", (F.col("position") - 1).alias("position")).repartition(tasks, "path"))
    sizes = ranked.groupBy("vocabulary", "split").agg(F.count(F.lit(1)).alias("size"))

    epochs = runs.select("vocabulary", "run_id", "batch_size", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
    keys = F.array(*[hash52(seed, f"shuffle-{i}", "run_id", "epoch") for i in range(SHUFFLE_ROUNDS)])
    epochs = checkpoint(epochs.join(sizes, "vocabulary").withColumn("keys", keys))
    # One row per run, epoch and split: no larger than the runs with their configurations.
    train = ranked.join(F.broadcast(epochs.where("split = 'train'")), ["vocabulary", "split"])
    fixed = ranked.join(F.broadcast(epochs.where("split != 'train'")), ["vocabulary", "split"])
    columns = ["run_id", "epoch", "split", "path", "position", "batch_size"]
    placed = shuffled_place(train.select(*columns, "size", "keys"), "position", "size", "keys").select(*columns).union(fixed.select(*columns))
    return placed.select(*columns[:-1], (F.col("position") / F.col("batch_size")).cast("long").alias("batch_index"))
