"""Fitting softmax heads on backbone features, all runs in one pass over the images.

An image's features are stored once, whatever the number of runs.  Each gradient step of all runs
is one Spark job: the heads of an extractor's runs are stacked, so a block of images takes one
matrix product for all their scores and one for all their gradients.  Per extractor, tasks return
sums of about (runs × K × 25) numbers, which is all the driver collects.  The image table is
checkpointed to the shared work folder and kept in memory across steps, so each step rescans
memory, and a lost executor re-reads the checkpoint instead of re-running the feature clean-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.functions.arrays import argmax, as_doubles, cross_entropy, softmax
from labelforge.functions.draws import class_draws, times_drawn
from labelforge.functions.randomness import hash52
from labelforge.operators import metrics
from labelforge.operators.ordinal import row_number
from labelforge.session import checkpoint

STEP_SIZE = 0.5
MAX_GRAD_NORM = 5.0
WATCHED = ("train", "val")

Head = tuple[np.ndarray, np.ndarray]


@dataclass
class Images:
    """Stored train and val images, and the number of train images of each extractor and class."""

    rows: DataFrame
    sizes: dict[tuple[str, str], int]
    means: dict[tuple[str, str], np.ndarray]

    def train_counts(self, run: dict) -> np.ndarray:
        return np.array([self.sizes.get((run["extractor"], name), 0) for name in run["class_names"]], np.int64)


def store_images(images: DataFrame, splits: tuple[str, ...] = WATCHED, dim: int = 24) -> Images:
    """Store ``(extractor, path, split, class_name, features)``, one row per image and extractor, for the steps.

    Train images are numbered within their extractor and class, so that a task can tell how often
    each is drawn.
    """
    rows = images.where(F.col("split").isin(*splits)).select("extractor", "path", "split", "class_name", as_doubles(F.col("features")).alias("x"))
    numbered = row_number(rows, [hash52(0, "member", "path"), "path"], group=["extractor", "class_name", "split"], name="member")
    stored = checkpoint(numbered.withColumn("member", F.col("member") - 1)).persist(StorageLevel.MEMORY_AND_DISK)
    by_class = stored.where("split = 'train'").groupBy("extractor", "class_name").agg(F.count("*").alias("n"), F.array(*[F.avg(F.col("x")[j]) for j in range(dim)]).alias("mean"))
    found = {(r["extractor"], r["class_name"]): r for r in by_class.collect()}
    return Images(stored, {key: r["n"] for key, r in found.items()}, {key: np.array(r["mean"]) for key, r in found.items()})


@dataclass
class Step:
    """What one run needs for a step: its head, and how its train images count."""

    names: list[str]
    head: Head
    weights: np.ndarray
    sizes: np.ndarray
    draws: np.ndarray | None = None
    seed: tuple[int, ...] = ()

    def uses(self, label: np.ndarray, member: np.ndarray) -> np.ndarray:
        """How often each train image is used: as often as it is drawn, or once."""
        if self.draws is None:
            return np.ones(len(label))
        times = np.zeros(len(label))
        for c in np.unique(label):
            mine = label == c
            times[mine] = times_drawn((*self.seed, int(c)), int(self.draws[c]), int(self.sizes[c]), member[mine])
        return times


def plan_step(run: dict, head: Head, sizes: np.ndarray, epoch: int, balanced: bool) -> Step:
    """Class weights ``N/(K·n_c)`` if the run asks for them; with ``balanced``, N new draws each epoch."""
    k, n = len(sizes), int(sizes.sum())
    weights = n / (k * np.maximum(sizes, 1)) if run["use_class_weights"] else np.ones(k)
    if not (balanced and run["use_weighted_sampler"]):
        return Step(run["class_names"], head, weights, sizes)
    seed = (int(run["seed"]) & 0xFFFFFFFF, epoch)
    return Step(run["class_names"], head, weights, sizes, class_draws(seed, n, k), seed)


def _sums(steps: dict[str, list[Step]], watch: bool):
    """Per partition and extractor: gradients of all heads, weight sums, confusion counts and losses, end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            extractors = batch.column("extractor").dictionary_encode()
            for i, extractor in enumerate(extractors.dictionary.to_pylist()):
                mine = steps.get(extractor)
                if not mine:
                    continue
                part = batch.filter(pa.compute.equal(extractors.indices, i))
                X = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
                split, member = part.column("split").to_numpy(zero_copy_only=False), part.column("member").to_numpy()
                coded = part.column("class_name").dictionary_encode()
                W, b = (np.concatenate([step.head[j] for step in mine]) for j in (0, 1))
                scores = X @ W.T + b
                errors, rest, start = np.zeros_like(scores), [], 0
                for step in mine:
                    k = len(step.names)
                    place = {name: c for c, name in enumerate(step.names)}
                    label = np.array([place.get(name, -1) for name in coded.dictionary.to_pylist()] + [-1])[coded.indices.fill_null(-1).to_numpy()]
                    own = np.flatnonzero(label >= 0)
                    label, z = label[own], scores[own, start : start + k]
                    p = np.exp(z - z.max(axis=1, keepdims=True))
                    p /= p.sum(axis=1, keepdims=True)
                    train = np.flatnonzero(split[own] == "train")
                    weight = step.weights[label[train]] * step.uses(label[train], member[own[train]])
                    error = p[train]
                    error[np.arange(len(train)), label[train]] -= 1
                    errors[own[train], start : start + k] = error * weight[:, None]
                    rest.append([weight.sum()])
                    for name in WATCHED if watch else ():
                        of = split[own] == name
                        cells = np.bincount(label[of] * k + p[of].argmax(axis=1), minlength=k * k)
                        rest += [cells, [-np.log(np.clip(p[of, label[of]], 1e-300, None)).sum()]]
                    start += k
                found = np.concatenate([(errors.T @ X).ravel(), errors.sum(axis=0), *rest])
                totals[extractor] = totals.get(extractor, 0) + found
        for extractor, values in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([extractor] * len(values)), pa.array(np.arange(len(values))), pa.array(values)], ["extractor", "pos", "value"])

    return run


def run_step(images: Images, steps: dict[int, tuple[str, Step]], watch: bool) -> dict[int, dict]:
    """One pass for all runs: ``{run_id: {"grad_w", "grad_b", "weight", "train": (cells, loss), "val": ...}}``."""
    by_extractor: dict[str, list[int]] = {}
    for run_id, (extractor, _) in steps.items():
        by_extractor.setdefault(extractor, []).append(run_id)
    shared = {extractor: [steps[run_id][1] for run_id in ids] for extractor, ids in by_extractor.items()}
    sums = images.rows.mapInArrow(_sums(shared, watch), "extractor string, pos long, value double").groupBy("extractor", "pos").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for extractor, values in sums.sort_values("pos").groupby("extractor")["value"]:
        values, ids = values.to_numpy(), by_extractor[extractor]
        ks = [len(steps[run_id][1].names) for run_id in ids]
        dim = steps[ids[0]][1].head[0].shape[1]
        grad_w, grad_b, at = values[: sum(ks) * dim].reshape(-1, dim), values[sum(ks) * dim : sum(ks) * (dim + 1)], sum(ks) * (dim + 1)
        start = 0
        for run_id, k in zip(ids, ks):
            mine = {"grad_w": grad_w[start : start + k], "grad_b": grad_b[start : start + k], "weight": values[at]}
            start, at = start + k, at + 1
            for name in WATCHED if watch else ():
                mine[name] = values[at : at + k * k].reshape(k, k), values[at + k * k]
                at += k * k + 1
            out[run_id] = mine
    return out


def apply_step(head: Head, sums: dict | None) -> Head:
    """One clipped gradient step; without any train image the head stays."""
    if not sums or not sums["weight"]:
        return head
    gw, gb = sums["grad_w"] / sums["weight"], sums["grad_b"] / sums["weight"]
    norm = float(np.sqrt((gw**2).sum() + (gb**2).sum()))
    scale = STEP_SIZE * min(1.0, MAX_GRAD_NORM / norm) if norm else 0.0
    return head[0] - scale * gw, head[1] - scale * gb


def fit_heads(images: DataFrame, runs: list[dict], dim: int = 24) -> dict[int, Head]:
    """Run each run's ``epochs`` full-batch steps from zero weights, every train image once per step.

    Runs without a train image have no head.
    """
    stored = store_images(images, ("train",))
    sizes = {run["run_id"]: stored.train_counts(run) for run in runs}
    fitted = {run["run_id"]: (np.zeros((len(n), dim)), np.zeros(len(n))) for run, n in zip(runs, sizes.values()) if n.sum()}
    for epoch in range(1, max((run["epochs"] for run in runs if run["run_id"] in fitted), default=0) + 1):
        active = [run for run in runs if run["run_id"] in fitted and run["epochs"] >= epoch]
        steps = {run["run_id"]: (run["extractor"], plan_step(run, fitted[run["run_id"]], sizes[run["run_id"]], epoch, False)) for run in active}
        sums = run_step(stored, steps, watch=False)
        fitted.update({run_id: apply_step(fitted[run_id], sums.get(run_id)) for run_id in steps})
    stored.rows.unpersist()
    return fitted


def split_metrics(cells: np.ndarray, loss: float) -> dict[str, float | None]:
    """Loss, accuracy and macro F1 of one split; null without rows."""
    n, hits, size = cells.sum(), np.diag(cells), cells.sum(axis=0) + cells.sum(axis=1)
    if not n:
        return {"loss": None, "accuracy": None, "f1_macro": None}
    f1 = np.where(size > 0, 2 * hits / np.where(size > 0, size, 1), 0.0)
    return {"loss": float(loss / n), "accuracy": float(hits.sum() / n), "f1_macro": float(f1.mean())}


def class_mean_head(images: Images, run: dict, dim: int) -> Head:
    """The nearest-class-mean rule as a head: ``W_c = μ_c``, ``b_c = −|μ_c|²/2``."""
    W = np.array([images.means.get((run["extractor"], name), np.zeros(dim)) for name in run["class_names"]])
    return W, -0.5 * (W**2).sum(axis=1)


@dataclass
class Training:
    """A run's training so far: heads ``(W, b)`` of the best and the last epoch, and the metrics of every epoch."""

    best: Head
    best_epoch: int
    last: Head
    last_epoch: int
    best_score: float | None = None
    history: list[dict] = field(default_factory=list)


def train_heads(images: DataFrame, runs: list[dict], dim: int = 24, start: dict[int, dict] | None = None) -> tuple[dict[int, Training], Images]:
    """Fit the heads of all runs on train images, each watching its monitor on val images.

    Weights start at the nearest-class-mean solution (epoch 0), then each epoch takes one clipped
    step on the weighted loss.  A run with ``use_weighted_sampler`` takes it on as many draws with
    replacement as it has train images, new ones every epoch, each class equally likely; others
    use every image once.  An epoch improves when its monitor is strictly better (lower for loss);
    a run stops after ``patience`` (8 if null) epochs without improvement.  A run with a class
    without train images is left out.

    ``start`` continues earlier trainings: their saved heads ``{run_id: {"best": (W, b, epoch),
    "last": (W, b, epoch)}}``.  The result is that of a training that was never stopped.

    Also returns the stored images, which the caller releases.
    """
    stored = store_images(images, dim=dim)
    sizes = {run["run_id"]: stored.train_counts(run) for run in runs}
    active = {run["run_id"]: run for run in runs if sizes[run["run_id"]].all()}
    done: dict[int, Training] = {}

    def evaluate(heads: dict[int, tuple[Head, int]]) -> dict[int, tuple[dict, dict]]:
        """Sums for the next step, and the metrics of each head."""
        steps = {run_id: (active[run_id]["extractor"], plan_step(active[run_id], head, sizes[run_id], epoch + 1, True)) for run_id, (head, epoch) in heads.items()}
        sums, auc = run_step(stored, steps, watch=True), {}
        by_auc = {run_id: head for run_id, (head, _) in heads.items() if active[run_id]["monitor"] == "auc_macro_ovr"}
        if by_auc:
            scored = score_images(stored.rows.where("split = 'val'"), [active[run_id] for run_id in by_auc], by_auc)
            auc = {r["run_id"]: r["auc_macro_ovr"] for r in metrics.auc_macro_ovr(scored).collect()}
        found = {}
        for run_id in heads:
            k = len(sizes[run_id])
            mine = sums.get(run_id) or {name: (np.zeros((k, k)), 0.0) for name in WATCHED} | {"weight": 0}
            values = {f"{name}_{metric}": v for name in WATCHED for metric, v in split_metrics(*mine[name]).items()}
            found[run_id] = mine, values | {"val_auc_macro_ovr": auc.get(run_id)}
        return found

    if start:
        saved = evaluate({run_id: (start[run_id]["best"][:2], start[run_id]["best"][2]) for run_id in active})
    for run_id, run in active.items():
        if start:
            best, last = start[run_id]["best"], start[run_id]["last"]
            done[run_id] = Training(best[:2], best[2], last[:2], last[2], saved[run_id][1][f"val_{run['monitor']}"])
        else:
            head = class_mean_head(stored, run, dim)
            done[run_id] = Training(head, 0, head, 0)
    first = {run_id: training.last_epoch for run_id, training in done.items()}
    going = set(active)
    while going:
        found = evaluate({run_id: (done[run_id].last, done[run_id].last_epoch) for run_id in going})
        for run_id, (sums, values) in found.items():
            run, training = active[run_id], done[run_id]
            score, best, epoch = values[f"val_{run['monitor']}"], training.best_score, training.last_epoch
            improved = score is not None and (best is None or (score < best if run["monitor"] == "loss" else score > best))
            if improved:
                training.best, training.best_epoch, training.best_score = training.last, epoch, score
            if not start or epoch > first[run_id]:
                training.history.append({"epoch": epoch, **values, "improved": improved})
            if epoch - training.best_epoch >= (run["patience"] or 8) or epoch >= int(run["epochs"]):
                going.remove(run_id)
            else:
                training.last, training.last_epoch = apply_step(training.last, sums), epoch + 1
    return done, stored


def heads_frame(spark, heads: dict[int, Head]) -> DataFrame:
    """``(run_id, class_index, weights, bias)`` rows of fitted heads."""
    rows = [
        (int(run), int(c), [float(v) for v in W[c]], float(b[c]))
        for run, (W, b) in heads.items()
        for c in range(W.shape[0])
    ]
    return spark.createDataFrame(rows, "run_id long, class_index int, weights array<double>, bias double")


def score_images(images: DataFrame, runs: list[dict], heads: dict[int, Head]) -> DataFrame:
    """Score ``(extractor, path, class_name, x)`` with the head of every run of the extractor that knows the class."""
    by_extractor: dict[str, list[dict]] = {}
    for run in runs:
        by_extractor.setdefault(run["extractor"], []).append({"run_id": run["run_id"], "names": list(run["class_names"]), "head": heads[run["run_id"]]})

    def score(batches):
        for batch in batches:
            for extractor in batch.column("extractor").unique().to_pylist():
                part = batch.filter(pa.compute.equal(batch.column("extractor"), extractor))
                X = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
                for run in by_extractor.get(extractor, ()):
                    label = pa.compute.index_in(part.column("class_name"), value_set=pa.array(run["names"]))
                    logits = X @ run["head"][0].T + run["head"][1]
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(logits.ravel()), logits.shape[1]).cast(pa.list_(pa.float64()))
                    ids, k = pa.array([run["run_id"]] * len(X), pa.int64()), pa.array([len(run["names"])] * len(X), pa.int32())
                    scored = pa.RecordBatch.from_arrays([ids, part.column("path"), label, k, lists], ["run_id", "path", "true_index", "num_classes", "logits"])
                    yield scored.filter(pa.compute.is_valid(label))

    out = images.select("extractor", "path", "class_name", "x").mapInArrow(score, "run_id long, path string, true_index int, num_classes int, logits array<double>")
    out = out.withColumn("predicted_index", argmax(F.col("logits"))).withColumn("probabilities", softmax(F.col("logits")))
    out = out.withColumn("loss", cross_entropy(F.col("logits"), F.col("true_index")))
    return out.withColumn("confidence", F.get(F.col("probabilities"), F.col("predicted_index")))
