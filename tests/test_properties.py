"""Properties: quota arithmetic, idempotent de-duplication, results independent of partitioning."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from labelforge.functions import paths
from labelforge.operators import audit, metrics, predictions
from labelforge.sources import tables
from tests.conftest import data_dir, rows_of


def test_deduplication_is_idempotent(spark):
    files = tables.image_files(spark, data_dir("sf0.01"))
    root = "file:/data/cxr/splits/"
    once = audit.deduplicate(audit.labelled_files(files, root))
    kept = files.join(once.select("path"), "path", "left_semi")
    twice = audit.deduplicate(audit.labelled_files(kept, root))
    assert rows_of(once.drop("num_copies").collect()) == rows_of(twice.drop("num_copies").collect())
    assert {r["num_copies"] for r in twice.collect()} == {1}


def test_metrics_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    runs = tables.runs(spark, d)
    log = tables.epoch_predictions(spark, d)

    def compute(frame):
        scored = predictions.with_scores(predictions.test_rows(frame, runs))
        cells = metrics.confusion_cells(scored)
        keys = cells.select("run_id").distinct().join(predictions.vocabulary(runs), "run_id")
        return rows_of(metrics.global_metrics(cells, keys, metrics.auc_macro_ovr(scored)).collect(), 12)

    assert compute(log) == compute(log.repartition(11, F.rand(3)))


def _python_labels(rel: str):
    parts = rel.split("/")
    for i, p in enumerate(parts):
        if p.lower() in ("train", "val", "validation", "test"):
            return ("val" if p.lower() == "validation" else p.lower()), (parts[i + 1] if i + 1 < len(parts) else None)
    return None, (parts[-2] if len(parts) >= 2 else None)


def _python_suffix(name: str) -> str:
    dot = name.rfind(".")
    return "" if dot <= 0 or dot == len(name) - 1 else name[dot:].lower()


def test_path_rules_match_python_on_random_paths(spark):
    rng = random.Random(5)
    pool = ["train", "Val", "VALIDATION", "test", "Test", "x", "a b", ".h", "n.png", "m.PnG", "README", "a.", "..png", "q.tar.gz"]
    rels = ["/".join(rng.choice(pool) for _ in range(rng.randint(1, 5))) for _ in range(600)]
    df = spark.createDataFrame([(r,) for r in rels], "rel string")
    labels = paths.split_and_class(F.col("rel"))
    got = df.select(
        "rel", labels["split"].alias("s"), labels["class_name"].alias("c"), paths.extension(paths.file_name(F.col("rel"))).alias("e")
    ).collect()
    for r in got:
        assert (r["s"], r["c"]) == _python_labels(r["rel"]), r["rel"]
        assert r["e"] == _python_suffix(r["rel"].rsplit("/", 1)[-1]), r["rel"]
