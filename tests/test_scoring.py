"""User-model scoring and the wide prediction export."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelforge.functions.arrays import linear_logits
from labelforge.operators.scoring import linear_model, model_logits
from labelforge.plans import evaluation
from labelforge.plans.models import probability_columns, safe_class_name
from tests.conftest import data_dir


def test_user_model_matches_linear_expression(spark):
    rng = np.random.default_rng(5)
    W, b = rng.normal(size=(3, 4)), rng.normal(size=3)
    rows = [(i, [float(v) for v in rng.normal(size=4)]) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, x array<double>")
    by_model = {r["id"]: r["logits"] for r in model_logits(df, "x", linear_model(W, b), dim=4, batch_size=8).collect()}
    lit_w = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in W])
    lit_b = F.array(*[F.lit(float(v)) for v in b])
    by_expr = {r["id"]: r["l"] for r in df.select("id", linear_logits(F.col("x"), lit_w, lit_b).alias("l")).collect()}
    for i in by_expr:
        # the model sees float32 inputs, as a deployed model would
        assert np.allclose(by_model[i], by_expr[i], atol=1e-5)


def test_safe_names_and_clashes():
    assert safe_class_name("Post-op changes") == "post_op_changes"
    assert safe_class_name("A/B") == "a_b"
    with pytest.raises(ValueError):
        probability_columns(["Post-op", "post op"])


def test_wide_export(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="wide-"), "export")
    written = evaluation.export_prediction_tables(spark, data_dir("sf0.01"), out)
    assert written
    first = spark.read.option("header", "true").csv(next(iter(written.values())))
    assert any(c.startswith("prob_") for c in first.columns)


def test_confusion_table_is_square_and_labelled(spark):
    d = data_dir("sf0.01")
    table = evaluation.confusion_table(spark, d)
    rows = table.collect()
    pred_cols = [c for c in table.columns if c.startswith("pred_")]
    assert len(rows) == len(pred_cols)
    assert [r["true_class"][len("true_"):] for r in rows] == [c[len("pred_"):] for c in pred_cols]
    normalised = evaluation.confusion_table(spark, d, normalize=True).collect()
    for r in normalised:
        total = sum(r[c] for c in pred_cols)
        assert total == pytest.approx(1.0) or total == 0.0
