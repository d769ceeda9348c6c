"""Scoring with a user-supplied model, in Arrow batches.

Linear heads are scored with array expressions (:mod:`labelforge.operators.heads`).  Any other
model — a NumPy callable, an ONNX file — goes through Spark's ``predict_batch_udf``: the model
is built once per Python worker, fed fixed-size batches of rows as NumPy arrays, and returns
one score vector per row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType

PredictFn = Callable[[np.ndarray], np.ndarray]


def model_logits(
    df: DataFrame,
    features: str | Column,
    make_model: Callable[[], PredictFn],
    dim: int,
    batch_size: int = 1024,
    out: str = "logits",
) -> DataFrame:
    """Add ``out``: the model's K scores for the ``dim``-wide feature array of every row.

    ``make_model()`` is called once per worker and returns ``predict(batch[N, dim]) -> [N, K]``.
    """
    from pyspark.ml.functions import predict_batch_udf

    def make_predict():
        model = make_model()

        def predict(batch: np.ndarray) -> np.ndarray:
            return np.asarray(model(np.asarray(batch, dtype=np.float32)), dtype=np.float64)

        return predict

    udf = predict_batch_udf(
        make_predict,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[dim]],
    )
    col = df[features] if isinstance(features, str) else features
    return df.withColumn(out, udf(col))


def onnx_model(model_path: str, input_name: str | None = None) -> Callable[[], PredictFn]:
    """A ``make_model`` for an ONNX file, run with onnxruntime on each worker."""

    def make() -> PredictFn:
        import onnxruntime

        session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = input_name or session.get_inputs()[0].name

        def predict(batch: np.ndarray) -> np.ndarray:
            return session.run(None, {name: batch.astype(np.float32)})[0]

        return predict

    return make


def linear_model(weights: np.ndarray, bias: np.ndarray) -> Callable[[], PredictFn]:
    """A ``make_model`` for a linear head given as arrays (handy to check a head outside Spark)."""
    w = np.asarray(weights, dtype=np.float64)
    b = np.asarray(bias, dtype=np.float64)

    def make() -> PredictFn:
        return lambda batch: batch.astype(np.float64) @ w.T + b

    return make
