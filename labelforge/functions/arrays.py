"""Array maths on score columns, as JVM-side higher-order functions.

Logits and probabilities are ``array<double>`` columns (floats are widened first), so every
formula below runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _inf() -> Column:
    return F.lit(float("inf"))


def as_doubles(arr: Column) -> Column:
    return arr.cast("array<double>")


def all_finite(arr: Column) -> Column:
    """True when no element is NaN or infinite (NaN compares above +inf in Spark)."""
    return F.forall(arr, lambda x: F.abs(x) < _inf())


def log_sum_exp(logits: Column) -> Column:
    """``ln Σ exp(x)`` computed stably around the maximum."""
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def softmax(logits: Column) -> Column:
    """Softmax of a double array, shifted by the maximum for stability."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda e: e / total)


def argmax(arr: Column) -> Column:
    """0-based position of the largest element, lowest position on ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def cross_entropy(logits: Column, true_index: Column) -> Column:
    """``ln Σ exp(logits) − logits[true]`` per row."""
    return log_sum_exp(logits) - F.get(logits, true_index)


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equally wide numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def linear_logits(features: Column, weights: Column, bias: Column) -> Column:
    """``bias[k] + Σ_j weights[k][j]·features[j]`` for ``weights: array<array<double>>``."""
    return F.zip_with(weights, bias, lambda w, b: b + dot(w, features))


def top_k(probabilities: Column, class_names: Column, k: int) -> Column:
    """The best ``min(k, K)`` classes as ``array<struct<rank, class_index, class_name, probability>>``.

    Ranked by probability descending, then class index ascending.
    """
    indexed = F.transform(
        probabilities,
        lambda p, i: F.struct((-p).alias("neg"), i.alias("class_index"), p.alias("probability")),
    )
    ranked = F.slice(F.array_sort(indexed), 1, k)
    return F.transform(
        ranked,
        lambda s, r: F.struct(
            (r + 1).cast("int").alias("rank"),
            s["class_index"].cast("int").alias("class_index"),
            F.get(class_names, s["class_index"]).alias("class_name"),
            s["probability"].alias("probability"),
        ),
    )


def finite_or_null(x: Column) -> Column:
    """Metrics that are NaN or infinite become null."""
    return F.when(F.abs(x) < _inf(), x)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
