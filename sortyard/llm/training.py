"""Training utilities for small models: bounded sampling of labelled texts and L-BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortyard.llm.texts import Texts

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Texts above this fraction of the byte budget are sampled last, as they would displace many others.
_LONG_TEXT_FRACTION = 1 / 32

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class SampleLimits(NamedTuple):
    """Maximum document count and total text size in bytes of a training sample."""

    documents: int
    text_bytes: int


class Sample(NamedTuple):
    """Sampled ``texts``, their boolean labels (true for 1) and any extra label columns."""

    texts: Texts
    labels: np.ndarray
    details: pa.Table


def draw_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    *extra_cols: str,
    balanced: bool = False,
) -> Sample:
    """Sample labelled texts in pseudo-random order, without truncating them.

    The sample is deterministic regardless of row order or partitioning. Identical texts are
    deduplicated, and rows with a null in any of the selected columns are dropped.

    Texts larger than 1/32 of the byte budget are considered last, shortest first, and fill the
    remaining budget. A long text therefore never displaces a shorter one, whether or not it fits.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and a ``label`` of 0 or 1.
        limits: size limits for the sample, which is collected to the driver.
        extra_cols: additional columns of ``labels`` to include.
        balanced: split the limits evenly between classes so the minority class is represented.
    """
    label = F.col("label")
    text_bytes = F.octet_length("text")
    valid_labels = (
        labels.select("doc_id", label.cast("int"), *extra_cols)
        .dropna()
        .filter(label.isin(0, 1))
    )
    strata = (
        [valid_labels.filter(label == value) for value in (0, 1)]
        if balanced
        else [valid_labels]
    )
    max_docs = limits.documents // len(strata)
    max_bytes = limits.text_bytes // len(strata)
    sort_keys = [F.xxhash64("doc_id"), label]
    sampled_labels = valid_labels.limit(0)
    for stratum in strata:
        sampled_labels = sampled_labels.union(
            stratum.orderBy(*sort_keys).limit(max_docs)
        )
    sort_keys.append(F.xxhash64("text"))
    size_key = F.greatest(text_bytes, F.lit(int(max_bytes * _LONG_TEXT_FRACTION)))
    window = Window.partitionBy(label if balanced else label >= 0).orderBy(
        size_key, *sort_keys
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(text_bytes <= max_bytes)
        .groupBy(F.make_valid_utf8("text").alias("text"), label)
        .agg(F.min(F.struct("doc_id", *extra_cols)).alias("first"))
        .select("text", label, "first.*")
        .withColumn(
            "fits",
            (F.sum(text_bytes).over(window) <= max_bytes)
            & (F.rank().over(window) <= max_docs),
        )
        .filter("fits")
        .select("text", label, F.xxhash64(*sort_keys).alias("draw"), *extra_cols)
        .toArrow()
        .sort_by("draw")
    )
    texts = Texts(sample["text"].combine_chunks())
    return Sample(texts, sample["label"].to_numpy() == 1, sample.select(extra_cols))


def minimize(
    objective: Objective, point: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = _compute_descent_direction(gradient, history)
        while True:
            expected_decrease = -_dot(gradient, step)
            if not expected_decrease > _TOLERANCE * max(abs(value), 1):
                return point
            new_value, new_gradient = objective(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step by two-loop recursion over past steps and gradient deltas."""
    if not history:
        return -gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike ``@``, einsum rounds the same way regardless of the thread count.
    return float(np.einsum("i,i", left, right))
