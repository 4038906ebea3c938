"""Helpers to fit small models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int, max_chars: int,
                    id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """Texts and label columns of up to ``rows`` labelled documents, in the
    driver.

    The rows are those of the smallest id hashes, so a rerun takes the same
    ones.  Texts over ``max_chars`` characters are left out of the sample
    (never of what is scored), which bounds its size.  Labels with a null in
    any column and repeated labels of an id are passed over.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), *columns).dropna().dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(
        F.length("_text").between(1, max_chars))
    # at most ``rows`` small rows, so the hint is safe
    return texts.join(F.broadcast(chosen), "_id").toArrow().sort_by("_id")


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Minimise a smooth function from zero by Adam with a falling rate."""
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
