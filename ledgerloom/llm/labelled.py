"""Labelled documents for training text classifiers.

A fifth of all documents, picked by a checksum of their id, is held out: no classifier
learns from it, so accuracy measured there is honest.  The other labelled rows may be learnt from;
what is fitted step by step uses a bounded sample of them, the same size whatever the table's.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents no classifier may learn from; a NULL id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_PARTS == 0, F.lit(True))


def learnable(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, y) of all labelled rows that may be learnt from.

    A document labelled twice with different values is not learnt from.
    """
    return (labels.where(F.col(label).isin(0, 1) & ~held_out())
            .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("_most"))
            .where(F.col("y") == F.col("_most")).select("doc_id", "y"))


def sample(known: DataFrame, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` rows of each class, picked by the hash of their id, so every run takes the same ones."""
    return reduce(DataFrame.unionByName, [
        known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for y in (0, 1)])


def with_text(docs: DataFrame, known: DataFrame, small: bool) -> DataFrame:
    """(doc_id, text, y) of the documents in ``known``; a ``small`` one is sent to every task."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known) if small else known, "doc_id")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[DataFrame, float]:
    """(doc_id, text, y) of at most ``rows_per_class`` labelled rows of each class, and the
    share of class 1 among all labelled rows that may be learnt from."""
    known = learnable(labels, label)
    share = known.agg(F.avg("y")).first()[0]
    return with_text(docs, sample(known, rows_per_class), small=True), float(share or 0.0)


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights (last one the intercept) of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        grad = x.T @ (weight * (p - y)) / weight.sum() + ridge @ w
        hess = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + ridge
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -50, 50)))


def class_weights(y: np.ndarray, share: float) -> np.ndarray:
    """Weights that give a class-balanced sample the class shares of the whole table."""
    ones = max(1, int((y == 1).sum())), max(1, int((y == 0).sum()))
    return np.where(y == 1, share / ones[0], (1 - share) / ones[1]) * len(y)
