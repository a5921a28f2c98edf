"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import random_key

# Features of the texts in one slice: an array of feature ids per text.
Featurise = Callable[[pa.Array], list[np.ndarray]]


def in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of the document id falls into this fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def sampled_features(rows: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                     most: int, featurise: Featurise) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and 0/1 labels of at most ``most`` labelled documents outside ``fold``.

    The sample is drawn by a hash of the id. It is small enough to send to
    every task, so the documents are read once and never shuffled.
    """
    from tidepool.llm.texts import slices

    sample = (labels.where(~in_fold(folds, fold) & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(random_key("doc_id", seed=3), "doc_id").limit(most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features = [x.astype(np.int32).tobytes() for x in featurise(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_label"), pa.array(features, pa.binary())], ["label", "features"])

    found = (rows.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("_label", "text").mapInArrow(encode, "label int, features binary")).toArrow()
    return ([np.frombuffer(x, np.int32) for x in found.column("features").to_pylist()],
            found.column("label").to_numpy().astype(np.float64))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """``(a, b)`` so that 1 / (1 + exp(-(a m + b))) is the chance of label 1 at margin m."""
    a, b = 1.0, 0.0
    ones = labels.sum()
    # Softened targets keep the slope finite when the margins separate the labels.
    goal = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        weight = p * (1 - p) + 1e-9
        gradient = np.array([((p - goal) * margins).sum(), (p - goal).sum()]) + 1e-3 * np.array([a - 1, b])
        hessian = np.array([[(weight * margins**2).sum() + 1e-3, (weight * margins).sum()],
                            [(weight * margins).sum(), weight.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(b)


def scored(rows: DataFrame, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``(doc_id, score)`` of every whole text, computed in Arrow batches."""
    from tidepool.llm.texts import slices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score(part.column("text")), pa.float64())],
                    ["doc_id", "score"])

    return rows.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
