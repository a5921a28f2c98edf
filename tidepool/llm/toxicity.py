"""Toxicity by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.labels import in_fold, sampled_features, scored
from tidepool.llm.tables import documents
from tidepool.llm.texts import LOWER, slices, text_bytes, word_hashes, word_spans

TERM_BITS = 20
# Stem lengths in bytes.
STEMS = (4, 5, 6)
TERMS = 1024
FACTORS = 8
FOLDS, HELD_OUT = 3, 1
SAMPLE = 12000
TOXIC = 0.7
# Letters of a term: ASCII letters and digits, and every byte of other scripts.
IS_LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def term_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hashed term id of every term.

    Terms are words, lower-cased and without punctuation, and the beginnings
    of longer words, so that an inflected insult is still known by its stem.
    """
    data, at = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, at, IS_LETTER)
    owner = np.searchsorted(at, starts, side="right") - 1
    owners, hashes = [owner], [word_hashes(data, starts, ends)]
    for stem in STEMS:
        longer = ends - starts > stem
        owners.append(owner[longer])
        hashes.append(word_hashes(data, starts[longer], starts[longer] + stem) + np.uint64(stem << 44))
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def distinct_terms(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed terms of each text."""
    owner, ids = term_ids(texts)
    pairs = np.unique((owner << TERM_BITS) | ids)
    edges = np.searchsorted(pairs, np.arange(len(texts) + 1) << TERM_BITS)
    return [pairs[a:b] & ((1 << TERM_BITS) - 1) for a, b in zip(edges, edges[1:])]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic factorization machine; ``place`` maps hashed terms to rows, -1 for terms left out."""

    place: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, ids = term_ids(texts)
        terms = self.place[ids]
        pairs = np.unique(owner[terms >= 0] * TERMS + terms[terms >= 0])
        x = np.zeros((len(texts), TERMS), dtype=np.float32)
        x[pairs // TERMS, pairs % TERMS] = 1
        return 1 / (1 + np.exp(-np.clip(machine(x, self.bias, self.linear, self.factors)[0], -30, 30)))


def machine(x: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model's value for rows of 0/1 terms, and the rows' sums of factors.

    All pairs interact through the inner product of their factors, which the
    square of the sum less the sum of squares gives in linear time.
    """
    sums = x @ factors
    pairs = 0.5 * ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1))
    return bias + x @ linear + pairs, sums


def fit(features: list[np.ndarray], labels: np.ndarray, steps: int = 2000, rate: float = 0.1,
        decay: float = 1e-4, least: float = 3.0) -> ToxicityModel:
    """Fit the machine by adaptive gradient steps on the logistic loss.

    It keeps the ``TERMS`` terms whose document counts differ most between
    the labels, and by ``least`` standard errors or more. Without both labels the score is the
    share of label 1 (one half without any document).
    """
    place = np.full(1 << TERM_BITS, -1, dtype=np.int32)
    linear, factors = np.zeros(TERMS), np.random.default_rng(4).normal(0, 0.01, (TERMS, FACTORS))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(place, bias, linear, np.zeros_like(factors))

    def having(label: int) -> np.ndarray:
        own = [x for x, y in zip(features, labels) if y == label]
        return np.bincount(np.concatenate(own).astype(np.int64), minlength=1 << TERM_BITS) / len(own)

    toxic, clean = having(1), having(0)
    error = np.sqrt(toxic * (1 - toxic) / labels.sum() + clean * (1 - clean) / (len(labels) - labels.sum())
                    + 1 / len(labels)**2)
    apart = np.abs(toxic - clean) / error
    chosen = np.argsort(-apart)[:TERMS]
    chosen = chosen[apart[chosen] >= least]
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(labels), TERMS), dtype=np.float32)
    for i, own in enumerate(features):
        terms = place[own]
        x[i, terms[terms >= 0]] = 1

    state = [np.full_like(linear, 1e-6), np.full_like(factors, 1e-6), 1e-6]
    rng = np.random.default_rng(6)
    parts = max(1, len(labels) // 128)
    for _ in range(-(-steps // parts)):
        for rows in np.array_split(rng.permutation(len(labels)), parts):
            part = x[rows]
            value, sums = machine(part, bias, linear, factors)
            miss = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[rows]) / len(rows)
            d_linear = part.T @ miss + decay * linear
            d_factors = part.T @ (miss[:, None] * sums) - (part.T @ miss)[:, None] * factors + decay * factors
            state[0] += d_linear**2
            state[1] += d_factors**2
            state[2] += miss.sum()**2
            linear = linear - rate * d_linear / np.sqrt(state[0])
            factors = factors - 0.1 * rate * d_factors / np.sqrt(state[1])
            bias -= rate * miss.sum() / np.sqrt(state[2])
    return ToxicityModel(place, float(bias), linear, factors)


def toxicity_scores(rows: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``rows``.

    The model learns from at most ``sample`` labelled documents outside the
    held-out fold and reads nothing but the text. Null and empty texts get
    the score of a text without terms; rows may repeat.
    """
    model = fit(*sampled_features(rows, labels, "toxic", FOLDS, HELD_OUT, sample, distinct_terms))
    return scored(rows, model.score).select(
        "doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def without_toxic(rows: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows whose text isn't predicted toxic, with all their columns."""
    model = fit(*sampled_features(rows, labels, "toxic", FOLDS, HELD_OUT, sample, distinct_terms))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.score(part.column("text")) < TOXIC))

    return rows.mapInArrow(keep, rows.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to be labelled toxic."""
    return toxicity_scores(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
