"""Text quality by support vectors over n-grams scaled with naive Bayes ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.labels import fit_sigmoid, in_fold, sampled_features, scored
from tidepool.llm.tables import documents
from tidepool.llm.texts import text_bytes, word_hashes, word_spans

FEATURE_BITS = 18
FOLDS, HELD_OUT = 5, 0
SAMPLE = 6000
GOOD = 0.3
# Two features beyond the hashed n-grams: a word said twice or three times in a row.
TWICE, THRICE = 1 << FEATURE_BITS, (1 << FEATURE_BITS) + 1
FEATURES = (1 << FEATURE_BITS) + 2


def ngram_indicators(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-grams of each text: hashed runs of three bytes, and repeated words.

    A word bigram or trigram that repeats one word counts as the same n-gram
    whatever the word, so stuttering shows in any language.
    """
    data, at = text_bytes(texts)
    wide = data.astype(np.uint32)
    codes = np.zeros(len(data), dtype=np.int64)
    if len(data) > 2:
        triples = wide[:-2] | (wide[1:-1] << 8) | (wide[2:] << 16)
        codes[:-2] = (triples * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    starts, ends = word_spans(data, at)
    words = word_hashes(data, starts, ends)
    owner = np.searchsorted(at, starts, side="right") - 1
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    third = again.copy()
    third[1:] &= again[:-1]
    twice, thrice = (np.bincount(owner[x], minlength=len(at)) > 0 for x in (again, third))

    last_seen = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    found = []
    for i in range(len(at) - 1):
        grams = codes[at[i]:max(at[i], at[i + 1] - 2)]
        place = np.arange(len(grams), dtype=np.int32)
        last_seen[grams] = place
        own = grams[last_seen[grams] == place]
        found.append(np.concatenate([own, [TWICE] * int(twice[i]), [THRICE] * int(thrice[i])]).astype(np.int64))
    return found


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scaled indicators, the squared scale of each, and the sigmoid of the margin."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(self.squares[features].sum() + 1e-6))

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self.margin(x) for x in ngram_indicators(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit the scaled linear hinge-loss model by dual coordinate descent.

    Indicators are scaled by the log of how much commoner the n-gram is among
    documents labelled 1 than among those labelled 0, and each document by
    its norm. One fifth of the documents is kept for fitting the sigmoid
    that turns margins into chances. Without both labels the score is
    the share of label 1 (one half without any document).
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(1).permutation(len(labels))
    checked = order[::5]
    learned = np.setdiff1d(order, checked)

    def totals(label: int) -> np.ndarray:
        own = [features[i] for i in learned if labels[i] == label]
        return 1.0 + np.bincount(np.concatenate([*own, np.zeros(0, np.int64)]).astype(np.int64), minlength=FEATURES)

    good, bad = totals(1), totals(0)
    ratio = np.log(good / good.sum() / (bad / bad.sum()))
    squares = ratio**2
    norms = {i: np.sqrt(squares[features[i]].sum() + 1e-6) for i in learned}

    # The dual of the hinge loss, one document at a time; weights hold ratio * w.
    weights = np.zeros(FEATURES)
    dual = np.zeros(len(labels))
    sign = np.where(labels == 1, 1.0, -1.0)
    # Both labels weigh the same in total.
    bound = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) * cost * 10
    rng = np.random.default_rng(2)
    for _ in range(passes):
        for i in rng.permutation(learned):
            own, norm = features[i], norms[i]
            slack = sign[i] * weights[own].sum() / norm - 1
            new = min(max(dual[i] - slack, 0.0), bound[i])
            if new != dual[i]:
                weights[own] += (new - dual[i]) * sign[i] * squares[own] / norm
                dual[i] = new
    model = QualityModel(weights, squares, 1.0, 0.0)
    slope, intercept = fit_sigmoid(np.array([model.margin(features[i]) for i in checked]), labels[checked])
    return QualityModel(weights, squares, slope, intercept)


def quality_scores(rows: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``rows``.

    The model learns from at most ``sample`` labelled documents outside the
    held-out fold and reads nothing but the text. Null and empty texts get
    the score of a text without n-grams; rows may repeat.
    """
    model = fit(*sampled_features(rows, labels, "quality", FOLDS, HELD_OUT, sample, ngram_indicators))
    return scored(rows, model.score).select(
        "doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to be labelled good."""
    return quality_scores(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
