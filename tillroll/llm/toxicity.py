"""Toxicity by a classifier chain: linear models for one category after another.

Each model sees the words of a text and the probabilities of the earlier
categories.  For training, those probabilities come from models that did not
see the text (out-of-fold), so later models learn how far to trust them.  The
models are fitted on a bounded sample of the labelled rows and score every
document whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents

# The chain's categories, in order; the last one decides.
CATEGORIES = ("quality", "toxic")
SAMPLE_ROWS = 4000
FOLDS = 4
VOCABULARY = 3000
# Low, since a missed text costs more than a doubtful one; clean texts stay far below it.
THRESHOLD = 0.15
STEM_LETTERS = 4


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text and their stems (``^`` and the first letters), in lower case."""
    words = {w.strip(".,;:!?\"'()[]#*$%&|<>") for w in text.lower().split()} if text else set()
    return words | {"^" + w[:STEM_LETTERS] for w in words if len(w) > STEM_LETTERS}


@dataclass
class LinearModel:
    """Logistic regression on word presence and the probabilities of earlier categories."""

    words: dict[str, float]
    earlier: np.ndarray
    bias: float

    def probability(self, found: set[str], earlier: Sequence[float]) -> float:
        score = self.bias + sum(self.words[w] for w in found & self.words.keys())
        score += float(np.dot(self.earlier, np.asarray(earlier, float)))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_model(found: list[set[str]], earlier: np.ndarray, labels: np.ndarray, steps: int = 300) -> LinearModel:
    """Fit one model by gradient descent with a small ridge penalty.

    The vocabulary holds the words whose presence tells most about the label: those
    with the largest likelihood ratio statistic.
    """
    n, positives = len(found), float(labels.sum())
    if positives in (0.0, float(n)):
        return LinearModel({}, np.zeros(earlier.shape[1]), 30.0 if n and positives else -30.0)
    present, with_label = Counter(), Counter()
    for words, label in zip(found, labels):
        present.update(words)
        if label:
            with_label.update(words)
    names = [w for w, count in present.items() if w and count >= 3]
    count = np.array([present[w] for w in names], float)
    hits = np.array([with_label[w] for w in names], float)
    expected = count * positives / n
    surprise = hits * np.log(np.maximum(hits, 1e-9) / expected)
    surprise += (count - hits) * np.log(np.maximum(count - hits, 1e-9) / (count - expected))
    # Keep words that chance would hardly produce among so many.
    chosen = np.argsort(-surprise, kind="stable")[:VOCABULARY]
    chosen = chosen[surprise[chosen] > np.log(max(len(names), 2))]
    index = {names[i]: k for k, i in enumerate(chosen)}

    pairs = [(row, index[w]) for row, words in enumerate(found) for w in sorted(words & index.keys())]
    rows, columns = (np.array(x, int) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
    weights, extra, bias = np.zeros(len(index)), np.zeros(earlier.shape[1]), np.log(positives / (n - positives))
    # Scaled steps (Adagrad) let rare, telling words move as far as common ones.
    moved = [np.full(len(index), 1e-8), np.full(len(extra), 1e-8), 1e-8]
    for _ in range(steps):
        score = bias + np.bincount(rows, weights[columns], n) + earlier @ extra
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slopes = [np.bincount(columns, error[rows], len(index)) / n + 1e-5 * weights, earlier.T @ error / n, error.mean()]
        moved = [m + s**2 for m, s in zip(moved, slopes)]
        weights, extra, bias = (v - 0.5 * s / np.sqrt(m) for v, s, m in zip((weights, extra, bias), slopes, moved))
    return LinearModel({w: float(weights[k]) for w, k in index.items()}, extra, float(bias))


def fit_chain(texts: Sequence[str | None], labels: np.ndarray, folds: int = FOLDS) -> list[LinearModel]:
    """Fit the chain; ``labels`` has one 0/1 column per category, NaN where unknown."""
    found = [words_of(t) for t in texts]
    fold = np.arange(len(found)) % folds
    earlier, chain = np.zeros((len(found), 0)), []

    def fitted(rows: np.ndarray, category: int) -> LinearModel:
        rows = rows & ~np.isnan(labels[:, category])
        return fit_model([found[i] for i in np.flatnonzero(rows)], earlier[rows], labels[rows, category])

    for category in range(labels.shape[1]):
        chain.append(fitted(np.ones(len(found), bool), category))
        if category + 1 < labels.shape[1]:
            unseen = np.zeros(len(found))
            for k in range(folds):
                model = fitted(fold != k, category)
                for i in np.flatnonzero(fold == k):
                    unseen[i] = model.probability(found[i], earlier[i])
            earlier = np.column_stack([earlier, unseen])
    return chain


def chain_probabilities(chain: list[LinearModel], text: str | None) -> list[float]:
    """The probability of each category for one text."""
    found, out = words_of(text), []
    for model in chain:
        out.append(model.probability(found, out))
    return out


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, sample_rows: int = SAMPLE_ROWS) -> list[LinearModel]:
    """Fit the chain on up to ``sample_rows`` labelled documents, chosen by hash of their id.

    Repeated labels of a document count once.  Rows without a label of a category
    do not train its model; without any labels nothing is ever found toxic.
    """
    picked = (
        labels.select("doc_id", *categories).dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    )
    return fit_chain(list(sample["text"]), sample[list(categories)].to_numpy(float).reshape(-1, len(categories)))


def toxicity(docs: DataFrame, chain: list[LinearModel], categories: Sequence[str] = CATEGORIES, threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` with ``probabilities`` by category and ``rejected``.

    ``rejected`` says that the last category reaches ``threshold``.  A null or empty
    text has no words and gets the models' base rates.  Columns of ``docs`` with
    those two names are replaced.
    """

    @F.pandas_udf("array<double>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([chain_probabilities(chain, t) for t in batch], dtype=object)

    return docs.withColumn("probabilities", score("text")).withColumn(
        "rejected", F.element_at("probabilities", -1) >= threshold
    )


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity probabilities of all documents, with the verdict."""
    docs = documents(spark, root).select("doc_id", "text")
    chain = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity(docs, chain).select(
        "doc_id", *[F.col("probabilities")[i].alias(name) for i, name in enumerate(CATEGORIES)],
        F.col("rejected").alias("toxic_found"),
    )
