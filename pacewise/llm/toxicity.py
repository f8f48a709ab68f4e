"""Toxic documents, by a chain of linear classifiers over the words of a text and the beginnings of these words.

The chain predicts two kinds of toxicity first, then toxicity as such. Only documents are labelled, not kinds, so the
kinds come from the toxic documents themselves, split by the toxic terms that they share. Each model sees the words of a
text and what the models before it predicted. For training, those predictions come from models that did not
see the document, so that a later model learns how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.columns import add_columns, sample
from pacewise.llm.words import NO_LETTER, Words, slices

CHAIN = ("kind_1", "kind_2", "toxic")
#: A term that is so many times as frequent in toxic documents as in others helps to tell their kinds.
TOXIC_TERM = 4
#: Training reads at most so many labelled documents, and models see so many telling terms.
SAMPLE_DOCS = 10_000
VOCABULARY = 1024
#: The first bytes of a word are a term of their own, which its inflected and compound forms share.
HEAD = 6
#: A term must occur in so many labelled documents to be telling.
LEAST_DOCS = 5
FOLDS = 4
PENALTY = 0.1
STEPS = 300


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word and every head of a word in the texts, as a hash with the row it stands in."""
    words = Words(texts, lower=True, apart=NO_LETTER)
    row = np.repeat(np.arange(len(texts)), np.diff(words.edge))
    return np.tile(row, 2), np.concatenate([words.hash, words.heads(HEAD)])


def counts(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """How often each text has each term of the sorted `vocabulary` (hashes); more than 15 times count as 15."""
    size = len(vocabulary)
    if not size:
        return np.zeros((len(texts), 0), np.uint8)
    row, term = terms(texts)
    column = np.searchsorted(vocabulary, term)
    known = vocabulary.take(column, mode="clip") == term
    out = np.bincount(row[known] * size + column[known], minlength=len(texts) * size)
    return np.minimum(out, 15).astype(np.uint8).reshape(-1, size)


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Bias and weights of a logistic regression with a quadratic penalty; `x` is mostly 0, and only the rest is read."""
    row, column = np.nonzero(x)
    value = x[row, column]
    weights, first, second = np.zeros((3, x.shape[1] + 1))
    penalty = np.full(len(weights), PENALTY)
    penalty[0] = 0
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-weights[0] - np.bincount(row, value * weights[column + 1], len(x)))) - y
        slope = np.append(error.sum(), np.bincount(column, value * error[row], x.shape[1])) + penalty * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


@dataclass
class Chain:
    """`vocabulary`: term hashes; `weights`: bias and weights of each model; `threshold`: from which a text is toxic."""

    vocabulary: np.ndarray
    weights: list[np.ndarray]
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One column for each category of the chain."""
        x = np.log2(1 + counts(texts, self.vocabulary).astype(float))
        for weights in self.weights:
            x = np.hstack([x, _chance(x, weights)[:, None]])
        return x[:, len(self.vocabulary) :]


def kinds(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Two label columns that split the toxic rows of `x` (term counts) along the main axis of their toxic terms."""
    held = (x > 0).astype(float)
    bad, good = held[toxic].mean(0), held[~toxic].mean(0)
    terms_ = held[:, bad > TOXIC_TERM * good]
    first = np.zeros(len(x), bool)
    if terms_.shape[1]:
        apart = terms_ - terms_[toxic].mean(0)
        axis = np.linalg.eigh(apart[toxic].T @ apart[toxic])[1][:, -1]
        first = apart @ axis * np.sign(axis[np.abs(axis).argmax()]) > 0
    return np.stack([toxic & first, toxic & ~first], 1).astype(float)


def best_threshold(chance: np.ndarray, y: np.ndarray) -> float:
    """The threshold that balances misses and false alarms best (highest F1)."""
    order = np.argsort(-chance, kind="stable")
    found = np.cumsum(y[order])
    return float(chance[order][np.argmax(2 * found / (np.arange(1, len(y) + 1) + y.sum()))])


def train(x: np.ndarray, labels: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Weights of the chain for the label columns in turn, and a threshold for the last one."""
    fold, out = np.arange(len(x)) % FOLDS, []
    for y in labels.T:
        out.append(logistic(x, y))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = _chance(x[fold == k], logistic(x[fold != k], y[fold != k]))
        x = np.hstack([x, unseen[:, None]])
    return out, best_threshold(unseen, y)


def fit(docs: DataFrame, labels: DataFrame) -> Chain | None:
    """The chain for `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `toxic` 0 or 1); None without labels.

    A document that is labelled several times counts as toxic if one of its labels says so.
    """
    labelled = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample(labelled, SAMPLE_DOCS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def counted(batches):
        for batch in batches:
            for part in slices(batch):
                row, term = terms(part.column("text"))
                every, place = np.unique(term, return_inverse=True)
                row, place = np.divmod(np.unique(row * len(every) + place), max(1, len(every)))  # once per document
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[row]
                n, bad = np.bincount(place, minlength=len(every)), np.bincount(place, toxic, len(every))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every.view(np.int64)), pa.array(n), pa.array(bad.astype(np.int64))], ["term", "n", "bad"]
                )

    n, bad = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not bad or bad == n:
        return None
    found = texts.mapInArrow(counted, "term long, n long, bad long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )
    share = F.col("bad") / bad - (F.col("n") - F.col("bad")) / (n - bad)
    telling = found.where(F.col("n") >= LEAST_DOCS).orderBy(F.desc(share * share / F.col("n")), "term").limit(VOCABULARY)
    vocabulary = np.sort(np.array([r.term for r in telling.collect()], np.int64).view(np.uint64))

    def examples(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([r.tobytes() for r in counts(part.column("text"), vocabulary)], pa.binary())]

    rows = sorted(add_columns(texts, "x binary", examples).select("doc_id", "toxic", "x").collect())
    x = np.frombuffer(b"".join(r.x for r in rows), np.uint8).reshape(len(rows), -1)
    toxic = np.array([r.toxic for r in rows]) == 1
    return Chain(vocabulary, *train(np.log2(1 + x.astype(float)), np.hstack([kinds(x, toxic), toxic[:, None]])))


def classify(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """`docs` with the probability of each category of `CHAIN`; 0 for null and empty texts and without a chain."""

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column("text")
        if chain is None:
            return [pa.array(np.zeros(len(texts)))] * len(CHAIN)
        empty = np.bincount(terms(texts)[0], minlength=len(texts)) == 0
        return [pa.array(np.where(empty, 0.0, c)) for c in chain.probabilities(texts).T]

    return add_columns(docs, ", ".join(f"{c} double" for c in CHAIN), predict)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every toxic document, with its category probabilities."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    chain = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    least = chain.threshold if chain else 1.0
    return classify(docs, chain).where(F.col("toxic") >= least).select("doc_id", *CHAIN)
