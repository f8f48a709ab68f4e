"""Language identification with a small convolutional network over bytes.

The network reads fixed-length windows of a text. Filters of several widths slide over the bytes, each reports its
highest response in the window, and a softmax layer turns these into language probabilities. A text gets the mean over
all its windows, weighted by their bytes. The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.columns import add_columns, sample
from pacewise.llm.words import text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CLASSES = 64
#: Training reads at most so many labelled documents, and so many windows of each.
SAMPLE_DOCS = 4_000
SAMPLE_WINDOWS = 3
#: The most frequent languages, so many at most, can be learned.
LANGUAGES = 1_000
EPOCHS = 5
FOLDS = 5
UNKNOWN = "und"
_BLANK = 26
_LETTER = regex.compile(r"\p{L}")


def _byte_classes() -> np.ndarray:
    """Letters a-z without case, white space, digits, other ASCII, and 35 classes for the bytes of other letters."""
    out = np.full(256, 28, np.int64)
    for first in b"aA":
        out[first : first + 26] = np.arange(26)
    out[[9, 10, 11, 12, 13, 32]] = _BLANK
    out[48:58] = 27
    out[128:] = 29 + np.arange(128) % 35
    return out


_CLASS = _byte_classes()


def windows(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Byte classes of the windows [start, stop), blank-padded to WINDOW."""
    at = start[:, None] + np.arange(WINDOW)
    inside = at < stop[:, None]
    return np.where(inside, _CLASS[data[np.where(inside, at, 0)]] if len(data) else _BLANK, _BLANK)


@dataclass
class Network:
    """`filters[k]`: (width, class, filter) weights of one width; `out`, `bias`: the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        pairs = classes[:, :-1] * CLASSES + classes[:, 1:]
        pooled = []
        for weights in self.filters:
            width, length = len(weights), WINDOW - len(weights) + 1
            response = 0
            for k in range(0, width - 1, 2):  # two neighbouring bytes are one look-up
                table = (weights[k][:, None] + weights[k + 1][None]).reshape(-1, FILTERS)
                response = response + table.take(pairs[:, k : k + length], 0)
            if width % 2:
                response = response + weights[-1].take(classes[:, width - 1 :], 0)
            pooled.append(response.max(1))
        return _softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.out + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(classes: np.ndarray, labels: list[str], seed: int = 1) -> Network:
    """Fit the network to labelled windows with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    shapes = [(w, CLASSES, FILTERS) for w in WIDTHS] + [(len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
    params = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    params[-1][:] = 0
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(classes))
        for at in range(0, len(order), 64):
            x, y = classes[order[at : at + 64]], target[order[at : at + 64]]
            rows, places, highest = np.arange(len(x))[:, None], [], []
            for weights in params[:-2]:
                length = WINDOW - len(weights) + 1
                response = sum(w.take(x[:, k : k + length], 0) for k, w in enumerate(weights))
                places.append(response.argmax(1))
                highest.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(highest, 1), 0)
            error = (_softmax(hidden @ params[-2] + params[-1]) - y) / len(x)
            back = (error @ params[-2].T) * (hidden > 0)
            grads = [np.zeros_like(p) for p in params[:-2]] + [hidden.T @ error, error.sum(0)]
            for n, (grad, place) in enumerate(zip(grads, places)):
                part = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(len(grad)):
                    np.add.at(grad[k], (x[rows, place + k], np.arange(FILTERS)), part)
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, params[:-2], params[-2], params[-1])


def fit(labelled: DataFrame) -> Network | None:
    """A network trained on `text` and non-null `lang` of a bounded sample; None without any labelled text.

    A language's part of the sample grows with the root of its documents, so that rare languages are learned as well.
    """

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(part.column("text"))
        out = []
        for doc, a, b in zip(part.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
            start = np.linspace(a, max(a, b - WINDOW), SAMPLE_WINDOWS).astype(np.int64)
            stop = np.minimum(start + WINDOW, b)
            stop[-1] = min(stop[-1], start[-1] + 16 + doc % 64)  # one short window, as short texts are
            out.append(windows(data, start, stop).astype(np.uint8).tobytes())
        return [pa.array(out, pa.binary())]

    labelled = labelled.where("lang is not null and trim(text) <> ''").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    even = F.xxhash64("doc_id") / 2.0**64 + 0.5
    chosen = sample(labelled.join(F.broadcast(sizes), "lang"), SAMPLE_DOCS, even * F.sqrt("n"))
    rows = add_columns(chosen, "windows binary", cut).select("doc_id", "lang", "windows").collect()
    if not rows:
        return None
    rows.sort()
    classes = np.frombuffer(b"".join(r.windows for r in rows), np.uint8).reshape(-1, WINDOW).astype(np.int64)
    return train(classes, [r.lang for r in rows for _ in range(SAMPLE_WINDOWS)])


def detect(docs: DataFrame, network: Network | None) -> DataFrame:
    """`docs` with `lang_pred` and its probability `score`, from the whole `text` alone.

    A null text, one without any letter, and every text if there is no network get `und` and 0.
    """

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column("text")
        known = [network is not None and bool(t and _LETTER.search(t)) for t in texts.to_pylist()]
        names, scores = [UNKNOWN] * len(known), np.zeros(len(known))
        if any(known):
            data, offsets = text_bytes(texts)
            n = np.where(known, -(-np.diff(offsets) // WINDOW), 0)
            row = np.repeat(np.arange(len(n)), n)
            start = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
            stop = np.minimum(start + WINDOW, offsets[row + 1])
            total = np.zeros((len(n), len(network.languages)))
            for at in range(0, len(row), 256):
                span = slice(at, at + 256)
                chance = network.probabilities(windows(data, start[span], stop[span]))
                np.add.at(total, row[span], chance * (stop - start)[span, None])
            total /= np.maximum(total.sum(1, keepdims=True), 1e-300)
            for i in np.flatnonzero(known).tolist():
                names[i], scores[i] = network.languages[total[i].argmax()], min(1.0, total[i].max())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, "lang_pred string, score double", predict)


def held_out() -> Column:
    """The fifth of all documents that is never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def fit_given(docs: DataFrame) -> Network | None:
    """A network trained on the labelled documents that are not held out."""
    return fit(docs.where(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = detect(docs.select("doc_id", "text"), fit_given(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
