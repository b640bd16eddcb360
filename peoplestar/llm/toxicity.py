"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters one, two and three words wide slide over
the whole text and the strongest response of each counts (max pooling), so one
passage is enough wherever it stands. The network is trained in numpy on a
bounded sample of labelled documents, then applied to every text in Spark tasks:
each filter's response to each word is tabulated once, and scoring adds up rows
of that table.

Scores depend on the text alone. Thresholds are calibrated per language on the
training sample and given beside the score.

Defined cases: NULL and empty texts get the score of a text without any word; a
NULL or unseen language uses the threshold of all languages; without labels of
both kinds there is nothing to learn, and every text gets the same score: the
share of toxic labels, counted as if there were one more of each kind.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import whole

BUCKETS, WIDTHS, FILTERS, SIZE = 1 << 16, (1, 2, 3), 8, 8
_WORD = re.compile(r"\w+")


class _Buckets(dict):
    """Bucket of each word; bucket 0 is kept for padding."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = 1 + zlib.crc32(word.encode("utf-8", "replace")) % (BUCKETS - 1)
        return bucket


_buckets = _Buckets()


def word_ids(text: str) -> np.ndarray:
    """Word buckets, with padding before and after so that every filter fits."""
    return np.array([0, 0, *map(_buckets.__getitem__, _WORD.findall(text.lower())), 0, 0], dtype=np.int32)


@dataclass
class Model:
    tables: list[np.ndarray]  # response of the filters to each word at each place, by width and place
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict  # by language; None: all

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """0 to 1 for each text, given as word buckets."""
        ids = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        pooled, table = [], iter(self.tables)
        for width in WIDTHS:
            response = sum(next(table)[ids[k:len(ids) - (2 - k)]] for k in range(width))
            # the last two places of a text would reach into the next one
            ends = np.append(starts[1:], len(ids)) - 2
            pooled.append(np.maximum.reduceat(response, np.stack([starts, ends], 1).ravel()[:-1])[::2])
        hidden = np.maximum(np.concatenate(pooled, 1) + self.bias, 0)
        return 1 / (1 + np.exp(-(hidden @ self.weights + self.offset)))


def train(texts: list[str], labels: list[int], langs: list, *, epochs: int = 8, batch: int = 32, rate: float = 0.01,
          decay: float = 1e-4, seed: int = 7) -> Model:
    """Fit the network with Adam. Words seen in fewer than three documents say
    nothing reliable and stay at zero; the others start from how much more often
    than usual their documents are toxic."""
    y = np.array(labels, dtype=np.float32)
    if not 0 < y.sum() < len(y):
        share, n = (y.sum() + 1) / (len(y) + 2), FILTERS * len(WIDTHS)
        silent = [np.zeros((BUCKETS, FILTERS), np.float32) for width in WIDTHS for _ in range(width)]
        return Model(silent, np.zeros(n, np.float32), np.zeros(n, np.float32), float(np.log(share / (1 - share))), {None: 0.5})
    ids, rng, share = [word_ids(t) for t in texts], np.random.default_rng(seed), y.mean()
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for x, label in zip(ids, y):
        np.add.at(seen, u := np.unique(x), 1)
        toxic[u] += label
    known = seen >= 3
    known[0] = False
    rate_of = (toxic + 5 * share) / (seen + 5)
    embed = rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    embed[:, 0] = np.log(rate_of / (1 - rate_of)) - np.log(share / (1 - share))
    embed *= known[:, None]
    filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0])
    n = FILTERS * len(WIDTHS)
    params = [embed, *filters, np.zeros(n, np.float32), np.full(n, 0.3, np.float32), np.array([-2.0], np.float32)]
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            some, grads, step = order[start:start + batch], [np.zeros_like(p) for p in params], step + 1
            pooled, at = np.empty((len(some), n), np.float32), np.empty((len(some), n), np.int64)
            for row, d in enumerate(some):
                x = embed[ids[d]]
                for i, f in enumerate(filters):
                    response = sum(x[k:len(x) - (2 - k)] @ f[k] for k in range(len(f)))
                    best = response.argmax(0)
                    pooled[row, i * FILTERS:(i + 1) * FILTERS] = response[best, np.arange(FILTERS)]
                    at[row, i * FILTERS:(i + 1) * FILTERS] = best
            *_, bias, weights, offset = params
            hidden = np.maximum(pooled + bias, 0)
            error = (1 / (1 + np.exp(-(hidden @ weights + offset))) - y[some]) / len(some)
            back = error[:, None] * weights * (hidden > 0)
            grads[-3], grads[-2], grads[-1] = back.sum(0), hidden.T @ error, error.sum(keepdims=True)
            for i, f in enumerate(filters):
                cols = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(len(f)):
                    words = np.stack([ids[d][at[row, cols] + k] for row, d in enumerate(some)])
                    grads[1 + i][k] = np.einsum("rfs,rf->sf", embed[words], back[:, cols])
                    np.add.at(grads[0], words, back[:, cols, None] * f[k].T)
            grads[0] *= known[:, None]
            for p, g, (m, v) in zip(params, grads, moments):
                g += decay * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    *_, bias, weights, offset = params
    model = Model([embed @ f[k] for f in filters for k in range(len(f))], bias, weights, float(offset[0]), {})
    scored = np.concatenate([model.scores(ids[i:i + 256]) for i in range(0, len(ids), 256)])
    for lang in {None, *langs}:
        own = np.array([lang is None or x == lang for x in langs])
        if 0 < y[own].sum() < own.sum():
            model.thresholds[lang] = _best_threshold(scored[own], y[own])
    return model


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap in the scores at which precision and recall are best together."""
    order = np.argsort(-scores)
    hits, taken = np.cumsum(labels[order]), np.arange(1, len(labels) + 1)
    best = int(np.argmax(2 * hits / (taken + labels.sum())))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def training_sample(docs: DataFrame, labels: DataFrame, usable, max_docs: int = 6000) -> tuple[list, list, list]:
    """Texts, labels and languages of at most ``max_docs`` labelled documents whose id is ``usable``, chosen by hash."""
    some = labels.where(usable & F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    picked = F.broadcast(some.select("doc_id", "toxic"))  # max_docs rows at most
    rows = sorted(docs.select("doc_id", "lang", whole("text").alias("text")).join(picked, "doc_id").collect(), key=lambda r: r["doc_id"])
    return [r["text"] for r in rows], [int(r["toxic"]) for r in rows], [r["lang"] for r in rows]


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` and ``flagged`` (score at or above the language's threshold) for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        limit = lambda lang: net.thresholds.get(lang, net.thresholds[None])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                scores = net.scores([word_ids(t.as_py()) for t in part.column("text")])
                flagged = [bool(s >= limit(lang)) for s, lang in zip(scores, part.column("lang").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores.astype(float)), pa.array(flagged)],
                                                 ["doc_id", "score", "flagged"])

    return docs.select("doc_id", "lang", whole("text").alias("text")).mapInArrow(run, "doc_id long, score double, flagged boolean")
