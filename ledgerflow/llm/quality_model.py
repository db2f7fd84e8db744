"""Quality classifier: random-indexing word vectors pooled per document, then a small calibrated network.

Every word has a fixed sparse random index vector.  Its word vector is the sum
of the index vectors of its neighbours over the whole corpus, brought to unit
length.  Words are hashed to ``BUCKETS`` rows, so the table of word vectors has
a fixed size and can be broadcast.  A document is the mean of its word vectors
and that mean's length; two dense layers turn it into a probability, sharpened or softened by
one temperature that is fitted on labelled documents the layers have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
DIMENSIONS = 64
FEATURES = DIMENSIONS + 1
MARKS = 2
BLOCKS = 64
HIDDEN = 32
LABELLED_DOCUMENTS = 20_000
PIECE_CHARS = 1 << 20
SHOUTED = re.compile(r"\b[A-Z]{2,}\b")
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")

_random = np.random.default_rng(7)
# Index vectors: the positions of each bucket's non-zero entries, and their signs.
PLACES = _random.integers(0, DIMENSIONS, (BUCKETS, MARKS))
SIGNS = _random.choice([-1, 1], (BUCKETS, MARKS))


def word_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's words, numbers and runs of signs, in pieces that bound memory.

    Words in capitals all count as one word, so that shouting stands out.
    """
    text = text or ""
    for start in range(0, len(text), PIECE_CHARS):
        tokens = TOKEN.findall(SHOUTED.sub("SHOUTED", text[start : start + PIECE_CHARS]))
        yield np.fromiter(map(xxhash.xxh32_intdigest, tokens), dtype=np.uint32, count=len(tokens)) % BUCKETS


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of neighbours' index vectors, in blocks of buckets."""
    sums = np.zeros(BUCKETS * DIMENSIONS)

    def add(word: np.ndarray, neighbour: np.ndarray) -> None:
        for mark in range(MARKS):
            at = word * DIMENSIONS + PLACES[neighbour, mark]
            sums[:] += np.bincount(at, weights=SIGNS[neighbour, mark], minlength=len(sums))

    held, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for buckets in word_buckets(text):
                held.append(buckets.astype(np.int64))
                size += len(buckets)
                if size > PIECE_CHARS:
                    _add_pairs(add, held)
                    held, size = [], 0
    if held:
        _add_pairs(add, held)
    blocks = sums.astype("<i8").reshape(BLOCKS, -1)
    yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "sums": [block.tobytes() for block in blocks]})


def _add_pairs(add, held: list[np.ndarray]) -> None:
    words = np.concatenate(held)
    inside = np.ones(len(words), dtype=bool)
    inside[np.cumsum([len(h) for h in held if len(h)])[:-1]] = False  # the first word of each text has no left neighbour
    right = np.flatnonzero(inside)[1:]
    add(words[right], words[right - 1])
    add(words[right - 1], words[right])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all buckets, from every text of ``docs``; buckets without neighbours are zero."""

    def total(table: pa.Table) -> pa.Table:
        sums = np.zeros(BUCKETS * DIMENSIONS // BLOCKS, dtype=np.int64)
        for part in table.column("sums"):
            sums += np.frombuffer(part.as_buffer(), dtype="<i8")
        return pa.table({"block": table.column("block")[:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    parts = docs.select(F.col(text)).mapInArrow(_sum_neighbours, "block int, sums binary")
    rows = parts.groupBy("block").applyInArrow(total, "block int, sums binary").collect()
    sums = np.zeros((BLOCKS, BUCKETS * DIMENSIONS // BLOCKS))
    for row in rows:
        sums[row.block] = np.frombuffer(row.sums, dtype="<i8")
    sums = sums.reshape(BUCKETS, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """A document's features: its mean word vector and that vector's length."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for buckets in word_buckets(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    mean = counts[used] @ vectors[used] / max(int(counts.sum()), 1)
    return np.append(mean, np.linalg.norm(mean)).astype(np.float32)


class Network:
    """Two dense layers over standardised features; scores are probabilities of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 512):
        random = np.random.default_rng(11)
        self.centre = features.mean(axis=0) if len(features) else np.zeros(FEATURES)
        self.spread = features.std(axis=0) + 1e-3 if len(features) else np.ones(FEATURES)
        self.temperature = 1.0
        inputs = features.shape[1]
        self.weights = [random.normal(0, inputs**-0.5, (inputs, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        if not len(features):
            self.weights[2] *= 0
            return
        order = random.permutation(len(labels))
        held, used = np.split(order, [len(order) // 5])
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            chosen = random.choice(used, min(batch, len(used)), replace=False)
            for w, m, g in zip(self.weights, moments, self._gradient(features[chosen], labels[chosen])):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                w -= 0.005 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits = self._logits(features[held])[1]
            loss = lambda t: np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 41), key=loss)

    def _logits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum((features - self.centre) / self.spread @ self.weights[0] + self.weights[1], 0)
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def _gradient(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self._logits(features)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        back = np.outer(error, self.weights[2]) * (hidden > 0)
        inputs = (features - self.centre) / self.spread
        decay = 1e-3
        return [inputs.T @ back + decay * self.weights[0], back.sum(axis=0), hidden.T @ error + decay * self.weights[2], np.array([error.sum()])]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(features)[1] / self.temperature, -30, 30)))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_DOCUMENTS) -> tuple[np.ndarray, Network]:
    """Word vectors of all of ``docs`` and a network fitted to ``labels`` (doc_id, quality).

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id.  Rows with a NULL id or label teach nothing, nor does a document with
    two different labels; without any label every score is 0.5.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: pooled(shared.value, text), na_action=None)

    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).filter("label = other").drop("other")
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("features"), "label").toPandas()
    found = np.array(rows["features"].tolist(), dtype=np.float64).reshape(-1, FEATURES)
    order = np.lexsort(found.T)  # rows arrive in any order; the fit must not depend on it
    return vectors, Network(found[order], rows["label"].to_numpy()[order])


def quality_score(model: tuple[np.ndarray, Network], text: Column, docs: DataFrame) -> Column:
    """Probability that a text of ``docs`` is of good quality; NULL and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        vectors, network = shared.value
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(network.scores(np.stack([pooled(vectors, text) for text in texts])))

    return score(text)
