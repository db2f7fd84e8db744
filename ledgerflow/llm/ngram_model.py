"""Language-model scoring with an n-gram trie whose levels lie in shared, memory-mapped files.

Level by level, the scan tasks count n-grams of the training texts, Spark
shuffles the counts by key range, and one task per range writes its part of
the level: Elias-Fano pointers from each context to its words, the words, and
smoothed probabilities as 16-bit logarithms.  No level passes through the
driver or has to fit in memory; scoring tasks map the files and look up whole
batches in key order.

Probabilities are interpolated: the share of an n-gram in its context, less a
discount, plus what the context leaves over times the probability of the
shorter n-gram, so each context sums to one.  Every n-gram of the training
texts is kept.  The first level adds a fixed count to each word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.elias_fano import EliasFano
from ledgerflow.llm.ngram_files import Level, Part, find_children, find_words, write_arrays
from ledgerflow.session import run_folder

ORDER = 3
ADDED = 0.1
DISCOUNT = 0.75
CODES_PER_DECADE = 4096.0
PIECE_TOKENS = 1 << 19
HELD_COUNTS = 1 << 22
# No word holds a space, so this stands for the end of a text.
END = xxhash.xxh64_intdigest(b" ")


def _coded(probability: np.ndarray) -> np.ndarray:
    """16-bit code of a probability: its negative logarithm in steps of 1/4096 decade."""
    return np.minimum(np.rint(-np.log10(np.maximum(probability, 1e-15)) * CODES_PER_DECADE), 65535).astype(np.uint16)


def _decoded(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (code / -CODES_PER_DECADE)


def hashed_texts(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of several texts in a row and where each text begins; every text ends with ``END``.

    A-Z are lower-cased and words end at ASCII white space.  A piece closes
    with the text that brings it to ``PIECE_TOKENS``.
    """
    held, sizes, tokens = [], [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        held += [hashes, np.array([END], dtype=np.uint64)]
        sizes.append(len(words) + 1)
        tokens += sizes[-1]
        if tokens >= PIECE_TOKENS:
            yield np.concatenate(held), np.cumsum([0, *sizes[:-1]])
            held, sizes, tokens = [], [], 0
    if sizes:
        yield np.concatenate(held), np.cumsum([0, *sizes[:-1]])


class NgramModel:
    """The levels written so far, and the number of training tokens."""

    def __init__(self) -> None:
        self.levels: list[Level] = []
        self.tokens = 0

    @property
    def words(self) -> int:
        return self.levels[0].rows

    def read(self, hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per level: the row number of the n-gram that ends at each token (-1: none), and the level's part of the answer.

        That part is the word's count on the first level and on the others a
        pair: the n-gram's share of its context, and what the context leaves.
        """
        distinct, back = np.unique(hashes, return_inverse=True)
        found = find_words(self.levels[0], distinct)
        known = found >= 0
        counts = np.zeros(len(distinct), dtype=np.int64)
        counts[known] = self.levels[0].take("counts", found[known])
        words = nodes = found[back]
        yield nodes, counts[back]
        for level in self.levels[1:]:
            parents = np.concatenate(([-1], nodes[:-1]))
            parents[starts] = -1
            held = np.flatnonzero(parents >= 0)
            keys, back = np.unique(parents[held].astype(np.uint64) * np.uint64(self.words + 1) + (words[held] + 1).astype(np.uint64), return_inverse=True)
            above, word = np.divmod(keys, np.uint64(self.words + 1))
            rows, code, rest = find_children(level, above.astype(np.int64), word.astype(np.int64) - 1)
            nodes = np.full(len(words), -1, dtype=np.int64)
            nodes[held] = rows[back]
            share, left = np.zeros(len(words)), np.ones(len(words))
            share[held] = np.where(rows >= 0, _decoded(code), 0.0)[back]
            left[held] = _decoded(rest)[back]
            yield nodes, np.stack((share, left))

    def probabilities(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its training count, its probability by single words, and by the whole model."""
        levels = self.read(hashes, starts)
        counts = next(levels)[1]
        base = probability = (counts + ADDED) / (self.tokens + ADDED * (self.words + 1))
        for _, (share, left) in levels:
            probability = share + left * probability
        return counts, base, probability

    def score(self, texts: Iterator[str | None]) -> Iterator[tuple[int, int, float, float]]:
        """Per text: tokens, known tokens, log10 probability by single words, and by the whole model."""
        for hashes, starts in hashed_texts(texts):
            counts, base, probability = self.probabilities(hashes, starts)
            sums = (np.add.reduceat(x, starts) for x in (counts > 0, np.log10(base), np.log10(probability)))
            known, base, score = (np.asarray(x) for x in sums)
            yield from zip(np.diff(np.append(starts, len(hashes))).tolist(), known.tolist(), base.tolist(), score.tolist())


def _ngram_keys(model: NgramModel, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of the next level's n-grams at each token: the word's hash, or parent row and word."""
    if not model.levels:
        return hashes
    levels = list(model.read(hashes, starts))
    words, nodes = levels[0][0], levels[-1][0]
    parents = np.concatenate(([-1], nodes[:-1]))
    parents[starts] = -1
    extended = parents >= 0
    return parents[extended].astype(np.uint64) * np.uint64(model.words) + words[extended].astype(np.uint64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _planes(values: np.ndarray) -> bytes:
    """Bytes of a uint64 array, all lowest bytes first: the higher ones are mostly zero and compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _build_level(model: NgramModel, train: DataFrame, folder: str, last: bool) -> None:
    """Count the next level's n-grams in ``train`` (one text column) and add the level to the model.

    Counts are the totals of the level below, so the ``last`` level needs none.
    """
    spark = train.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_level = not model.levels
    largest = (1 << 64) if first_level else max(1, model.levels[-1].rows) * model.words
    width = -(-largest // ranges) if first_level else -(-max(1, model.levels[-1].rows) // ranges) * model.words

    def blocks(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.searchsorted(keys, np.array([i * width for i in range(1, ranges) if i * width < largest], dtype=np.uint64))
        parts = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
        yield pa.RecordBatch.from_pydict(
            {
                "range": pa.array([i for i, _, _ in parts], pa.int32()),
                "keys": pa.array([_planes(np.diff(k, prepend=np.uint64(0))) for _, k, _ in parts], pa.binary()),
                "counts": pa.array([_planes(c) for _, _, c in parts], pa.binary()),
            }
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for hashes, starts in hashed_texts(text for batch in batches for text in batch.column(0).to_pylist()):
            own, times = np.unique(_ngram_keys(model, hashes, starts), return_counts=True)
            keys.append(own)
            counts.append(times)
            held += len(own)
            if held > HELD_COUNTS:
                yield from blocks(*_summed(keys, counts))
                keys, counts, held = [], [], 0
        if held:
            yield from blocks(*_summed(keys, counts))

    def write(table: pa.Table) -> pa.Table:
        index = table.column("range")[0].as_py()
        keys = [np.cumsum(_from_planes(k.as_buffer()), dtype=np.uint64) for k in table.column("keys")]
        keys, counts = _summed(keys, [_from_planes(c.as_buffer()).astype(np.int64) for c in table.column("counts")])
        tokens = int(counts.sum())
        if first_level:
            first, arrays = index * width, {"hashes": keys, "counts": counts}
        else:
            first = index * width // model.words
            parents, words = np.divmod(keys, np.uint64(model.words))
            above = np.arange(first, min(first + width // model.words, model.levels[-1].rows))
            totals = model.levels[-1].take("counts", above)
            parents = parents.astype(np.int64) - first
            share = (counts - DISCOUNT) / totals[parents]
            rest = 1 - np.bincount(parents, weights=share, minlength=len(above))
            pointers = EliasFano.encode(np.searchsorted(parents, np.arange(len(above) + 1)))
            arrays = {
                "low": pointers.low, "high": pointers.high, "ones_before": pointers.ones_before,
                "words": words.astype(np.uint32), "codes": _coded(share), "rest": _coded(rest),
            }
            if not last:
                arrays["counts"] = counts.astype(np.min_scalar_type(counts.max(initial=0).astype(np.uint64)))
        uri, layout = write_arrays(folder, arrays) if len(keys) else ("", {})
        return pa.table({"first": [str(first)], "n": [len(keys)], "tokens": [tokens], "uri": [uri], "layout": [json.dumps(layout)]})

    counted = train.mapInArrow(count, "range int, keys binary, counts binary")
    written = counted.groupBy("range").applyInArrow(write, "first string, n long, tokens long, uri string, layout string").collect()
    parts, next_id = [], 0
    for row in sorted(written, key=lambda r: int(r.first)):
        parts.append(Part(int(row.first), next_id, row.n, row.uri, json.loads(row.layout)))
        next_id += row.n
    model.levels.append(Level(parts))
    if first_level:
        model.tokens = sum(row.tokens for row in written)


def train_ngram_model(docs: DataFrame, text: str = "text", order: int = ORDER) -> NgramModel:
    """Learn from all rows of ``docs``; a NULL text is empty and still ends once.

    What the driver keeps is one line per file.  Ranges are as many as
    ``spark.sql.shuffle.partitions``, which has to fit the data's size.
    """
    model = NgramModel()
    folder = run_folder(docs.sparkSession, "ngram-levels")
    for length in range(1, order + 1):
        if model.levels and not model.levels[-1].rows:
            break
        _build_level(model, docs.select(F.col(text)), folder, length == order)
    return model


def text_scores(model: NgramModel, text: Column) -> Column:
    """Struct column (n_tokens, n_known, base_score, score) of log10 probabilities of whole texts."""

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.score(iter(texts)), columns=["n_tokens", "n_known", "base_score", "score"])

    return scores(text)
