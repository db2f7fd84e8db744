"""Removal of passages that repeat word for word, found by fixed blocks as anchors.

Every document is cut into blocks of half the least length of a repeat, side by
side.  Any repeat then holds a whole block of its earlier occurrence, so the
blocks are an index that is complete and holds each word once.  All rolling
windows of block length are looked up in it, and what they hit is extended to
the longest exact repeats; all but the first occurrence of each are removed.

The work is done on slices of documents and buckets of hashes, both of bounded
size.  A slice sends each hash at most twice, however often it holds it, so a
passage that stands in a third of all documents costs no more than any other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import text_key

REPEAT_WORDS = 20
SLICE_BYTES = 1 << 21
BUCKET_BYTES = 1 << 23
LOW_BITS = np.uint64(32)
FACTORS = np.array([xxhash.xxh64_intdigest(b"%d" % i) | 1 for i in range(1 << 10)], dtype=np.uint64)
LAST_ID = (1 << 63) - 1


class Slice:
    """The words of one slice's documents, one document after the other in the order that decides what is earlier.

    Rows that are equal in id and text are one document.
    """

    def __init__(self, table: pa.Table):
        ids = table.column("doc_id").fill_null(LAST_ID).to_numpy()
        ties = table.column("tie").to_numpy()
        order = np.lexsort((ties, ids))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(ids[order]) != 0) | (np.diff(ties[order]) != 0)
        self.ids, self.ties = ids[order[new]], ties[order[new]]
        self.document_of_row = np.empty(len(order), dtype=np.int64)
        self.document_of_row[order] = np.cumsum(new) - 1
        texts = table.column("text").cast(pa.binary()).take(pa.array(order[new])).to_pylist()
        self.words = [(text or b"").split() for text in texts]
        self.starts = np.concatenate(([0], np.cumsum([len(words) for words in self.words], dtype=np.int64)))
        total = int(self.starts[-1])
        self.hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for words in self.words for w in words), dtype=np.uint64, count=total)
        self.document = np.repeat(np.arange(len(self.words)), np.diff(self.starts))
        self.place = np.arange(total) - self.starts[self.document]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``length`` words that lies in one document."""
        total = max(0, len(self.hashes) - length + 1)
        mixed = np.zeros(total, dtype=np.uint64)
        for k in range(length):
            mixed += self.hashes[k : k + total] * FACTORS[k]
        mixed = (mixed ^ (mixed >> LOW_BITS)) * FACTORS[-1]
        inside = np.flatnonzero(self.document[:total] == self.document[length - 1 :])
        return inside, (mixed ^ (mixed >> LOW_BITS))[inside]


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``hashes`` by bucket, stable within, and where each bucket starts."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _numbers(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and the row that each is from."""
    arrays = [np.frombuffer(value.as_buffer(), dtype=kind) for value in column]
    return np.concatenate([np.zeros(0, dtype=kind), *arrays]), np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])


def _answers(slices: pa.ChunkedArray, rows: np.ndarray, found: np.ndarray) -> pa.Table:
    """One row per slice with the hashes ``found`` in its ``rows``, which must rise."""
    edges = np.searchsorted(rows, np.arange(len(slices) + 1))
    packed = [found[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    table = pa.table({"slice": slices.combine_chunks(), "hashes": pa.array(packed, pa.binary())})
    return table.filter(pa.array(np.diff(edges) > 0))


def without_repeats(docs: DataFrame, length: int = REPEAT_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept) per row of ``docs``: its words, without those in repeats.

    Words end at ASCII white space.  A word is removed if it lies in a window
    of ``length`` words that also starts earlier: in a document of smaller id,
    or before in the same one.  All windows are those of the input, so what is
    removed does not depend on the order of work.  NULL ids count as greater
    than others; of different texts with one id a digest decides which is
    earlier, and rows that are equal in both are one document and get the same
    result.  NULL, empty and short texts are kept as they are, but for white
    space: ``kept`` joins the words by single spaces.
    """
    block = (length + 1) // 2
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices, buckets = size // SLICE_BYTES + 1, size // BUCKET_BYTES + 1
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text_key(F.col(text))).alias("tie"), F.col(text).alias("text"))
    sliced = keyed.select(F.pmod(F.xxhash64("doc_id", "tie"), F.lit(slices)).alias("slice"), "doc_id", "tie", "text")

    def anchors(table: pa.Table) -> pa.Table:
        """Hashes of the slice's rolling windows, those that occur again twice, and of its blocks, by bucket."""
        part = Slice(table)
        starts, hashes = part.windows(block)
        rolling, times = np.unique(hashes, return_counts=True)
        columns = {}
        for name, values in (("rolling", np.repeat(rolling, np.minimum(times, 2))), ("blocks", np.unique(hashes[part.place[starts] % block == 0]))):
            order, edges = _dealt(values, buckets)
            high = (values[order] >> LOW_BITS).astype(np.uint32)
            columns[name] = pa.array([high[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        every = {"bucket": pa.array(range(buckets), pa.int64()), "slice": pa.array([table["slice"][0].as_py()] * buckets, pa.int64())}
        return pa.table(every | columns).filter(pa.array([len(value) > 0 for value in columns["rolling"].to_pylist()]))

    def hits(table: pa.Table) -> pa.Table:
        """Windows that equal a block and occur more than once, for each slice that holds them."""
        rolling, rows = _numbers(table["rolling"], np.uint32)
        common, times = np.unique(rolling, return_counts=True)
        common = np.intersect1d(common[times > 1], _numbers(table["blocks"], np.uint32)[0])
        hit = np.isin(rolling, common)
        full = (rolling[hit].astype(np.uint64) << LOW_BITS) | np.uint64(table["bucket"][0].as_py())
        return _answers(table["slice"], rows[hit], full)

    def extended(table: pa.Table, found: pa.Table) -> pa.Table:
        """Hashes of all windows of full length around a hit, each at its first place in the slice, with its document."""
        part = Slice(table)
        starts, hashes = part.windows(block)
        reduced = (hashes >> LOW_BITS << LOW_BITS) | (hashes % np.uint64(buckets))
        hit = np.zeros(len(part.hashes) + length, dtype=np.int64)
        hit[starts] = np.isin(reduced, _numbers(found["hashes"], np.uint64)[0])
        before = np.concatenate(([0], np.cumsum(hit)))
        starts, hashes = part.windows(length)
        around = before[starts + length - block + 1] > before[starts]
        hashes, first = np.unique(hashes[around], return_index=True)
        document = part.document[starts[around][first]]
        by_document = np.argsort(document, kind="stable")
        hashes, document = hashes[by_document], document[by_document]
        order, edges = _dealt(hashes, buckets)
        columns = {"hashes": hashes[order], "ids": part.ids[document[order]], "ties": part.ties[document[order]]}
        packed = {name: pa.array([v[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for name, v in columns.items()}
        every = {"bucket": pa.array(range(buckets), pa.int64()), "slice": pa.array([table["slice"][0].as_py()] * buckets, pa.int64())}
        return pa.table(every | packed).filter(pa.array(np.diff(edges) > 0))

    def later(table: pa.Table) -> pa.Table:
        """For each slice, the windows that start earlier in another one."""
        hashes, rows = _numbers(table["hashes"], np.uint64)
        ids, ties = (_numbers(table[name], np.int64)[0] for name in ("ids", "ties"))
        order = np.lexsort((ties, ids, hashes))
        again = np.zeros(len(order), dtype=bool)
        again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        return _answers(table["slice"], rows[again], hashes[again])

    def cleaned(table: pa.Table, found: pa.Table) -> pa.Table:
        part = Slice(table)
        starts, hashes = part.windows(length)
        distinct, first = np.unique(hashes, return_index=True)
        repeated = np.ones(len(hashes), dtype=bool)
        repeated[first] = np.isin(distinct, _numbers(found["hashes"], np.uint64)[0])
        edges = np.zeros(len(part.hashes) + 1, dtype=np.int64)
        np.add.at(edges, starts[repeated], 1)
        np.add.at(edges, starts[repeated] + length, -1)
        keep = np.cumsum(edges)[:-1] == 0
        kept = [b" ".join(compress(words, keep[a:b])) for words, a, b in zip(part.words, part.starts, part.starts[1:])]
        n_words = np.diff(part.starts)
        n_kept = np.diff(np.concatenate(([0], np.cumsum(keep)))[part.starts])
        rows = part.document_of_row
        texts = pa.array(kept, pa.binary()).cast(pa.string()).take(pa.array(rows))
        return pa.table({"doc_id": table["doc_id"], "n_words": n_words[rows], "n_removed": (n_words - n_kept)[rows], "kept": texts})

    answer = "slice long, hashes binary"
    by_slice = sliced.groupBy("slice")
    dealt = by_slice.applyInArrow(anchors, "bucket long, slice long, rolling binary, blocks binary")
    found = dealt.groupBy("bucket").applyInArrow(hits, answer)
    around = by_slice.cogroup(found.groupBy("slice")).applyInArrow(extended, "bucket long, slice long, hashes binary, ids binary, ties binary")
    repeated = around.groupBy("bucket").applyInArrow(later, answer)
    return by_slice.cogroup(repeated.groupBy("slice")).applyInArrow(cleaned, "doc_id long, n_words long, n_removed long, kept string")
