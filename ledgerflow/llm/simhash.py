"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits.  To find all pairs that differ in at most ``d``
bits, the fingerprint is cut into ``d // 2 + 1`` segments: in one of them such
a pair differs in at most one bit.  Each distinct fingerprint is indexed once
per bit position, under its segment with that bit blanked.  Fingerprints with
an equal signature meet in one run of a sorted partition, where the true
distance is verified and only the links that connect them are passed on, so a
large group of copies never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import text_key
from ledgerflow.session import stored

BITS = 64
PIECE_SHINGLES = 1 << 16
LARGE_RUN = 2048


def fingerprint_of(text: str | None, words_each: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without a word.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - words_each + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, PIECE_SHINGLES):
        piece = words[start : start + PIECE_SHINGLES + words_each - 1]
        shingles = map(b" ".join, zip(*(piece[i:] for i in range(words_each)))) if len(words) >= words_each else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, text_key, fingerprint) of all documents; the fingerprint is a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words_each) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), fingerprint(F.col(text)).alias("fingerprint"))


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of at most ``distance`` bits that connect all of ``prints`` that any such links connect.

    Pairs of a large set that are this close share one of its ``distance + 1``
    most varied bytes, so only the groups with an equal byte are compared.
    """
    if len(prints) > LARGE_RUN and distance < 8:
        octets = prints.view(np.uint8).reshape(-1, 8)
        varied = sorted(range(8), key=lambda i: -len(np.unique(octets[:, i])))[: distance + 1]
        groups = [prints[octets[:, i] == value] for i in varied for value in np.unique(octets[:, i])]
    else:
        groups = [prints]
    links = []
    for rest in groups:
        while len(rest) > 1:
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                node = frontier.pop()
                near = np.bitwise_count(rest ^ node) <= distance
                found = rest[near]
                if len(found):
                    links += zip(repeat(node), found)
                    frontier += list(found)
                    rest = rest[~near]
    return links


def _link_runs(distance: int):
    def linked(signature: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
        sizes = np.diff(np.append(starts, len(signature)))
        pairs = starts[sizes == 2]
        left, right = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(left ^ right) <= distance
        links = [(left[near], right[near])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if found := spanning_links(prints[start : start + size], distance):
                links.append(tuple(np.array(found, dtype=np.uint64).T))
        columns = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of equal signatures may span batches: the last run waits for the next batch."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            signature, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(signature):
                continue
            if signature[0] == signature[-1] and (not held or held[0][0][0] == signature[0]):
                held.append((signature, prints))
                continue
            cut = np.searchsorted(signature, signature[-1])
            held.append((signature[:cut], prints[:cut]))
            yield linked(*map(np.concatenate, zip(*held)))
            held = [(signature[cut:], prints[cut:])]
        if held:
            yield linked(*map(np.concatenate, zip(*held)))

    return link


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (one long column) that connect all within ``distance`` bits."""
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    segment_masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:]) for _ in range(low, high)]
    blanked = [mask & ~(1 << bit) for bit, mask in enumerate(segment_masks)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in blanked]
    signatures = F.array(*[F.xxhash64(F.lit(bit), F.col("print").bitwiseAND(F.lit(mask).cast("long"))) for bit, mask in enumerate(signed)])
    return (
        prints.toDF("print")
        .select(F.explode(signatures).alias("signature"), "print")
        .repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(_link_runs(distance), "a long, b long")
    )


def duplicate_classes(
    docs: DataFrame, words_each: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row (doc_id, text_key, fingerprint, component_id, root) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest doc_id that links
    reach.  NULL and empty texts have fingerprint 0 and are linked like any
    other; a component of NULL ids only has a NULL id.  ``root`` is the
    smallest fingerprint of the component and names it in any case.
    """
    marked = stored(fingerprints(docs, words_each, doc_id, text), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(classes.select("fingerprint"), distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")


def keep_one_each(docs: DataFrame, words_each: int = 3, distance: int = 3) -> DataFrame:
    """Rows of ``docs`` (with doc_id and text) without near-duplicates: one row of each component stays.

    It is the row with the smallest doc_id, NULL last; among rows that share
    that id, the text with the smallest digest, and one of wholly equal rows.
    """
    classes = duplicate_classes(docs, words_each, distance)
    # NULL ids sort last through the leading flag.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = classes.groupBy("root").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key")
    kept = kept.toDF("kept_id", "kept_key")
    names = docs.columns
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    chosen = keyed.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
    nth = F.row_number().over(Window.partitionBy("id", "key").orderBy("key"))
    return chosen.withColumn("nth", nth).filter("nth = 1").select(*[F.col("row")[n].alias(n) for n in names])
