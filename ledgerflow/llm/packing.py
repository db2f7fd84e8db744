"""Best-fit packing of documents into training sequences, without conflicting neighbours.

Documents are dealt evenly over tasks, so no source or group of copies can
crowd one of them, and each task packs its own share.  Two documents of one
source, or of one cluster of duplicates or near-duplicates, never share a
sequence.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.minhash import signatures
from ledgerflow.session import stored

DOCUMENTS_PER_TASK = 4096
SCHEMA = (
    "sequence_id long, n_tokens long, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>, doc_ids array<bigint>"
)
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
ARROW_SCHEMA = pa.schema(
    [("sequence_id", pa.int64()), ("n_tokens", pa.int64()), ("pieces", pa.list_(PIECE)), ("doc_ids", pa.list_(pa.int64()))]
)


class Bins:
    """Open sequences ordered by the room they have left.

    ``by_room`` lists, for each room, the sequences by their pair of bitmaps:
    one bit per source and one per cluster.  ``rooms`` has a bit for each room
    in use, so the next larger one is found by shifting.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, dict[tuple[int, int], list[list]]] = defaultdict(dict)
        self.rooms = 0
        self.full: list[list] = []

    def place(self, piece: tuple, length: int, source: int, cluster: int) -> None:
        """Put a piece in the tightest sequence that has room and shares no bit with it, or in a new one."""
        room, marks, members = self._take(length, source, cluster)
        members.append(piece)
        left = room - length
        if not left:
            self.full.append(members)
            return
        self.by_room[left].setdefault((marks[0] | source, marks[1] | cluster), []).append(members)
        self.rooms |= 1 << left

    def _take(self, length: int, source: int, cluster: int) -> tuple[int, tuple[int, int], list]:
        larger = self.rooms >> length << length
        while larger:
            room = (larger & -larger).bit_length() - 1
            for marks, sequences in self.by_room[room].items():
                if not (marks[0] & source or marks[1] & cluster):
                    members = sequences.pop()
                    if not sequences:
                        del self.by_room[room][marks]
                        if not self.by_room[room]:
                            self.rooms &= ~(1 << room)
                    return room, marks, members
            larger &= larger - 1
        return self.capacity, (0, 0), []

    def sequences(self) -> Iterator[list]:
        yield from self.full
        for by_marks in self.by_room.values():
            for sequences in by_marks.values():
                yield from sequences


def joined_clusters(docs: list[dict]) -> list[int]:
    """A number for each row, equal for rows that a common cluster or signature connects."""
    above = list(range(len(docs)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    first: dict[str | int, int] = {}
    for i, row in enumerate(docs):
        for mark in (row["cluster"], *(row.get("signatures") or ())):
            if mark is not None:
                above[top(i)] = top(first.setdefault(mark, i))
    return [top(i) for i in range(len(docs))]


def pack_share(docs: list[dict], capacity: int) -> list[list[tuple]]:
    """Sequences of (doc_id, start, length) pieces from rows with doc_id, n_tokens, source, cluster and, if known, signatures.

    Longer pieces go first.  A document that exceeds the capacity fills
    sequences of its own and only its rest is packed with others.  A NULL
    source or cluster conflicts with nothing.
    """
    clusters = joined_clusters(docs)
    cluster_bits = {name: 1 << i for i, name in enumerate(name for name, n in Counter(clusters).items() if n > 1)}
    source_bits: dict[str, int] = {}
    whole, rest = [], []
    for row, cluster in zip(docs, clusters):
        cut = row["n_tokens"] // capacity * capacity
        whole += [[(row["doc_id"], start, capacity)] for start in range(0, cut, capacity)]
        if row["n_tokens"] > cut or not row["n_tokens"]:
            source = 0 if row["source"] is None else source_bits.setdefault(row["source"], 1 << len(source_bits))
            rest.append(((row["doc_id"], cut, row["n_tokens"] - cut), source, cluster_bits.get(cluster, 0)))
    rest.sort(key=lambda item: (-item[0][2], item[0][0] is None, item[0][0]))
    bins = Bins(capacity)
    for piece, source, cluster in rest:
        bins.place(piece, piece[2], source, cluster)
    return whole + list(bins.sequences())


def pack(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Sequences of at most ``capacity`` tokens from rows (doc_id, n_tokens, source, cluster).

    A further column ``signatures`` may name near-duplicates: rows with a
    common element count as one cluster.
    Returns (sequence_id, n_tokens, pieces, doc_ids).  Every row of ``docs``
    is in the result: whole, or cut into pieces with their start and length in
    tokens.  Documents without tokens take part with an empty piece.
    """
    marks = [name for name in ("source", "cluster", "signatures") if name in docs.columns]
    docs = stored(docs.select(F.col("doc_id").cast("long"), "n_tokens", *marks), "packable")
    tasks = max(1, math.ceil(docs.count() / DOCUMENTS_PER_TASK))

    def pack_task(shares: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_share([row for share in shares for row in share.to_pylist()], capacity)
        first = TaskContext.get().partitionId() << 32
        rows = [
            {
                "sequence_id": first + i,
                "n_tokens": sum(piece[2] for piece in pieces),
                "pieces": [dict(zip(("doc_id", "start", "length"), piece)) for piece in pieces],
                "doc_ids": [piece[0] for piece in pieces],
            }
            for i, pieces in enumerate(sequences)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)

    return docs.repartition(tasks).mapInArrow(pack_task, SCHEMA)


def packable(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, source, signatures, n_tokens, cluster) of documents: words as tokens, equal words as one cluster.

    Words end at ASCII white space; texts that differ only in white space and
    in case are copies of each other, and near-duplicates have a signature in
    common.  NULL is an empty text.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    # A one-element array binds the words to a name, so that they are split once.
    counted = F.transform(
        F.array(words),
        lambda w: F.struct(F.size(w).cast("long").alias("n_tokens"), F.md5(F.lower(F.array_join(w, " "))).alias("cluster")),
    )
    marked = docs.select("doc_id", "source", signatures(F.col("text")).alias("signatures"), F.explode(counted).alias("text"))
    return marked.select("doc_id", "source", "signatures", "text.*")
