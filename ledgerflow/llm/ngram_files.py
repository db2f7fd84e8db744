"""Levels of an n-gram trie in shared files, each file for one range of keys, mapped into memory for lookups."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from ledgerflow.llm.elias_fano import EliasFano


class Part(NamedTuple):
    """One file: its first key, the id of its first row, its rows, and where each array lies in it."""

    first_key: int
    first_id: int
    rows: int
    uri: str
    layout: dict[str, tuple[str, int, int]]


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> tuple[str, dict[str, tuple[str, int, int]]]:
    """Write arrays to a new file of ``folder``; a repeated task writes another file and only its last one is used."""
    store, path = fs.FileSystem.from_uri(folder)
    name = f"part-{uuid.uuid4().hex}"
    layout, offset = {}, 0
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        for key, array in arrays.items():
            layout[key] = (array.dtype.str, offset, len(array))
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
            offset += array.nbytes + -array.nbytes % 8
    return f"{folder}/{name}", layout


@lru_cache(maxsize=1)
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="ngram-levels-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


@lru_cache(maxsize=4096)
def _mapped(uri: str) -> np.ndarray:
    """The file's bytes; storage that cannot be mapped is first copied, once per worker process."""
    store, path = fs.FileSystem.from_uri(uri)
    if not isinstance(store, fs.LocalFileSystem):
        copy = f"{_local_folder()}/{uuid.uuid4().hex}"
        fs.copy_files(uri, copy)
        path = copy
    return np.memmap(path, dtype=np.uint8, mode="r")


class Level:
    """Rows numbered across all parts, in order of their keys."""

    def __init__(self, parts: list[Part]):
        self.parts = sorted(part for part in parts if part.rows)
        self.rows = sum(part.rows for part in self.parts)
        self.first_keys = np.array([part.first_key for part in self.parts], dtype=np.uint64)
        self.first_ids = np.array([part.first_id for part in self.parts], dtype=np.int64)

    def array(self, part: Part, name: str) -> np.ndarray:
        kind, offset, length = part.layout[name]
        return _mapped(part.uri)[offset : offset + length * np.dtype(kind).itemsize].view(kind)

    def pointers(self, part: Part) -> EliasFano:
        width = {"|u1": 8, "<u2": 16, "<u4": 32, "<u8": 64}[part.layout["low"][0]] if part.layout["low"][2] else 0
        return EliasFano(width, *(self.array(part, name) for name in ("low", "high", "ones_before")))

    def _spread(self, firsts: np.ndarray, values: np.ndarray) -> Iterator[tuple[Part, slice]]:
        """The parts that hold sorted ``values``, each with its stretch of them."""
        cuts = np.append(np.searchsorted(values, firsts), len(values))
        for part, start, end in zip(self.parts, cuts, cuts[1:]):
            if end > start:
                yield part, slice(start, end)

    def by_key(self, keys: np.ndarray) -> Iterator[tuple[Part, slice]]:
        return self._spread(self.first_keys, keys)

    def take(self, name: str, ids: np.ndarray) -> np.ndarray:
        """Values of one array for sorted row numbers."""
        out = np.zeros(len(ids), dtype=np.int64)
        for part, own in self._spread(self.first_ids, ids):
            out[own] = self.array(part, name)[ids[own] - part.first_id]
        return out


def find_words(level: Level, hashes: np.ndarray) -> np.ndarray:
    """Row numbers of sorted word hashes in the first level; -1 where there is none."""
    out = np.full(len(hashes), -1, dtype=np.int64)
    for part, own in level.by_key(hashes):
        known = level.array(part, "hashes")
        at = np.minimum(np.searchsorted(known, hashes[own]), part.rows - 1)
        out[own] = np.where(known[at] == hashes[own], at + part.first_id, -1)
    return out


def find_children(level: Level, parents: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pairs sorted by parent: row number (-1: none), code of the pair, and code of what the parent leaves over.

    A parent's pointer and the next one bound its children; the word is found
    by successor search between them.
    """
    out = np.full(len(parents), -1, dtype=np.int64)
    code, rest = np.zeros(len(parents), dtype=np.uint16), np.zeros(len(parents), dtype=np.uint16)
    for part, own in level.by_key(parents.astype(np.uint64)):
        rests, children, codes = (level.array(part, name) for name in ("rest", "words", "codes"))
        local = parents[own] - part.first_key
        held = np.flatnonzero(local < len(rests))
        if not len(held):
            continue
        distinct, back = np.unique(local[held], return_inverse=True)
        pointers = level.pointers(part)
        low, end = pointers.get(distinct).astype(np.int64)[back], pointers.get(distinct + 1).astype(np.int64)[back]
        wanted, high = words[own][held], end.copy()
        while (open_ := low < high).any():
            middle = np.minimum((low + high) >> 1, len(children) - 1)
            below = open_ & (children[middle] < wanted)
            low = np.where(below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        at = np.minimum(low, len(children) - 1)
        hit = (low < end) & (children[at] == wanted)
        held += own.start
        out[held] = np.where(hit, at + part.first_id, -1)
        code[held] = np.where(hit, codes[at], 0)
        rest[held] = rests[parents[held] - part.first_key]
    return out, code, rest
