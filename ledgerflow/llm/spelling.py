"""Spelling variants: words one edit apart, each tied to its most frequent neighbour.

Comparing all words of a large vocabulary with each other is out of reach, and
so is generating every word at one edit from each, over a whole alphabet.  So
letters are hashed to a few symbols: over these a word has few neighbours, all
of which are generated and joined with the reduced vocabulary.  Words that meet
there are compared letter by letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

# A-Z are in lower case before; Java reads a class of two ranges several times as fast as one of three.
NO_LETTERS = r"[^a-zÀ-ÿ]+"
SYMBOLS = 8
BASE = np.uint64(SYMBOLS + 1)
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, word), one per run of letters in each whole text, with A-Z in lower case."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.split(lower, NO_LETTERS)).alias("word"))
    return runs.filter("word != ''")


def reduced_digits(words: list[str]) -> np.ndarray:
    """One row per word of equal length, each character hashed to one of the symbols 1 to ``SYMBOLS``."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return (points % SYMBOLS + 1).astype(np.uint64).reshape(len(words), -1)


def reduced_keys(digits: np.ndarray) -> np.ndarray:
    """Reduced words as numbers: equal for equal ones, and different for others of up to 20 characters."""
    return (digits * BASE ** np.arange(digits.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def neighbour_keys(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all reduced words at one edit or none, without those from which the row is generated in turn.

    Of two neighbours, the longer one generates the shorter, and of two equally
    long ones the smaller generates the greater, so each pair meets once.
    """
    length = digits.shape[1]
    powers = BASE ** np.arange(length, dtype=np.uint64)
    own, kept = reduced_keys(digits), digits * powers
    moved = digits[:, 1:] * powers[:-1]  # characters after a deleted one move up by a place
    after = np.column_stack((np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1], np.zeros(len(digits), dtype=np.uint64)))
    shorter = np.cumsum(kept, axis=1, dtype=np.uint64) - kept + after
    # Deleting any one of equal characters in a row gives the same word.
    first = np.column_stack((np.ones(len(digits), dtype=bool), digits[:, 1:] != digits[:, :-1]))
    found = [(np.arange(len(digits)), own), (np.nonzero(first)[0], shorter[first])]
    for step in range(1, SYMBOLS):
        row, place = np.nonzero(digits + np.uint64(step) <= SYMBOLS)
        found.append((row, own[row] + np.uint64(step) * powers[place]))
    return tuple(map(np.concatenate, zip(*found)))


def _generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = sorted(batch.column(0).to_pylist(), key=len)
        for _, same in groupby(words, len):
            digits = reduced_digits(list(same))
            rows, keys = neighbour_keys(digits)
            yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)) for k in (reduced_keys(digits)[rows], keys)], ["from_key", "to_key"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n) of the distinct non-empty ``words`` (word, n) at exactly one edit, in both directions."""

    @F.pandas_udf("long")
    def reduced_key(found: pd.Series) -> pd.Series:
        return found.map(lambda word: int(reduced_keys(reduced_digits([word])).view(np.int64)[0]))

    coded = stored(words.select("word", "n", reduced_key("word").alias("key")), "reduced-words")
    generated = coded.groupBy("key").agg(F.min("word")).select("min(word)").mapInArrow(_generate, "from_key long, to_key long")
    met = generated.join(coded.select(F.col("key").alias("to_key")).distinct(), "to_key")
    left = coded.select(F.col("key").alias("from_key"), F.struct("word", "n").alias("a"))
    right = coded.select(F.col("key").alias("to_key"), F.struct("word", "n").alias("b"))
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    # Words of one reduced form meet in both orders, of which one counts.
    once = (F.col("from_key") != F.col("to_key")) | (F.col("a.word") < F.col("b.word"))
    found = met.join(left, "from_key").join(right, "to_key").filter(once & one_edit)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = found.select(F.explode(both).alias("at"))
    return pairs.select("at.a.word", "at.a.n", F.col("at.b.word").alias("other"), F.col("at.b.n").alias("other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where following ``forms`` (word, form) ends.  Each pass doubles the steps taken."""
    reached = stored(forms.toDF("word", "root"), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = step.drop("moved")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per distinct word that is long and frequent enough.

    ``words`` has one row per occurrence, in its column word; NULL counts as no
    word.  ``n_near`` other words are one inserted, deleted or replaced
    character away.  The most frequent of them, at a tie the first in
    code-point order, is the word's form if it is at least twice as frequent;
    otherwise form and form_n are NULL.  Following forms to the last gives the
    root, which is the word itself where there is no form.
    """
    counted = words.groupBy("word").agg(F.count("word").alias("n"))
    counted = stored(counted.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = counted.join(near, "word", "left").withColumn("dominant", -F.col("best.less") >= DOMINANCE * F.col("n"))
    judged = stored(
        judged.select(
            "word",
            F.when(F.col("dominant"), F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("dominant"), -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.filter("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
