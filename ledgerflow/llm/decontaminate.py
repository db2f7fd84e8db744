"""Benchmark decontamination with Spark expressions only.

Benchmark items become a set of normalised word windows.  Each document is
scanned once: a window whose first words hit a small bitmap is a candidate,
and candidates are verified by joining their exact text with the window set.
The bitmap has a fixed size whatever the benchmark's; it only saves work and
never decides.  The window set is as large as the benchmark, so no broadcast
is forced: Spark broadcasts it below its own size threshold and shuffles the
candidates beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bound, text_key
from ledgerflow.session import stored

WINDOW_WORDS = 10
ANCHOR_WORDS = 3
BITMAP_BITS = 1 << 20
# Everything in ASCII that is neither a letter nor a digit ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text in their own case; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _window_text(words: Column, start: Column, length: int) -> Column:
    """Words from 0-based ``start`` on, space-joined, with A-Z lower-cased."""
    return F.translate(F.array_join(F.slice(words, start + 1, length), " "), UPPER, LOWER)


def _starts(words: Column, length: int) -> Column:
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _anchor(lowered: Column, start: Column, length: int) -> Column:
    """Bit that the first words of a window fall on; ``lowered`` holds words in lower case."""
    first = [lowered[start + i] for i in range(min(length, ANCHOR_WORDS))]
    return F.pmod(F.xxhash64(*first), F.lit(BITMAP_BITS))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Rows (length, window, anchor, items): each distinct window and the ids of the items that hold it, as text.

    An item shorter than a window is one window of its own length; an item
    without words has none.  Items with a NULL id still make windows.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words")).filter("size(words) > 0")
    parts = []
    for length in range(1, WINDOW_WORDS + 1):
        fitting = items.filter(F.size("words") == length) if length < WINDOW_WORDS else items.filter(F.size("words") >= length)
        starts = fitting.select("item", "words", F.explode(_starts(F.col("words"), length)).alias("start"))
        window = _window_text(F.col("words"), F.col("start"), length)
        parts.append(starts.select("item", F.lit(length).alias("length"), window.alias("window")))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    lowered = F.split(F.lower("window"), " ")
    anchor = F.lit(None).cast("long")
    for length in range(1, ANCHOR_WORDS + 1):
        same = F.col("length") >= length if length == ANCHOR_WORDS else F.col("length") == length
        anchor = F.when(same, _anchor(lowered, F.lit(0), length)).otherwise(anchor)
    return every.groupBy("length", "window").agg(F.collect_set("item").alias("items")).withColumn("anchor", anchor)


def _bitmap(windows: DataFrame) -> Column:
    """The anchors' bits as a constant array of ``BITMAP_BITS / 64`` integers."""
    bits = windows.select((F.col("anchor") / 64).cast("int").alias("cell"), (F.col("anchor") % 64).cast("int").alias("bit")).distinct()
    cells = dict(bits.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect())
    return F.from_json(F.lit(str([cells.get(i, 0) for i in range(BITMAP_BITS // 64)])), "array<bigint>")


def _candidates(text: Column, lengths: list[int], bitmap: Column) -> Column:
    """Struct (n_words, windows): the word count and the windows whose first words are on the bitmap."""

    def of_length(lowered: Column, words: Column, length: int) -> Column:
        def on_bitmap(start: Column) -> Column:
            bit = _anchor(lowered, start, length)
            cell = F.get(bitmap, F.shiftright(bit, 6).cast("int"))
            return F.call_function("shiftright", cell, (bit % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

        found = F.filter(_starts(words, length), on_bitmap)
        return F.transform(
            found,
            lambda start: F.struct(start.alias("start"), F.lit(length).alias("length"), _window_text(words, start, length).alias("window")),
        )

    def scan(words: Column) -> Column:
        def in_lower_case(lowered: Column) -> Column:
            parts = [of_length(lowered, words, length) for length in lengths]
            none = F.array().cast("array<struct<start:int,length:int,window:string>>")
            return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(none, *parts).alias("windows"))

        # Lower case can depend on the neighbouring characters, so words stand between spaces here as they do in windows.
        return bound(F.split(F.lower(F.array_join(words, " ")), " "), in_lower_case)

    return bound(words_of(text), scan)


def _covered(spans: Column) -> Column:
    """Positions inside any of the sorted (start, length) spans."""
    step = lambda seen, span: F.struct(
        (seen["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(seen["reach"], span["start"]))).alias("n"),
        F.greatest(seen["reach"], span["start"] + span["length"]).alias("reach"),
    )
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), step, lambda seen: seen["n"].cast("long"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """One row (doc_id, text_key, n_words, n_hit, items) per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` holds the sorted ids, as text, of the items with such windows.
    NULL and empty texts have no words; an empty benchmark hits nothing.
    """
    windows = stored(benchmark_windows(benchmark, item_id, "text"), "benchmark-windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())
    scanned = docs.select(
        F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), _candidates(F.col(text), lengths, _bitmap(windows)).alias("scan")
    )
    scanned = stored(scanned.select("doc_id", "text_key", "scan"), "benchmark-scan")
    candidates = scanned.select("text_key", F.explode("scan.windows").alias("at")).select("text_key", "at.*")
    hits = (
        candidates.join(windows.select("length", "window", "items"), ["length", "window"])
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("text_key", _covered(F.col("spans")).alias("n_hit"), "items")
    )
    # Stored, so that the join is free to broadcast them or to split the rows of a text with many copies.
    hits = stored(hits, "benchmark-hits")
    return scanned.join(hits, "text_key", "left").select(
        "doc_id",
        "text_key",
        F.col("scan.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` (with doc_id and text) that share no window with the benchmark."""
    leaked = contamination(docs, benchmark).filter("n_hit > 0").select(F.col("text_key").alias("leaked_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    clean = keyed.join(leaked, F.col("key") == F.col("leaked_key"), "left_anti")
    return clean.select(*[F.col("row")[name].alias(name) for name in docs.columns])
