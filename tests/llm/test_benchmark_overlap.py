import random

from ledgerflow.llm.decontaminate import contamination, without_contaminated
from plain import ODD_TEXTS, benchmark_hits

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def test_hits_equal_a_search_for_every_window(spark):
    """Made-up passages over a tiny vocabulary, so that windows overlap, repeat and nearly match."""
    rng = random.Random(3)
    words = ["An", "an", "OLD", "old", "İ", "ΟΔΟΣ", "ς", "x1", "é"]
    passage = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "'", "\n", "-"]) for _ in range(n))
    items = {i: passage(n) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25, 40, 40])} | {90: None, 91: "", 92: " ,. ", 93: ODD_TEXTS[9]}
    texts = [passage(rng.randrange(60)) for _ in range(60)]
    texts += [f"{passage(5)} {items[k].upper() if k % 2 else items[k]} {passage(5)}" for k in range(9)] + ODD_TEXTS
    found = contamination(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(list(items.items()), ITEMS))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: benchmark_hits(text, items) for i, text in enumerate(texts)}


def test_repeated_rows_and_documents_without_hits_stay(spark):
    passage = " ".join(f"b{i}" for i in range(30))
    rows = [(1, "clean text", 1), (1, "clean text", 1), (None, None, 2), (2, f"x {passage} y", 3), (3, " ".join(passage.split()[:9]), 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `key` int")
    kept = without_contaminated(docs, spark.createDataFrame([(1, passage), (1, passage), (None, passage)], ITEMS))
    assert kept.columns == docs.columns
    assert sorted(r["key"] for r in kept.collect()) == [1, 1, 2, 4]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], DOCS)
    assert contamination(none, spark.createDataFrame([(1, "a")], ITEMS)).count() == 0
    row = contamination(some, spark.createDataFrame([], ITEMS)).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
