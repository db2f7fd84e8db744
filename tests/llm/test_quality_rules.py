import random

from pyspark.sql import functions as F

from ledgerflow.llm import quality_rules
from ledgerflow.llm.quality_rules import judged_documents, keep_good_documents
from plain import ODD_TEXTS, word_statistics

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng, n=120):
    """Made-up ordinary text."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def test_counts_and_fixed_limits_equal_the_plain_version(spark):
    rng = random.Random(9)
    few = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    texts = ODD_TEXTS + [few(rng.randrange(90)) + rng.choice([" ", "\n"]) + prose(rng, rng.randrange(60)) for _ in range(60)]
    found = judged_documents(spark.createDataFrame([(i, t, "x", "s") for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in found:
        words, chars, symbols, lines, repeated = word_statistics(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (words, chars, symbols, lines, repeated)
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert not (row.kept and row.base_failed)
    assert len(found) == len(texts)


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng), "x", "hot" if i % 3 else None) for i in range(300)]
    rows += [(1000 + i, prose(rng).replace(" ", " #$%&* ").upper(), "x", "hot") for i in range(40)]
    found = {r.doc_id: r.kept for r in judged_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] for i in range(300))
    assert not any(found[1000 + i] for i in range(40))


def test_the_covariance_decides(spark, monkeypatch):
    """Long words and many capitals are ordinary here, but only together: few capitals in long words stand out."""
    rng = random.Random(12)

    def text(long, capitals):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(long, long + 4))) for _ in range(200)]
        return " ".join(w.upper() if rng.random() < capitals else w for w in words)

    rows = [(i, text(3 + i % 6, 0.02 + (i % 6) ** 2 * 0.03), "x", "s") for i in range(300)]
    odd = [(1000 + i, text(8, 0.02), "x", "s") for i in range(8)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)

    def distances():
        found = {r.doc_id: r.distance for r in judged_documents(docs).collect()}
        return min(found[i] for i, *_ in odd), sorted(found[i] for i, *_ in rows)[-15]

    least_odd, ordinary = distances()
    assert least_odd > 1.5 * ordinary
    # With the covariances left out, these documents no longer stand out.
    moments = quality_rules._moments
    zero = lambda core, keys: moments(core, keys).withColumns({f"cov_{i}_{j}": F.lit(0.0) for i in range(5) for j in range(i)})
    monkeypatch.setattr(quality_rules, "_moments", zero)
    least_odd, ordinary = distances()
    assert least_odd < 1.5 * ordinary


def test_small_sources_are_judged_too(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng), "x", "large") for i in range(200)] + [(300 + i, prose(rng), "x", f"small {i}") for i in range(5)]
    junk = prose(rng).replace(" ", " #$%&* ")
    rows += [(400, junk, "x", "tiny"), (401, junk, "rare", None), (402, prose(rng), "rare", None)]
    found = {r.doc_id: r.kept for r in judged_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not found[400] and not found[401]
    assert sum(found.values()) == len(rows) - 2


def test_rows_come_back_as_they_were(spark):
    rng = random.Random(11)
    text = prose(rng)
    rows = [(1, text, "x", None, 1), (1, text, "x", None, 1), (None, text, None, None, 2), (2, "short", "x", "s", 3), (3, None, None, None, 4)]
    docs = spark.createDataFrame(rows, SCHEMA + ", peers int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.peers for r in kept.collect()) == [1, 1, 2]
    assert keep_good_documents(docs.limit(0)).count() == 0
