import random

from ledgerflow.llm import repeats
from ledgerflow.llm.repeats import without_repeats
from plain import ODD_TEXTS, without_earlier_windows

SCHEMA = "doc_id long, text string"


def cleaned(spark, rows, length):
    found = without_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=str)


def made_up_texts(rng, count):
    """Made-up texts of few words, so that short passages repeat often, with some shared passages and copies."""
    passages = [" ".join(f"p{rng.randrange(9)}" for _ in range(rng.randrange(3, 40))) for _ in range(6)]
    texts = []
    for _ in range(count):
        pieces = [rng.choice([rng.choice(passages), " ".join(f"w{rng.randrange(6)}" for _ in range(rng.randrange(12)))]) for _ in range(rng.randrange(6))]
        texts.append(rng.choice(texts) if texts and rng.random() < 0.2 else "\n".join(pieces))
    return texts


def test_equals_the_plain_version(spark, monkeypatch):
    # Small slices and buckets, so that repeats are found between many of them.
    monkeypatch.setattr(repeats, "SLICE_BYTES", 700)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1500)
    rng = random.Random(3)
    for length in (1, 4, 7, 20):
        texts = [*made_up_texts(rng, 80), *ODD_TEXTS, *ODD_TEXTS]
        rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
        want = without_earlier_windows(rows, length)
        assert cleaned(spark, rows, length) == sorted(want, key=str)
        assert any(row[2] for row in want)


def test_null_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, passage), (4, passage + " end"), (4, passage + " end"), (None, None)]
    found = cleaned(spark, rows, 20)
    # Rows equal in id and text are one document; a NULL id is later than any other.
    assert found.count((4, 31, 0, passage + " end")) == 2
    assert (None, 30, 30, "") in found and (None, 0, 0, "") in found
    # Of two texts with one id exactly one keeps the passage.
    same_id = cleaned(spark, [(7, passage + " a"), (7, passage + " b")], 20)
    assert sorted(row[2] for row in same_id) == [0, 30]


def test_empty_table(spark):
    assert cleaned(spark, [], 20) == []
