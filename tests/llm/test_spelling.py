import random

from ledgerflow.llm.spelling import letter_runs, spelling_variants
from plain import word_forms


def found(spark, words, **limits):
    rows = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), **limits).collect()
    return sorted(map(tuple, rows))


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    # Made-up words over few letters, some beyond ASCII and beyond 16 bits, one longer than a 64-bit key can hold.
    words = ["".join(rng.choices("abcié𝔘-", k=rng.randrange(1, 8))) for _ in range(900)]
    words += ["ab" * 20] * 2 + ["ab" * 20 + "c"] * 5 + ["ab" * 19 + "xb"] * 20 + [" "]
    for limits in ({"min_length": 1, "min_count": 1}, {"min_length": 3, "min_count": 2}):
        assert found(spark, words, **limits) == sorted(word_forms(words, **limits), key=lambda row: row[0])


def test_forms_are_followed_to_the_root(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    rows = {row[0]: row for row in found(spark, words)}
    assert rows["aaaaa"][1:] == ("aaaab", "bbbbb", 3, 1, 6)
    assert {row[2] for row in rows.values()} == {"bbbbb"}
    assert rows["bbbbb"][1] is None and rows["bbbbb"][5] is None


def test_letter_runs_and_empty_input(spark):
    docs = spark.createDataFrame([(1, "Élan ÉCOLE-x2y  Straße"), (2, None), (3, ""), (None, "A")], "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == sorted(["Élan", "École", "x", "y", "straße", "a"])
    assert found(spark, []) == [] and found(spark, [None, None, None]) == []
