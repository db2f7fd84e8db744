import random

import pytest

from ledgerflow.llm.simhash import duplicate_classes, fingerprint_of, keep_one_each
from plain import ODD_TEXTS, components, fingerprint

SCHEMA = "doc_id long, text string"


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("words_each", [1, 3, 5])
def test_fingerprints_equal_the_plain_version(words_each):
    for text in ODD_TEXTS:
        assert fingerprint_of(text, words_each) == signed(fingerprint(text, words_each))


def near_copies(rng, groups, words=300):
    """Made-up texts: per group one text and copies with single words exchanged."""
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for copy in range(rng.choice([1, 2, 6])):
            changed = list(base)
            for _ in range(copy % 3):
                changed[rng.randrange(words)] = "other"
            yield " ".join(changed)


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = list(enumerate([*near_copies(rng, 60), *ODD_TEXTS, *ODD_TEXTS]))
    rng.shuffle(rows)
    found = duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    want = components({i: fingerprint(text) for i, text in rows}, 3)
    assert {r.doc_id: r.component_id for r in found} == want
    assert len(set(want.values())) < len(rows)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_links_of_random_prints_at_every_distance(spark, distance):
    from ledgerflow.llm.components import connected_components
    from ledgerflow.llm.simhash import near_links

    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:25]:
        for _ in range(4):
            start ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
            prints.add(start)
    roots = connected_components(near_links(spark.createDataFrame([(signed(p),) for p in prints], "print long"), distance))
    found = {r.node: r.root for r in roots.collect()}
    want = components({signed(p): p for p in prints}, distance)
    assert {p: found.get(p, p) for p in want} == want


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text, "b"), (2, text, "a"), (2, text, "a"), (None, text, "c"), (None, None, "d"), (None, "", "e"), (7, "else", "f"), (7, "more", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string")
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"], r["row"]) for r in kept.collect()]
    assert sorted(f[:2] for f in found if f[0]) == [(2, text), (7, "else"), (7, "more")]
    assert len(found) == 4 and not [f for f in found if not f[0]][0][1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert duplicate_classes(docs).count() == 0
    assert keep_one_each(docs).count() == 0
