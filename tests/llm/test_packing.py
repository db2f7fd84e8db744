import random
from collections import defaultdict

from ledgerflow.llm.packing import pack, pack_share, packable

SCHEMA = "doc_id long, n_tokens long, source string, cluster string, pieces string"


def plain_bins(pieces, capacity):
    """Best fit by looking at every open sequence; returns the sorted fill of each."""
    bins = []
    for length, source, cluster in pieces:
        fitting = [b for b in bins if b["room"] >= length and source not in b["sources"] and cluster not in b["clusters"]]
        best = min(fitting, key=lambda b: b["room"], default=None)
        if best is None:
            best = {"room": capacity, "sources": set(), "clusters": set()}
            bins.append(best)
        best["room"] -= length
        best["sources"] |= {source} - {None}
        best["clusters"] |= {cluster} - {None}
    return bins


def random_documents(n, capacity, rng):
    return [
        {"doc_id": i, "n_tokens": rng.choice([rng.randrange(capacity), rng.randrange(3 * capacity), capacity]), "source": rng.choice([None, "hot", "hot", *"abcdef"]), "cluster": rng.choice([None, f"c{rng.randrange(20)}"])}
        for i in range(n)
    ]


def check(sequences, docs, capacity):
    """Every token of every document once, nothing too long, no conflicting neighbours."""
    by_id, covered = {d["doc_id"]: d for d in docs}, defaultdict(list)
    for pieces in sequences:
        assert sum(length for _, _, length in pieces) <= capacity
        for kind in ("source", "cluster"):
            marks = [by_id[i][kind] for i, _, _ in pieces if by_id[i][kind] is not None]
            assert len(marks) == len(set(marks))
        for i, start, length in pieces:
            covered[i].append((start, length))
    assert set(covered) == set(by_id)
    for i, pieces in covered.items():
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == by_id[i]["n_tokens"]


def test_a_share_is_packed_whole_and_as_tightly_as_best_fit():
    rng = random.Random(1)
    for capacity in (7, 100, 2048):
        docs = random_documents(300, capacity, rng)
        sequences = pack_share(docs, capacity)
        check(sequences, docs, capacity)
        # Without conflicts the result has a single plain counterpart.
        free = [d | {"source": None, "cluster": None} for d in docs]
        rests = sorted((d["n_tokens"] % capacity for d in docs if d["n_tokens"] % capacity or not d["n_tokens"]), reverse=True)
        want = plain_bins([(r, None, None) for r in rests], capacity)
        assert len(pack_share(free, capacity)) == len(want) + sum(d["n_tokens"] // capacity for d in docs)


def test_table_with_nulls_and_repeated_rows(spark):
    rows = [(1, 5, "a", "x", "own"), (1, 5, "a", "x", "own"), (None, 3, None, None, None), (2, 0, "a", "x", None), (3, 25, None, "x", None)]
    found = pack(spark.createDataFrame(rows, SCHEMA), capacity=10).collect()
    assert sum(r.n_tokens for r in found) == 38
    assert sorted((i is None, i or 0) for r in found for i in r.doc_ids) == [(False, 1), (False, 1), (False, 2), (False, 3), (False, 3), (False, 3), (True, 0)]
    assert len({r.sequence_id for r in found}) == len(found)


def test_words_are_tokens_and_copies_share_a_cluster(spark):
    rows = [(1, "A  b\tc", "s"), (2, "a b C", None), (3, None, "s"), (4, "", "s")]
    found = {r.doc_id: r for r in packable(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [found[i].n_tokens for i in (1, 2, 3, 4)] == [3, 3, 0, 0]
    assert found[1].cluster == found[2].cluster != found[3].cluster


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_of_other_sources_stay_apart(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [words, [*words[:-1], "changed"], ["added", *words], [f"other{i}" for i in range(60)]]
    rows = [(i, " ".join(text), f"s{i}") for i, text in enumerate(texts)]
    found = pack(packable(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()
    assert sorted(len(r.doc_ids) for r in found) == [1, 1, 2]
    assert all(len({0, 1, 2} & set(r.doc_ids)) == 1 for r in found)
