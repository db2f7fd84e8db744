"""Each operator as it is run over whole tables: columns, held-out folds and digests against plain versions."""

import hashlib
import random
import zlib

import pytest

from ledgerflow.llm import queries
from plain import ODD_TEXTS, benchmark_hits, components, fingerprint, unigram_score, without_earlier_windows, word_statistics

SYLLABLES = {"xx": "ka to ri na shi mo".split(), "yy": "ung sch ein ber lich".split()}
URLS = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
    "http://example.net/english": ("example.net", "/english", "net/", "block"),
    "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/", "block"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://a.b.org/fr/": ("a.b.org", "/fr/", "org/fr/", "allow"),
    "http://org#/fr/": ("org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents, labels, benchmark items, pages and vectors, odd texts included."""
    rng, folder = random.Random(21), str(tmp_path_factory.mktemp("tables"))
    prose = lambda lang, n: " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 4))) for _ in range(n))
    passage = prose("xx", 25)
    docs = {i: (prose(lang, rng.randrange(3, 90)), lang) for i, lang in enumerate("xx yy".split() * 50)}
    docs |= {100 + i: (f"{prose('yy', 9)} {passage.upper()}\n{prose('xx', 5)}", "yy") for i in range(4)}
    docs |= {200 + i: (text, None) for i, text in enumerate(ODD_TEXTS)}
    items = {"7": passage, "10": prose("yy", 4), "empty": None}
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write("documents", [(i, text, lang, f"s{i % 3}") for i, (text, lang) in docs.items()], "doc_id long, text string, lang string, source string")
    write("labels", [(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    write("benchmark", list(items.items()), "item_id string, text string")
    write("pages", [(i, url, None) for i, url in enumerate(URLS)], "page_id long, url string, html string")
    write("embeddings", [(i, [rng.gauss(0, 1) for _ in range(20)]) for i in range(60)] + [(99, None)], "vec_id long, embedding array<float>")
    return folder, {i: text for i, (text, _) in docs.items()}, items


def test_language_model_scores(spark, tables):
    folder, texts, _ = tables
    found = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    training = [text for i, text in texts.items() if not held_out(i, 10, 0)]
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        tokens, known, base = unigram_score(text, training)
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known) == (held_out(i, 10, 0), tokens, known)
        assert found[i].base_score == pytest.approx(base) and found[i].score <= 0


def test_url_verdicts(spark, tables):
    found = {r.page_id: tuple(r)[1:] for r in queries.url_verdicts(spark, tables[0]).collect()}
    assert found == dict(enumerate(URLS.values()))


def test_near_duplicates(spark, tables):
    folder, texts, _ = tables
    prints = {i: fingerprint(text) for i, text in texts.items()}
    smallest = components(prints, 3)
    found = {tuple(r) for r in queries.near_duplicates(spark, folder).collect()}
    assert found == {(i, f"{p:016x}", smallest[i]) for i, p in prints.items()}


def test_languages_and_quality(spark, tables):
    folder, texts, _ = tables
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    scores = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert languages.keys() == scores.keys() == texts.keys()
    for i, text in texts.items():
        assert languages[i].held_out == scores[i].held_out == held_out(i, 4, 2)
        assert (languages[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= languages[i].score <= 1 and scores[i].predicted == (scores[i].score >= 0.7)
    right = [languages[i].lang_pred == ("xx", "yy")[i % 2] for i in range(100) if held_out(i, 4, 2)]
    assert sum(right) == len(right)


def test_quality_verdicts(spark, tables):
    folder, texts, _ = tables
    found = {r.doc_id: r for r in queries.quality_verdicts(spark, folder).collect()}
    for i, text in texts.items():
        counts = word_statistics(text)
        assert tuple(found[i])[1:6] == counts
        assert found[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_benchmark_overlap(spark, tables):
    folder, texts, items = tables
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_overlap(spark, folder).collect()}
    for i, text in texts.items():
        words, hit, passages = benchmark_hits(text, items)
        assert found[i] == (words, hit, len(passages), hashlib.sha256(",".join(passages).encode()).hexdigest(), hit > 0)
    assert sum(row[4] for row in found.values()) >= 4


def test_texts_without_repeats(spark, tables):
    folder, texts, _ = tables
    found = {tuple(r) for r in queries.texts_without_repeats(spark, folder).collect()}
    want = without_earlier_windows(list(texts.items()), 20)
    assert found == {(i, n, removed, hashlib.sha256(kept.encode()).hexdigest()) for i, n, removed, kept in want}


def test_packed_pages_and_vectors(spark, tables):
    folder, texts, _ = tables
    assert queries.page_texts(spark, folder).where("text = '' AND n_chars = 0").count() == len(URLS)
    packed = [i for r in queries.packed_sequences(spark, folder).collect() for i in r.doc_ids]
    assert set(packed) == set(texts)
    vectors = queries.whitened_vectors(spark, folder)
    assert vectors.count() == 60 * 16 and dict(vectors.dtypes)["deviation"] == "bigint"
