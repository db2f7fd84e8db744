import random

import pytest

from corpus_pipeline import STAGES, run

SYLLABLES = {"xx": "ka to ri na shi mo".split(), "yy": "ung sch ein ber lich".split()}


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents in two languages with copies, benchmark passages, symbols, empty texts and odd columns."""
    rng = random.Random(12)
    prose = lambda lang, n=150: " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 5))) for _ in range(n))
    texts = [(prose("xx" if i % 2 else "yy"), "xx" if i % 2 else "yy") for i in range(200)]
    passage = prose("xx", 30)
    rows = [(i, text, lang, f"s{i % 7}", "extra") for i, (text, lang) in enumerate(texts)]
    rows += [(200 + i, *texts[0], "s1", None) for i in range(20)]
    rows += [(300, f"{texts[1][0]} {passage}", "xx", "s2", None), (301, None, None, None, None), (302, "", "xx", "s3", None), (303, "123 456", "xx", "s3", None)]
    # Letters in no language's order: long enough for the other rules, but not text.
    rows += [(400 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(120)), "xx", "s1", None) for i in range(3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, `key` string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_clean_documents_stay_once_and_others_go(spark, folder):
    packed = {i for row in run(spark, folder).collect() for i in row.doc_ids}
    assert packed == set(range(200))


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        found = stage(spark, docs.limit(0), folder)
        assert found.count() == 0, name
        assert name == STAGES[-1][0] or found.columns == docs.columns
