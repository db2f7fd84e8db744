import random

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import quality_model
from ledgerflow.llm.quality_model import quality_score, train_quality_model


def made_up_documents(n, rng):
    """Good texts talk of the sea, bad ones shout about offers; both share common words."""
    common, good, bad = ["the", "and", "of", "a", "to"], ["tide", "harbour", "boat", "sail", "wind"], ["OFFER", "click", "$$$", "winner", "free"]
    for i in range(n):
        label = rng.randrange(2)
        own = good if label else bad
        yield i, " ".join(rng.choice(common + own) for _ in range(rng.randrange(20, 80))), label


def test_held_out_accuracy(spark):
    rows = list(made_up_documents(600, random.Random(8)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (0, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 2] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    found = docs.select("doc_id", "text", quality_score(model, F.col("text"), docs).alias("score")).collect()
    scores = {r.doc_id: r.score for r in found if r.text}
    held_out = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 2 == 0 and i]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 602


def test_the_word_vectors_decide(spark, monkeypatch):
    rows = list(made_up_documents(400, random.Random(9)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    # Document 1 has two different labels, so it teaches nothing.
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 2] + [(1, 1 - rows[1][2])], "doc_id long, quality int")
    monkeypatch.setattr(quality_model, "word_vectors", lambda docs: np.zeros((quality_model.BUCKETS, quality_model.DIMENSIONS), dtype=np.float32))
    model = train_quality_model(docs, labels)
    scores = [r.score for r in docs.select(quality_score(model, F.col("text"), docs).alias("score")).collect()]
    assert max(scores) - min(scores) < 1e-6


def test_without_labels_every_score_is_even(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in docs.select(quality_score(model, F.col("text"), docs).alias("score")).collect()] == [0.5, 0.5]
