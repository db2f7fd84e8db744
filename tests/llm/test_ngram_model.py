import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.llm.elias_fano import EliasFano
from ledgerflow.llm.ngram_model import hashed_texts, text_scores, train_ngram_model
from plain import ODD_TEXTS, unigram_score


@given(st.lists(st.integers(0, 2**40)), st.integers(0, 3))
def test_coded_sequences_read_back(values, repeats):
    values = np.array(sorted(values * (repeats + 1)), dtype=np.uint64)
    coded = EliasFano.encode(values)
    if len(values):
        assert (coded.get(np.arange(len(values))) == values).all()


def scores(spark, training, texts):
    model = train_ngram_model(spark.createDataFrame([(t,) for t in training], "text string").repartition(3))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return model, {r.id: r["at"] for r in rows.select("id", text_scores(model, F.col("text")).alias("at")).collect()}


def test_single_word_scores_equal_the_plain_version(spark):
    model, found = scores(spark, ODD_TEXTS, [*ODD_TEXTS, "never seen words"])
    for i, text in enumerate([*ODD_TEXTS, "never seen words"]):
        tokens, known, base = unigram_score(text, ODD_TEXTS)
        assert (found[i].n_tokens, found[i].n_known) == (tokens, known)
        assert found[i].base_score == pytest.approx(base)
    assert model.tokens == sum(unigram_score(t, [])[0] for t in ODD_TEXTS)


def test_what_can_follow_sums_to_one(spark):
    """The end, every known word and one unknown word share all probability after any context."""
    training = ["a b a b c", "a b", "b a c", "a a b", "a b c", None, "c"] * 2
    model = train_ngram_model(spark.createDataFrame([(t,) for t in training], "text string"))
    for context in ["a", "b a", "a b", "c", "unknown"]:
        follows = [f"{context} {word}" for word in ["a", "b", "c", "unknown"]]
        hashes, starts = next(hashed_texts(iter(follows)))
        probability = model.probabilities(hashes, starts)[2]
        at = starts + len(context.split())
        assert probability[at].sum() + probability_of_end(model, context) == pytest.approx(1, abs=2e-3)


def probability_of_end(model, text):
    return model.probabilities(*next(hashed_texts(iter([text]))))[2][-1]


def test_context_helps(spark):
    training = [f"the {x} sat on the mat with a {x}" for x in ("cat", "dog", "cow")] * 20
    _, found = scores(spark, training, ["the cat sat on the mat", "mat the on sat cat the"])
    assert found[0].score > found[0].base_score
    assert found[0].score > found[1].score


def test_no_training_text(spark):
    _, found = scores(spark, [], ["a b", None])
    assert (found[0].n_tokens, found[0].n_known, found[1].n_tokens) == (3, 0, 1)
    assert math.isfinite(found[0].score)


def test_ngrams_seen_once_count(spark):
    model, _ = scores(spark, ["red fox runs", "blue dog sleeps"], [])
    assert [level.rows for level in model.levels] == [7, 6, 4]
    _, single, whole = model.probabilities(*next(hashed_texts(iter(["red fox runs"]))))
    pair = 0.25 + 0.75 * single[1:]
    assert whole[1] == pytest.approx(pair[0], rel=1e-3)
    assert whole[2:] == pytest.approx(0.25 + 0.75 * pair[1:], rel=1e-3)
