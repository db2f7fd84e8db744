import random

from pyspark.sql import functions as F

from ledgerflow.llm.language import predicted_language, train_language_model

# Made-up languages: each builds words from syllables of its own and some common ones.
SYLLABLES = {"xx": ["ka", "to", "ri", "na", "shi"], "yy": ["ung", "sch", "ein", "ber", "na"], "zz": ["éa", "oux", "tion", "ri", "ment"]}


def texts(rng, n, words=12):
    for _ in range(n):
        lang = rng.choice(list(SYLLABLES))
        yield " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words)), lang


def predictions(spark, training, asked):
    docs = spark.createDataFrame(training, "text string, lang string")
    rows = spark.createDataFrame([(t,) for t in asked], "text string")
    found = rows.select("text", predicted_language(train_language_model(docs), F.col("text"), rows).alias("at"))
    return {r.text: (r["at"].lang_pred, r["at"].score) for r in found.collect()}


def test_unseen_texts_are_recognised(spark):
    rng = random.Random(6)
    asked = dict(texts(rng, 200))
    found = predictions(spark, [*texts(rng, 200), (None, "xx"), ("text", None), ("", "yy")], asked)
    assert sum(found[text][0] == lang for text, lang in asked.items()) >= 0.98 * len(asked)
    assert all(0 <= score <= 1 for _, score in found.values())


def test_texts_without_letters_and_long_texts(spark):
    rng = random.Random(7)
    long = " ".join(t for t, lang in texts(rng, 3000, 60) if lang == "yy")
    found = predictions(spark, list(texts(rng, 50)), [None, "", "12 %", "🙂", long, long.upper()])
    assert [found[t] for t in (None, "", "12 %", "🙂")] == [("und", 0.0)] * 4
    assert found[long][0] == found[long.upper()][0] == "yy"


def test_nothing_to_learn_from(spark):
    assert predictions(spark, [], ["some text"]) == {"some text": ("und", 0.0)}
