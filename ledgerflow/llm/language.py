"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside the scan tasks and sums the
counts in Spark.  The model is one log-probability matrix of ``BUCKETS`` rows
and one column per language, so its size does not depend on the corpus; it is
broadcast and scored in numpy over whole texts.

Texts that are NULL or hold no letter are ``und`` with score 0.  Rows with a
NULL text or language teach nothing; with no labelled row at all every text
is ``und``.  Equal scores go to the language first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
SMOOTHING = 0.1
PIECE_CHARS = 1 << 20
_MIX = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's 2- and 3-letter n-grams, in pieces that bound memory.

    Letters are lower-cased; every run of other characters is one space.
    """
    for start in range(0, len(text), PIECE_CHARS):
        codes = np.frombuffer(text[start : start + PIECE_CHARS].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
        codes = np.where(letter, codes, np.uint32(32))
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes = np.concatenate((np.array([32], dtype=np.uint32), codes[keep]))
        if len(codes) < 2:
            continue
        pairs = codes[:-1] * _MIX[0] + codes[1:] * _MIX[1]
        yield pairs >> 17
        yield ((pairs[:-1] ^ (pairs[:-1] >> 15)) * _MIX[1] + codes[2:] * _MIX[2]) >> 17


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task: n-gram counts by bucket, and its documents at bucket -1."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            own = counts.setdefault(lang.as_py(), np.zeros(BUCKETS + 1, dtype=np.int64))
            own[BUCKETS] += 1
            for buckets in ngram_buckets(text.as_py()):
                if len(buckets) * 8 > BUCKETS:
                    own[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                else:
                    np.add.at(own, buckets, 1)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(np.where(used == BUCKETS, -1, used)), pa.array(own[used])],
            names=["lang", "bucket", "n"],
        )


class LanguageModel:
    """Languages, their log priors and the log-probability matrix (bucket, language)."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        self.log_prior = np.log(documents / max(documents.sum(), 1)) if languages else documents
        self.log_prob = np.log((counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * BUCKETS)) if languages else counts
        # Mean log-probability of an n-gram of each language's own texts.
        self.usual = (np.exp(self.log_prob) * self.log_prob).sum(axis=0)

    def predict(self, text: str | None) -> tuple[str, float, float | None]:
        """Language, its probability among the learned ones, and how far the text's n-grams are as likely as usual in it.

        The last is 0 for ordinary text and far below for text in no learned language.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        total, size = self.log_prior.copy(), 0
        for buckets in ngram_buckets(text):
            total += self.log_prob[buckets].sum(axis=0)
            size += len(buckets)
        best = int(total.argmax())
        fit = (total[best] - self.log_prior[best]) / size - self.usual[best]
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(fit)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on every row of ``docs`` that has a text and a language."""
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rows = (
        labelled.mapInArrow(_count_batches, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    documents = np.zeros(len(languages))
    for column, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        grams = own[own["bucket"] >= 0]
        counts[grams["bucket"].to_numpy(), column] = grams["n"]
        documents[column] = own.loc[own["bucket"] < 0, "n"].sum()
    return LanguageModel(languages, counts, documents)


def predicted_language(model: LanguageModel, text: Column, docs: DataFrame) -> Column:
    """Struct column (lang_pred, score, fit) for a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, fit double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "fit"])

    return predict(text)
