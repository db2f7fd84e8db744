"""Training-corpus pipeline: from raw documents to packed sequences.

Every stage reads what its predecessor has written, so a run survives lost
executors and repeats no work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import without_contaminated
from ledgerflow.llm.language import UNDETERMINED, predicted_language, train_language_model
from ledgerflow.llm.packing import pack, packable
from ledgerflow.llm.quality_rules import keep_good_documents
from ledgerflow.llm.simhash import keep_one_each
from ledgerflow.llm.tables import table
from ledgerflow.session import stored

MIN_LANGUAGE_SCORE = 0.5
# Ordinary texts stay above -3.5 here, letters in random order below -5.5.
MIN_LANGUAGE_FIT = -4.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, in no learned language, or whose best language is less likely than all others together."""
    found = predicted_language(train_language_model(docs), F.col("text"), docs)
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))
    likely = (F.col("found.score") >= MIN_LANGUAGE_SCORE) & (F.col("found.fit") >= MIN_LANGUAGE_FIT)
    kept = judged.filter((F.col("found.lang_pred") != UNDETERMINED) & likely)
    return kept.select(*[F.col("row")[name].alias(name) for name in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or are outliers of their language and source."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_one_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(packable(docs))


STAGES = [
    ("language", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result is the last stage's table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
