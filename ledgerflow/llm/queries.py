"""Each operator applied to its whole table; every function takes (spark, folder) and returns one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import contamination
from ledgerflow.llm.html_text import extracted_text, learn_tag_costs
from ledgerflow.llm.language import predicted_language, train_language_model
from ledgerflow.llm.ngram_model import text_scores, train_ngram_model
from ledgerflow.llm.packing import pack, packable
from ledgerflow.llm.quality_model import quality_score, train_quality_model
from ledgerflow.llm.quality_rules import judged_documents
from ledgerflow.llm.repeats import without_repeats
from ledgerflow.llm.simhash import duplicate_classes
from ledgerflow.llm.tables import in_fold, table
from ledgerflow.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls
from ledgerflow.llm.whitening import whitened_embeddings

URL_RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]
GOOD_SCORE = 0.7


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack(packable(table(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = table(spark, folder, "pages")
    text = extracted_text(F.col("html"), learn_tag_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text under a model of nine tenths of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    model = train_ngram_model(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_scores(model, F.col("text")).alias("at"))
    return scored.select(
        "doc_id", "held_out", "at.n_tokens", "at.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "at.base_score", "at.score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the longest fitting rule for every page."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and duplicate component of every document."""
    classes = duplicate_classes(table(spark, folder, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text"), docs).alias("at"))
    return found.select("doc_id", "held_out", "at.lang_pred", "at.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learned from labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_quality_model(docs, table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text"), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judged_documents(table(spark, folder, "documents")).select(*columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and a digest of the items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage, and a digest of the others."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding; a deviation beyond 64 bits is NULL."""
    found = whitened_embeddings(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
