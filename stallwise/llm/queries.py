"""The text operators applied to a folder of tables, one function per query.

The folder holds documents, labels, pages, benchmark and conversations as
Parquet. Each query reads its whole table. A fold of the labelled documents is
kept back from learning, so the scores of its rows show accuracy on unseen text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm import decontamination, jaccard, language, mixing, pages, phrases, quality, rules, toxicity, urls
from stallwise.llm.text import held_out

LABEL_FOLDS, LABEL_FOLD = 4, 2
TEXT_FOLDS, TEXT_FOLD = 5, 1
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each document is of good quality."""
    labels = table(spark, folder, "labels").filter(~held_out("doc_id", LABEL_FOLDS, LABEL_FOLD))
    scored = quality.quality_scores(table(spark, folder, "documents"), labels, keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", LABEL_FOLDS, LABEL_FOLD).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted and the nearest labelled examples of each document."""
    labels = table(spark, folder, "labels").filter(~held_out("doc_id", LABEL_FOLDS, LABEL_FOLD))
    scored = toxicity.toxicity_scores(table(spark, folder, "documents"), labels, keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", LABEL_FOLDS, LABEL_FOLD).alias("held_out"), "score", "predicted",
                         "evidence")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_shingles, component_id: the group of near duplicates each document belongs to."""
    return jaccard.near_duplicate_groups(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, host, path, rule, verdict: whether to keep each page's URL."""
    addresses = table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(addresses, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in random order, repeated or left out so that large sources weigh less."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, item_id, common: the documents that hold a benchmark item, word for word or reworded."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, text, n_chars: the article of every page."""
    return pages.extract_text(table(spark, folder, "pages"), keep=["page_id", "url"])


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score: how likely each document's wording is,
    learned from all documents but those of one fold."""
    held = held_out("doc_id", TEXT_FOLDS, TEXT_FOLD)
    documents = table(spark, folder, "documents").select("doc_id", "text", (~held).alias("learn"))
    return language.language_scores(documents, "learn").select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, measures of the text, base_failed, kept: which documents pass the quality rules."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    measured = rules.judge_texts(documents).select(
        "doc_id", rules.n_words(text).alias("n_words"), rules.word_chars(text).alias("word_chars"),
        rules.n_symbols(text).alias("n_symbols"), rules.n_dup_lines(text).alias("n_dup_lines"),
        rules.n_repeat_words(text).alias("n_repeat_words"), F.col("rejected_by").isNull().alias("passed"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return measured.withColumn("base_failed", failed).withColumn("kept", F.col("passed") & ~failed).drop("passed")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the firmest phrases of every language."""
    return phrases.collocations(table(spark, folder, "documents"))
