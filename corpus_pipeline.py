"""Prepare a text corpus for training: filter, remove near duplicates and benchmark text, mix sources.

The folder given to :func:`run` holds documents, labels and benchmark as Parquet.
Every stage is a function of (spark, documents, folder); its result is written
and read again before the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.llm import decontamination, jaccard, mixing, quality, toxicity
from stallwise.llm.queries import table
from stallwise.llm.text import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble labelled toxic ones go."""
    return toxicity.civil_documents(docs, table(spark, sf_dir, "labels"), examples=table(spark, sf_dir, "documents"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"), examples=table(spark, sf_dir, "documents"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates stays."""
    return jaccard.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the folder after all stages."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
