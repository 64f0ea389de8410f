"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalwise.llm import bpe, mixing, simhash, suffixes, toxicity
from pedalwise.llm.storage import materialize, read_documents, temporary_steps
from pedalwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic. It learns from the
    stored ``documents`` and ``labels`` tables."""
    model = toxicity.train(read_documents(spark, source_dir), read_table(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones already hold."""
    return suffixes.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids and decoded text of every document."""
    return bpe.tokenize(docs, bpe.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Once a stage is written, its
    intermediate tables and the documents that it read are deleted."""
    docs, read = read_documents(spark, source_dir), []
    for name, stage in STAGES:
        with temporary_steps(spark) as steps:
            docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
            written = steps.pop()
            steps += read
        read = [written]
    return docs
