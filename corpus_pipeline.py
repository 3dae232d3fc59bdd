"""Turning raw documents into packed training sequences, stage by stage.

Every stage takes the session, the documents its predecessor kept and the data folder.
``run`` stores each stage's result, so a failure costs one stage and its result can be
looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import language_id, near_duplicates, packing, quality, queries, repeated_text
from salesmart.llm.frames import read_table
from salesmart.llm.tokens import tokenizer_file
from salesmart.sources.storage import new_job_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menus, symbols and boilerplate, and the documents that are mostly such."""
    return quality.clean_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in no language that the labelled documents teach."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that an earlier document has."""
    return repeated_text.drop_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, tokenizer_file(queries.VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("language", language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
