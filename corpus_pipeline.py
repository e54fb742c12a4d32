"""From raw documents to token ids: the stages of corpus preparation in order.

Each stage takes the documents its predecessor kept, written as Parquet and
read again, and returns documents of the same columns; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plateau.llm.byte_bpe import encoded_documents
from plateau.llm.line_dedup import deduplicated_documents
from plateau.llm.mixing import mixed_documents
from plateau.llm.ngram_join import one_per_group
from plateau.llm.quality_rules import kept_documents
from plateau.session import stage_table

SOURCE_WEIGHTS = (3, 1, 2)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or come from a rejected host."""
    return kept_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return deduplicated_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its weight, some of them twice."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the ranks in the folder that TOKENIZER_DIR names."""
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of source tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
