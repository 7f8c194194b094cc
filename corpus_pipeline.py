"""Prepare a text corpus for language-model training: clean, deduplicate, mix and pack documents.

Each stage takes the documents that the one before kept and is stored before the next one starts.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runlens.llm.curriculum import in_file_order, mix_sources
from runlens.llm.exact_duplicates import drop_copies
from runlens.llm.near_duplicates import drop_near_duplicates
from runlens.llm.packing import pack_documents
from runlens.llm.toxicity import drop_toxic, learn_toxicity
from runlens.session import run_folder
from runlens.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar, fitted to the labels, does not find toxic."""
    return drop_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of all with equal text."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that similar texts connect."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the source weights ask for."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenized documents that fill sequences of equal length, which follow the training order."""
    return pack_documents(in_file_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored in the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
