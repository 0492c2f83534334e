"""From raw documents to packed training sequences, in four stages.

``STAGES`` lists each stage's name and function of (spark, docs, tables_dir).
Every stage but the last returns the columns of ``documents``; ``run`` writes
each result to the shared workspace and reads it back for the next stage, so
a lost executor never repeats a finished one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripcast.llm.batches import store
from tripcast.llm.languages import keep_known_languages
from tripcast.llm.packing import pack_documents
from tripcast.llm.secrets import mask_secrets
from tripcast.llm.simhash import drop_near_duplicates


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Label each document's language; documents without any go."""
    return keep_known_languages(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 4-word shingles, at most 4 bits apart."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; every document stays."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the tokenised documents out in sequences of 4096 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            docs = store(docs)
    return docs
