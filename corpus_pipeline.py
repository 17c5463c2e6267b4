"""Prepare a document table for training a language model.

Each stage takes ``(spark, docs, base_dir)`` and returns a table that is
written before the next one reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.packing import pack_documents, word_tokenizer_path
from academetrics.llm.quality import keep_good_texts
from academetrics.llm.repeats import shorten_texts
from academetrics.llm.simhash import keep_one_of_each_group
from academetrics.llm.toxicity import keep_civil_texts
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good_texts(docs, read_table(spark, base_dir, "labels"))


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier accepts."""
    return keep_civil_texts(docs, read_table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle_words=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that appeared earlier; ``n_chars`` follows the text."""
    shorter = shorten_texts(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else shorter


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("toxicity", drop_toxic_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages in order to ``documents``, each on the written result of the one before."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
