"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the one before
kept.  All but the last return the columns of ``documents``.  ``run`` writes every
stage's result to the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawstar.llm import long_passages, mixing, packing, quality, simhash
from pawstar.session import materialize

PASSAGE_WORDS = 50  # repeated passages of more words are removed


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` after a change of ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; NULL and empty texts do."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages out that other documents, or other places, hold as well."""
    return with_lengths(long_passages.remove_long_passages(docs, PASSAGE_WORDS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights; one
    document of a source may be taken in part."""
    return with_lengths(mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and cut them into sequences of power-of-two lengths."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
