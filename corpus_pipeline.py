"""Cleans a document corpus and encodes it for training, in five stages.

Each stage takes the documents that the one before it kept, and all but the last return
documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskfeatures.llm import benchmark_leaks, exact_copies, near_copies, pieces, quality
from riskfeatures.llm.frames import read_table, remove_folder
from riskfeatures.llm.queries import piece_model
from riskfeatures.session import shared_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.keep_one_copy(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.keep_one_of_each_class(docs)


def untainted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as SentencePiece ids."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark leaks", untainted_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result as saved in the shared folder.

    Each stage's result is saved too, and removed once the next stage has been saved from it, so the
    shared folder never holds more than two copies of the corpus.
    """
    folder = f"{shared_dir(spark)}/riskfeatures/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
