"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeatures.llm import benchmark_leaks as leaks
from riskfeatures.llm import chat, exact_copies, languages, near_copies, personal_data, pieces, quality, shards, token_counts, warc, whitening
from riskfeatures.llm.frames import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text read back from them."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), piece_model())


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for every context limit."""
    tokens = token_counts.token_counter(spark)(F.col("text"))
    return token_counts.context_limits(token_counts.length_histogram(read_table(spark, data_dir, "documents"), tokens))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation as training text, described by digests of what reads back from it."""
    chats = chat.format_conversations(chat.linear_replies(conversations))
    turns, learnt = chat.read_turns(F.col("formatted")), chat.masked_text(F.col("formatted"), F.col("loss_spans"))
    rows = chats.select("tree_id", "formatted", turns.alias("turns"), learnt.alias("learnt"))
    spelled = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spelled, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of all that have its text."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and where."""
    return leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with 24 shards of nearly equal size."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    return languages.identify_languages(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest components; a deviation too large for a long is null."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
