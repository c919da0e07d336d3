"""Exact duplicates among documents, safe against texts that fill a large share of the rows.

Texts are equal when they are identical after lower-casing A to Z.  A Misra-Gries pass over
the digests finds every digest holding more than ``support`` of the rows; its list has at
most ``1 / support`` entries whatever the input.  Their winners are counted exactly and
broadcast, so rows of frequent texts are settled map-side.  Only the remaining digests,
whose groups are small by construction, are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.llm.frames import spare_name
from riskfeatures.session import shared_dir

SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with A to Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(lowered, 256)


def _winners(prints: DataFrame, support: float) -> DataFrame:
    """Exact winner and size of every digest that holds more than ``support`` of the rows."""
    frequent = prints.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    return prints.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )


def _prints(docs: DataFrame) -> DataFrame:
    shared_dir(docs.sparkSession)
    return docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")).checkpoint()


def exact_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the largest ``doc_id`` stays.  Rows repeating that id are all marked
    kept; null ids lose against any id, and win only among themselves.  An empty table
    gives an empty result.
    """
    prints = _prints(docs)
    settled = prints.join(F.broadcast(_winners(prints, support)), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rest = settled.where("group_size IS NULL").select(
        "text_sha256", "doc_id", F.max("doc_id").over(same_text).alias("keep_id"), F.count(F.lit(1)).over(same_text).alias("group_size")
    )
    return settled.where("group_size IS NOT NULL").select(rest.columns).unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_one_copy(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``docs`` with exactly one row of each text: the one with the largest ``doc_id``.

    Copies of frequent texts are removed before the shuffle.  Repeated rows and rows
    without an id count as copies too, so one row of each text always stays.
    """
    digest, keep, rank = (spare_name(docs, n) for n in ("text_sha256", "keep_id", "copy_rank"))
    winners = _winners(_prints(docs), support).select(F.col("text_sha256").alias(digest), F.struct("keep_id").alias(keep))
    left = docs.withColumn(digest, text_digest(F.col("text"))).join(F.broadcast(winners), digest, "left")
    left = left.where(F.col(keep).isNull() | F.col("doc_id").eqNullSafe(F.col(keep)["keep_id"]))
    newest = Window.partitionBy(digest).orderBy(F.desc_nulls_last("doc_id"))
    return left.withColumn(rank, F.row_number().over(newest)).where(F.col(rank) == 1).select(docs.columns)
