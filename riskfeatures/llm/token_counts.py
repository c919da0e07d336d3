"""Exact token totals of a corpus for every possible context limit.

Documents are reduced to a histogram of their encoded lengths.  Running sums over it from
either end then answer, for any limit, how many documents fit, how many tokens they hold and how
many remain when longer ones are truncated.
"""

from __future__ import annotations

import base64
import os
import re

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeatures.session import shared_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
# Splits text before byte pairs are merged; belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitting pattern goes back over every white-space character of a run, so long runs are taken out first.
_LONG_BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{500,}")
BLOCK = 1024  # neighbouring lengths summed together


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a whole text.

    White space before a word is one piece without its last character, which belongs to what follows; at the
    end of the text it is one piece altogether.
    """
    total = done = 0
    for run in _LONG_BLANKS.finditer(text):
        start, end = run.span()
        end -= end < len(text)
        total += len(encoding.encode_ordinary(text[done:start])) + blank_tokens(encoding, text[start:end])
        done = end
    return total + len(encoding.encode_ordinary(text[done:]))


def blank_tokens(encoding: tiktoken.Encoding, blanks: str) -> int:
    """Tokens of one piece of white space."""
    return len(encoding._encode_single_piece(blanks))


def token_counter(spark: SparkSession, vocabulary: str | None = None):
    """Column function giving a text's number of tokens; null texts have none.

    ``vocabulary`` is a file of base64 byte strings with their ranks, by default the one in the
    folder that ``TOKENIZER_DIR`` names.  It is read once, here, and sent to the executors.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    built = {}

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not built:
            pairs = (line.split() for line in ranks.value.splitlines())
            built[0] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(k): int(v) for k, v in pairs}, special_tokens={})
        return pd.Series([count_tokens(built[0], t) if t else 0 for t in texts], dtype="int64")

    return count


def length_histogram(docs: DataFrame, tokens: Column) -> DataFrame:
    """``tokens, documents``: how many documents encode to each length."""
    return docs.select(tokens.alias("tokens")).groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, taken as a context limit.

    ``fitting_documents`` and ``fitting_tokens`` count documents up to that length,
    ``longer_documents`` and ``longer_tokens`` the rest, ``truncated_tokens`` what is left of all
    documents when each is cut at the limit, and ``quantile`` the share of documents that fit.
    Between two listed lengths the counts of the lower one hold.  An empty corpus gives no rows.
    The histogram is saved first, as it is read twice and texts should be encoded once.
    """
    shared_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()
    sized = histogram.select("tokens", "documents", (F.col("tokens") * F.col("documents")).alias("mass"), F.floor(F.col("tokens") / BLOCK).alias("block"))
    blocks = sized.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("mass").alias("block_mass"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(  # a row per 1,024 lengths, so one task holds them all
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("documents_beyond"),
        F.coalesce(F.sum("block_mass").over(later), F.lit(0)).alias("mass_beyond"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_mass").over(everything).alias("all_mass"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.withColumns({
        "within": F.coalesce(F.sum("documents").over(longer), F.lit(0)),
        "mass_within": F.coalesce(F.sum("mass").over(longer), F.lit(0)),
    }).join(blocks, "block").withColumns({
        "longer_documents": F.col("within") + F.col("documents_beyond"),
        "longer_tokens": F.col("mass_within") + F.col("mass_beyond"),
    })
    fitting, fitting_tokens = F.col("all_documents") - F.col("longer_documents"), F.col("all_mass") - F.col("longer_tokens")
    return sums.select(
        F.col("tokens").alias("context_limit"), "documents",
        fitting.alias("fitting_documents"), fitting_tokens.alias("fitting_tokens"), "longer_documents", "longer_tokens",
        (fitting_tokens + F.col("tokens") * F.col("longer_documents")).alias("truncated_tokens"),
        (fitting / F.col("all_documents")).alias("quantile"),
    )


def at_limit(limits: DataFrame, context_limit: int) -> DataFrame:
    """The row of :func:`context_limits` for any limit, also one that no document has as its length.

    One row, or none for an empty corpus.
    """
    limit = F.lit(context_limit)
    below = limits.where(F.col("context_limit") <= limit).orderBy(F.desc("context_limit")).limit(1)
    exact = F.when(F.col("context_limit") == limit, F.col("documents")).otherwise(0)
    found = below.withColumn("truncated_tokens", F.col("fitting_tokens") + limit * F.col("longer_documents")).withColumn("documents", exact)
    # Below the shortest document nothing fits, and every document is cut.
    shortest = limits.orderBy("context_limit").limit(1).where(F.col("context_limit") > limit).select(
        "context_limit", F.lit(0).alias("documents"), F.lit(0).alias("fitting_documents"), F.lit(0).alias("fitting_tokens"),
        (F.col("fitting_documents") + F.col("longer_documents")).alias("longer_documents"),
        (F.col("fitting_tokens") + F.col("longer_tokens")).alias("longer_tokens"),
        (limit * (F.col("fitting_documents") + F.col("longer_documents"))).alias("truncated_tokens"), F.lit(0.0).alias("quantile"),
    )
    return found.unionByName(shortest).withColumn("context_limit", limit.cast("long"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest context limit that at least ``share`` of the documents fit."""
    return limits.where(F.col("quantile") >= share).agg(F.min("context_limit").alias("context_limit"))
