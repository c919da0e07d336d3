"""Similarity join of documents on the Jaccard similarity of their five-word shingles.

Candidates come from a MinHash LSH forest.  Each tree is a trie over its own sequence of minhashes.  The
tries are never built: in sorted order the texts below any node stand next to each other, and neighbours
share the longest prefixes.  One sort over all trees therefore gives every text its nearest neighbours, with the
length of the prefix they share.  Prefixes are then shortened from full depth until the wanted share of
links is found, judged both by chance at the threshold and by what the trees found in these texts.

Neighbours whose later minhashes disagree have met by chance and are not linked, so unrelated texts are
not chained together.  What is connected is compared exactly.

Work stays in proportion to the input where texts are copies: documents with the same set of
shingles are one class with a weight, and links inside a large group are counted block by
block with matrix products, never written out as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.llm.frames import row_slices, without_ids
from riskfeatures.llm.shingles import mix, shingle_sets, word_hashes
from riskfeatures.operators.components import connected_components
from riskfeatures.session import shared_dir

THRESHOLD, TREES, DEPTH, RECALL = 0.8, 16, 12, 0.995
SHORTEST = 3  # prefixes are not shortened further
BATCH_WORDS = 1 << 19  # words hashed at a time
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 21  # mean size of the blocks that large groups are compared in
SALTS = 32  # tasks that the texts of one group are spread over to learn its number of blocks


def matched_depth(threshold: float = THRESHOLD, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest shared prefix to ask for so that pairs at the threshold are still found.

    A pair of similarity s shares k minhashes of a tree with probability s**k.
    """
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


class _Forest:
    """Minhash functions of all trees, with scratch memory that is reused from text to text."""

    WIDTH = 256  # shingles hashed at a time

    def __init__(self, trees: int, depth: int):
        seeds = mix(np.arange(1, trees * depth + 1, dtype=np.uint64))
        self.shape = trees, depth
        self.factors = ((seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1))[:, None]
        self.masks = seeds.astype(np.uint32)[:, None]
        self.scratch = np.empty((trees * depth, self.WIDTH), np.uint32)

    def signatures(self, shingles: np.ndarray) -> list[bytes]:
        """One string per tree with a byte for each of its minhashes."""
        narrow = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(len(self.masks), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(narrow), self.WIDTH):
            part = narrow[None, at : at + self.WIDTH]
            hashed = self.scratch[:, : part.shape[1]]
            np.bitwise_xor(part, self.masks, out=hashed)
            np.multiply(hashed, self.factors, out=hashed)
            np.minimum(low, hashed.min(axis=1), out=low)
        short = (mix(low.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).reshape(self.shape)
        return [tree.tobytes() for tree in short]


def _digest(shingles: bytes) -> bytes:
    """Names a set of shingles."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at most ``BATCH_WORDS`` words, or of one longer text."""
    for batch in batches:
        for rows in row_slices(batch["words"].str.len(), BATCH_WORDS):
            yield batch.iloc[rows]


def _sketches(docs: DataFrame, trees: int, depth: int) -> DataFrame:
    """Per document: a digest of its shingle set, its size and a signature per tree (none for texts without words)."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = _Forest(trees, depth)
        for batch in _bounded(batches):
            sets = shingle_sets(batch["words"])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array,
                "set_id": [_digest(s.tobytes()) for s in sets],
                "size": [len(s) for s in sets],
                "signatures": [forest.signatures(s) if len(s) else [] for s in sets],
            })

    named = docs.where("doc_id IS NOT NULL").select("doc_id", word_hashes(F.col("text")).alias("words"))
    return named.mapInPandas(sketch, "doc_id long, set_id binary, size long, signatures array<binary>")


def _neighbours(sets: DataFrame, depth: int) -> DataFrame:
    """Texts next to each other in a sorted tree: ``u, v, tree, shared``, the last being their common prefix.

    Only neighbours that also agree on at least half of the minhashes after the first difference are returned.
    The order includes the id, so even a group of copies that fills a tree is cut into even ranges.
    """
    spark = sets.sparkSession
    rows = sets.select("rep", F.posexplode("signatures").alias("tree", "signature"))
    order = ("tree", "signature", "rep")
    ranges = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rep, tree = batch.column("rep").to_numpy(), batch.column("tree").to_numpy()
            text = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, depth)
            if last is not None:
                rep, tree, text = (np.concatenate(pair) for pair in zip(last, (rep, tree, text), strict=True))
            last = rep[-1:], tree[-1:], text[-1:]
            same = text[1:] == text[:-1]
            shared = np.logical_and.accumulate(same, axis=1).sum(axis=1)
            alike = 2 * (same.sum(axis=1) - shared) >= depth - shared - 1
            found = np.flatnonzero(alike & (shared >= SHORTEST) & (tree[1:] == tree[:-1]))
            yield pa.RecordBatch.from_pydict({"u": rep[found], "v": rep[found + 1], "tree": tree[found], "shared": shared[found].astype(np.int32)})

    return ranges.mapInArrow(compare, "u long, v long, tree int, shared int")


def _recall_by_depth(neighbours: DataFrame) -> dict[int, float]:
    """Estimated share of the texts with a similar one that some tree finds, per length of the prefix asked for.

    Texts found by a single tree and by just two tell how many no tree has found (Chao's estimate).
    """
    ends = neighbours.select(F.explode(F.array("u", "v")).alias("node"), "tree", "shared").groupBy("node", "tree").agg(F.max("shared").alias("shared"))
    depths = ends.select("node", F.explode(F.sequence(F.lit(SHORTEST), "shared")).alias("depth")).groupBy("node", "depth").agg(F.count(F.lit(1)).alias("trees"))
    seen = depths.groupBy("depth").agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("trees") == 1).alias("once"), F.count_if(F.col("trees") == 2).alias("twice"))
    return {r["depth"]: r["all"] / (r["all"] + r["once"] * (r["once"] - 1) / (2 * (r["twice"] + 1))) for r in seen.collect()}


def _compare(threshold: float):
    """Exact links between the blocks of one comparison, as a count and one representative link per text."""

    part, whole = Fraction(str(threshold)).as_integer_ratio()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes, weight = np.array([len(s) for s in sets]), group["members"].to_numpy(np.float64)
        if group["left_block"].iloc[0] == group["right_block"].iloc[0]:
            left = right = np.arange(len(sets))
        else:
            on_left = (group["block"] == group["left_block"]).to_numpy()
            left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = seen[column] > 1  # a shingle of one text alone adds to no intersection
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
            a, b = np.searchsorted(column, (at, at + 2048))
            present = np.zeros((len(sets), 2048), np.float32)
            present[row[a:b], column[a:b] - at] = 1
            common += present[left] @ present[right].T
        # In whole numbers, so that a pair exactly at the threshold counts whatever its size.
        linked = common.astype(np.int64) * (part + whole) >= part * (sizes[left][:, None] + sizes[right][None, :])
        if left is right:
            np.fill_diagonal(linked, False)

        links, low = np.zeros(len(sets)), group["rep"].to_numpy().copy()
        links[left] += linked @ weight[right]
        if left is not right:
            links[right] += weight[left] @ linked
        top = np.iinfo(np.int64).max
        while len(left) and len(right):  # spread the smallest id over everything that is linked here
            before = low.copy()
            low[left] = np.minimum(low[left], np.where(linked, low[right][None, :], top).min(axis=1))
            low[right] = np.minimum(low[right], np.where(linked, low[left][:, None], top).min(axis=0))
            if (low == before).all():
                break
        return pd.DataFrame({"set_id": group["set_id"], "rep": group["rep"], "links": links.astype(np.int64), "low": low})

    return compare


def _same_document(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges ``u, v`` from each ``doc_id`` that several different texts share to what stands for each of them."""
    texts = sketches.groupBy("doc_id").agg(F.min(F.xxhash64("set_id")).alias("low"), F.max(F.xxhash64("set_id")).alias("high"))
    repeated = sketches.select("doc_id", "set_id").join(texts.where("low != high"), "doc_id", "left_semi").distinct()
    return repeated.join(sets.select("set_id", "rep"), "set_id").select(F.col("doc_id").alias("u"), F.col("rep").alias("v"))


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    ``links`` counts the other documents whose similarity is at least ``threshold``, copies
    included; a class is everything connected by such links, named by its smallest
    ``doc_id``.  Texts without words equal each other and nothing else.  Null texts are empty.
    Rows without a ``doc_id`` cannot be named in a class and are left out.  Rows sharing one are
    one document with several texts: its class joins what is similar to any of them, and each
    row counts the links of its own text.
    """
    shared_dir(docs.sparkSession)
    sketches = _sketches(docs, trees, DEPTH).checkpoint()
    sets = sketches.groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("members"), F.first("size").alias("size"), F.first("signatures").alias("signatures")
    )
    neighbours = _neighbours(sets, DEPTH).checkpoint()
    estimate, depth = _recall_by_depth(neighbours), matched_depth(threshold, trees, recall=recall)
    while depth > SHORTEST and estimate.get(depth, 1.0) < recall:
        depth -= 1
    groups = connected_components(neighbours.where(F.col("shared") >= depth).select("u", "v")).select(
        F.col("node").alias("rep"), F.col("component").alias("pool"), F.pmod(F.xxhash64("node"), F.lit(SALTS)).alias("salt")
    )
    candidates = groups.join(sets.select("set_id", "rep", "members", "size"), "rep").checkpoint()
    pools = candidates.groupBy("pool").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = candidates.join(pools, ["pool", "salt"]).select(
        "set_id", "rep", "pool", "members", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block")
    )

    def to_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _bounded(batches):
            rows = batch.drop(columns="words").assign(shingles=[s.tobytes() for s in shingle_sets(batch["words"])])
            yield rows[[_digest(s) == wanted for s, wanted in zip(rows["shingles"], rows["set_id"], strict=True)]]

    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(placed, "rep").select(
        "set_id", "rep", "pool", "members", "blocks", "block", word_hashes(F.col("text")).alias("words")
    ).mapInPandas(to_shingles, "set_id binary, rep long, pool long, members long, blocks int, block int, shingles binary")
    pairs = texts.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "pool", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"),
        "block", "set_id", "rep", "members", "shingles",
    )
    found = pairs.groupBy("pool", "left_block", "right_block").applyInPandas(
        _compare(threshold), "set_id binary, rep long, links long, low long"
    ).checkpoint()
    edges = found.select(F.col("rep").alias("u"), F.col("low").alias("v")).unionByName(_same_document(sketches, sets))
    classes = connected_components(edges).withColumnRenamed("node", "rep")
    linked = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = sets.select("set_id", "rep", "members").join(classes, "rep", "left").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links")
    )
    return sketches.select("doc_id", "set_id").join(joined, "set_id").select("doc_id", "class_id", "links")


def keep_one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each class of near copies; rows without an id stay."""
    return without_ids(docs, near_copies(docs, threshold).where("doc_id != class_id"))
