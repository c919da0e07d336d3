"""Document quality scores from histogram gradient-boosted trees over text statistics.

Each text becomes a handful of numbers that do not depend on its language: word lengths,
repetition, symbols, case and line structure.  Trees are fitted on a bounded sample of
labelled documents and kept as flat arrays, so a batch of documents walks down all trees at once
in numpy.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # labelled documents a model is fitted on, chosen by a hash of their id
ACCEPT = 0.7  # documents scoring lower are rejected
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 64, 0.2, 1.0
STATISTICS = 14


def text_statistics(text: str | None) -> list[float]:
    """Language-independent measures of a whole text; all zero for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * STATISTICS
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    count, size = len(words), len(codes)
    upper = np.count_nonzero((codes >= 65) & (codes <= 90))
    digits = np.count_nonzero((codes >= 48) & (codes <= 57))
    letters = np.count_nonzero((codes >= 97) & (codes <= 122)) + upper + np.count_nonzero(codes >= 192)
    blanks = np.count_nonzero(codes <= 32)
    often = Counter(words)
    lines = text.split("\n")
    return [
        np.log1p(count),
        (size - blanks) / count,
        len(often) / count,
        often.most_common(1)[0][1] / count,
        sum(map(str.__eq__, words, words[1:])) / count,
        len(set(zip(words, words[1:], strict=False))) / count,
        letters / size,
        digits / size,
        upper / max(letters, 1),
        (size - letters - digits - blanks) / size,
        sum(1 for w in words if len(w) == 1) / count,
        sum(n for w, n in often.items() if w[-1] in ".!?") / count,
        1 - len(set(lines)) / len(lines),
        np.log1p(count / len(lines)),
    ]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], np.float64).reshape(-1, STATISTICS)


@dataclass
class BoostedTrees:
    """Complete binary trees in arrays: the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # larger values go right; infinite where a node does not split
    value: np.ndarray  # tree x leaf
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            values = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        margin = self.start + self.value[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boost trees on the logistic loss, choosing every split from gradient histograms.

    Without rows of both labels nothing can be told apart, and every score is the label seen, or
    1 where there is none: no text is rejected without evidence.
    """
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, threshold, value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    if len(set(labels.tolist())) < 2:
        return BoostedTrees(feature, threshold, value, 40.0 if labels.sum() == len(labels) else -40.0)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(rows.shape[1])], axis=1)
    start = float(np.log(labels.mean() / (1 - labels.mean())))
    margin, columns = np.full(len(rows), start), np.arange(rows.shape[1])
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            width, base = 2**level, 2**level - 1
            cell = ((node - base)[:, None] * len(columns) + columns) * BINS + binned
            sums = [
                np.bincount(cell.ravel(), np.repeat(x, len(columns)), width * len(columns) * BINS).reshape(width, len(columns), BINS).cumsum(axis=2)
                for x in (gradient, weight)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + SMOOTHING) + (all_g - g) ** 2 / (all_h - h + SMOOTHING) - all_g**2 / (all_h + SMOOTHING)
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            split = gain.reshape(width, -1)[np.arange(width), best] > 1e-6
            column, cut = best // BINS, best % BINS
            feature[tree, base : base + width] = column
            threshold[tree, base : base + width] = np.where(split, edges[np.minimum(cut, BINS - 2), column], np.inf)
            mine = node - base
            right = split[mine] & (binned[np.arange(len(rows)), column[mine]] > cut[mine])
            node = 2 * node + 1 + right
        leaf = node - inner
        total, mass = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        value[tree] = RATE * total / (mass + SMOOTHING)
        margin += value[tree][leaf]
    return BoostedTrees(feature, threshold, value, start)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a quarter of them by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on at most ``training_rows`` labelled documents that are not held out.

    Labels without an id or a quality are ignored.  Only texts are looked at, never their ids,
    languages, sources or other labels.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
    sample = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    def measure(batches):
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "measures": list(_table(batch["text"]))})

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    rows = chosen.mapInPandas(measure, "quality int, measures array<double>").toPandas()
    table = np.array(rows["measures"].tolist(), np.float64).reshape(-1, STATISTICS)
    order = np.lexsort((*table.T, rows["quality"]))  # the same model whatever order the rows arrive in
    return fit_trees(table[order], rows["quality"].to_numpy(np.float64)[order])


def quality_score(model: BoostedTrees):
    """Column function giving the score of a text; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_table(texts)))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, from its whole text."""
    score = quality_score(fit_quality(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= accept).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``docs`` without those that score below ``accept``."""
    return docs.where(quality_score(fit_quality(docs, labels))("text") >= accept)
