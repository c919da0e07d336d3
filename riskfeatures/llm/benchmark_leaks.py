"""Benchmark passages inside documents, found even where a tenth of their characters changed.

Pigeonhole matching: an item that may differ in k characters is cut into k + 1 pieces, so at
least one piece occurs unchanged in any true match.  All pieces are searched for at once; each
hit says where its item would start, and Myers' bit-parallel edit distance decides.

Short pieces also occur by chance.  The same argument holds for every part of an item: halve the item
again and again, and one of the halves always has fewer edits than pieces.  So a hit is first checked with the
piece beside it, then with ever larger parts, and most chance hits end at the first, very short comparison.

Text is compared as lower-case words joined by single spaces, so layout, punctuation and case do
not hide a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from riskfeatures.llm.frames import without_ids

ERROR_RATE = 0.1  # share of an item's characters that may differ
MIN_WORDS = 5  # shorter items are common phrases, no evidence of a leak
BLOCK_CHARS = 1 << 20  # benchmark text searched for in one pass over the documents

_WORD = re.compile(r"[^\W_]+")
SCHEMA = "doc_id long, item_id long, distance long, start long, end long"


def _plain(text: str) -> str:
    return " ".join(_WORD.findall(text)).lower()


@cache
def _parts_around(pieces: int) -> list[list[tuple[int, int]]]:
    """For each of so many pieces, the parts of the item that hold it, as ranges of pieces, smallest first.

    Parts come from halving the item; the piece alone and the whole item are left out.
    """
    around = []
    for piece in range(pieces):
        begin, end, parts = 0, pieces, []
        while end - begin > 1:
            parts.append((begin, end))
            middle = (begin + end) // 2
            begin, end = (begin, middle) if piece < middle else (middle, end)
        around.append(parts[:0:-1])
    return around


def nearest_end(masks: dict[str, int], length: int, text: str, skip: int = 0) -> tuple[int, int]:
    """Smallest edit distance of a pattern to any part of ``text``, and where the first such part ends.

    ``masks`` has, per character, the positions it stands at, as bits; the pattern is the ``length``
    positions after the first ``skip``.
    """
    last, everything = 1 << (length - 1), (1 << length) - 1
    up, down, score = everything, 0, length
    best, end = length, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0) >> skip & everything
        across = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | (everything & ~(across | up)), up & across
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
        plus, minus = plus << 1, minus << 1
        diagonal = equal | down
        up, down = (minus | ~(diagonal | plus)) & everything, plus & diagonal & everything
        if score < best:
            best, end = score, at
    return best, end


class ItemMatcher:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text) * error_rate)
            masks: dict[str, int] = {}
            for at, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << at
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                pieces.setdefault(text[a:b], []).append((len(self.items), number))
            self.items.append((item_id, len(text), budget, masks, cuts))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()

    def _is_likely(self, item: int, piece: int, start: int, plain: str) -> bool:
        """Whether all parts around a piece have fewer edits than pieces, if the item starts near ``start``."""
        _, _, budget, masks, cuts = self.items[item]
        for begin, end in _parts_around(budget + 1)[piece]:
            a, b, edits = cuts[begin], cuts[end], end - begin - 1
            if nearest_end(masks, b - a, plain[max(0, start + a - edits) : start + b + edits], a)[0] > edits:
                return False
        return True

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``item_id, distance, start, end`` of the best match of each item, in code points of ``text``."""
        plain = _plain(text)
        bands = set()  # starts that hits point to, in bands as wide as the budget
        for end, (length, places) in self.search.iter(plain):
            for item, piece in places:
                start = end + 1 - length - self.items[item][4][piece]
                band = item, start // (self.items[item][2] + 1)
                if band not in bands and self._is_likely(item, piece, start, plain):
                    bands.add(band)
        found: dict[int, tuple[int, int, int]] = {}
        for item, band in sorted(bands):
            _, length, budget, masks, _ = self.items[item]
            begin = max(0, band * (budget + 1) - budget)
            window = plain[begin : (band + 1) * (budget + 1) + length + budget]
            distance, end = nearest_end(masks, length, window)
            if distance <= budget and (item not in found or distance < found[item][0]):
                found[item] = distance, max(0, begin + end - length), begin + end
        if found:
            places, at = [], 0
            for word in _WORD.finditer(text):
                places.append((at, word))
                at += len(word.group().lower()) + 1
            for item, (distance, begin, end) in found.items():
                inside = [w for a, w in places if a < end and a + len(w.group()) > begin]
                yield self.items[item][0], distance, inside[0].start(), inside[-1].end()


def _blocks(benchmark: DataFrame, min_words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of bounded size, whatever the size of the table."""
    block, size = [], 0
    for item_id, text in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        plain = _plain(text)
        if plain.count(" ") + 1 >= min_words:
            if block and size + len(plain) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((item_id, plain))
            size += len(plain)
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id, item_id, distance, start, end``.

    A match covers the whole item with at most ``error_rate`` of its characters inserted, deleted
    or replaced; ``start`` and ``end`` (exclusive) place the best one in the document's text, to
    the word.  Items below ``min_words`` words are ignored, as are null texts; rows without a
    ``doc_id`` are searched like others.  A large benchmark is searched for in several passes.
    """
    spark, results = docs.sparkSession, []
    for block in _blocks(benchmark, min_words):
        items = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            matcher = ItemMatcher(items.value, error_rate)
            for batch in batches:
                rows = [(d, *hit) for d, t in zip(batch["doc_id"], batch["text"], strict=True) if t for hit in matcher.find(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "start", "end"]).astype({"doc_id": "Int64"})

        results.append(docs.select("doc_id", "text").mapInPandas(search, SCHEMA))
    found = spark.createDataFrame([], SCHEMA) if not results else results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without an id stay."""
    return without_ids(docs, benchmark_leaks(docs, benchmark, error_rate, min_words))
