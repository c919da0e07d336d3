"""SentencePiece encoding and decoding for BPE models, by suffix-array matching.

The distinct words of a batch of texts are concatenated and indexed with a suffix array.
A binary search per piece finds all its occurrences at once.  Each occurrence is an edge
from its first to its last character; edges are sorted by position and relaxed from left to
right, all words in step.

Relaxing relies on a property of BPE: a sequence of pieces is the encoding of its text exactly
if every two neighbours are the encoding of theirs.  So each position has one last piece, and
the edge that carries it is the one compatible with the last piece where it starts.  The
outcome is the merge order's own, piece for piece.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from riskfeatures.llm.frames import row_slices

INDEX_CHARS = 1 << 19  # characters in one suffix array, which takes a few hundred bytes for each
WINDOW = 2048  # characters of a longer word that are relaxed at a time
BLANK = "▁"  # stands for a space inside pieces


@dataclass
class PieceTable:
    """A BPE vocabulary with byte fallback, as arrays: a few megabytes, whatever the corpus."""

    pieces: list[str]
    ids: np.ndarray  # id of each piece that text can match
    rank: np.ndarray  # by id: merge order, -1 for single characters
    parts: np.ndarray  # by id: the two pieces merged last, or the piece itself twice
    merges: np.ndarray  # sorted left * vocabulary + right of every mergeable pair
    merged: np.ndarray  # id made by each of ``merges``
    byte_ids: np.ndarray  # id of each byte value
    word_pattern: str  # splits marked-up text where no piece reaches across

    @classmethod
    def load(cls, model: bytes) -> PieceTable:
        """Read a serialised model; stops on models that this encoder does not cover."""
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = reader.vocab_size()
        pieces = [reader.id_to_piece(i) for i in range(size)]
        special = [reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i) for i in range(size)]
        known = {p: i for i, p in enumerate(pieces) if not special[i]}
        byte_ids = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(reader.is_byte(int(i)) for i in byte_ids) or reader.normalize(" ﬁ  a ") != f"{BLANK}{BLANK}ﬁ{BLANK}{BLANK}a{BLANK}":
            raise ValueError("only models with byte fallback, a leading blank and no other normalisation are supported")
        order = sorted((p for p in known if len(p) > 1), key=lambda p: -reader.get_score(known[p]))
        rank = np.full(size, -1, np.int64)
        rank[[known[p] for p in order]] = np.arange(len(order))
        parts = np.repeat(np.arange(size)[:, None], 2, axis=1)
        usable = [i for p, i in known.items() if len(p) == 1]
        pairs = {}
        for piece in order:
            for cut in range(1, len(piece)):
                left, right = known.get(piece[:cut]), known.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = known[piece]
            last = _merge(piece, known, rank)
            if last:  # else merging its characters never ends in this piece
                parts[known[piece]] = last
                usable.append(known[piece])
        merges = np.array(sorted(pairs), np.int64)
        crossing = any(BLANK in p.lstrip(BLANK) for p in known)
        lines = not any("\n" in p for p in known)
        inside = f"[^{BLANK}\n]" if lines else f"[^{BLANK}]"
        pattern = r"(?s).+" if crossing else f"{BLANK}*{inside}+|{BLANK}+" + ("|\n+" if lines else "")
        return cls(pieces, np.array(sorted(usable)), rank, parts, merges, np.array([pairs[m] for m in merges.tolist()]), byte_ids, pattern)

    @cached_property
    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """Code points of the usable pieces, padded with -1, and their lengths."""
        texts = [self.pieces[i] for i in self.ids]
        lengths = np.array([len(t) for t in texts])
        codes = np.full((len(texts), int(lengths.max())), -1, np.int32)
        for row, text in enumerate(texts):
            codes[row, : len(text)] = [ord(c) for c in text]
        return codes, lengths

    @cached_property
    def as_bytes(self) -> list[bytes]:
        out = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for value, at in enumerate(self.byte_ids):
            out[at] = bytes([value])
        out[:3] = [b"" if p in ("<s>", "</s>") else b for p, b in zip(self.pieces[:3], out[:3], strict=True)]
        return out

    @cached_property
    def sizes(self) -> np.ndarray:
        """Characters that each piece stands for; the first byte of a character counts for all of them."""
        out = np.array([len(p) for p in self.pieces])
        out[self.byte_ids] = [value & 0xC0 != 0x80 for value in range(256)]
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces is the encoding of its own text.

        Takes the merges of both pieces back, latest first, and looks whether the pieces then
        touching would have merged with each other before that.  Ties go to the left pair, as
        in merging.
        """
        good = np.ones(len(left), bool)
        at, left, right = np.arange(len(left)), left.copy(), right.copy()
        never = 4 * len(self.pieces)
        limit = np.full(len(left), never)
        while len(at):
            pair = left * len(self.pieces) + right
            found = np.minimum(np.searchsorted(self.merges, pair), len(self.merges) - 1)
            rank = np.where(self.merges[found] == pair, self.rank[self.merged[found]], never)
            clash = rank * 2 + 1 < limit
            good[at[clash]] = False
            # Twice the rank, plus 0, 1 or 2 for merges in the left piece, across, or in the right piece.
            undo_left, undo_right = self.rank[left] * 2, self.rank[right] * 2 + 2
            undo_right[self.rank[right] < 0] = -1
            undo_left[self.rank[left] < 0] = -1
            latest = np.maximum(undo_left, undo_right)
            go = ~clash & (latest >= 0)
            from_left = go & (undo_left >= undo_right)
            left = np.where(from_left, self.parts[left, 1], left)[go]
            right = np.where(from_left, right, self.parts[right, 0])[go]
            at, limit = at[go], latest[go]
        return good


def _merge(piece: str, known: dict[str, int], rank: np.ndarray) -> tuple[int, int] | None:
    """The last two parts when the characters of ``piece`` are merged in rank order."""
    parts = list(piece)
    while len(parts) > 2:
        ranks = [rank[known[a + b]] if a + b in known else len(rank) for a, b in zip(parts, parts[1:], strict=False)]
        best = int(np.argmin(ranks))
        if ranks[best] == len(rank):
            return None
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return (known[parts[0]], known[parts[1]]) if all(p in known for p in parts) else None


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` in order of the ``depth`` or more characters that follow.

    The first sort packs as many characters into a number as fit; each further one doubles them.
    """
    letters, rank = np.unique(codes, return_inverse=True)
    rank = rank.astype(np.int64) + 1
    radix, span = len(letters) + 1, 1
    key = rank
    while span < depth and radix ** (span + 1) < 2**63:
        key = key * radix
        key[:-span] += rank[span:]
        span += 1
    while True:
        order = np.argsort(key)
        if span >= min(depth, len(codes)):
            return order
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        key = rank * (len(rank) + 2)
        key[:-span] += rank[span:]
        span *= 2


def _occurrences(table: PieceTable, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and piece row of every occurrence of a piece in ``codes``."""
    pieces, lengths = table.matrix
    present = np.isin(pieces, codes) | (pieces < 0)
    rows = np.flatnonzero(present.all(axis=1))
    pieces, lengths = pieces[rows], lengths[rows]
    width = pieces.shape[1]
    order = suffix_array(codes, width)
    padded = np.concatenate((codes, np.full(width, -2, codes.dtype)))
    columns = np.arange(width)
    inside = columns < lengths[:, None]

    def bound(upper: bool) -> np.ndarray:
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(codes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            there = padded[order[np.minimum(middle, len(codes) - 1)][:, None] + columns]
            differs = (there != pieces) & inside
            first = differs.argmax(axis=1)
            each = np.arange(len(rows))
            sign = np.where(differs.any(axis=1), np.sign(there[each, first] - pieces[each, first]), 0)
            after = (sign < 0) | ((sign == 0) & upper)
            low, high = np.where(open_ & after, middle + 1, low), np.where(open_ & ~after, middle, high)
        return low

    first, last = bound(False), bound(True)
    counts = last - first
    slots = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return order[slots], np.repeat(rows, counts).astype(np.int32)


def encode_words(table: PieceTable, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all ``words`` in one array, and how many belong to each word."""
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    offset = (np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.min_scalar_type(int(lengths.max())))

    start, row = _occurrences(table, codes)
    size = table.matrix[1][row]
    end = start + size - 1
    whole = word_of[np.minimum(end, len(codes) - 1)] == word_of[start]
    start, end, piece = start[whole], end[whole], table.ids[row[whole]]
    # A character without a piece becomes an edge of its own, marked by a negative id.
    bare = np.ones(len(codes), bool)
    bare[start[start == end]] = False
    bare = np.flatnonzero(bare)
    start, end, piece = (np.concatenate(x) for x in ((start, bare), (end, bare), (piece, np.full(len(bare), -1))))

    # Relax by position in the word: all edges that end at the same offset, in every word.
    by_end = np.argsort(offset[end], kind="stable")
    start, end, piece = start[by_end], end[by_end], piece[by_end]
    steps = np.searchsorted(offset[end], np.arange(int(lengths.max()) + 1))
    last, came_from = np.full(len(codes), -2), np.zeros(len(codes), np.int64)
    for a, b in zip(steps, steps[1:], strict=False):
        s, e, p = start[a:b], end[a:b], piece[a:b]
        inner = offset[s] > 0
        before = np.where(inner, last[s - 1], -1)  # an edge at a word's start fits, as does one beside a bare character
        fits = before > -2
        both = np.flatnonzero((before >= 0) & (p >= 0))
        fits[both] = table.compatible(before[both], p[both])
        last[e[fits]], came_from[e[fits]] = p[fits], s[fits]

    # Walk back from each word's end, all words at once.
    at, word = np.cumsum(lengths) - 1, np.arange(len(words))
    places, ids = [], []
    while len(at):
        places.append(came_from[at])
        ids.append(last[at])
        more = offset[came_from[at]] > 0
        at, word = came_from[at][more] - 1, word[more]
    places, ids = np.concatenate(places), np.concatenate(ids)
    order = np.argsort(places)
    places, ids = places[order], ids[order]
    bare = np.flatnonzero(ids < 0)
    if len(bare):  # characters outside the vocabulary are written as their bytes
        spelled = [table.byte_ids[list(chr(codes[places[i]]).encode())] for i in bare]
        width = np.ones(len(ids), np.int64)
        width[bare] = [len(s) for s in spelled]
        ids, places = np.repeat(ids, width), np.repeat(places, width)
        ids[ids < 0] = np.concatenate(spelled)
    return ids, np.bincount(word_of[places], minlength=len(words))


def _starts(table: PieceTable, ids: np.ndarray) -> np.ndarray:
    """Character at which each piece begins, or -1 within a character that is spelled in bytes."""
    size = table.sizes[ids]
    return np.where(size > 0, np.cumsum(size) - size, -1)


def encode_long_word(table: PieceTable, word: str, window: int = WINDOW) -> np.ndarray:
    """Piece ids of a word of any length, from overlapping windows that are relaxed in step.

    Two encodings of the overlap are joined where both begin a piece at the same character and the pieces on
    either side are compatible: then all neighbours are, so the whole is the word's encoding.
    Windows that never agree are tried again four times as wide.
    """
    overlap = window // 4
    if len(word) <= window + overlap:
        return encode_words(table, [word])[0]
    parts = [word[at : at + window + overlap] for at in range(0, len(word), window)]
    encoded = []
    for rows in row_slices([len(part) for part in parts], INDEX_CHARS):
        ids, counts = encode_words(table, parts[rows])
        encoded += np.split(ids, np.cumsum(counts)[:-1])
    joined, left, begin = [], encoded[0], 0
    for right in encoded[1:]:
        starts, others = _starts(table, left) - window, _starts(table, right)
        _, last, first = np.intersect1d(np.where(starts > 0, starts, -2), np.where(others > 0, others, -3), return_indices=True)
        fits = np.flatnonzero(table.compatible(left[last - 1], right[first]))
        if not len(fits):
            return encode_long_word(table, word, 4 * window)
        joined.append(left[begin : last[fits[0]]])
        left, begin = right, first[fits[0]]
    return np.concatenate([*joined, left[begin:]])


class BatchEncoder:
    """Encodes lists of texts, indexing only words that it has not met before."""

    MEMO = 400_000  # words remembered before starting afresh, which bounds memory

    def __init__(self, table: PieceTable):
        self.table, self.split = table, re.compile(table.word_pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.first, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > self.MEMO:
            self._forget()
        met = len(self.known)
        found = []
        for text in texts:
            words = self.split(BLANK + text.replace(" ", BLANK)) if text else []
            found.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        if len(self.known) > met:
            new = list(islice(self.known, met, None))
            for rows in row_slices([len(w) for w in new], INDEX_CHARS):
                ids, counts = self._encode(new[rows])
                self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(counts) - counts))
                self.counts = np.concatenate((self.counts, counts))
                self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        return [self._join(words) for words in found]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words in one array and their number per word; only long words are cut into windows."""
        long = [at for at, word in enumerate(words) if len(word) > 2 * WINDOW]
        if not long:
            return encode_words(self.table, words)
        ids, counts = encode_words(self.table, [w if len(w) <= 2 * WINDOW else BLANK for w in words])
        each = np.split(ids, np.cumsum(counts)[:-1])
        for at in long:
            each[at] = encode_long_word(self.table, words[at])
        return np.concatenate(each), np.array([len(e) for e in each])

    def _join(self, words: np.ndarray) -> np.ndarray:
        """The ids of these words in a row: steps of one through each word's ids, a jump between words."""
        if not len(words):
            return np.zeros(0, np.int32)
        first, size = self.first[words], self.counts[words]
        ends = np.cumsum(size)
        steps = np.ones(int(ends[-1]), np.int64)
        steps[0] = first[0]
        steps[ends[:-1]] = first[1:] - (first[:-1] + size[:-1] - 1)
        return self.ids[np.cumsum(steps)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids; bytes that are no valid UTF-8 become replacement characters."""
        text = b"".join(map(self.table.as_bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


BATCH_CHARS = 1 << 22  # text encoded at a time


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded`` for every row of ``docs``.

    ``token_ids`` equals the model's own encoding of the whole text; null and empty texts have
    no tokens.  ``decoded`` is the text read back from them: the input itself, save that the
    character U+2581, which the model cannot tell from a space, comes back as a space.
    """
    with open(model_path, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(PieceTable.load(file.read()))  # bounded by the vocabulary

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = BatchEncoder(table.value)
        for batch in batches:
            for rows in row_slices(batch["text"].str.len().fillna(0), BATCH_CHARS):
                part = batch.iloc[rows]
                ids = encoder.encode(part["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "token_ids": ids, "n_tokens": [len(i) for i in ids],
                    "decoded": [encoder.decode(i) for i in ids],
                })

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, token_ids array<int>, n_tokens long, decoded string")
