"""Language of documents from hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1 entries, drawn from its code point.  Three letters in a
row are bound into one vector by rotating each letter's vector by its place and multiplying
them.  The sum of these over a text is its profile, the sum over a language's texts is
that language's prototype, and a text belongs to the prototype at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.llm.frames import row_slices
from riskfeatures.llm.quality import held_out
from riskfeatures.llm.shingles import mix

DIMENSION = 1024
TRAINING_DOCS = 1_000  # documents that the prototype of a common language is made of, give or take a few
UNKNOWN = "und"
PIECE, TEXTS = 1 << 16, 128  # characters and texts that are counted together
_BLANK = 0


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Lower-case letters as code points, words apart by one blank and with one at each end."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, _BLANK)
    return codes[np.concatenate(([True], (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)))]


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each code point."""
    words = np.arange(DIMENSION // 64, dtype=np.uint64)
    bits = mix(mix(codes.astype(np.uint64)[:, None] + np.uint64(1)) + words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _add_profiles(owner: np.ndarray, codes: np.ndarray, profiles: np.ndarray) -> None:
    """Add the vector of every three letters in a row to the profile of the text that owns them."""
    alphabet, letter = np.unique(codes, return_inverse=True)
    vectors, size = letter_vectors(alphabet), len(alphabet)
    key = (letter[:-2] * size + letter[1:-1]) * size + letter[2:]
    inside = owner[:-2] == owner[2:]
    found, column = np.unique(key[inside], return_inverse=True)
    base = owner[0]
    rows = int(owner[-1] - base) + 1
    counts = np.bincount((owner[:-2][inside] - base) * len(found) + column, minlength=rows * len(found))
    counts = counts.reshape(rows, len(found)).astype(np.float32)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for at in range(0, len(found), 4096):
        part = found[at : at + 4096]
        bound = first[part // size**2] * second[part // size % size] * vectors[part % size]
        profiles[base : base + rows] += counts[:, at : at + 4096] @ bound.astype(np.float32)


def text_profiles(texts: Sequence[str | None]) -> np.ndarray:
    """Profile of each whole text: whole numbers, all zero for a text without letters."""
    profiles = np.zeros((len(texts), DIMENSION))
    pieces = []
    for row, text in enumerate(texts):
        codes = letters(text)
        # Pieces of a long text share two characters, so that no three in a row are lost or met twice.
        pieces += [(row, codes[at : at + PIECE + 2]) for at in range(0, max(len(codes) - 2, 0), PIECE)]
    for part in row_slices((max(len(codes), PIECE // TEXTS) for _, codes in pieces), PIECE):
        chosen = pieces[part]
        owner = np.repeat([row for row, _ in chosen], [len(codes) for _, codes in chosen])
        _add_profiles(owner, np.concatenate([codes for _, codes in chosen]), profiles)
    return profiles


@dataclass
class Prototypes:
    """One unit vector per language."""

    names: list[str]
    vectors: np.ndarray

    def nearest(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language at the smallest angle and that angle's cosine, at least 0, for each text."""
        profiles = text_profiles(texts)
        length = np.linalg.norm(profiles, axis=1)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosine = profiles @ self.vectors.T / np.maximum(length, 1)[:, None]
        best = cosine.argmax(axis=1)
        score = np.where(length > 0, cosine[np.arange(len(texts)), best].clip(0, 1), 0)
        return [self.names[b] if known else UNKNOWN for b, known in zip(best, length > 0, strict=True)], score


def fit_prototypes(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> Prototypes:
    """Prototype of every value of ``lang``, from documents that are not held out.

    Each document of a language with n of them is taken with a chance of ``training_docs`` in n, drawn from
    a hash of its id, so about ``training_docs`` texts of each language are summed, in the tasks that read
    them.  The result is the same whatever order they come in, since profiles are whole numbers.
    """
    known = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))  # one row per language, like the prototypes
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), "docs") < training_docs).select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                yield pd.DataFrame({"lang": [name], "profile": [text_profiles(list(texts)).sum(axis=0).astype(np.int64)]})

    sums = chosen.mapInPandas(bundle, "lang string, profile array<long>").select("lang", F.posexplode("profile").alias("at", "value"))
    table = sums.groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas()
    table = table.pivot(index="lang", columns="at", values="value").sort_index()
    vectors = table.to_numpy(np.float64)
    length = np.linalg.norm(vectors, axis=1)
    return Prototypes(list(table.index[length > 0]), vectors[length > 0] / length[length > 0, None])


def identify_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when no document
    has a language to learn from.  Repeated rows are scored each; other columns are not looked at.
    """
    model = fit_prototypes(docs, training_docs)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        names, score = model.nearest(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": score})

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), nearest("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.*")
