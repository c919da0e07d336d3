r"""Personal data in documents: pattern matches, and what a skip-chain CRF adds to them.

Patterns find email addresses, IP addresses, payment cards and phone numbers.  They miss the
same datum where it is written differently, such as a phone number repeated without its
country code.  A conditional random field over the tokens that hold a digit or an ``@`` adds
those: neighbouring tokens share a potential, and so do distant tokens that are equal or end in
the same digits.  Loopy message passing makes their labels consistent.  Tokens matched by a
pattern keep that label.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
SAMPLE_ROWS = 20_000  # documents the potentials are estimated from, chosen by a hash of their id
CONFIDENCE = 0.9  # probability from which the field adds a span
HIDDEN = 0.05  # chance that a token shaped like a known datum is one although no pattern matched it
NEVER = -12.0  # log potential of a label that tokens of this shape never had
AGREEING = 500  # linked pairs taken to agree before any is seen
ROUNDS = 12  # of message passing
SIMILAR_DIGITS = 7  # tokens sharing as many last digits are taken for the same number

_CLUE = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits can only match from its first digit, so later ones are not tried.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w")
_BLANK_END = re.compile(r"\s|$")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every pattern match in code points, in order; ``kind`` indexes ``KINDS``."""
    found = []
    if not _CLUE.search(text):
        return found
    found += [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _tokens(text: str) -> list[tuple[int, int]]:
    """Blank-separated tokens that hold a digit or an ``@``, without punctuation at either end."""
    out, at = [], 0
    while clue := _CLUE.search(text, at):
        start = clue.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        end = _BLANK_END.search(text, clue.start()).start()
        at = end
        first = _WORD.search(text, start, end)
        if first:
            while not (text[end - 1].isalnum() or text[end - 1] == "_"):
                end -= 1
            out.append((first.start(), end))
    return out


def _shape(token: str) -> str:
    """The token with runs of letters and digits replaced by their kind and rough length, or a digest of that if it is long."""
    short = re.sub(r"[0-9]+", lambda m: f"9{min(len(m.group()), 20)}", re.sub(r"[^\W\d_]+", "a", token))
    return short if len(short) <= 32 else hashlib.md5(short.encode()).hexdigest()


@dataclass
class Graph:
    """Tokens of many documents as one graph; its parts never touch."""

    owner: np.ndarray  # document of each token
    spans: np.ndarray  # start and end of each token
    shapes: list[str]
    label: np.ndarray  # 0 for none, else 1 + kind, from the patterns
    next_to: np.ndarray  # pairs of neighbouring tokens
    alike: np.ndarray  # pairs of distant tokens for the same datum


def _pairs(rows: list[tuple[int, int]]) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, 2)


def build_graph(texts: list[str], matches: list[list[tuple[int, int, int]]]) -> Graph:
    """Link each token to its neighbour and to the next token that is equal or ends in the same digits.

    Linking only the next occurrence keeps the links in proportion to the tokens.
    """
    owner, spans, shapes, labels, next_to, alike = [], [], [], [], [], []
    for doc, (text, found) in enumerate(zip(texts, matches, strict=True)):
        latest: dict[str, int] = {}
        match = 0
        for start, end in _tokens(text):
            node = len(owner)
            while match < len(found) and found[match][2] <= start:
                match += 1
            labels.append(found[match][1] + 1 if match < len(found) and found[match][0] < end else 0)
            if node and owner[-1] == doc and text[spans[-1][1] : start].strip(" ()-.") == "" and start - spans[-1][1] < 4:
                next_to.append((node - 1, node))
            token = text[start:end]
            digits = "".join(c for c in token if "0" <= c <= "9")
            keys = {token.lower()} | ({digits[-SIMILAR_DIGITS:]} if len(digits) >= SIMILAR_DIGITS else set())
            if "@" in token:
                keys.add(token.lower().split("@")[0] + "@")
            for key in keys:
                if key in latest:
                    alike.append((latest[key], node))
                latest[key] = node
            owner.append(doc)
            spans.append((start, end))
            shapes.append(_shape(token))
    return Graph(
        np.array(owner, np.int64), _pairs(spans), shapes, np.array(labels, np.int64), _pairs(next_to), _pairs(sorted(set(alike)))
    )


@dataclass
class Field:
    """Log potentials of the random field over the labels none and ``KINDS``.

    Patterns label only what they match, so a token without a label says little about the next one like it.
    How strongly linked tokens agree is therefore learnt from pairs in which a pattern found both, and a token
    that no pattern matched starts out unlikely to be personal data.  Only a link to a match can change that:
    numbers that fail their check do not convince each other by being repeated.
    """

    by_shape: dict[str, np.ndarray]
    unseen: np.ndarray
    next_to: np.ndarray
    alike: np.ndarray

    @classmethod
    def fit(cls, shapes: pd.DataFrame, pairs: pd.DataFrame) -> Field:
        """From counts of (shape, label) and of (link, label, label) among pattern labels."""
        size = len(KINDS) + 1
        unseen = np.full(size, NEVER)
        unseen[0] = 0.0
        by_shape = {}
        for shape, label in zip(shapes["shape"], shapes["label"].astype(int), strict=True):
            by_shape.setdefault(shape, unseen.copy())
            if label:
                by_shape[shape][label] = np.log(HIDDEN)
        links = []
        for link, strongest in (("next_to", 2.0), ("alike", 7.0)):
            rows = pairs[(pairs["link"] == link) & (pairs["a"] > 0) & (pairs["b"] > 0)]
            agree = rows.loc[rows["a"] == rows["b"], "count"].sum()
            strength = np.log((agree + AGREEING) / (rows["count"].sum() - agree + 1))
            links.append(np.eye(size) * np.clip(strength, 0, strongest))
        return cls(by_shape, unseen, *links)

    def label_chances(self, graph: Graph) -> np.ndarray:
        """Probability of every label for every token, by loopy message passing over all links at once."""
        alone = np.array([self.by_shape.get(s, self.unseen) for s in graph.shapes]).reshape(-1, len(self.unseen))
        fixed = np.flatnonzero(graph.label)
        alone[fixed] = -50.0
        alone[fixed, graph.label[fixed]] = 0.0
        ends = np.concatenate((graph.next_to, graph.alike))
        source, target = np.concatenate((ends[:, 0], ends[:, 1])), np.concatenate((ends[:, 1], ends[:, 0]))
        back = np.concatenate((np.arange(len(ends)) + len(ends), np.arange(len(ends))))
        power = np.concatenate([np.repeat(p[None], n, 0) for p, n in ((self.next_to, len(graph.next_to)), (self.alike, len(graph.alike)))] * 2)
        messages, belief = np.zeros((len(source), alone.shape[1])), alone
        for _ in range(ROUNDS if len(source) else 0):
            sent = (belief[source] - messages[back])[:, :, None] + power
            peak = sent.max(axis=1, keepdims=True)
            sent = np.log(np.exp(sent - peak).sum(axis=1)) + peak[:, 0]
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
            belief = alone.copy()
            np.add.at(belief, target, messages)
        chance = np.exp(belief - belief.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def added_spans(self, graph: Graph, documents: int) -> list[list[tuple[int, int, int]]]:
        """Spans per document that no pattern found; neighbouring tokens of one kind are one span."""
        added: list[list[tuple[int, int, int]]] = [[] for _ in range(documents)]
        if not len(graph.owner):
            return added
        chance = self.label_chances(graph)
        kind = chance.argmax(axis=1)
        new = (graph.label == 0) & (kind > 0) & (chance.max(axis=1) >= CONFIDENCE)
        joined = {b for a, b in graph.next_to.tolist() if new[a] and new[b] and kind[a] == kind[b]}
        for node in np.flatnonzero(new).tolist():
            spans, (start, end) = added[graph.owner[node]], graph.spans[node].tolist()
            if node in joined:
                start = spans.pop()[0]
            spans.append((start, int(kind[node]) - 1, end))
        return added


def fit_field(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field:
    """Estimate the potentials from what the patterns label in a bounded sample of documents."""

    def observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            graph = build_graph(texts, [pattern_spans(t) for t in texts])
            rows = [("shape", s, label, 0) for s, label in zip(graph.shapes, graph.label.tolist(), strict=True)]
            for link in ("next_to", "alike"):
                rows += [(link, "", a, b) for a, b in graph.label[getattr(graph, link)].tolist()]
            yield pd.DataFrame(rows, columns=["link", "shape", "a", "b"])

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    counts = sample.mapInPandas(observe, "link string, shape string, a long, b long").groupBy("link", "shape", "a", "b").count()
    found = counts.toPandas().sort_values(["link", "shape", "a", "b"])  # at most a row per token of the sample
    return Field.fit(found[found["link"] == "shape"].rename(columns={"a": "label"}), found[found["link"] != "shape"])


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added``.

    Counts and the digest cover pattern matches; ``spans`` lists those and what the field added,
    as ``kind:start:end`` in code points, end exclusive, by start and then kind.  Null texts are empty.
    """
    field = docs.sparkSession.sparkContext.broadcast(fit_field(docs))  # bounded by the sample

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            base = [pattern_spans(t) for t in texts]
            added = field.value.added_spans(build_graph(texts, base), len(texts))
            out = {"doc_id": batch["doc_id"].array}
            for at, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(k == at for _, k, _ in spans) for spans in base]
            out["base_sha256"] = [hashlib.sha256(_written(spans).encode()).hexdigest() for spans in base]
            out["spans"] = [_written(a + b) for a, b in zip(base, added, strict=True)]
            out["n_added"] = [len(spans) for spans in added]
            yield pd.DataFrame(out)

    return docs.select("doc_id", "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"
    )
