"""Language profiles against sums written out letter by letter, and on held-out documents."""

import random

import numpy as np

from riskfeatures.llm import languages

SYLLABLES = {"aa": "ka ti mo re su".split(), "bb": "shö üm grä pfo eck".split(), "cc": "йо жу ла кра ми".split()}


def _text(rng, lang, words=40):
    """Made-up words of one language's syllables."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words)) + "."


def test_profiles_add_up_every_three_letters(monkeypatch):
    monkeypatch.setattr(languages, "PIECE", 64)
    rng = random.Random(2)
    texts = ["", None, "12 - !", "a", "Ab, ab", " ".join(_text(rng, "aa") for _ in range(20)), _text(rng, "cc", 7)]
    found = languages.text_profiles(texts)
    for text, profile in zip(texts, found, strict=True):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        codes = np.array([ord(c) for c in f" {' '.join(words)} "]) if words else np.zeros(0, int)
        codes[codes == 32] = 0
        vectors = languages.letter_vectors(codes).astype(int)
        expected = sum((np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(vectors, vectors[1:], vectors[2:], strict=False)), np.zeros(languages.DIMENSION, int))
        assert (profile == expected).all()


def test_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, lang), lang, "clash") for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000, None, "aa", None), (1001, "", None, None), (1002, "12 ?", "bb", None), (None, _text(rng, "cc"), None, None), (5, rows[5][1], rows[5][2], "clash")]
    rows += [(1003, _text(rng, "bb", 200_000), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(5)
    found = languages.identify_languages(docs)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    result = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert [result[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "bb", "cc"]
    held = [i for i in range(400) if result[i].held_out]
    assert len(held) > 60 and all(result[i].lang_pred == rows[i][2] for i in held)
    assert all(0 <= r.score <= 1 for r in result.values())
    unlabelled = languages.identify_languages(docs.withColumn("lang", docs["lang"].substr(9, 1)).where("lang IS NULL")).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    assert languages.identify_languages(docs.limit(0)).count() == 0
