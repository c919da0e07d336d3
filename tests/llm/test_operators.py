"""Text operators against brute force and exact round trips, on small rows made up here."""

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from riskfeatures.llm import benchmark_leaks, chat, exact_copies, near_copies, personal_data, pieces, quality, shards, token_counts, warc
from riskfeatures.llm.queries import formatted_chats, piece_model

DOCS = "doc_id long, text string, keep_id string, shard string"
LONG = " ".join(f"word{i}" for i in range(3000))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, repeated rows, an empty and a long text, and columns named like results."""
    rows = [(1, "Same Text", "x", None), (2, "same text", None, "y"), (3, "SAME TEXT", "x", "y"), (3, "SAME TEXT", "x", "y"), (4, None, None, None),
            (5, "", "x", "y"), (None, "ÉTÉ", None, None), (None, "été", None, None), (6, LONG, "x", "y"), (7, LONG + " end", "x", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_copies(docs):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(docs).collect()}
    assert found == {(1, 3, 4, False), (2, 3, 4, False), (3, 3, 4, True), (4, 5, 2, False), (5, 5, 2, True), (None, None, 1, True), (6, 6, 1, True), (7, 7, 1, True)}
    kept = exact_copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 3, 5, 6, 7]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_shards_are_contiguous_and_gapless(docs, spark):
    rows = shards.assign_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    even = shards.assign_shards(spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text")), 8).groupBy("shard").count()
    assert {r["count"] for r in even.collect()} == {125}
    assert shards.assign_shards(docs.limit(0)).count() == 0


def test_near_copies(docs, spark):
    base = LONG.split()[:200]
    edited = " ".join(base[:100] + ["other"] + base[101:])
    far = " ".join(w if i % 8 else "else" for i, w in enumerate(base))
    more = spark.createDataFrame([(20, " ".join(base)), (21, edited), (22, far), (23, edited), (24, "two words"), (25, "two  WORDS")], "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.links) for r in near_copies.near_copies(docs.select("doc_id", "text").unionByName(more)).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (4, 1), 6: (6, 1), 7: (6, 1), 20: (20, 2), 21: (20, 2), 22: (22, 0), 23: (20, 2), 24: (24, 1), 25: (24, 1)}
    assert near_copies.keep_one_of_each_class(docs).columns == docs.columns
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_blocks_count_the_same_links(spark, monkeypatch):
    """A group cut into many blocks gives the links of the brute-force comparison."""
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", 4)
    rng, base = random.Random(5), [f"w{i}" for i in range(120)]
    texts = [" ".join("edit" + str(i) if rng.random() < 0.02 else w for w in base) for i in range(30)]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    expected = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r.links for r in found.collect()] == expected


def test_documents_with_several_texts(spark):
    """A repeated id joins the classes of its texts; every row counts the links of its own text."""
    one, two, far = (" ".join(f"{name}{i}" for i in range(100)) for name in "abc")
    rows = [(5, one), (5, two), (7, one + " end"), (8, two + " end"), (9, far), (3, far), (3, one), (6, "alone"), (6, "also alone")]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    # 3 and 5 share a text, so everything that either is similar to is one class.
    assert sorted(map(tuple, found)) == [(3, 3, 1), (3, 3, 2), (5, 3, 1), (5, 3, 2), (6, 6, 0), (6, 6, 0), (7, 3, 2), (8, 3, 1), (9, 3, 1)]


def test_encoding_equals_the_model(docs):
    with open(piece_model(), "rb") as file:
        encoder = pieces.BatchEncoder(pieces.PieceTable.load(file.read()))
    model, rng = sentencepiece.SentencePieceProcessor(model_file=piece_model()), random.Random(1)
    texts = ["".join(rng.choice("abcdeeth  \n\té🙂01 the in") for _ in range(rng.randint(1, 60))) for _ in range(2000)] + ["a" * 3000, " " * 99]
    found = encoder.encode(texts)
    assert [ids.tolist() for ids in found] == model.encode(texts)
    assert [encoder.decode(ids) for ids in found] == texts
    assert {(r.text or "") == r.decoded for r in pieces.encode_documents(docs.where("doc_id > 3"), piece_model()).join(docs, "doc_id").collect()} == {True}


def test_context_limits(spark):
    lengths = [0, 3, 3, 10, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n long"), F.col("n"))
    limits = token_counts.context_limits(histogram)
    for r in limits.collect():
        limit = r.context_limit
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert (r.fitting_documents, r.longer_tokens) == (sum(n <= limit for n in lengths), sum(n for n in lengths if n > limit))
    assert token_counts.length_quantile(limits, 0.5).first()[0] == 3
    assert token_counts.context_limits(histogram.limit(0)).count() == 0


def test_chats_read_back(spark):
    # Made-up turns holding the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "####</turn>\n</turn>\n### user: \\", None, ""]
    rows = [(1, i, "assistant" if i % 2 else "us: er", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (None, 1, "user", "lost")]
    found = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    spelled = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:4])
    assert set(found) == {1, 2} and found[1].n_turns == 4
    assert found[1].turns_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(texts[1].encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    # Made-up tree: node 1 has replies 2 and 3, 4 answers 3; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 5.0), (1, 4, 3, "user", "thanks", 4.0),
            (1, 8, 9, "user", "loop", 9.0), (1, 9, 8, "user", "loop", 9.0)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    turns = chat.format_conversations(messages).select(chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert [[t.text for t in r.t] for r in turns] == [["q", "good", "thanks"]]


def test_quality_on_held_out_rows(spark, docs):
    rng = random.Random(3)
    good = [" ".join(rng.choice(LONG.split()[:400]) for _ in range(80)) + "." for _ in range(200)]
    bad = [" | ".join(rng.choice(LONG.split()[:400]) for _ in range(80)) for _ in range(200)]
    texts = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(None, 1), (1000, None)], "doc_id long, quality int")
    rows = quality.score_documents(texts, labels).where("held_out").collect()
    assert len(rows) > 50 and all(r.predicted == (r.doc_id < 200) for r in rows)
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_leaks_with_edits(spark, docs):
    item = " ".join(LONG.split()[500:530])
    changed = item.upper().replace("WORD510", "WORT510").replace(" ", "\n", 3)
    texts = spark.createDataFrame([(1, f"before {changed} after"), (2, item[:120]), (3, None), (None, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance, r.start, r.end) for r in benchmark_leaks.benchmark_leaks(texts, items).collect()}
    assert found == {(1, 7, 1, 7, 7 + len(item)), (None, 7, 0, 0, len(item))}
    assert benchmark_leaks.drop_leaks(docs, items.limit(0)).count() == docs.count()


def _edits_to_any_part(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_against_all_items(spark):
    """Made-up items of few different words, so that pieces also occur by chance, inside texts with 0 to 15% edits."""
    rng = random.Random(11)
    words = ["ab", "abc", "bca", "cab", "dada", "e"]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(5, 25)))) for i in range(12)]
    texts = []
    for n in range(60):
        text = list(rng.choice(items)[1])
        for _ in range(int(len(text) * rng.uniform(0, 0.15))):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"[: rng.randint(1, 2)]])
        texts.append((n, " ".join(rng.choice(words) for _ in range(9)) + " " + " ".join("".join(text).split()) + " e"))
    expected = {(d, i, e) for d, t in texts for i, item in items if (e := _edits_to_any_part(item, t)) <= len(item) // 10}
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.distance) for r in found.collect()} == expected
    assert {e > len(items[i][1]) // 20 for _, i, e in expected} == {True, False}


def test_short_items_are_found_on_request(spark):
    texts = spark.createDataFrame([(1, "see: Too, short!"), (2, "too long")], "doc_id long, text string")
    items = spark.createDataFrame([(8, "too short")], "item_id long, text string")
    assert benchmark_leaks.benchmark_leaks(texts, items).count() == 0
    assert [r.doc_id for r in benchmark_leaks.benchmark_leaks(texts, items, min_words=1).collect()] == [1]


def test_edit_distance_against_dynamic_programming():
    rng = random.Random(4)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        row = np.zeros(len(text) + 1, int)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
            row = np.array(new)
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in "abc"}
        assert benchmark_leaks.nearest_end(masks, len(pattern), text)[0] == row.min()


def test_pattern_spans_against_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for _ in range(5000):  # made-up strings near the patterns
        text = "".join(rng.choice("a1@.+- 5(0.1@2") for _ in range(rng.randint(1, 40)))
        found = [s for s in personal_data.pattern_spans(text) if s[1] < 2]
        ips = [m for m in ip.finditer(text) if all(int(p) < 256 for p in m.group().split("."))]
        assert found == sorted([(m.start(), 0, m.end()) for m in email.finditer(text)] + [(m.start(), 1, m.end()) for m in ips])


def test_every_document_gets_its_spans(spark):
    # Made-up phone numbers, repeated without their country code.
    rows = [(i, f"call +1 415 {i:07d} or later {i:07d} again") for i in range(1000, 1040)] + [(1, None), (2, "no data")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 42 and found[1000].n_phone == 1 and found[2].spans == ""


def test_archives_read_back(spark, monkeypatch):
    big = "é" * 2000
    rows = [(1, "http://a", big), (2, None, big), (3, "http://c", big), (4, "d", "small"), (5, "e", "small"), (6, "f", None), (None, "g", big)]
    monkeypatch.setattr(warc, "CHUNK", 700)
    found = {(r.page_id, r.payload_bytes, r.payload_digest[:4], r.record_type, r.refers_to) for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    sha = lambda t: hashlib.sha1(t.encode()).hexdigest()[:4]
    assert found == {(1, 4000, sha(big), "revisit", 3), (2, 4000, sha(big), "revisit", 3), (3, 4000, sha(big), "response", None), (4, 5, sha("small"), "response", None),
                     (5, 5, sha("small"), "response", None), (6, 0, sha(""), "response", None), (None, 4000, sha(big), "response", None)}


def test_recall_over_unlike_documents(spark):
    """Pairs around the threshold, each unlike all others, against brute force; ties at the threshold count."""
    rng = random.Random(8)
    texts = []
    for i in range(300):
        words = [f"{i}x{k}" for k in range(104)]  # 100 shingles
        texts.append(words)
        same = 104 - rng.randint(0, 16)
        texts.append([w if k < same else "new" + w for k, w in enumerate(words)])
    sets = [{tuple(t[k : k + 5]) for k in range(100)} for t in texts]
    linked = {i for i in range(0, 600, 2) if len(sets[i] & sets[i + 1]) * 10 >= 8 * len(sets[i] | sets[i + 1])}
    rows = near_copies.near_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    found = {r.doc_id for r in rows if r.links and r.doc_id % 2 == 0}
    assert found <= linked and len(found) >= 0.98 * len(linked) > 50


def test_very_long_words_equal_the_model(monkeypatch):
    """Words cut into many windows give the model's own ids; a word of a million characters takes seconds."""
    with open(piece_model(), "rb") as file:
        table = pieces.PieceTable.load(file.read())
    model, rng = sentencepiece.SentencePieceProcessor(model_file=piece_model()), random.Random(2)
    monkeypatch.setattr(pieces, "WINDOW", 64)
    for letters in ["abcdeeth", "a", "ab", "theing", "é🙂ß中x", "0123456789", "=-_"]:
        for _ in range(20):
            word = "".join(rng.choice(letters) for _ in range(rng.randint(100, 1500)))
            assert pieces.encode_long_word(table, pieces.BLANK + word, 64).tolist() == model.encode(word)
    monkeypatch.undo()
    word = "".join(rng.choice("etaoinshrdlu") for _ in range(1_000_000))
    started = time.monotonic()
    (found,) = pieces.BatchEncoder(table).encode([word])
    assert time.monotonic() - started < 60 and found[:1000].tolist() == model.encode(word[:5000])[:1000]


def test_very_long_texts():
    """Runs of a million blanks or dashes are read in time that grows with their length."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(k): int(v) for k, v in (line.split() for line in file.read().splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice([" " * rng.randint(490, 700), "\n" * rng.randint(1, 600), "a b", "x!", " ", " \n" * 300]) for _ in range(rng.randint(1, 5)))
        assert token_counts.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    started = time.monotonic()
    assert token_counts.count_tokens(encoding, " " * 2_000_000 + "a") > 1
    texts = ["1" + "-" * 1_000_000 + "a", "-1" * 500_000 + "@"]
    graph = personal_data.build_graph(texts, [personal_data.pattern_spans(t) for t in texts])
    assert graph.spans.tolist() == [[0, 1_000_002], [1, 1_000_000]]
    assert time.monotonic() - started < 60


def test_any_context_limit(spark):
    lengths = [3, 3, 10, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n long"), F.col("n"))
    limits = token_counts.context_limits(histogram)
    for limit in (1, 3, 7, 4096, 9000):
        (row,) = token_counts.at_limit(limits, limit).collect()
        assert (row.context_limit, row.truncated_tokens, row.fitting_documents) == (limit, sum(min(n, limit) for n in lengths), sum(n <= limit for n in lengths))
        assert row.longer_tokens == sum(n for n in lengths if n > limit) and row.documents == lengths.count(limit)


def test_field_finds_repeated_phone_numbers(spark):
    """Numbers repeated without their country code are found, other repeated numbers are not."""
    rng, rows, hidden = random.Random(5), [], {}
    for i in range(600):  # made-up numbers between made-up words
        words = [rng.choice("please order later again office note number call then".split()) for _ in range(30)]
        area, tail, other = str(rng.randint(200, 999)), str(rng.randint(1_000_000, 9_999_999)), str(rng.randint(10**15, 10**16 - 1))
        again = [tail, f"{area} {tail}", None][i % 3]
        words[5], words[10], words[15], words[25] = f"+1 {area} {tail}", "order " + other[:7], f"order {other[:7]}", other[:7]
        if again:
            words[20] = again
        text = " ".join(words)
        rows.append((i, text))
        at = text.rindex(again) if again else 0
        hidden[i] = {f"phone:{at}:{at + len(again)}"} if again else set()
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    texts, right, added = dict(rows), 0, 0
    for r in found.collect():
        new = set(r.spans.split(",")) - {f"phone:{start}:{end}" for start, _, end in personal_data.pattern_spans(texts[r.doc_id])}
        added, right = added + len(new), right + len(new & hidden[r.doc_id])
    assert added and right / added >= 0.98 and right >= 0.98 * sum(map(len, hidden.values()))
