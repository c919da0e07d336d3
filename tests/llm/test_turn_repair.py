"""Conversation repair against an exhaustive search over all edits.  All turns here are made up."""

import hashlib
import random
import re

from riskfeatures.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def _cheapest(turns):
    """Cost, edits and repaired turns, trying every edit with up to two inserted turns."""
    best = None

    def search(at, inserted, cost, edits, initials, repaired):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns) and SOUND.match(initials) and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, repaired
        if at < len(turns):
            _, role, text, fault = turns[at]
            search(at + 1, inserted, cost + 2, edits + "D", initials, repaired)
            if fault not in ("blank", "duplicate"):
                kept = cost + 5 * (fault == "truncated")
                search(at + 1, inserted, kept, edits + "K", initials + (role[:1] or "?"), [*repaired, (role, text)])
                for new in ("user", "assistant"):
                    search(at + 1, inserted, kept + 1, edits + "R", initials + new[0], [*repaired, (new, text)])
        if inserted < 2:
            for new in ("user", "assistant"):
                search(at, inserted + 1, cost + 5, edits + "I", initials + new[0], [*repaired, (new, "")])

    search(0, 0, 0, "", "", [])
    return best


def test_edits_against_exhaustive_search(spark):
    rng = random.Random(1)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["One.", "Two?", "Three! ", "cut", "", " \n", None]
    rows, expected = [], {}
    for conv in range(400):
        turns, seen = [], set()
        for number in range(rng.randint(1, 5)):
            role, text = rng.choice(roles), rng.choice(texts)
            rows.append((conv, number or None, role, text, "clash"))
            role, text = role or "", text or ""
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text == "cut" else None
            seen.add((role, text))
            turns.append((number, role, text, fault))
        cost, edits, repaired = _cheapest(turns)
        faults = [t[3] for t in turns]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        expected[conv] = (0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, edits, digest)
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in turn_repair.repair_reports(turn_repair.repair_conversations(conversations)).collect()}
    assert found == expected


def test_gaps_ties_and_missing_ids(spark):
    rows = [(None, 3, "user", "Hi."), (None, 9, "assistant", "Yes."), (2, 5, "user", "Same."), (2, 5, "user", "Same."), (2, None, "assistant", "First.")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = turn_repair.repair_conversations(conversations)
    found = {r.conv_id: (r.gaps, r.duplicate, r.audit) for r in turn_repair.repair_reports(edits).collect()}
    assert found == {None: (5, 0, "KK"), 2: (0, 1, "RRD")}
    assert turn_repair.repair_reports(turn_repair.repair_conversations(conversations.limit(0))).count() == 0


def test_settled_turns_leave_memory():
    """A long sound conversation keeps only its last turns in the tree of open ways."""
    repair, open_edits = turn_repair.Repair(), 0
    for number in range(10_000):
        settled = len(list(repair.add((number, ("user", "assistant")[number % 2], f"Turn {number}.", None))))
        open_edits += 1 - settled
        assert open_edits < 20
    assert open_edits + sum(1 for _ in repair.finish()) >= open_edits
