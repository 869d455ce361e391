"""The repair of conversations against a search over all edits. All messages are made up here."""

from __future__ import annotations

import hashlib
import heapq
import random

from scriptorium.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(messages: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost and first edits for (initial, must go, breaks off), trying the cheapest beginnings first."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(messages) and last in ("", "a"):
            return cost, edits
        heapq.heappush(heap, (cost + 5, edits + "I", i, DUE[last]))
        if i < len(messages):
            role, gone, broken = messages[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if not gone:
                heapq.heappush(heap, (cost + 1 + 5 * broken, edits + "R", i + 1, DUE[last]))
                if last + role in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + 5 * broken, edits + "K", i + 1, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    for _ in range(3000):
        messages = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.25) for _ in range(rng.randrange(14))]
        kinds = bytes(8 if gone else 2 * "suax".index(role) + broken for role, gone, broken in messages)
        cost, edits, _ = conversations.cheapest_edits(kinds)
        assert (cost, "".join(edits)) == cheapest(messages)


def test_reports_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"), (1, 5, "assistant", "So it is."),
        (2, None, None, None), (3, 2, "assistant", "Yes."), (4, 0, "user", "Hi!"), (4, 1, "assistant", "Hi!"), (4, 2, "user", " \n"), (4, 3, "user", "Hi!"),
        (None, 0, "user", "Who?"),
    ]
    reports, repaired = conversations.repair(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found == {
        1: (2, 0, 1, 1, 2, 4, "KKDDK"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 1, 1, 0, 1, 4, "KKDD"), None: (0, 0, 0, 0, 0, 2, "D"),
    }
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(repaired).collect()}
    texts = {1: "system:Be kind.\nuser:Why?\nassistant:So it is.", 4: "user:Hi!\nassistant:Hi!"}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_long_conversations_are_cut_into_runs(spark, monkeypatch):
    monkeypatch.setattr(conversations, "RUN_BITS", 3)
    rng = random.Random(9)
    rows = [(7, i // 2, rng.choice(["user", "assistant"]), rng.choice(["a.", "b", "c!", ""]) + str(rng.randrange(40)) + ".") for i in range(400)]
    (report,) = conversations.repair(spark.createDataFrame([(*r, None) for r in rows], SCHEMA))[0].collect()
    seen, messages = set(), []
    for _, _, role, text in sorted(rows):
        messages.append((role[0], (role, text) in seen, False))
        seen.add((role, text))
    assert (report.cost, report.audit) == cheapest(messages)
    assert (report.gaps, report.duplicate) == (0, len(rows) - len(seen))


def test_no_messages(spark):
    reports, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert reports.count() == conversations.digests(repaired).count() == 0
